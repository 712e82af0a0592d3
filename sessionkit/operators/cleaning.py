"""Cleaning: turn raw activity records into validated session rows.

All steps except :func:`dedup_first` are row-local (projections and filters),
so a whole validation runs as one scan stage with no shuffle and stays in
whole-stage code generation. :func:`dedup_first` keeps the first record per key
with a single partial aggregation (``min`` of a struct that leads with the
input order), so a hot key such as a shared or missing email is collapsed on
the map side instead of being gathered into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from sessionkit.functions.keys import transaction_id
from sessionkit.functions.parsing import (
    VALID_STATUSES,
    is_positive_price,
    normalize_status,
    parse_date,
    parse_price,
    parse_timestamp,
)
from sessionkit.functions.text import strip_ws
from sessionkit.functions.user_agent import browser_family, device_family, os_family
from sessionkit.sources.schemas import CLEAN_COLUMNS, ORDER_COLUMNS, TIME_COLUMNS

# Contact fields the cleaned table does not keep.
DROPPED_COLUMNS = ("phone_number", "city", "postal_code", "product_id", "email_address")
# Every cleaned row is a United States account.
COUNTRY = "United States"


def add_transaction_id(df: DataFrame, user_col: str = "user_id", login_col: str = "login_time") -> DataFrame:
    """Add ``transact_id = txn_<user_id>_<login yyyyMMddHHmmss>`` from the
    values as delivered (run before trimming: padding in the user id stays);
    NULL when the login does not parse."""
    return df.withColumn("transact_id", transaction_id(user_col, login_col))


def trim_strings(df: DataFrame, exclude: Sequence[str] = ()) -> DataFrame:
    """Strip leading and trailing whitespace from every text column (except
    those in ``exclude``)."""
    return df.select(
        *[
            strip_ws(F.col(f.name)).alias(f.name)
            if isinstance(f.dataType, StringType) and f.name not in exclude
            else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def dedup_first(df: DataFrame, keys: Sequence[str] = ("email",), order_by: Sequence[str] = ORDER_COLUMNS) -> DataFrame:
    """Keep the first row per key in ``order_by`` order; NULL keys form one
    group. Comparison is exact (case-sensitive).

    Implemented as ``groupBy(keys).agg(min(struct(order_by..., rest...)))``:
    partial aggregation keeps one candidate per key and partition before the
    shuffle, so skewed keys cost no more than any other."""
    keys = list(keys)
    order_by = list(order_by)
    rest = [c for c in df.columns if c not in keys and c not in order_by]
    packed = F.min(F.struct(*[F.col(c) for c in order_by + rest])).alias("_first")
    out = df.groupBy(*keys).agg(packed)
    return out.select(*keys, *[F.col(f"_first.{c}").alias(c) for c in order_by + rest]).select(*df.columns)


def first_row_flags(df: DataFrame, keys: Sequence[str] = ("email",), order_by: Sequence[str] = ORDER_COLUMNS) -> DataFrame:
    """Add ``_is_first``: whether the row is the first of its key in
    ``order_by`` order. The winners are found with a narrow partial
    aggregation and joined back on the order columns (a well-spread key)."""
    keys = list(keys)
    order_by = list(order_by)
    winners = (
        df.groupBy(*keys)
        .agg(F.min(F.struct(*order_by)).alias("_w"))
        .select(*[F.col(f"_w.{c}").alias(c) for c in order_by])
        .withColumn("_is_first", F.lit(True))
    )
    return df.join(winners, on=order_by, how="left").withColumn(
        "_is_first", F.coalesce(F.col("_is_first"), F.lit(False))
    )


def recode_active_flag(col: Column | str = "is_active") -> Column:
    """1 becomes 'yes', 0 'no'; NULL stays NULL; other values pass as text."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c == 0, F.lit("no")).when(c == 1, F.lit("yes")).otherwise(c.cast("string"))


def conform_columns(df: DataFrame) -> DataFrame:
    """Drop the unused contact fields, set ``country`` and recode the flag."""
    out = df.drop(*[c for c in DROPPED_COLUMNS if c in df.columns])
    out = out.withColumn("country", F.lit(COUNTRY))
    if "is_active" in out.columns:
        out = out.withColumn("is_active", recode_active_flag(F.col("is_active").try_cast("int")))
    return out


def enrich_user_agent(df: DataFrame, col: str = "user_agent") -> DataFrame:
    """Add ``device_type``, ``os`` and ``browser`` families."""
    return df.withColumns(
        {"device_type": device_family(col), "os": os_family(col), "browser": browser_family(col)}
    )


def default_device(df: DataFrame, col: str = "device_type") -> DataFrame:
    """Replace the substring 'Other' with 'Desktop' in the device family."""
    return df.withColumn(col, F.replace(F.col(col), F.lit("Other"), F.lit("Desktop")))


def coerce_timestamps(df: DataFrame, columns: Sequence[str] = TIME_COLUMNS) -> DataFrame:
    """Parse the time columns that are present as text; junk becomes NULL.
    Columns that are already timestamps are left as they are."""
    kinds = {f.name: f.dataType for f in df.schema.fields}
    text = [c for c in columns if c in kinds and isinstance(kinds[c], StringType)]
    return df.withColumns({c: parse_timestamp(c) for c in text}) if text else df


def session_is_valid(login: Column, logout: Column) -> Column:
    """Both times parsed and login not after logout (NULL-safe: False)."""
    return F.coalesce(login.isNotNull() & logout.isNotNull() & (login <= logout), F.lit(False))


def status_is_valid(status: Column) -> Column:
    return F.coalesce(status.isin(*VALID_STATUSES), F.lit(False))


def filter_valid_sessions(df: DataFrame) -> DataFrame:
    """Keep rows whose login and logout parse and login <= logout; the two
    times are returned parsed."""
    out = df.withColumns({"login_time": parse_timestamp("login_time"), "logout_time": parse_timestamp("logout_time")})
    return out.filter(session_is_valid(F.col("login_time"), F.col("logout_time")))


def filter_valid_prices(df: DataFrame) -> DataFrame:
    """Coerce price to a number (junk to NULL) and keep prices > 0, not NaN."""
    out = df.withColumn("price", parse_price("price"))
    return out.filter(F.coalesce(is_positive_price(F.col("price")), F.lit(False)))


def filter_valid_statuses(df: DataFrame) -> DataFrame:
    """Lower-case the status and keep pending, completed and failed."""
    out = df.withColumn("purchase_status", normalize_status("purchase_status"))
    return out.filter(status_is_valid(F.col("purchase_status")))


def filter_consistent_records(df: DataFrame) -> DataFrame:
    """Stricter gate: login < logout, created <= updated, price > 0 (not NaN);
    any NULL among these drops the row."""
    login = parse_timestamp("login_time")
    logout = parse_timestamp("logout_time")
    created = parse_timestamp("account_created")
    updated = parse_timestamp("account_updated")
    price = parse_price("price")
    cond = (login < logout) & (created <= updated) & is_positive_price(price)
    return df.filter(F.coalesce(cond, F.lit(False)))


def typed_activity(raw: DataFrame, untrimmed: Sequence[str] = ()) -> DataFrame:
    """Raw records with ``transact_id`` added (from the untrimmed values) and
    every text column trimmed. The common start of every cleaning path."""
    return trim_strings(add_transaction_id(raw), exclude=untrimmed)


def validated_columns(raw: DataFrame, keep: Sequence[str] = (), untrimmed: Sequence[str] = ()) -> DataFrame:
    """Raw records typed, trimmed, parsed and recoded into the 26 cleaned
    columns, with no row dropped; ``keep`` columns are carried in front and
    ``untrimmed`` ones pass unchanged."""
    return _validated_projection(typed_activity(raw, untrimmed), list(keep))


def _parsed_once(df: DataFrame, parsed: dict[str, Column]) -> DataFrame:
    """Replace columns by parsed ones that filters can use at no further cost.

    A filter on a projected column is moved below the projection, where it parses
    the text again at every mention of the column, and so does everything that
    the text comes from, such as a JSON payload. It stays behind a generator."""
    rows = F.array(F.struct(*[value.alias(name) for name, value in parsed.items()]))
    return df.select(*[c for c in df.columns if c not in parsed], F.inline(rows))


def _validated_projection(typed: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Parse, recode and derive the cleaned columns from trimmed records."""
    checked = {
        "login_time": parse_timestamp("login_time", trim=False),
        "logout_time": parse_timestamp("logout_time", trim=False),
        "price": parse_price("price", trim=False),
        "purchase_status": F.lower(F.col("purchase_status")),
    }
    cols = {
        "date_of_birth": parse_date("date_of_birth", trim=False),
        "account_created": parse_timestamp("account_created", trim=False),
        "account_updated": parse_timestamp("account_updated", trim=False),
        "account_deleted": parse_timestamp("account_deleted", trim=False),
        "session_duration_minutes": F.col("session_duration_minutes").try_cast("double"),
        "is_active": recode_active_flag(F.col("is_active").try_cast("int")),
        "country": F.lit(COUNTRY),
        "device_type": device_family("user_agent", trim=False),
        "os": os_family("user_agent", trim=False),
        "browser": browser_family("user_agent", trim=False),
    }
    out = _parsed_once(typed, checked).withColumns(cols)
    return out.select(*keep, *CLEAN_COLUMNS)


def _apply_filters(df: DataFrame) -> DataFrame:
    return df.filter(
        session_is_valid(F.col("login_time"), F.col("logout_time"))
        & F.coalesce(is_positive_price(F.col("price")), F.lit(False))
        & status_is_valid(F.col("purchase_status"))
    )


def validate_sessions(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Type, trim, validate and enrich every raw session row (no
    de-duplication): the source of the dimensional model and the reports.

    ``keep`` names raw columns (such as ``source_file``, ``record_no`` or
    ``batch_no``) to carry in front of the 26 cleaned columns."""
    return _apply_filters(_validated_projection(typed_activity(raw), list(keep)))


def clean_activity(raw: DataFrame, order_by: Sequence[str] = ORDER_COLUMNS, keep: Sequence[str] = ()) -> DataFrame:
    """The cleaning job's rows: the first record per trimmed email in input
    order (NULL emails one group), then validated. An email whose first
    record is invalid therefore disappears entirely."""
    typed = typed_activity(raw)
    first = dedup_first(typed, keys=["email"], order_by=order_by)
    return _apply_filters(_validated_projection(first, list(keep)))


def rejected_rows(raw: DataFrame, order_by: Sequence[str] = ORDER_COLUMNS) -> DataFrame:
    """Every raw row the cleaning job drops, with the first rule it fails:
    duplicate_email, invalid_session, invalid_price or invalid_status. The
    raw columns are returned untouched beside ``reason``."""
    order_by = list(order_by)
    keyed = raw.withColumn("_email", strip_ws("email"))
    flagged = first_row_flags(keyed, ["_email"], order_by)
    checks = {
        "login_time": parse_timestamp("login_time"),
        "logout_time": parse_timestamp("logout_time"),
        "price": parse_price("price"),
        "purchase_status": normalize_status("purchase_status"),
    }
    reason = F.when(~F.col("_is_first"), F.lit("duplicate_email")).otherwise(_reason_of(checks))
    out = flagged.withColumn("reason", reason).filter(F.col("reason").isNotNull())
    return out.select(*order_by, "reason", *[c for c in raw.columns if c not in order_by])


def _reason_of(parsed: dict[str, Column]) -> Column:
    """The first validation rule parsed values fail, or NULL if they pass."""
    return (
        F.when(~session_is_valid(parsed["login_time"], parsed["logout_time"]), F.lit("invalid_session"))
        .when(~F.coalesce(is_positive_price(parsed["price"]), F.lit(False)), F.lit("invalid_price"))
        .when(~status_is_valid(parsed["purchase_status"]), F.lit("invalid_status"))
    )
