"""Session and transaction keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sessionkit.functions.parsing import parse_timestamp

# Text that stands for a NULL part inside a hashed surrogate key.
NULL_KEY_PART = "_dbt_utils_surrogate_key_null_"


def surrogate_key(*cols: Column | str) -> Column:
    """Lower-case hex MD5 of the parts joined by '-'. Each part is the value
    cast to text (timestamps render as ``yyyy-MM-dd HH:mm:ss[.fraction]``
    without trailing zeros); a NULL part is :data:`NULL_KEY_PART`."""
    parts = [
        F.coalesce((F.col(c) if isinstance(c, str) else c).cast("string"), F.lit(NULL_KEY_PART))
        for c in cols
    ]
    return F.md5(F.concat_ws("-", *parts))


def transaction_id(user_id: Column | str, login_time: Column | str) -> Column:
    """Readable id ``txn_<user_id>_<login yyyyMMddHHmmss>``. The user id is
    taken exactly as delivered; the login is parsed (surrounding whitespace
    ignored, fraction dropped). NULL when the login does not parse."""
    u = F.col(user_id) if isinstance(user_id, str) else user_id
    seconds = F.split_part(parse_timestamp(login_time).cast("string"), F.lit("."), F.lit(1))
    return F.concat(F.lit("txn_"), u, F.lit("_"), F.translate(seconds, "-: ", ""))
