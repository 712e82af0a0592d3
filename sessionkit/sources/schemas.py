"""Column lists and schemas of the activity data."""

from __future__ import annotations

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

# The 26 fields of one raw activity record, in export order.
RAW_FIELDS = [
    "user_id",
    "first_name",
    "last_name",
    "email",
    "date_of_birth",
    "phone_number",
    "address",
    "city",
    "state",
    "postal_code",
    "country",
    "company",
    "job_title",
    "ip_address",
    "is_active",
    "login_time",
    "logout_time",
    "account_created",
    "account_updated",
    "account_deleted",
    "session_duration_minutes",
    "product_id",
    "product_name",
    "price",
    "purchase_status",
    "user_agent",
]

# Input-order columns that identify a record of the initial export.
ORDER_COLUMNS = ["source_file", "record_no"]

TIME_COLUMNS = ["login_time", "logout_time", "account_created", "account_updated", "account_deleted"]

# Typed fields of a raw record; every other field is text.
RAW_TYPED = {"is_active": IntegerType(), "session_duration_minutes": DoubleType()}

# Schema of a raw record as exported: everything text except the flag and minutes.
RAW_SCHEMA = StructType(
    [StructField(f, RAW_TYPED.get(f, StringType()), True) for f in RAW_FIELDS]
)

# Schema for reading a raw CSV export: every field as text, cast on entry.
RAW_TEXT_SCHEMA = StructType([StructField(f, StringType(), True) for f in RAW_FIELDS])

RAW_EXPORT_SCHEMA = StructType(
    [StructField("source_file", StringType(), True), StructField("record_no", LongType(), True)]
    + list(RAW_SCHEMA.fields)
)

# Columns of a validated (cleaned) session row, in order.
CLEAN_COLUMNS = [
    "user_id",
    "transact_id",
    "first_name",
    "last_name",
    "email",
    "date_of_birth",
    "address",
    "state",
    "country",
    "company",
    "job_title",
    "ip_address",
    "is_active",
    "login_time",
    "logout_time",
    "account_created",
    "account_updated",
    "account_deleted",
    "session_duration_minutes",
    "product_name",
    "price",
    "purchase_status",
    "user_agent",
    "device_type",
    "os",
    "browser",
]

# Columns of the staged session table, in order.
STAGE_COLUMNS = [
    "user_id",
    "product_name",
    "login_time",
    "logout_time",
    "session_duration_minutes",
    "price",
    "purchase_status",
    "device_type",
    "user_agent",
    "is_active",
    "account_created",
    "account_updated",
    "account_deleted",
    "ip_address",
    "os",
    "browser",
    "session_id",
    "transact_id",
]

# Profile attributes of the user dimension, in order.
USER_ATTRIBUTES = [
    "first_name",
    "last_name",
    "email",
    "date_of_birth",
    "address",
    "state",
    "country",
    "company",
    "job_title",
    "is_active",
]

# Columns of the wide session table, in order.
WIDE_COLUMNS = [
    "session_id",
    "transact_id",
    "login_time",
    "logout_time",
    "session_duration_minutes",
    "purchase_status",
    "price",
    "is_active",
    "account_created",
    "account_updated",
    "account_deleted",
    "ip_address",
    "user_id",
    "first_name",
    "last_name",
    "email",
    "product_name",
    "price_tier",
    "device_type",
    "os",
    "browser",
]

# Columns of the narrow session fact.
FACT_COLUMNS = [c for c in STAGE_COLUMNS if c not in ("os", "browser")]
