"""Column lists and schemas of the stored tables and landed pages."""

from __future__ import annotations

from pyspark.sql import types as T

# The logical key of a generation record: reporting day, operator, fuel code.
KEY_COLUMNS = ["period", "respondent", "fueltype"]

RAW_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("period", T.TimestampNTZType()),
    T.StructField("respondent", T.StringType()),
    T.StructField("respondent_name", T.StringType()),
    T.StructField("fueltype", T.StringType()),
    T.StructField("type_name", T.StringType()),
    T.StructField("timezone", T.StringType()),
    T.StructField("timezone_description", T.StringType()),
    T.StructField("value", T.IntegerType()),
    T.StructField("value_units", T.StringType()),
    T.StructField("inserted_at", T.TimestampNTZType()),
])
RAW_COLUMNS = RAW_SCHEMA.fieldNames()

STAGING_COLUMNS = [
    "id", "date_time", "respondent", "respondent_name", "fueltype", "type_name",
    "timezone", "timezone_description", "amt_energy", "value_units",
    "inserted_at_local",
]

REPORT_COLUMNS = [
    "id", "date_time", "month", "respondent", "type_name", "timezone",
    "amt_energy", "value_units",
]

DAILY_COLUMNS = ["day", "type_name", "fueltype_daily_value", "daily_total", "share_pct"]
MONTHLY_COLUMNS = ["month", "type_name", "fueltype_monthly_value", "monthly_total",
                   "share_pct"]

# Keys of one record in a response page, and the column each one fills.  The
# service spells them with hyphens; the tables use underscores.
RECORD_FIELDS = {
    "period": "period",
    "respondent": "respondent",
    "respondent-name": "respondent_name",
    "fueltype": "fueltype",
    "type-name": "type_name",
    "timezone": "timezone",
    "timezone-description": "timezone_description",
    "value": "value",
    "value-units": "value_units",
}

# Body of a landed page, followed by an end mark.  Records stay texts here, so that an
# odd one cannot hide the others; the total is text so a malformed one cannot either.
PAGE_SCHEMA = ("array<struct<response: struct<total: string, data: array<string>>, "
               "end: boolean>>")
RECORD_SCHEMA = "struct<" + ", ".join(f"`{key}`: string" for key in RECORD_FIELDS) + ">"

FEED_PAGE_SCHEMA = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("slice_start", T.StringType()),
    T.StructField("slice_end", T.StringType()),
    T.StructField("page_offset", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

# The reporting month by which the raw table is partitioned.
RAW_PARTITION = "period_month"
