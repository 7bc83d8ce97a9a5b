"""Declared schemas of the raw tables.

Every reader passes these explicitly: money stays ``decimal(18,2)``, the shard
suffix of the clickstream stays text (a numeric suffix would break its string
range filter), and nested parameters keep their typed slots.
"""

from __future__ import annotations

from pyspark.sql import types as T

GAME_PAYMENTS = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("payment_date", T.DateType()),
        T.StructField("revenue_amount_usd", T.DecimalType(18, 2)),
    ]
)

GAME_PAID_USERS = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("game_name", T.StringType()),
        T.StructField("language", T.StringType()),
        T.StructField("has_older_device_model", T.BooleanType()),
    ]
)

PARAM_VALUE = T.StructType(
    [
        T.StructField("string_value", T.StringType()),
        T.StructField("int_value", T.LongType()),
        T.StructField("float_value", T.DoubleType()),
        T.StructField("double_value", T.DoubleType()),
    ]
)

EVENT_PARAM = T.StructType(
    [T.StructField("key", T.StringType()), T.StructField("value", PARAM_VALUE)]
)

TRAFFIC_SOURCE = T.StructType(
    [T.StructField("source", T.StringType()), T.StructField("medium", T.StringType())]
)

WEB_EVENTS = T.StructType(
    [
        T.StructField("event_timestamp", T.LongType()),
        T.StructField("event_name", T.StringType()),
        T.StructField("user_pseudo_id", T.StringType()),
        T.StructField("traffic_source", TRAFFIC_SOURCE),
        T.StructField("event_params", T.ArrayType(EVENT_PARAM)),
        T.StructField("table_suffix", T.StringType()),
    ]
)

COUNTER_SAMPLES = T.StructType(
    [
        T.StructField("arrival_seq", T.LongType()),
        T.StructField("host_name", T.StringType()),
        T.StructField("header", T.StringType()),
        T.StructField("values", T.StringType()),
    ]
)

PERF_LOG_LINES = T.StructType(
    [
        T.StructField("log_path", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

ETL_FIELDS = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("field_description", T.StringType()),
        T.StructField("field_name", T.StringType()),
        T.StructField("field_agg_name", T.StringType()),
        T.StructField("field_agg_formula", T.StringType()),
        T.StructField("field_agg_kind", T.StringType()),
    ]
)

TIME_DIMENSION = T.StructType(
    [
        T.StructField("date_time_key", T.TimestampType()),
        T.StructField("date_time_hour_key", T.TimestampType()),
        T.StructField("date_time_day_key", T.TimestampType()),
        T.StructField("date_time_month_key", T.TimestampType()),
        T.StructField("label_yyyy_mm_dd_hh_mm", T.StringType()),
        T.StructField("label_yyyy_mm_dd_hh", T.StringType()),
        T.StructField("label_yyyy_mm_dd", T.StringType()),
        T.StructField("label_yyyy_mm", T.StringType()),
    ]
)

HOST_DIMENSION = T.StructType(
    [T.StructField("server_name", T.StringType()), T.StructField("host_name", T.StringType())]
)

ETL_ERRORS = T.StructType(
    [
        T.StructField("date_event", T.TimestampType()),
        T.StructField("host", T.StringType()),
        T.StructField("error_code", T.StringType()),
        T.StructField("error_message", T.StringType()),
    ]
)

TABLES = {
    "game_payments": GAME_PAYMENTS,
    "game_paid_users": GAME_PAID_USERS,
    "web_events": WEB_EVENTS,
    "counter_samples": COUNTER_SAMPLES,
    "perf_log_lines": PERF_LOG_LINES,
    "etl_fields": ETL_FIELDS,
}
