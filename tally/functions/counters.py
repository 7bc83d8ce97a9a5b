"""Column expressions for performance-counter samples.

A sample is a header line and a value line of a counter log, as quoted CSV::

    "(PDH-CSV 4.0) (UTC)(0)","\\\\SRV1\\Memory\\Used.KB",...
    "01/31/2024 00:00:07.123","100",...

Cleaning follows the collecting script: in the header each ``\\\\`` pair is
removed, every remaining ``\\`` becomes ``/``, spaces and dots become ``_``;
both lines lose their double quotes.  Loading then rewrites ``/min`` to
``_min`` (counter names use ``/`` as the path separator) and splits on commas,
trimming each part.  Quoting is not honoured: a comma inside a quoted name
splits it, which shows up as a header/value count mismatch.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Minute key: first 17 characters of the first value plus "00", month first.
MINUTE_FORMAT = "MM/dd/yyyy HH:mm:ss"
# A value is numeric when it reads as a plain decimal literal (sign, digits,
# optional fraction and exponent); anything else, blanks included, is bad.
NUMERIC_PATTERN = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$"
# The text that stands for an unknown value.
NULL_TEXT = "NULL"
# A pair of backslashes, removed from headers before separators are rewritten.
BACKSLASH_PAIR = "\\\\"


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_header(header: Column | str) -> Column:
    """Header line as the collecting script normalises it."""
    no_pairs = F.replace(_c(header), F.lit(BACKSLASH_PAIR), F.lit(""))
    return F.translate(no_pairs, '\\ ."', "/__")


def clean_values(values: Column | str) -> Column:
    """Value line without double quotes, otherwise unchanged."""
    return F.replace(_c(values), F.lit('"'), F.lit(""))


def split_parts(line: Column) -> Column:
    """Comma-separated parts, trimmed, empty parts kept."""
    return F.transform(F.split(line, ",", -1), lambda p: F.trim(p))


def header_parts(header: Column | str) -> Column:
    """Cleaned header parts, with ``/min`` rewritten to ``_min``."""
    return split_parts(F.replace(clean_header(header), F.lit("/min"), F.lit("_min")))


def value_parts(values: Column | str) -> Column:
    """Cleaned value parts."""
    return split_parts(clean_values(values))


def path_segments(part: Column) -> Column:
    """Segments of a header part; a run of ``/`` is one separator."""
    return F.split(part, "/+", -1)


def counter_name(part: Column) -> Column:
    """Last two path segments ``category/counter``; a single segment ``x`` gives ``/x``."""
    segs = path_segments(part)
    return F.concat(
        F.coalesce(F.try_element_at(segs, F.lit(-2)), F.lit("")),
        F.lit("/"),
        F.try_element_at(segs, F.lit(-1)),
    )


def server_name(parts: Column) -> Column:
    """Third-from-last segment of the second header part, else ``unknown``."""
    second = F.try_element_at(parts, F.lit(2))
    return F.coalesce(F.try_element_at(path_segments(second), F.lit(-3)), F.lit("unknown"))


def host_key(host: Column | str) -> Column:
    """Host name as sent; an unknown host is ``unknown``."""
    return F.coalesce(_c(host), F.lit("unknown"))


def sample_minute(parts: Column) -> Column:
    """Minute of a sample from its first value part; NULL when unreadable."""
    first = F.try_element_at(parts, F.lit(1))
    text = F.concat(F.substring(first, 1, 17), F.lit("00"))
    return F.try_to_timestamp(text, F.lit(MINUTE_FORMAT))


def time_keys(ts: Column | str) -> list[Column]:
    """Minute, hour, day and month keys of a timestamp."""
    t = _c(ts)
    return [
        t.alias("date_time_key"),
        F.date_trunc("hour", t).alias("date_time_hour_key"),
        F.date_trunc("day", t).alias("date_time_day_key"),
        F.date_trunc("month", t).alias("date_time_month_key"),
    ]


def time_labels(ts: Column | str) -> list[Column]:
    """Text labels of the minute, hour, day and month."""
    t = _c(ts)
    return [
        F.date_format(t, "yyyy-MM-dd HH:mm").alias("label_yyyy_mm_dd_hh_mm"),
        F.date_format(t, "yyyy-MM-dd HH").alias("label_yyyy_mm_dd_hh"),
        F.date_format(t, "yyyy-MM-dd").alias("label_yyyy_mm_dd"),
        F.date_format(t, "yyyy-MM").alias("label_yyyy_mm"),
    ]


def is_null_text(text: Column) -> Column:
    return text == F.lit(NULL_TEXT)


def is_bad_value(text: Column) -> Column:
    """True for a value that is neither numeric nor the unknown-value text."""
    ok = is_null_text(text) | text.rlike(NUMERIC_PATTERN)
    return ~F.coalesce(ok, F.lit(False))


def counter_value(text: Column) -> Column:
    """Numeric value of a counter's text; NULL for the unknown text and for bad values."""
    return F.when(text.rlike(NUMERIC_PATTERN), text.cast("double"))


def error_message(header: Column | str, values: Column | str) -> Column:
    """Quarantine message: both raw lines, quoted and joined by ``|``."""
    return F.concat(F.lit('"'), _c(header), F.lit('"|"'), _c(values), F.lit('"'))
