"""Column expressions over nested clickstream events.

Event parameters are an array of ``(key, value{string,int,float,double})``
structs.  Lookups use the higher-order ``filter`` on the array itself, so no
explode, join or shuffle is involved, and the array never becomes a map
(``map_from_entries`` would throw on any repeated key, even unread ones).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Landing-page path: text after the host's first '/', up to a '?' or the end.
PAGE_PATH_PATTERN = r"^https?://[^/]+/([^?]+)(?:\?|$)"


def param_entries(key: str, params: str = "event_params") -> Column:
    """All parameter entries of one event whose key equals ``key``."""
    return F.filter(F.col(params), lambda p: p["key"] == F.lit(key))


def event_param(key: str, params: str = "event_params", strict: bool = True) -> Column:
    """The value struct of parameter ``key``, NULL when absent.

    With ``strict`` a key that occurs more than once in the same event fails
    the job, as a single-value lookup over such a list has no answer.
    """
    entries = param_entries(key, params)
    first = F.try_element_at(entries, F.lit(1))["value"]
    if not strict:
        return first
    return F.when(
        F.size(entries) > 1,
        F.raise_error(F.lit(f"event parameter key '{key}' occurs more than once in one event")),
    ).otherwise(first)


def keys_once(keys: Sequence[str], params: str = "event_params") -> Column:
    """True; fails the job for an event that repeats one of ``keys``.

    Used as a filter, it also holds for parameters whose column the query drops later.
    """
    message = "event parameter key '%s' occurs more than once in one event"
    checks = F.lit(True)
    for key in keys:
        checks = F.when(F.size(param_entries(key, params)) > 1, F.raise_error(F.lit(message % key)).cast("boolean")).otherwise(checks)
    return checks


def numeric_value(value: Column) -> Column:
    """First non-NULL of the int, float and double slots, as a double; the string slot is ignored."""
    return F.coalesce(
        value["int_value"].cast("double"), value["float_value"], value["double_value"]
    )


def event_param_numeric(key: str, params: str = "event_params", strict: bool = True) -> Column:
    """Numeric value of parameter ``key`` (see ``numeric_value``)."""
    return numeric_value(event_param(key, params, strict))


def event_date(micros: Column | str = "event_timestamp") -> Column:
    """UTC calendar date of an epoch-microsecond timestamp (session zone must be UTC)."""
    c = F.col(micros) if isinstance(micros, str) else micros
    return F.to_date(F.timestamp_micros(c))


def page_path(url: Column) -> Column:
    """Landing-page path of a URL; NULL for a site root, another scheme or no URL."""
    return F.nullif(F.regexp_extract(url, PAGE_PATH_PATTERN, 1), F.lit(""))


def session_pair(session_id: Column | str = "session_id", user: Column | str = "user_pseudo_id") -> Column:
    """A (session, user) value for distinct counting; NULL when the session id is unknown."""
    s = F.col(session_id) if isinstance(session_id, str) else session_id
    u = F.col(user) if isinstance(user, str) else user
    return F.when(s.isNotNull(), F.struct(s.alias("session_id"), u.alias("user_pseudo_id")))


def safe_corr(x: Column | str, y: Column | str) -> Column:
    """Population Pearson correlation; NULL (not an error) when either side is constant."""
    return F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
