"""Judge web captures by block lists as they stood when each page was fetched.

A list is a log of dated entries: a domain is added, with a category, or removed.  The entries of
a domain become validity intervals, each lasting until the domain's next entry, and an
as-of join finds the interval that holds at the time of a capture.  A domain covers its
subdomains.  When several listed domains cover a host, the longest one is reported.

Captures with one host and time are judged once.  A URL without a host, or a null one, is
never blocked, nor is a capture without a time.  Entries without a domain or date are ignored; of several
on one domain and date, removal wins, then the first category by name.  Repeated captures are
each returned.  Other columns pass through; those named like the results are replaced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tally.llm.batches import quoted

RESULTS = ("host", "blocked", "listed_domain", "category", "listed_at")


def url_host(url: F.Column) -> F.Column:
    """Lower-case host of a URL without user, port and final dot; null if it has none."""
    found = F.regexp_extract(url, r"^\s*[A-Za-z][A-Za-z0-9+.\-]*://(?:[^/?#@]*@)?([^/?#:@]+)", 1)
    return F.nullif(F.lower(F.rtrim(found, F.lit("."))), F.lit(""))


def list_intervals(entries: DataFrame) -> DataFrame:
    """Intervals in which domains are listed, from ``domain``, ``at``, ``action`` (add or remove) and ``category``."""
    dated = (
        entries.where("domain is not null and at is not null")
        .groupBy(F.lower("domain").alias("domain"), "at")
        .agg(F.max(F.col("action") == "remove").alias("removed"), F.min("category").alias("category"))
    )
    until = F.lead("at").over(Window.partitionBy("domain").orderBy("at"))
    return dated.withColumn("until", until).where("not removed").select("domain", "category", F.col("at").alias("since"), "until")


def judge_captures(captures: DataFrame, entries: DataFrame, url: str = "url", fetched_at: str = "fetched_at") -> DataFrame:
    """Every capture with its ``host``, whether it is ``blocked``, and by which entry."""
    others = [c for c in captures.columns if c not in RESULTS]
    named = captures.select(*(F.col(quoted(c)) for c in others), url_host(F.col(quoted(url))).alias("host"))
    labels = F.split("host", r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    asked = named.where("host is not null").select("host", F.col(quoted(fetched_at)).alias("__at")).distinct()
    active = (F.col("__at") >= F.col("since")) & (F.col("until").isNull() | (F.col("__at") < F.col("until")))
    verdicts = (
        asked.select("host", "__at", F.explode(domains).alias("domain"))
        .join(list_intervals(entries), "domain")
        .where(active)
        .groupBy(F.col("host").alias("__host"), "__at")
        .agg(F.max(F.struct(F.length("domain").alias("n"), "domain", "category", "since")).alias("__entry"))
    )
    joined = named.join(verdicts, (F.col("host") == F.col("__host")) & (F.col(quoted(fetched_at)) == F.col("__at")), "left")
    return joined.select(
        *(F.col(quoted(c)) for c in others),
        "host",
        F.col("__entry").isNotNull().alias("blocked"),
        F.col("__entry.domain").alias("listed_domain"),
        F.col("__entry.category").alias("category"),
        F.col("__entry.since").alias("listed_at"),
    )
