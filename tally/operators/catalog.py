"""The field catalog that maps counters to fact tables and columns.

Each catalog row says: the counter described as ``Category(Instance)/Counter
Name`` feeds column ``field_name`` of fact table ``table_name``; optionally it
also defines a derived column ``field_agg_name`` computed by the Spark SQL
expression ``field_agg_formula`` of kind

* ``scalar`` - evaluated on the row,
* ``window`` - an aggregate over the same server and host's rows of the
  trailing lookback (610 minutes by default, both ends inclusive),
* ``delta``  - the expression minus its value at the latest earlier row within
  the lookback,
* ``fleet``  - an aggregate over all hosts' rows of the trailing lookback.

A derived column is absent when ``field_agg_name`` is SQL NULL or the text
``NULL``.  Counters are matched by a join with the catalog.  The driver holds
what the schemas of the fact tables hold, their columns and formulas, and the
formulas are trusted code.  Table and column names must be plain identifiers
because they become paths and column names.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

IDENTIFIER = r"^[a-z_][a-z0-9_]*$"
KINDS = ("scalar", "window", "delta", "fleet")
NO_DERIVED = "NULL"


def has_derived(agg_name: Column) -> Column:
    return agg_name.isNotNull() & (agg_name != F.lit(NO_DERIVED))


def target_tables(catalog: DataFrame) -> DataFrame:
    """Distinct fact tables with their metric and derived column counts."""
    derived = F.when(has_derived(F.col("field_agg_name")), F.col("field_agg_name"))
    return catalog.groupBy("table_name").agg(
        F.count_distinct("field_name").alias("fields"),
        F.count_distinct(derived).alias("derived_fields"),
    )


def derived_field_specs(catalog: DataFrame) -> DataFrame:
    """Catalog rows defining a derived column."""
    return catalog.where(has_derived(F.col("field_agg_name"))).select(
        "table_name", "field_name", "field_agg_name", "field_agg_formula", "field_agg_kind"
    )


def validate_catalog(catalog: DataFrame) -> DataFrame:
    """One row per (catalog row, problem) found before a load.

    Problems: ``bad_identifier`` (a table, field or derived name that is not a
    plain lower-case identifier), ``never_matches`` (a description with a dot or
    a trailing space - cleaned headers have neither), ``duplicate_field`` (a
    table lists a field twice), ``missing_kind`` (a derived column without a
    known kind), and ``empty_catalog``.
    """
    derived = has_derived(F.col("field_agg_name"))
    per_key = catalog.groupBy("table_name", "field_name").agg(F.count(F.lit(1)).alias("n"))
    checks = catalog.select(
        "table_name",
        "field_name",
        F.array(
            F.when(
                ~F.col("table_name").rlike(IDENTIFIER)
                | ~F.col("field_name").rlike(IDENTIFIER)
                | (derived & ~F.col("field_agg_name").rlike(IDENTIFIER)),
                F.lit("bad_identifier"),
            ),
            F.when(
                F.col("field_description").contains(".") | F.col("field_description").endswith(" "),
                F.lit("never_matches"),
            ),
            F.when(
                derived
                & (F.col("field_agg_kind").isNull() | ~F.col("field_agg_kind").isin(*KINDS)),
                F.lit("missing_kind"),
            ),
        ).alias("problems"),
    )
    row_problems = checks.select(
        "table_name", "field_name", F.explode(F.filter("problems", lambda p: p.isNotNull())).alias("problem")
    )
    duplicates = per_key.where(F.col("n") > 1).select(
        "table_name", "field_name", F.lit("duplicate_field").alias("problem")
    )
    found = row_problems.unionByName(duplicates).distinct()
    empty = (
        catalog.agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") == 0)
        .select(
            F.lit(None).cast("string").alias("table_name"),
            F.lit(None).cast("string").alias("field_name"),
            F.lit("empty_catalog").alias("problem"),
        )
    )
    return found.unionByName(empty)


@dataclass(frozen=True)
class Derived:
    """One derived column of a fact table."""

    name: str
    formula: str
    kind: str
    source_field: str


@dataclass
class CatalogSpec:
    """The fact tables that a catalog defines, and the catalog itself."""

    catalog: DataFrame
    tables: list[str] = field(default_factory=list)
    fields: dict[str, list[str]] = field(default_factory=dict)
    derived: dict[str, list[Derived]] = field(default_factory=dict)

    def fact_columns(self, table: str) -> list[str]:
        """Metric then derived column names of a table, in catalog order."""
        return self.fields[table] + [d.name for d in self.derived[table]]

    def counter_targets(self) -> DataFrame:
        """Every cleaned counter name with the tables and columns it feeds."""
        desc = F.col("field_description")
        names = F.array(desc, F.replace(desc, F.lit(" "), F.lit("_")))
        return self.catalog.select(F.explode(names).alias("counter_name"), "table_name", "field_name").distinct()


def _check_identifier(kind: str, name: str) -> None:
    if not re.match(IDENTIFIER, name or ""):
        raise ValueError(f"catalog {kind} {name!r} is not a plain identifier")


def compile_catalog(catalog: DataFrame) -> CatalogSpec:
    """Compile the columns of the fact tables; reject an empty or unusable catalog."""
    cols = ["table_name", "field_name", "field_agg_name", "field_agg_formula", "field_agg_kind"]
    first = catalog.groupBy(*cols).agg(F.min("field_description").alias("field_description"))
    rows = [tuple(r) for r in first.select("table_name", "field_description", *cols[1:]).collect()]
    if not rows:
        raise ValueError("the field catalog is empty; nothing can be loaded")
    rows.sort(key=lambda r: tuple("" if v is None else v for v in r))
    spec = CatalogSpec(catalog)
    for table, _, fname, agg_name, formula, kind in rows:
        _check_identifier("table", table)
        _check_identifier("field", fname)
        if table not in spec.fields:
            spec.tables.append(table)
            spec.fields[table] = []
            spec.derived[table] = []
        if fname not in spec.fields[table]:
            spec.fields[table].append(fname)
        if agg_name is not None and agg_name != NO_DERIVED:
            _check_identifier("derived field", agg_name)
            if kind not in KINDS:
                raise ValueError(f"derived field {agg_name!r} has unknown kind {kind!r}")
            d = Derived(agg_name, formula, kind, fname)
            known = {x.name: x for x in spec.derived[table]}
            if agg_name in known and known[agg_name] != d:
                raise ValueError(f"derived field {agg_name!r} of {table!r} is defined twice")
            if agg_name not in known:
                spec.derived[table].append(d)
    for table in spec.tables:
        clash = set(spec.fields[table]) & {d.name for d in spec.derived[table]}
        if clash:
            raise ValueError(f"table {table!r} uses {sorted(clash)} as both metric and derived name")
    return spec
