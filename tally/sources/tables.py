"""Readers for the raw Parquet tables, always with a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from tally import schemas


def scan_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a Parquet table with an explicit schema (no inference)."""
    return spark.read.schema(schema).parquet(path)


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` under a data folder (one Parquet per table)."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the known raw tables from ``data_dir`` with its schema."""
    return scan_table(spark, table_path(data_dir, name), schemas.TABLES[name])


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a Parquet dataset with ``schema``; an absent path gives an empty DataFrame."""
    try:
        df = spark.read.schema(schema).parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
            raise
        # the filter lets Spark leave out joins and unions with it
        df = spark.createDataFrame([], schema).where(F.lit(False))
    return df.select(*schema.fieldNames())
