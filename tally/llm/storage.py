"""Intermediate tables and binary files in the shared storage."""

from __future__ import annotations

import uuid

import numpy as np
from pyarrow import fs
from pyspark.sql import DataFrame

from tally.session import scratch_dir


def stored(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and read it back from a new table in the shared scratch folder.

    This cuts the lineage and survives the loss of executors.  Unlike a checkpoint, the
    table is compressed and later reads take only the columns they need.
    """
    path = scratch_dir(df.sparkSession, "corpus")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def located(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a local path or a URI such as ``file:/x``, ``hdfs://...`` or ``s3://...``."""
    if uri.startswith("file:"):
        uri = "/" + uri.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(uri)


def new_name(stem: str) -> str:
    """A file name no other attempt of a task uses, so that a lost or repeated attempt does no harm."""
    return f"{stem}-{uuid.uuid4().hex}"


def make_folder(uri: str) -> None:
    system, path = located(uri)
    system.create_dir(path, recursive=True)


def create(uri: str):
    """Open a new file for writing bytes."""
    system, path = located(uri)
    return system.open_output_stream(path, compression=None)


def read_array(uri: str, kind: str) -> np.ndarray:
    """A flat file as an array: mapped into memory when it is local, else read."""
    system, path = located(uri)
    if isinstance(system, fs.LocalFileSystem):
        return np.memmap(path, dtype=kind, mode="r") if system.get_file_info(path).size else np.empty(0, kind)
    with system.open_input_stream(path, compression=None) as file:
        return np.frombuffer(file.read(), dtype=kind)
