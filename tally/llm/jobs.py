"""Jobs that apply each corpus operator to the tables of a data folder.

Every job takes (spark, data_dir) and reads ``documents`` (doc_id, text, ...), ``benchmark`` (item_id,
text), ``pages`` (page_id, url, html) or ``embeddings`` (vec_id, embedding).  Files of tokenizers are found in ``tokenizers``, by
default the folder that the environment variable TOKENIZER_DIR names; it must exist on every node.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.llm import (
    archives,
    contamination,
    jaccard_join,
    line_dedup,
    mixing,
    personal_data,
    quality,
    sentence_pieces,
    shards,
    source_audit,
    token_files,
    whitening,
)
from tally.session import scratch_dir
from tally.sources.tables import table_path

BYTE_PAIR_FILE = "byte_bpe_50k.json"
PIECE_FILE = "piece_bpe_32k.model"
SHARDS = tuple(f"shard-{i:03d}" for i in range(64))


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def tokenizer_path(name: str, tokenizers: str | None = None) -> str:
    return os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], name)


def token_file_index(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Write the corpus as token files and return where each document lies in them, with a checksum."""
    folder = scratch_dir(spark, "token-files")
    token_files.write_token_files(read(spark, data_dir, "documents"), folder, tokenizer_path(BYTE_PAIR_FILE, tokenizers))
    return token_files.read_token_files(spark, folder)


def piece_encoding(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """SentencePiece ids of every document, decoded again to check that they restore its text."""
    return sentence_pieces.encode_checked(read(spark, data_dir, "documents"), tokenizer_path(PIECE_FILE, tokenizers), ["doc_id"])


def text_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facts about every document's text and whether the quality rules keep it."""
    docs = read(spark, data_dir, "documents")
    return quality.quality_report(docs, quality.plan_cascade(docs)).drop("rejected_by")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return jaccard_join.jaccard_groups(read(spark, data_dir, "documents"), words=3, percent=90)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold passages of the benchmark, and where."""
    found_by = contamination.automata(read(spark, data_dir, "benchmark"))
    return contamination.contamination_report(read(spark, data_dir, "documents"), found_by)


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of the corpus that repeat an earlier line, at most one word apart."""
    return line_dedup.duplicate_lines(read(spark, data_dir, "documents")).drop("text_hash")


def page_archive(spark: SparkSession, data_dir: str, crawled_at: str = "2024-01-01 00:00:00") -> DataFrame:
    """Archive every page, merge the capture index, and read each record back through it.

    The pages carry no time of their own, so all captures get the time of the crawl.
    """
    folder = scratch_dir(spark, "archives")
    runs = archives.write_archives(read(spark, data_dir, "pages"), folder, F.lit(crawled_at).cast("timestamp"))
    records = archives.read_records(archives.merge_runs(runs, folder), folder)
    return records.drop("payload")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document, by patterns and a random field trained on the corpus."""
    docs = read(spark, data_dir, "documents")
    return personal_data.personal_data_report(docs, personal_data.train(docs))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents into 64 shards of equal shares, and return the shard in which each one lies."""
    folder = scratch_dir(spark, "shards")
    docs = read(spark, data_dir, "documents")
    shards.write_shards(docs, folder, SHARDS)
    return shards.read_shards(spark, folder, docs.schema).select("doc_id", "shard")


def source_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of each language differ in their words, and the words typical of each source."""
    return source_audit.audit_sources(read(spark, data_dir, "documents"))


def whitened_embeddings(spark: SparkSession, data_dir: str, components: int = 32) -> DataFrame:
    """Every embedding along the first components of all of them, scaled to variance 1, one row per component."""
    vectors = read(spark, data_dir, "embeddings")
    model = whitening.fit_whitening(vectors, "embedding", components=components)
    explained = model.variances / model.total_variance if model else []
    rows = whitening.whiten(vectors, "embedding", model, ["vec_id"])
    return rows.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(model.n if model else 0).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(F.lit([float(x) for x in explained]).cast("array<double>"), F.col("at")).alias("explained"),
        F.lit(model.identity_error if model else 0.0).alias("identity_error"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document go into a mix of the sources by weight, half as large again as the corpus."""
    return mixing.mixing_plan(read(spark, data_dir, "documents")).drop("copies", "text_hash")
