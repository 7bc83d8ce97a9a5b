"""Token ids of a corpus as flat binary files with 64-bit document offsets.

A folder holds, for each part of the corpus in document order:

* ``part-....ids``: the token ids of the part's documents one after another, as
  little-endian unsigned integers of 16 bits, or 32 where the vocabulary needs them;
* ``part-....offsets``: for each document, the position of its first id within the
  part, and last the length of the part, as little-endian unsigned 64-bit integers;

and two Parquet tables: ``documents`` (which document is at which row of which part)
and ``parts`` (the files, and how many ids and documents stand before each part, from
a prefix sum over the parts).  A reader maps the files into memory and finds any
document in constant time.  Only files that ``parts`` lists count; an attempt of a
task that was lost leaves files that nothing refers to.

Documents are in ascending order of their id, nulls first.  Null texts count as
empty; each document ends with ``end_id``, so an empty one has that id alone.  Rows
that share an id are all written, ordered by a hash of the text.  Other columns are
ignored.  An empty table gives a folder with no parts.
"""

from __future__ import annotations

import re
import zlib
from functools import lru_cache

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tally.llm import storage
from tally.llm.batches import map_columns, quoted

#: Characters of a text encoded at once, and words whose ids a task remembers.
BLOCK = 1 << 20
MEMORY_WORDS = 1_000_000
#: Byte-level models write a byte that is no visible Latin-1 character as one from U+0100 on.
_VISIBLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
BYTE_CHARACTERS = {byte: 256 + i for i, byte in enumerate(sorted({*range(256)} - _VISIBLE))}

_BEFORE_SPACE = re.compile(r"(?<=\S) ")
_SPACE_RUN = re.compile(r"\s ")
_LINE_END = re.compile(r"^[^\W_]+[.,]?\n[^\W_]")


class WordMemory(dict):
    """Packed token ids of words that follow a space, encoded on first sight.

    Byte-level BPE never merges across the boundary between a visible character and
    a space, so a text can be encoded word by word and each word only once.
    """

    def __init__(self, path: str, kind: str) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.kind = kind
        shape = self.tokenizer.pre_tokenizer
        if self.tokenizer.normalizer is not None or "ByteLevel(add_prefix_space=False" not in str(shape):
            raise ValueError(f"{path} is not a plain byte-level tokenizer")
        self.model = self.tokenizer.model
        # a special token made of letters could stand within a word
        special = self.tokenizer.get_added_tokens_decoder().values()
        self.plain_words = not any(token.content.strip().isalpha() for token in special)
        self.marks = {mark: self.encode(mark) for mark in ".,\n"}

    def encode(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype=self.kind).tobytes()

    def encode_letters(self, word: str) -> bytes:
        """Ids of letters, with a space before them or without, which nothing splits before the merges."""
        if not (self.plain_words and word.removeprefix(" ").isalpha()):
            return self.encode(word)
        written = word.encode().decode("latin-1").translate(BYTE_CHARACTERS)
        return np.array([token.id for token in self.model.tokenize(written)], dtype=self.kind).tobytes()

    def __missing__(self, word: str) -> bytes:
        if len(self) >= MEMORY_WORDS:
            self.clear()
        stem = word[:-1]
        if _LINE_END.search(word):
            # A line break between visible characters is a token of its own.
            line, rest = word.split("\n", 1)
            ids = self[line] + self.marks["\n"] + self.encode_letters(rest)
        elif word[-1:] in (".", ",") and stem.isalpha():
            # So is a full stop or comma after letters.
            ids = self[stem] + self.marks[word[-1]]
        else:
            ids = self.encode_letters(" " + word)
        self[word] = ids
        return ids

    def encode_block(self, text: str) -> bytes:
        if _SPACE_RUN.search(text):
            first, *rest = re.split(r"(?<=\S)(?= )", text)
            rest = [x[1:] for x in rest]
        else:
            first, *rest = text.split(" ")
        return (self.encode(first) if first else b"") + b"".join(map(self.__getitem__, rest))

    def encode_text(self, text: str) -> bytes:
        """Ids of a whole text, block by block so that memory stays bounded."""
        made, at = [], 0
        while at < len(text):
            cut = _BEFORE_SPACE.search(text, at + BLOCK)
            end = cut.start() if cut else len(text)
            made.append(self.encode_block(text[at:end]))
            at = end
        return b"".join(made)


@lru_cache(maxsize=1)
def _memory(path: str, kind: str) -> WordMemory:
    return WordMemory(path, kind)


def id_kind(vocabulary: int) -> str:
    """The smallest unsigned integer type that holds every id."""
    return "<u2" if vocabulary <= 1 << 16 else "<u4"


def write_token_files(
    docs: DataFrame, folder: str, tokenizer: str, end_id: int = 0, doc_id: str = "doc_id", text: str = "text"
) -> None:
    """Encode every document with the byte-level tokenizer file ``tokenizer`` and write ``folder``."""
    from tokenizers import Tokenizer

    kind = id_kind(Tokenizer.from_file(tokenizer).get_vocab_size())
    storage.make_folder(folder)
    fields = T.StructType(
        [
            T.StructField("part", T.LongType()),
            T.StructField("row", T.LongType()),
            T.StructField("n_tokens", T.LongType()),
            T.StructField("file", T.StringType()),
        ]
    )
    ordered = (
        docs.select(F.col(quoted(doc_id)).alias("doc_id"), F.col(quoted(text)).alias("text"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", F.xxhash64("text"))
    )
    spark = docs.sparkSession
    written = map_columns(ordered, ["text"], ["doc_id"], fields, lambda: _PartWriter(folder, tokenizer, kind, end_id))
    written.write.mode("errorifexists").parquet(f"{folder}/documents")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    (
        spark.read.parquet(f"{folder}/documents")
        .groupBy("part", "file")
        .agg(F.sum("n_tokens").alias("n_tokens"), F.count("*").alias("n_docs"))
        .select(
            "part",
            "file",
            F.lit(kind).alias("kind"),
            "n_tokens",
            "n_docs",
            F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("first_token"),
            F.coalesce(F.sum("n_docs").over(before), F.lit(0)).alias("first_doc"),
        )
        .write.mode("errorifexists")
        .parquet(f"{folder}/parts")
    )


class _PartWriter:
    """Writes the files of one part as its documents come by."""

    def __init__(self, folder: str, tokenizer: str, kind: str, end_id: int) -> None:
        self.folder = folder
        self.part = TaskContext.get().partitionId()
        self.file = storage.new_name(f"part-{self.part:06d}")
        self.memory = _memory(tokenizer, kind)
        self.width = np.dtype(kind).itemsize
        self.end = np.array([end_id], dtype=kind).tobytes()
        self.ids = self.offsets = None
        self.row = self.at = 0

    def __call__(self, column):
        if self.ids is None:
            self.ids = storage.create(f"{self.folder}/{self.file}.ids")
            self.offsets = storage.create(f"{self.folder}/{self.file}.offsets")
            self.offsets.write(np.zeros(1, dtype="<u8").tobytes())
        sizes = []
        for text in column:
            ids = self.memory.encode_text(text.as_py() or "") + self.end
            self.ids.write(ids)
            sizes.append(len(ids) // self.width)
        self.offsets.write((self.at + np.cumsum(sizes)).astype("<u8").tobytes())
        rows = range(self.row, self.row + len(sizes))
        self.row += len(sizes)
        self.at += sum(sizes)
        return [self.part] * len(sizes), rows, sizes, [self.file] * len(sizes)

    def close(self) -> None:
        if self.ids is not None:
            self.ids.close()
            self.offsets.close()


class TokenPart:
    """The documents of one part, read through a memory map."""

    def __init__(self, folder: str, file: str, kind: str) -> None:
        self.ids = storage.read_array(f"{folder}/{file}.ids", kind)
        self.offsets = storage.read_array(f"{folder}/{file}.offsets", "<u8")

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def span(self, row: int) -> tuple[int, int]:
        """Where the ids of document ``row`` start and end within the part."""
        return int(self.offsets[row]), int(self.offsets[row + 1])

    def __getitem__(self, row: int) -> np.ndarray:
        start, end = self.span(row)
        return self.ids[start:end]


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as the files hold it: ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``.

    ``start`` counts the ids of all documents before it in the whole corpus.  The
    checksum is the CRC-32 of the ids as little-endian 32-bit integers.
    """
    fields = T.StructType([T.StructField(c, T.LongType()) for c in ("start", "n_tokens", "ids_crc32")])
    parts = spark.read.parquet(f"{folder}/parts").select("part", "kind", "first_token")
    listed = spark.read.parquet(f"{folder}/documents").drop("n_tokens").join(parts, "part")

    def start():
        opened = lru_cache(maxsize=4)(lambda file, kind: TokenPart(folder, file, kind))

        def work(files, kinds, rows, firsts):
            out = []
            for file, kind, row, first in zip(*(c.to_pylist() for c in (files, kinds, rows, firsts)), strict=True):
                part = opened(file, kind)
                begin, end = part.span(row)
                out.append((first + begin, end - begin, zlib.crc32(part[row].astype("<u4").tobytes())))
            return list(zip(*out, strict=True)) if out else [[], [], []]

        return work

    return map_columns(listed, ["file", "kind", "row", "first_token"], ["doc_id"], fields, start)
