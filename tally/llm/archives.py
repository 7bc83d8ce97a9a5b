"""Web archives (WARC 1.1) with an index of capture histories in global order.

``write_archives`` stores one record for each page.  Of pages with equal payloads of at least
``LEAST_SHARED`` bytes, the one with the largest id is stored as a response and the others as
revisits that refer to it.  Each task writes a compressed archive, and, as it goes, index runs:
files of captures sorted by URL key, time and id.  ``merge_runs`` merges the runs of all tasks
with a loser tree.  It cuts the order of all captures into ranges, also between captures of one URL,
and each range is merged by one task, which reads only the batches of the runs that reach into it.  The result is ordered by range and within it.

A null payload counts as empty, a null URL is written as an empty target, and a null id is kept.
Repeated rows are each stored.  Other columns are ignored.  An empty table gives an empty index.
"""

from __future__ import annotations

import bisect
import gzip
import hashlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tally.llm import storage
from tally.llm.batches import map_columns, quoted
from tally.llm.storage import stored

LEAST_SHARED = 1000
#: Captures that a task sorts in memory as one run, and captures in one batch of a run.
RUN_ROWS = 200_000
BATCH_ROWS = 2048
#: Captures sampled to cut their order into even ranges.
SAMPLED_KEYS = 10_000

CAPTURE = pa.schema(
    [("url_key", pa.string()), ("time", pa.string()), ("page_id", pa.int64()), ("file", pa.string()), ("offset", pa.int64()), ("length", pa.int64())]
)
CAPTURE_SPARK = "url_key string, time string, page_id long, file string, offset long, length long"
#: A batch of a run, with its first and last capture.
PART = pa.schema([("run", pa.string()), ("batch", pa.int64()), ("first", pa.struct(list(CAPTURE))), ("last", pa.struct(list(CAPTURE)))])
PART_SPARK = f"run string, batch long, first struct<{CAPTURE_SPARK}>, last struct<{CAPTURE_SPARK}>"


def url_key(url: str) -> str:
    """Sort key of a URL: host labels reversed, then the rest, so that a site's pages stand together."""
    scheme, found, rest = url.partition("://")
    host, slash, path = (rest if found else scheme).partition("/")
    return ",".join(reversed(host.lower().split("."))) + ")" + slash + path


class LoserTree:
    """Merge sorted iterators; each next item costs one comparison for each level.

    Inner nodes hold the loser of the match between their subtrees, so only the
    path from the last winner's leaf to the root is replayed.
    """

    def __init__(self, runs: list[Iterator], key: Callable) -> None:
        self.runs, self.key, self.size = runs, key, max(1, len(runs))
        self.heads = [self._next(i) for i in range(len(runs))] or [None]
        self.losers = [0] * self.size
        winners = [0] * self.size + list(range(self.size))
        for node in range(self.size - 1, 0, -1):
            a, b = winners[2 * node], winners[2 * node + 1]
            winners[node], self.losers[node] = (a, b) if self._before(a, b) else (b, a)
        self.winner = winners[1] if self.size > 1 else 0

    def _next(self, run: int):
        item = next(self.runs[run], None)
        return None if item is None else (self.key(item), item)

    def _before(self, a: int, b: int) -> bool:
        x, y = self.heads[a], self.heads[b]
        return y is None or (x is not None and (x[0], a) < (y[0], b))

    def __iter__(self) -> Iterator:
        while (head := self.heads[self.winner]) is not None:
            yield head[1]
            run = self.winner
            self.heads[run] = self._next(run)
            node = (run + self.size) // 2
            while node:
                if self._before(self.losers[node], run):
                    self.losers[node], run = run, self.losers[node]
                node //= 2
            self.winner = run


def _record(page_id, url: str, time: str, payload: bytes, digest: str, refers_to) -> bytes:
    """One compressed WARC record; a revisit keeps the response's header without its payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http + (payload if refers_to is None else b"")
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
        f"WARC-Date: {time}",
        f"WARC-Target-URI: {' '.join(url.split())}",
        f"WARC-Payload-Digest: sha1:{digest}",
        "Content-Type: application/http;msgtype=response",
        f"Content-Length: {len(body)}",
    ]
    if refers_to is not None:
        head.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
        head.append(f"WARC-Refers-To: <urn:page:{refers_to}>")
    return gzip.compress("\r\n".join(head).encode() + b"\r\n\r\n" + body + b"\r\n\r\n", compresslevel=1, mtime=0)


def _headers(data: bytes) -> tuple[dict[str, str], bytes]:
    """Header fields of a message by lower-case name, and what follows them."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = (line.partition(":") for line in head.decode().split("\r\n")[1:])
    return {name.lower(): value.strip() for name, _, value in fields}, rest


class _ArchiveWriter:
    """Writes one archive and its sorted runs, and reports the batches of each run."""

    def __init__(self, folder: str) -> None:
        self.folder, self.file, self.archive = folder, storage.new_name("archive") + ".warc.gz", None
        self.offset, self.captures = 0, []

    def add(self, page_id, url, time, payload, digest, refers_to) -> None:
        if self.archive is None:
            self.archive = storage.create(f"{self.folder}/{self.file}")
        record = _record(page_id, url or "", time, payload, digest, refers_to)
        self.archive.write(record)
        self.captures.append((url_key(url or ""), time, page_id, self.file, self.offset, len(record)))
        self.offset += len(record)

    def finish_run(self) -> Iterator[dict]:
        """Sort the captures at hand, write them as a run, and describe its batches."""
        if not self.captures:
            return
        self.captures.sort(key=_order)
        run = storage.new_name("run") + ".arrow"
        with storage.create(f"{self.folder}/{run}") as out, pa.ipc.new_file(out, CAPTURE) as writer:
            for number, at in enumerate(range(0, len(self.captures), BATCH_ROWS)):
                rows = self.captures[at : at + BATCH_ROWS]
                writer.write_batch(pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), CAPTURE, strict=True)], schema=CAPTURE))
                first, last = (dict(zip(CAPTURE.names, row, strict=True)) for row in (rows[0], rows[-1]))
                yield {"run": run, "batch": number, "first": first, "last": last}
        self.captures = []


def _order(capture: tuple) -> tuple:
    """URL key, time and id, with null ids first, and then the place of the record, so that no two are equal."""
    return capture[0], capture[1], capture[2] is not None, capture[2] or 0, capture[3], capture[4]


def write_archives(
    pages: DataFrame, folder: str, fetched_at: F.Column, page_id: str = "page_id", url: str = "url", payload: str = "html"
) -> DataFrame:
    """Store every page under ``folder`` and return the batches of the index runs."""
    storage.make_folder(folder)
    rows = pages.select(
        F.col(quoted(page_id)).cast("long").alias("page_id"),
        F.col(quoted(url)).alias("url"),
        F.date_format(fetched_at, "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("time"),
        F.encode(F.coalesce(F.col(quoted(payload)), F.lit("")), "UTF-8").alias("payload"),
    ).withColumn("digest", F.sha1("payload"))
    original = rows.where(F.octet_length("payload") >= LEAST_SHARED).groupBy("digest").agg(F.max("page_id").alias("original"))
    refers_to = F.when(~F.col("page_id").eqNullSafe(F.col("original")), F.col("original"))
    marked = rows.join(original, "digest", "left").select("page_id", "url", "time", "payload", "digest", refers_to.alias("refers_to"))

    def run(batches):
        writer = _ArchiveWriter(folder)
        for batch in batches:
            for i in range(batch.num_rows):
                writer.add(*(column[i].as_py() for column in batch.columns))
            if len(writer.captures) >= RUN_ROWS:
                yield pa.RecordBatch.from_pylist(list(writer.finish_run()), schema=PART)
        described = list(writer.finish_run())
        if writer.archive is not None:
            writer.archive.close()
        yield pa.RecordBatch.from_pylist(described, schema=PART)

    return stored(marked.mapInArrow(run, PART_SPARK))


def _run_reader(folder: str, run: str, batches: list[int], low: tuple | None, high: tuple | None) -> Iterator[tuple]:
    """Captures of a run from ``low`` to before ``high`` in order, one batch in memory at a time."""
    system, path = storage.located(f"{folder}/{run}")
    with system.open_input_file(path) as source:
        reader = pa.ipc.open_file(source)
        for number in batches:
            for row in zip(*(c.to_pylist() for c in reader.get_batch(number).columns), strict=True):
                if (low is None or _order(row) >= low) and (high is None or _order(row) < high):
                    yield row


def merge_runs(runs: DataFrame, folder: str) -> DataFrame:
    """All captures in order of URL key, time and id, with the place of their records."""
    spark = runs.sparkSession
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    share = min(1.0, SAMPLED_KEYS / max(1, runs.count()))
    keys = sorted(_order(r[0]) for r in runs.select("first").sample(share, seed=7).collect())
    cuts = sorted({keys[len(keys) * i // ranges] for i in range(1, ranges)}) if keys else []

    def reached():
        return lambda first, last: [
            [
                list(range(bisect.bisect_right(cuts, _order(tuple(a.values()))), bisect.bisect_right(cuts, _order(tuple(b.values()))) + 1))
                for a, b in zip(first.to_pylist(), last.to_pylist(), strict=True)
            ]
        ]

    field = T.StructType([T.StructField("ranges", T.ArrayType(T.LongType()))])
    slices = map_columns(runs, ["first", "last"], ["run", "batch"], field, reached)
    slices = slices.select(F.explode("ranges").alias("range"), "run", "batch")

    def merge(batches):
        wanted: dict[int, dict[str, list[int]]] = {}
        for batch in batches:
            for number, run, part in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                wanted.setdefault(number, {}).setdefault(run, []).append(part)
        for number in sorted(wanted):
            low, high = cuts[number - 1] if number else None, cuts[number] if number < len(cuts) else None
            tree = LoserTree([_run_reader(folder, r, sorted(parts), low, high) for r, parts in sorted(wanted[number].items())], _order)
            rows = []
            for row in tree:
                rows.append(row)
                if len(rows) == BATCH_ROWS:
                    yield _capture_batch(rows)
                    rows = []
            yield _capture_batch(rows)

    return slices.repartitionByRange(ranges, "range").mapInArrow(merge, CAPTURE_SPARK)


def _capture_batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [[]] * len(CAPTURE)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, CAPTURE, strict=True)], schema=CAPTURE)


def read_records(captures: DataFrame, folder: str) -> DataFrame:
    """Read the record of every capture back from its archive.

    Returns ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type``, ``refers_to``, ``url``,
    ``time`` and ``payload`` (null for a revisit).  Size and digest are those of the payload as read; a revisit
    has none and gives what its header states.  Records are read in the order in which they are stored.
    """
    names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url", "time", "payload"]
    kinds = [T.LongType(), T.LongType(), T.StringType(), T.StringType(), T.LongType(), T.StringType(), T.StringType(), T.BinaryType()]
    fields = T.StructType([T.StructField(n, k) for n, k in zip(names, kinds, strict=True)])

    def page(name: str | None) -> int | None:
        number = (name or "").removeprefix("<urn:page:").removesuffix(">")
        return int(number) if number else None

    def start():
        opened: dict[str, object] = {}

        def source(file: str):
            if file not in opened:
                opened.clear()
                system, path = storage.located(f"{folder}/{file}")
                opened[file] = system.open_input_file(path)
            return opened[file]

        def work(files, offsets, lengths):
            rows = []
            for file, offset, length in zip(files.to_pylist(), offsets.to_pylist(), lengths.to_pylist(), strict=True):
                head, body = _headers(gzip.decompress(source(file).read_at(length, offset)))
                http, rest = _headers(body[: int(head["content-length"])])
                kind = head["warc-type"]
                if kind == "response":
                    payload, size, digest = rest, len(rest), hashlib.sha1(rest).hexdigest()
                else:
                    payload, size, digest = None, int(http["content-length"]), head["warc-payload-digest"].removeprefix("sha1:")
                rows.append((page(head["warc-record-id"]), size, digest, kind, page(head.get("warc-refers-to")), head["warc-target-uri"], head["warc-date"], payload))
            return list(zip(*rows, strict=True)) if rows else [[]] * len(names)

        return work

    stored_order = captures.repartition("file").sortWithinPartitions("file", "offset")
    return map_columns(stored_order, ["file", "offset", "length"], [], fields, start)
