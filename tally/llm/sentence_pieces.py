"""SentencePiece encoding and decoding with a streaming Viterbi search.

The text is read left to right.  For every boundary between characters the search holds
the piece that ends there on the best path, which is its backpointer.  A later piece can
reach back by the longest piece at most, so only that many boundaries stay in the
window; when the paths back from all of them meet in one boundary, the ids up to it are
final and are committed.  Memory is bounded for any text.

The vocabulary is a byte-pair model, whose encoding is defined by merges.  A sequence of
pieces is that encoding exactly when every two neighbours stay apart if merged on their own.
The score of a step is therefore 0 for such neighbours and minus infinity for others,
and one path is left at each boundary.  The ids equal those of the SentencePiece library.

No piece crosses from a visible character to a space, so all paths meet before each run
of spaces.  The search restarts there, and a task remembers the ids of the words it
has seen.  Characters outside the vocabulary become byte pieces, and decoding restores
every text but for the character U+2581, by which the vocabulary writes a space.

Null and empty texts have no ids; decoding gives the empty string for both.
"""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tally.llm.batches import map_columns

SPACE = "▁"
#: Words and pairs of neighbours that a worker remembers, about 80 and 50 MB.
MEMORY_WORDS = 400_000
LONGEST_REMEMBERED = 64
MEMORY_NEIGHBOURS = 250_000
_WORDS = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
NEVER = float("-inf")


class PieceModel(dict):
    """Ids of words by a byte-pair vocabulary; looking up a new word encodes it."""

    def __init__(self, path: str) -> None:
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        if any(model.is_unused(i) for i in range(size)) or not model.is_byte(model.piece_to_id("<0x00>")):
            raise ValueError(f"{path} has unused pieces or no byte pieces")
        texts = {i: model.id_to_piece(i) for i in range(size)}
        self.ids = {p: i for i, p in texts.items() if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))}
        if any(SPACE in p.lstrip(SPACE) for p in self.ids):
            raise ValueError(f"{path} has pieces that cross into a space")
        self.scores = {p: model.get_score(i) for p, i in self.ids.items()}
        self.bytes = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.longest = max(map(len, self.ids))
        #: Characters that stand side by side in some piece; between others all paths meet.
        self.joined = {p[i : i + 2] for p in self.ids for i in range(len(p) - 1)}
        #: Pieces that merging reaches, and for pairs of neighbours whether they stay two pieces.
        self.reached = {p for p in self.ids if self.merge(p) == [p]}
        self.tails = {p[i:] for p in self.reached for i in range(len(p))}
        self.apart: dict[tuple[str, str], bool] = {}
        self.written = [p.replace(SPACE, " ").encode() if p in self.ids else b"" for p in texts.values()]
        for b, i in enumerate(self.bytes):
            self.written[i] = bytes([b])

    def merge(self, text: str) -> list[str]:
        """Merge a short text by the definition: best score first, then leftmost."""
        score, parts = self.scores.get, list(text)
        gains = [score(a + b, NEVER) for a, b in zip(parts, parts[1:], strict=False)]
        while gains and (best := max(gains)) > NEVER:
            at = gains.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
            del gains[at]
            if at:
                gains[at - 1] = score(parts[at - 1] + parts[at], NEVER)
            if at < len(gains):
                gains[at] = score(parts[at] + parts[at + 1], NEVER)
        return parts

    def stay_apart(self, pair: tuple[str, str]) -> bool:
        """Whether merging the text of two pieces gives just these two pieces."""
        if len(self.apart) >= MEMORY_NEIGHBOURS:
            self.apart.clear()
        self.apart[pair] = apart = self.merge(pair[0] + pair[1]) == list(pair)
        return apart

    def search(self, text: str) -> list[str]:
        """Pieces of ``text`` by the streaming search."""
        longest, reached, tails, apart = self.longest, self.reached, self.tails, self.apart.get
        done: list[str] = []
        start = 0  # everything before this boundary is committed
        last: list[str | None] = [""]  # last[i]: the piece that ends at boundary start + i
        for end in range(1, len(text) + 1):
            found = None
            for at in range(end - 1, start - 1, -1):
                piece = text[at:end]
                if piece in reached or at == end - 1:
                    before = last[at - start]
                    if before:
                        fits = apart((before, piece))
                        if self.stay_apart((before, piece)) if fits is None else fits:
                            found = piece
                            break
                    elif before == "":
                        found = piece
                        break
                if piece not in tails:
                    break
            last.append(found)
            if end - start >= 8 * longest:
                at = self._meeting(last)
                done += self._back(last, at)
                start, last = start + at, last[at:]
        return done + self._back(last, len(last) - 1)

    def _meeting(self, last: list[str | None]) -> int:
        """The boundary in which the paths back from the whole window meet."""
        live = {i for i in range(max(0, len(last) - self.longest), len(last)) if last[i] is not None}
        while len(live) > 1:
            furthest = max(live)
            live.remove(furthest)
            live.add(furthest - len(last[furthest]))
        return live.pop()

    @staticmethod
    def _back(last: list[str | None], at: int) -> list[str]:
        out = []
        while at > 0:
            out.append(last[at])
            at -= len(last[at])
        return out[::-1]

    def __missing__(self, rest: str) -> bytes:
        """Ids of a space and ``rest``."""
        packed = self._encode_word(SPACE + rest)
        if len(self) >= MEMORY_WORDS:
            self.clear()
        if len(rest) <= LONGEST_REMEMBERED:
            self[rest] = packed
        return packed

    def _encode_word(self, word: str) -> bytes:
        if word[-2:] not in self.joined and 2 < len(word) <= LONGEST_REMEMBERED:
            return self[word[1:-1]] + self._encode_word(word[-1])  # such as a full stop after a word
        ids: list[int] = []
        for piece in self.search(word):
            if piece in self.ids:
                ids.append(self.ids[piece])
            else:
                ids += [self.bytes[b] for b in piece.encode()]
        return np.array(ids, dtype="<i4").tobytes()

    def encode(self, text: str) -> np.ndarray:
        """Ids of a whole text."""
        if not text:
            return np.empty(0, dtype="<i4")
        if "  " in text or SPACE in text or text[0] == " " or text[-1] == " ":
            words = [m.group()[1:] for m in _WORDS.finditer(SPACE + text.replace(" ", SPACE))]
        else:
            words = text.split(" ")
        return np.frombuffer(b"".join(map(self.__getitem__, words)), dtype="<i4")

    def decode(self, ids: np.ndarray) -> str:
        """The text that has these ids."""
        written = self.written
        return b"".join([written[i] for i in ids.tolist()])[1:].decode("utf-8", errors="replace")


@lru_cache(maxsize=1)
def load_model(path: str) -> PieceModel:
    return PieceModel(path)


def encode_texts(docs: DataFrame, model: str, keep: list[str], text: str = "text", ids: str = "piece_ids") -> DataFrame:
    """The columns ``keep`` of every document and the ids of its text."""
    fields = T.StructType([T.StructField(ids, T.ArrayType(T.IntegerType()))])

    def start():
        pieces = load_model(model)
        return lambda column: [[pieces.encode(x or "") for x in column.to_pylist()]]

    return map_columns(docs, [text], keep, fields, start)


def decode_ids(encoded: DataFrame, model: str, keep: list[str], ids: str = "piece_ids", text: str = "text") -> DataFrame:
    """The columns ``keep`` of every row and the text that its ids stand for."""
    fields = T.StructType([T.StructField(text, T.StringType())])

    def start():
        pieces = load_model(model)
        return lambda column: [[pieces.decode(np.array(x or [], dtype=np.int64)) for x in column.to_pylist()]]

    return map_columns(encoded, [ids], keep, fields, start)


def encode_checked(docs: DataFrame, model: str, keep: list[str], text: str = "text") -> DataFrame:
    """The columns ``keep`` with the ids of each text and whether decoding them gives the text back."""
    fields = T.StructType(
        [
            T.StructField("piece_ids", T.ArrayType(T.IntegerType())),
            T.StructField("n_pieces", T.LongType()),
            T.StructField("restored", T.BooleanType()),
        ]
    )

    def start():
        pieces = load_model(model)

        def work(column):
            texts = [x or "" for x in column.to_pylist()]
            ids = [pieces.encode(x) for x in texts]
            return ids, [len(x) for x in ids], [pieces.decode(x) == text for x, text in zip(ids, texts, strict=True)]

        return work

    return map_columns(docs, [text], keep, fields, start)
