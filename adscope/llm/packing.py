"""Packing tokenised documents into fixed-length training sequences."""

from __future__ import annotations

import os
import string
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from adscope.llm.storage import corpus_table, stored

SEQUENCE_TOKENS = 2048
OPEN_WINDOWS = 64
END_ID = 1

# Partitions whose leftover windows are merged together.  A merge group holds
# at most this many times OPEN_WINDOWS windows, however large the corpus is.
_MERGED_PARTITIONS = 64
_MEMO_WORDS = 1_200_000
_ROWS_OUT = 2_000
_MERGED = 1 << 62

_SCHEMA = (
    "doc_id {id}, start long, length long, ids binary, doc_tokens long, "
    "sequence_id long, offset long, leftover int"
)
_FIELDS = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset", "leftover"]


class _WordEncoder:
    """Encodes texts word by word, remembering the ids of words seen before.

    For a tokenizer that lower-cases, drops white space and never joins across
    it, the ids of a text are those of its words in turn.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._memo: dict[str, bytes] = {"": b""}

    def _learn(self, words: list[str]) -> None:
        """Remember words by their plain forms, most of which are known already."""
        memo = self._memo
        forms = {w: _plain(w) for w in words}
        new = list({f for pair in forms.values() for f in pair if f not in memo})
        if new:
            found = self._tokenizer.encode(new, is_pretokenized=True, add_special_tokens=False)
            ids, owners = _packed(found.ids), found.word_ids
            if None in owners:  # a special token written out in a text
                memo.update((w, self._whole(w)) for w in new)
            else:
                ends = 4 * np.cumsum(np.bincount(np.array(owners, np.int64), minlength=len(new)))
                start = 0
                for word, end in zip(new, ends.tolist()):
                    memo[word] = ids[start:end]
                    start = end
        for word, (first, last) in forms.items():
            memo[word] = memo[first] + memo[last]

    def _whole(self, text: str) -> bytes:
        return _packed(self._tokenizer.encode(text, add_special_tokens=False).ids)

    def encode(self, text: str) -> bytes:
        """Ids as little-endian unsigned 32-bit integers."""
        # str.split also splits at these separators, which are no white space
        # to the tokenizer.
        if any(c in text for c in "\x1c\x1d\x1e\x1f"):
            return self._whole(text)
        words = text.split()
        if len(self._memo) > _MEMO_WORDS:
            self._memo = {"": b""}
        parts = [self._memo.get(w) for w in words]
        if None in parts:
            self._learn([w for w, ids in dict(zip(words, parts)).items() if ids is None])
            parts = [self._memo[w] for w in words]
        return b"".join(parts)


def _plain(word: str) -> tuple[str, str]:
    """A word's letters in lower case, and the punctuation at its end.

    The tokenizer lower-cases and parts letters from marks itself, so the two
    parts have the ids of the word.  Words of other kinds stay whole, and so do
    those with a letter whose lower case depends on its neighbours.
    """
    stem = word.rstrip(string.punctuation)
    if stem.isalpha() and "Σ" not in stem:
        return stem.lower(), word[len(stem) :]
    return word, ""


def _packed(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


@lru_cache(maxsize=1)
def _encoder(definition: str) -> _WordEncoder:
    """The worker's encoder, whose memory lasts over the tasks it runs."""
    return _WordEncoder(definition)


class _Rows:
    """Collects output rows and hands them out as Arrow batches."""

    def __init__(self, schema: pa.Schema):
        self._schema = schema
        self._rows: list[tuple] = []

    def add(self, window: "_Window", sequence_id: int, leftover: int | None) -> None:
        offset = 0
        for doc, start, ids, total in window.pieces:
            n = len(ids) // 4
            self._rows.append((doc, start, n, ids, total, sequence_id, offset, leftover))
            offset += n

    def full(self) -> bool:
        return len(self._rows) >= _ROWS_OUT

    def take(self) -> pa.RecordBatch:
        columns = list(zip(*self._rows)) or [[] for _ in _FIELDS]
        self._rows = []
        return pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, self._schema.types)], schema=self._schema
        )


class _Window:
    """A sequence being filled: its pieces and the tokens still free."""

    def __init__(self, size: int):
        self.free = size
        self.pieces: list[tuple] = []

    def put(self, doc, start: int, ids: bytes, total: int) -> None:
        self.pieces.append((doc, start, ids, total))
        self.free -= len(ids) // 4


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    sequence_tokens: int = SEQUENCE_TOKENS,
    open_windows: int = OPEN_WINDOWS,
    end_id: int = END_ID,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Pack whole documents into sequences of at most ``sequence_tokens`` ids.

    Each partition keeps ``open_windows`` sequences open.  A document longer
    than a sequence first fills whole sequences; the rest goes to the open
    window it fits best.  When it fits none and no more may be opened, the
    fullest window is emitted.  The windows still open at the end of each
    partition are joined end to end, cutting at sequence borders, so each
    group of merged partitions leaves one partly filled sequence.

    ``tokenizer_file`` is a `tokenizers` file whose tokenizer drops white
    space.  It is read once and sent to the tasks.  Every document ends with
    ``end_id``; a null or empty text is that id alone.  Repeated rows are
    packed once each, null document ids are kept, and an empty table gives an
    empty result.  Other columns are ignored.

    Returns one row per piece: doc_id, start (ids of the document before it),
    length, ids (little-endian unsigned 32-bit), doc_tokens, sequence_id and
    offset within the sequence.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()
    rows = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    schema = _SCHEMA.format(id=rows.schema["doc_id"].dataType.simpleString())

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(definition)
        partition = TaskContext.get().partitionId()
        following = iter(range(partition << 32, (partition + 1) << 32))
        end = end_id.to_bytes(4, "little")
        open_: list[_Window] = []
        out = None
        for batch in batches:
            out = out or _Rows(_arrow_schema(batch.schema.field(0).type))
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                ids = encoder.encode(text or "") + end
                total, start = len(ids) // 4, 0
                while total - start >= sequence_tokens:
                    whole = _Window(sequence_tokens)
                    whole.put(doc, start, ids[4 * start : 4 * (start + sequence_tokens)], total)
                    out.add(whole, next(following), None)
                    start += sequence_tokens
                if total > start:
                    need = total - start
                    best = min((w for w in open_ if w.free >= need), key=lambda w: w.free, default=None)
                    if best is None:
                        if len(open_) >= open_windows:
                            fullest = min(open_, key=lambda w: w.free)
                            open_.remove(fullest)
                            out.add(fullest, next(following), None)
                        best = _Window(sequence_tokens)
                        open_.append(best)
                    best.put(doc, start, ids[4 * start :], total)
                if out.full():
                    yield out.take()
        if out is not None:
            for window in open_:
                out.add(window, next(following), partition // _MERGED_PARTITIONS)
            yield out.take()

    def merge(key: tuple, pieces: pa.Table) -> pa.Table:
        pieces = pieces.sort_by([("sequence_id", "ascending"), ("offset", "ascending")])
        base = _MERGED | (key[0].as_py() << 32)
        out, window, n = _Rows(_arrow_schema(pieces.schema.field(0).type)), _Window(sequence_tokens), 0
        for piece in pieces.select(["doc_id", "start", "ids", "doc_tokens"]).to_pylist():
            start, ids = piece["start"], piece["ids"]
            while ids:
                part = ids[: 4 * window.free]
                window.put(piece["doc_id"], start, part, piece["doc_tokens"])
                start, ids = start + len(part) // 4, ids[len(part) :]
                if not window.free:
                    out.add(window, base + n, None)
                    window, n = _Window(sequence_tokens), n + 1
        out.add(window, base + n, None)
        return pa.Table.from_batches([out.take()])

    packed = stored(rows.mapInArrow(pack, schema), "packed")
    merged = packed.filter("leftover is not null").groupBy("leftover").applyInArrow(merge, schema)
    return packed.filter("leftover is null").unionByName(merged).drop("leftover")


def _arrow_schema(id_type: pa.DataType) -> pa.Schema:
    kinds = [id_type, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64(), pa.int32()]
    return pa.schema(list(zip(_FIELDS, kinds)))


def default_tokenizer_file() -> str:
    """The word-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_pieces(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pack all documents; per piece its place and a checksum of its ids."""
    return piece_checksums(pack_documents(corpus_table(spark, base_dir, "documents"), default_tokenizer_file()))


def piece_checksums(pieces: DataFrame) -> DataFrame:
    """The packed pieces with the CRC-32 of their ids instead of the ids."""
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
        "doc_tokens", "sequence_id", "offset",
    )
