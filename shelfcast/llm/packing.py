"""Token sequences of a fixed length, filled from documents by exact complements.

How many pieces have each length is all that matters for the plan, and there are
no more lengths than the sequence has tokens.  From the longest down, each length
takes whatever fills its gap exactly: one piece, a pair or a triple, as often as
pieces are left.  What can't be completed is placed best-fit.  The plan is a short
table of patterns; pieces find their place by their rank among those as long.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shelfcast.llm.stored import stored
from shelfcast.session import broadcast_if_small

END_ID = 0
RANKED_TOGETHER = 500_000
#: Token ids after which a task hands its pieces on, so that it never holds those of a whole batch of texts.
IDS_TOGETHER = 1 << 18

_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=2)
def byte_encoding(vocabulary: str) -> tiktoken.Encoding:
    """The encoding of a byte-level BPE tokenizer file, given as its JSON text.

    Ids are those the file gives; ids of ordinary tokens rise in merge order.
    """
    file = json.loads(vocabulary)
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    # The file writes printable bytes as themselves and the others as characters from U+0100 on.
    byte_of = {chr(b): b for b in shown} | {chr(0x100 + k): b for k, b in enumerate(hidden)}
    special = {x["content"]: x["id"] for x in file["added_tokens"]}
    ranks = {bytes(byte_of[c] for c in token): k for token, k in file["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("byte-level", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens=special)


@lru_cache(maxsize=2)
def _tokenizer(vocabulary: str) -> Tokenizer:
    return Tokenizer.from_str(vocabulary)


def token_ids(vocabulary: str, text: str) -> list[int]:
    """Ids of a text; special tokens in it count as such."""
    try:
        return byte_encoding(vocabulary).encode(text, allowed_special="all")
    except ValueError:  # its patterns can't take runs of about a million spaces; the slower library can
        return _tokenizer(vocabulary).encode(text, add_special_tokens=False).ids


def _cut(vocabulary, length: int, with_ids: bool) -> Callable:
    names = ["id", "piece", "start", "length", "ids_crc32"] + ["ids"] * with_ids
    types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]

    def pieces(rows: list[tuple], ids: list[np.ndarray]) -> pa.RecordBatch:
        arrays = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)]
        if with_ids:
            ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            arrays.append(pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids).view("<i4"))))
        return pa.RecordBatch.from_arrays(arrays, names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, held, size = [], [], 0
            for id_, text in zip(batch.column(0), batch.column(1), strict=True):
                ids = np.array([*token_ids(vocabulary.value, text.as_py() or ""), END_ID], "<u4")
                first = len(ids) % length or length
                for piece, end in enumerate(range(first, len(ids) + 1, length)):
                    own = ids[max(0, end - length) if piece else 0 : end]
                    rows.append((id_.as_py(), piece, end - len(own), len(own), zlib.crc32(own.tobytes())))
                    if with_ids:
                        held.append(own)
                size += len(ids)
                if size >= IDS_TOGETHER:
                    yield pieces(rows, held)
                    rows, held, size = [], [], 0
            if rows:
                yield pieces(rows, held)

    return run


def plan_patterns(counts: dict[int, int], length: int) -> list[tuple[tuple[int, ...], int]]:
    """Patterns of piece lengths and how many sequences have each; uses all ``counts``."""
    left = np.zeros(length + 1, np.int64)
    for size, n in counts.items():
        left[size] = n
    patterns: list[tuple[tuple[int, ...], int]] = []

    def take(*sizes: int) -> None:
        need = {s: sizes.count(s) for s in sizes}
        times = min(int(left[s]) // n for s, n in need.items())
        if times:
            patterns.append((sizes, times))
            for s, n in need.items():
                left[s] -= n * times

    take(length)
    for longest in range(length - 1, 0, -1):
        gap = length - longest
        if left[longest] and gap <= longest:
            take(longest, gap)
        if left[longest]:
            for a in range(min(gap - 1, longest), (gap - 1) // 2, -1):  # pairs that sum to the gap
                if left[a] and left[gap - a] and left[longest]:
                    take(longest, a, gap - a)
        for a in range(min(gap - 2, longest), (gap - 1) // 3, -1) if left[longest] else ():  # triples
            if left[longest] and left[a]:
                rest = gap - a
                second = np.arange(min(a, rest - 1), (rest - 1) // 2, -1)
                for b in second[(left[second] > 0) & (left[rest - second] > 0)].tolist():
                    take(longest, a, b, rest - b)
    # Open sequences by the room they have: longest pieces first, each where least room stays.
    rooms: dict[int, list[list]] = {}
    for size in range(length, 0, -1):
        n = int(left[size])
        while n:
            room = min((r for r in rooms if r >= size), default=None)
            if room is None:
                each = length // size
                opened = [(n // each, each), (1, n % each)] if n >= each else [(1, n)]
                for times, k in opened:
                    if times and k:
                        rooms.setdefault(length - k * size, []).append([(size,) * k, times])
                break
            sizes, times = rooms[room].pop()
            if not rooms[room]:
                del rooms[room]
            if times > n:
                rooms.setdefault(room, []).append([sizes, times - n])
            used = min(times, n)
            rooms.setdefault(room - size, []).append([(*sizes, size), used])
            n -= used
    return patterns + [(sizes, times) for x in rooms.values() for sizes, times in x]


def _places(patterns: list[tuple[tuple[int, ...], int]]) -> np.ndarray:
    """Rows (length, first rank, first sequence, offset), sorted, for each run of ranks."""
    used: dict[int, int] = {}
    rows, sequence = [], 0
    for sizes, times in patterns:
        offset = 0
        for size in sizes:
            rows.append((size, used.get(size, 0), sequence, offset))
            used[size] = used.get(size, 0) + times
            offset += size
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 4)


def pack_documents(
    docs: DataFrame,
    vocabulary_path: str | None = None,
    length: int = 2048,
    id_column: str = "doc_id",
    text_column: str = "text",
    with_ids: bool = False,
) -> DataFrame:
    """A row for each piece of a document, with its sequence and offset there.

    A document is its tokens and a closing id 0; only documents longer than
    ``length`` are cut, and then the first piece is the shorter one.  Columns: id,
    piece (from 0), start (tokens before it in its document), length, ids_crc32 (of
    the ids as little-endian 32-bit numbers), sequence_id, offset, and the ids with
    ``with_ids``.  A null text is empty and still gives its closing id.  Other
    columns are ignored.  ``vocabulary_path`` is a byte-level BPE tokenizer file,
    ``byte_bpe_50k.json`` of the folder TOKENIZER_DIR by default.
    """
    spark = docs.sparkSession
    with open(vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        vocabulary = spark.sparkContext.broadcast(f.read())
    schema = "id bigint, piece int, start bigint, length bigint, ids_crc32 bigint" + ", ids array<int>" * with_ids
    pieces = stored(
        docs.select(F.col(id_column).cast("long"), text_column).mapInArrow(_cut(vocabulary, length, with_ids), schema), "pieces"
    )
    groups = max(16, pieces.count() // RANKED_TOGETHER)
    pieces = pieces.withColumn("_group", F.pmod(F.xxhash64("id", "piece", "ids_crc32"), F.lit(groups)))
    counts = pieces.groupBy("length", "_group").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("length").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("length", "_group", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("_before"))
    totals = {x["length"]: x["n"] for x in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    places = spark.sparkContext.broadcast(_places(plan_patterns(totals, length)))

    @F.arrow_udf("struct<sequence_id: bigint, offset: bigint>")
    def place(lengths: pa.Array, ranks: pa.Array) -> pa.Array:
        rows, size, rank = places.value, lengths.to_numpy(), ranks.to_numpy()
        wide = np.int64(1) << np.int64(48)
        at = np.searchsorted(rows[:, 0] * wide + rows[:, 1], size * wide + rank, "right") - 1
        return pa.StructArray.from_arrays(
            [pa.array(rows[at, 2] + rank - rows[at, 1]), pa.array(rows[at, 3])], ["sequence_id", "offset"]
        )

    order = Window.partitionBy("length", "_group").orderBy("id", "piece", "ids_crc32")
    placed = (
        pieces.withColumn("_rank", F.row_number().over(order) - 1)
        .join(broadcast_if_small(starts), ["length", "_group"])
        .withColumn("_place", place("length", (F.col("_rank") + F.col("_before")).cast("long")))
    )
    return placed.select(
        F.col("id").alias(id_column), "piece", "start", "length", "ids_crc32", "_place.sequence_id", "_place.offset", *["ids"] * with_ids
    )


def token_sequences(placed: DataFrame) -> DataFrame:
    """(sequence_id, ids): the packed sequences, from pieces placed ``with_ids``."""
    inside = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return placed.groupBy("sequence_id").agg(F.flatten(inside["ids"]).alias("ids"))
