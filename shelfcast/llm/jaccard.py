"""Groups of near-duplicate documents: an exact Jaccard join of word shingle sets.

Two documents link when their sets of word shingles overlap by a given share of
their union.  The join finds every link that matters for the groups:

1. Sets fall into bands by size; linked sets lie in the same or the next band.
   The shingles of a set are dealt into so many parts that two linked sets of the
   band have equal ones.
2. Sets with an equal part hang together in a block; most documents are in none.
3. A block is one tile, or is cut into tiles by size band, and a large band into
   pieces.  In a tile, hashed bitmaps
   bound each overlap from above; sets that pass are intersected exactly.

Documents with equal sets are one set throughout, and sets already known to hang
together in a tile aren't compared again, so groups of copies stay cheap.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.components import connected_components
from shelfcast.llm.stored import stored
from shelfcast.llm.words import SPACED, Words, batch_words, mix, shingles
from shelfcast.session import broadcast_if_small

#: Shingles that one part of a tile holds at most, but for a single larger set.
TILE_SHINGLES = 2_000_000
#: Parts up to which a set gives a signature for each; a larger set gives as many.
GIVEN_PARTS = 96


def _row_sets(words: Words, size: int) -> list[np.ndarray]:
    """The sorted distinct shingles of each row."""
    values, at = shingles(words, size)
    return [np.unique(values[at[row] : at[row + 1]]) for row in range(words.rows)]


def _set_id(values: np.ndarray) -> int:
    """One number for a set: equal sets have equal numbers."""
    both = np.array([values.sum(), np.bitwise_xor.reduce(mix(values))], np.uint64)
    both = mix(both + np.array([len(values), 0], np.uint64))
    return int((both[:1] * np.uint64(3) + both[1:]).view(np.int64)[0])


def band_tops(percent: int) -> np.ndarray:
    """Largest set size of each band; linked sets lie in the same or the next band."""
    tops = [0, 1]
    while tops[-1] < 1 << 40:
        tops.append(max(tops[-1] + 1, tops[-1] * 100 // percent))
    return np.array(tops[1:])


def signatures(values: np.ndarray, lengths: np.ndarray, band: np.ndarray, top: np.ndarray, percent: int):
    """Signatures of sets within a band, and the row of each.

    ``values`` holds the sorted sets one after another.  A hash deals the values into
    parts, and a signature stands for all values of a set in one part.

    Small sets have more parts than two linked sets of the band can differ in, so
    linked sets have equal parts.  Parts without values are left out, which is safe
    while a set has no more of them than there are parts to spare; a set with more
    gives signatures for them too.

    Large sets have as many parts as linked sets can differ in values, and use the first
    ``GIVEN_PARTS`` of them, but none with a single value.  Each of these is equal with a
    chance of over a third, so a link shows in no signature about once in 10 ** 17, which
    is as rare as two different shingles with the same hash.
    """
    differ = 2 * top * (100 - percent) // (100 + percent)
    spare = np.where(differ > 0, 2 + differ // 32, 0)
    large = differ + 1 + spare > GIVEN_PARTS
    parts = np.where(large, np.maximum(GIVEN_PARTS, differ), differ + 1 + spare)
    row = np.repeat(np.arange(len(lengths)), lengths)
    part = ((values >> np.uint64(32)) * parts[row].astype(np.uint64) >> np.uint64(32)).astype(np.int64)
    given = ~large[row] | (part < GIVEN_PARTS)
    values, row, part = values[given], row[given], part[given]
    first = np.flatnonzero(np.concatenate([[True], (part[1:] != part[:-1]) | (row[1:] != row[:-1])])[: len(values)])
    sums = np.add.reduceat(mix(values), first) if len(first) else np.zeros(0, np.uint64)
    single = np.diff(first, append=len(values)) == 1
    row, part = row[first], part[first]
    empty = parts - np.bincount(row, minlength=len(lengths))
    told = ~(large[row] & single)
    row, part, sums = row[told], part[told], sums[told]
    for k in np.flatnonzero((empty > spare) & (lengths > 0) & ~large):
        missing = np.setdiff1d(np.arange(parts[k]), part[row == k])
        row = np.concatenate([row, np.full(len(missing), k)])
        part = np.concatenate([part, missing])
        sums = np.concatenate([sums, np.zeros(len(missing), np.uint64)])
    place = mix((band[row].astype(np.uint64) << np.uint64(48)) + part.astype(np.uint64))
    return mix(sums + place).view(np.int64), row


def _describe_sets(size: int, percent: int) -> Callable:
    """Each document's set size, set number and signatures.

    Equal sets have equal signatures, so a task gives them for the first of these alone.
    """
    tops = band_tops(percent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int | None] = {None}
        for batch in batches:
            for words in batch_words(batch.column(1), SPACED):
                sets = _row_sets(words, size)
                sizes = pa.array([len(x) for x in sets], pa.int64())
                ids = [_set_id(x) if len(x) else None for x in sets]
                for k, set_id in enumerate(ids):
                    if set_id in seen:
                        sets[k] = sets[k][:0]
                    seen.add(set_id)
                lengths = np.array([len(x) for x in sets])
                values = np.concatenate(sets)
                band = np.searchsorted(tops, lengths)
                own, rows = signatures(values, lengths, band, tops[band], percent)
                reach = lengths * 100 // percent > tops[band]  # a larger partner can be in the next band
                above = np.where(reach, lengths, 0)
                next_band, next_rows = signatures(
                    values[np.repeat(reach, lengths)], above, band + 1, tops[band + 1], percent
                )
                rows = np.concatenate([rows, next_rows])
                order = np.argsort(rows, kind="stable")
                at = np.searchsorted(rows[order], np.arange(words.rows + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(words.first, words.rows),
                        sizes,
                        pa.array(ids, pa.int64()),
                        pa.ListArray.from_arrays(pa.array(at), pa.array(np.concatenate([own, next_band])[order])),
                    ],
                    ["id", "n_shingles", "set_id", "signatures"],
                )

    return run


def _read_sets(size: int) -> Callable:
    """The whole sets of the documents that stand for the sets of a block."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            expected = batch.column(1).to_pylist()
            for words in batch_words(batch.column(0), SPACED):
                kept = [
                    (words.first + k, values)
                    for k, values in enumerate(_row_sets(words, size))
                    if len(values) and _set_id(values) == expected[words.first + k]
                ]
                rows = pa.array([k for k, _ in kept], pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(1).take(rows), pa.array([x.tobytes() for _, x in kept], pa.binary())],
                    ["set_id", "shingles"],
                )

    return run


def linked_sets(sets: list[np.ndarray], percent: int, sides: np.ndarray | None = None) -> np.ndarray:
    """Labels of the sets: equal for sets that hang together by links.

    ``sets`` holds sorted distinct uint64 values.  With ``sides`` (0 or 1 for each
    set), only sets of different sides are compared.
    """
    sizes = np.array([len(x) for x in sets])
    order = np.argsort(sizes, kind="stable")
    sizes = sizes[order]
    bits = 1 << max(6, math.ceil(math.log2(8 * max(1.0, sizes.mean()))))
    marks = np.zeros((len(sets), bits), bool)
    for row, k in enumerate(order):
        marks[row, sets[k] & np.uint64(bits - 1)] = True
    bitmaps = np.packbits(marks, axis=1).view(np.uint64)
    del marks
    label = np.arange(len(sets))
    side = None if sides is None else sides[order]
    for i in range(len(sets) - 1):
        end = np.searchsorted(sizes, sizes[i] * 100 // percent, "right")
        rest = np.flatnonzero(label[i + 1 : end] != label[i]) + i + 1
        if side is not None:
            rest = rest[side[rest] != side[i]]
        if not len(rest):
            continue
        absent = np.bitwise_count(bitmaps[i] & ~bitmaps[rest]).sum(axis=1, dtype=np.int64)
        needed = -(-percent * (sizes[i] + sizes[rest]) // (100 + percent))
        rest = rest[sizes[i] - absent >= needed]
        small = sets[order[i]]
        while len(rest):
            j, rest = rest[0], rest[1:]
            large = sets[order[j]]
            at = np.minimum(np.searchsorted(large, small), len(large) - 1)
            both = int((large[at] == small).sum())
            if 100 * both >= percent * (sizes[i] + sizes[j] - both):
                label[label == label[j]] = label[i]
                rest = rest[label[rest] != label[i]]
    out = np.empty_like(label)
    out[order] = label
    return out


def _join_tile(percent: int) -> Callable:
    def run(tile: pa.Table) -> pa.Table:
        tile = tile.combine_chunks()
        ids = tile["set_id"].to_numpy()
        sides = tile["side"].to_numpy()
        sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in tile["shingles"]]
        label = linked_sets(sets, percent, sides if sides.any() else None)
        smallest = np.full(len(ids), np.iinfo(np.int64).max)
        np.minimum.at(smallest, label, ids)
        linked = smallest[label] != ids
        return pa.table({"a": ids[linked], "b": smallest[label][linked]})

    return run


def _tiles(members: DataFrame, percent: int) -> DataFrame:
    """(set_id, tile, side): the tiles in which each set of a block is compared."""
    band = F.floor(F.log(F.col("n_shingles").cast("double")) / math.log(100 / percent) - 1e-9) if percent < 100 else F.col("n_shingles")
    banded = members.withColumn("band", band.cast("long"))
    sums = banded.groupBy("block", "band").agg(F.sum("n_shingles").alias("total"))
    blocks = sums.groupBy("block").agg((F.sum("total") > TILE_SHINGLES).alias("large"))
    parts = sums.join(blocks.where("large").select("block"), "block").select(
        "block", "band", F.ceil(F.col("total") / TILE_SHINGLES).cast("long").alias("parts")
    )

    def neighbour(shift: int, name: str) -> DataFrame:
        return parts.select("block", (F.col("band") + shift).alias("band"), F.col("parts").alias(name))

    placed = (
        banded.join(broadcast_if_small(parts), ["block", "band"], "left")
        .join(broadcast_if_small(neighbour(-1, "above")), ["block", "band"], "left")
        .join(broadcast_if_small(neighbour(1, "below")), ["block", "band"], "left")
        .withColumn("part", F.expr("pmod(xxhash64(set_id), parts)"))
    )
    # A tile is named for its lower band and part, then its upper band and part.
    tiles = F.expr(
        """
        IF(parts IS NULL,
           array(named_struct('low', 0L, 'p', 0L, 'high', 0L, 'q', 0L, 'side', 0)),
           concat(
             transform(sequence(0L, parts - 1), q -> named_struct(
               'low', band, 'p', least(part, q), 'high', band, 'q', greatest(part, q), 'side', IF(part > q, 1, 0))),
             IF(above IS NULL, array(), transform(sequence(0L, above - 1), q -> named_struct(
               'low', band, 'p', part, 'high', band + 1, 'q', q, 'side', 0))),
             IF(below IS NULL, array(), transform(sequence(0L, below - 1), q -> named_struct(
               'low', band - 1, 'p', q, 'high', band, 'q', part, 'side', 1)))))
        """
    )
    return placed.select("set_id", "block", F.explode(tiles).alias("tile")).select("set_id", "block", "tile.*")


def near_duplicate_groups(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = 5,
    percent: int = 80,
) -> DataFrame:
    """(id, n_shingles, component_id) for every row of ``docs``.

    Two documents link when 100 * shared shingles >= ``percent`` * all shingles of
    both; the component is the smallest id reachable by links, the document's own
    included.  Words stand between white space and A-Z count as a-z.  A text with
    fewer words than a shingle is one shingle; null texts and texts without words
    link with nothing.  Rows with equal texts always share a component.  Other
    columns of ``docs`` are ignored, whatever their names.
    """
    docs = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    sets = stored(
        docs.mapInArrow(
            _describe_sets(shingle_words, percent),
            "id bigint, n_shingles bigint, set_id bigint, signatures array<bigint>",
        ),
        "shingle-sets",
    )

    offered = sets.where("set_id IS NOT NULL").select("set_id", F.explode("signatures").alias("signature"))
    hubs = (
        offered.groupBy("signature")
        .agg(F.min("set_id").alias("hub"), F.max("set_id").alias("other"))
        .where("hub != other")
        .select("signature", "hub")
    )
    candidates = offered.join(broadcast_if_small(stored(hubs, "hubs")), "signature").where("set_id != hub").select("set_id", "hub").distinct()
    blocks = connected_components(candidates).select(F.col("node").alias("set_id"), F.col("component").alias("block"))

    members = stored(
        sets.select("id", "n_shingles", "set_id")
        .join(broadcast_if_small(blocks), "set_id")
        .groupBy("set_id", "block", "n_shingles")
        .agg(F.min("id").alias("id")),
        "block-members",
    )
    whole = docs.join(broadcast_if_small(members.select("id", "set_id")), "id").select("text", "set_id")
    whole = whole.mapInArrow(_read_sets(shingle_words), "set_id bigint, shingles binary")
    links = (
        whole.join(_tiles(members, percent), "set_id")
        .groupBy("block", "low", "p", "high", "q")
        .applyInArrow(_join_tile(percent), "a bigint, b bigint")
    )
    groups = connected_components(links).select(F.col("node").alias("set_id"), F.col("component").alias("group"))

    grouped = (
        sets.select("id", "n_shingles", "set_id")
        .join(groups, "set_id", "left")
        .withColumn("group", F.coalesce("group", "set_id"))
    )
    smallest = grouped.where("group IS NOT NULL").groupBy("group").agg(F.min("id").alias("component_id"))
    return grouped.join(smallest, "group", "left").select(
        F.col("id").alias(id_column), "n_shingles", F.coalesce("component_id", "id").alias("component_id")
    )
