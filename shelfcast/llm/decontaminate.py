"""Benchmark passages in documents: a Wu-Manber search over words for many passages at once.

Every window of consecutive benchmark words is a pattern.  A shift table over
pairs of adjacent words says how far the search may jump when no pattern can end
nearby, so most words are never looked at.  Where the shift is zero, a hash of the
last words picks the bucket of patterns that may end there, and those are compared
with the text word by word.  All documents of a slice are searched in step, as arrays.

Patterns are places in the benchmark's words, so they take about 50 bytes a word.
They are broadcast in blocks of about ``ITEM_BLOCK_BYTES`` of benchmark text; a larger
benchmark takes one pass over the documents for each block.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.stored import stored
from shelfcast.llm.words import ALPHANUMERIC, batch_words, mix

ITEM_BLOCK_BYTES = 16_000_000
#: A long text is searched in stretches of so many words at the same time.
STRETCH = 256

_FOUND = "struct<n_words: bigint, spans: array<struct<first: int, last: int>>, items: array<bigint>>"
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


class Patterns(NamedTuple):
    """Patterns of one length, in the order of their buckets."""

    length: int
    shifts: np.ndarray
    words: np.ndarray  # word hashes of all items
    starts: np.ndarray  # where each pattern starts in them
    buckets: np.ndarray  # sorted hash of each pattern's words
    owners: np.ndarray  # the items that hold each pattern: pattern k's from owner_at[k] to owner_at[k + 1]
    owner_at: np.ndarray


def _keys(words: np.ndarray, ends: np.ndarray, block: int) -> np.ndarray:
    """Key of the block of words that ends at each position."""
    return mix(words[ends] + mix(words[ends - 1])) if block == 2 else mix(words[ends])


def _bucket(words: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` words from each position on."""
    value = np.zeros(len(starts), np.uint64)
    for k in range(size):
        value = value * _FACTOR + words[starts + k]
    return mix(value)


def _ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as counted, one after another."""
    return np.repeat(starts - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())


def build_patterns(ids: np.ndarray, texts: pa.Array, window: int) -> list[Patterns]:
    """Patterns of all items, by length: shorter items are one shorter pattern."""
    slices = [(x.hashes, np.diff(x.bounds)) for x in batch_words(texts, ALPHANUMERIC)]
    if not slices:
        return []
    words, counts = (np.concatenate(x) for x in zip(*slices, strict=True))
    first, made = np.cumsum(counts) - counts, []
    for size in np.unique(np.minimum(counts, window)).tolist():
        if not size:
            continue
        own = np.flatnonzero(np.minimum(counts, window) == size)
        windows = counts[own] - size + 1
        starts, owners = _ranges(first[own], windows), np.repeat(ids[own], windows)
        buckets = _bucket(words, starts, size)
        order = np.lexsort((owners, buckets))
        starts, owners, buckets = starts[order], owners[order], buckets[order]
        new = np.ones(len(starts), bool)  # equal patterns are one
        new[1:] = buckets[1:] != buckets[:-1]
        for k in range(size):
            new[1:] |= words[starts[1:] + k] != words[starts[:-1] + k]
        other = new.copy()
        other[1:] |= owners[1:] != owners[:-1]
        block = min(2, size)
        shifts = np.full(1 << max(12, int(counts[own].sum()).bit_length() + 3), min(255, size - block + 1), np.uint8)
        for end in range(block - 1, size):  # the last shift written to a place is the smallest
            shifts[_keys(words, starts[new] + end, block) & np.uint64(len(shifts) - 1)] = min(255, size - 1 - end)
        owner_at = np.append(np.flatnonzero(new[other]), other.sum())
        made.append(Patterns(size, shifts, words, starts[new], buckets[new], owners[other], owner_at))
    return made


def search(patterns: Patterns, words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Last positions of all occurrences in the rows of ``words``, and the pattern found at each."""
    size, block = patterns.length, min(2, patterns.length)
    first = bounds[:-1] + size - 1
    stretches = np.maximum(0, -(-(bounds[1:] - first) // STRETCH))
    row = np.repeat(np.arange(len(first)), stretches)
    at = first[row] + _ranges(np.zeros(len(first), np.int64), stretches) * STRETCH
    stop = np.minimum(at + STRETCH, bounds[1:][row])
    ends, mask = [], np.uint64(len(patterns.shifts) - 1)
    while len(at):
        shift = patterns.shifts[_keys(words, at, block) & mask]
        ends.append(at[shift == 0])
        at = at + np.maximum(shift, 1)
        going = at < stop
        at, stop = at[going], stop[going]
    ends = np.concatenate(ends) if ends else np.zeros(0, np.int64)
    buckets = _bucket(words, ends - size + 1, size)
    low = np.searchsorted(patterns.buckets, buckets, "left")
    count = np.searchsorted(patterns.buckets, buckets, "right") - low
    ends, chosen = np.repeat(ends, count), _ranges(low, count)
    for k in range(size):
        same = words[ends - k] == patterns.words[patterns.starts[chosen] + size - 1 - k]
        ends, chosen = ends[same], chosen[same]
    return ends, chosen


def _lists(rows: np.ndarray, n: int, values: pa.Array) -> pa.Array:
    """``values`` as one list for each of ``n`` rows; ``rows`` says whose each is, ascending."""
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(rows, np.arange(n + 1)).astype(np.int32)), values)


def _passages(groups: list[Patterns], words: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """What is found in each row, as the struct of ``_FOUND``."""
    none = np.zeros(0, np.int64)
    firsts, lasts, holders, items = [none], [none], [none], [none]
    for patterns in groups:
        ends, chosen = search(patterns, words, bounds)
        firsts.append(ends - patterns.length + 1)
        lasts.append(ends)
        row, chosen = np.unique(np.stack([np.searchsorted(bounds, ends, "right") - 1, chosen]), axis=1)
        count = np.diff(patterns.owner_at)[chosen]
        holders.append(np.repeat(row, count))
        items.append(patterns.owners[_ranges(patterns.owner_at[chosen], count)])
    first, last = np.concatenate(firsts), np.concatenate(lasts)
    order = np.argsort(first, kind="stable")
    first, last = first[order], np.maximum.accumulate(last[order])
    row = np.searchsorted(bounds, first, "right") - 1
    new = np.ones(len(first), bool)  # spans that touch are one
    new[1:] = (first[1:] > last[:-1] + 1) | (row[1:] != row[:-1])
    at, row = np.flatnonzero(new), row[new]
    last = last[np.append(at[1:], len(last)) - 1] if len(at) else last
    spans = [pa.array((x - bounds[row]).astype(np.int32)) for x in (first[at], last)]
    holder, item = np.unique(np.stack([np.concatenate(holders), np.concatenate(items)]), axis=1)
    n = len(bounds) - 1
    return pa.StructArray.from_arrays(
        [
            pa.array(np.diff(bounds).astype(np.int64)),
            _lists(row, n, pa.StructArray.from_arrays(spans, ["first", "last"])),
            _lists(holder, n, pa.array(item)),
        ],
        ["n_words", "spans", "items"],
    )


def _scan(groups) -> Column:
    @F.arrow_udf(_FOUND)
    def scan(texts: pa.Array) -> pa.Array:
        found = [_passages(groups.value, x.hashes, x.bounds) for x in batch_words(texts, ALPHANUMERIC)]
        return pa.concat_arrays(found or [_passages([], np.zeros(0, np.uint64), np.zeros(1, np.int64))])

    return scan


def find_passages(
    docs: DataFrame,
    items: DataFrame,
    window: int = 10,
    text_column: str = "text",
    item_column: str = "item_id",
    item_text_column: str = "text",
    result_column: str = "passages",
) -> DataFrame:
    """``docs`` with a struct of the benchmark passages in each whole text.

    Words are runs of ASCII letters, digits and all characters beyond ASCII; A-Z
    count as a-z.  An item's passages are its windows of ``window`` words, or all of
    a shorter item.  The struct holds ``n_words``, ``n_hit`` (words inside any
    passage), ``spans`` (first and last word of each, from 0; those of one block of
    items merged) and ``items`` (ids of the items with a passage here, ascending).
    Null and empty texts have no words; items without words or without an id are
    never found.  A column of ``docs`` named like the result is replaced.
    """
    spark = docs.sparkSession
    items = items.select(F.col(item_column).cast("long").alias("id"), F.col(item_text_column).alias("text"))
    items = items.where("id IS NOT NULL AND text IS NOT NULL")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, -(-total // ITEM_BLOCK_BYTES))

    def scanned(k: int) -> Column:
        block = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == k).toPandas()
        patterns = build_patterns(block["id"].to_numpy(np.int64), pa.array(block["text"], pa.large_string()), window)
        return _scan(spark.sparkContext.broadcast(patterns))(F.col(text_column))

    if blocks == 1:
        docs = docs.withColumn(result_column, scanned(0))
    else:
        row = f"_{result_column}_row"
        docs = stored(docs.drop(result_column).withColumn(row, F.monotonically_increasing_id()), "numbered-documents")
        passes = []
        for k in range(blocks):  # each pass is a job of its own, so that no task holds two blocks
            found = docs.select(row, scanned(k).alias("x"))
            passes.append(stored(found if k == 0 else found.where("size(x.items) > 0"), "passages"))
        united = reduce(DataFrame.union, passes).groupBy(row).agg(
            F.struct(
                F.max("x.n_words").alias("n_words"),
                F.flatten(F.collect_list("x.spans")).alias("spans"),
                F.array_sort(F.array_distinct(F.flatten(F.collect_list("x.items")))).alias("items"),
            ).alias(result_column)
        )
        docs = docs.join(united, row).drop(row)
    found = F.col(result_column)
    hit = F.array_distinct(F.flatten(F.transform(found["spans"], lambda s: F.sequence(s["first"], s["last"]))))
    return docs.withColumn(
        result_column,
        F.struct(found["n_words"].alias("n_words"), F.size(hit).cast("long").alias("n_hit"), found["spans"].alias("spans"), found["items"].alias("items")),
    )
