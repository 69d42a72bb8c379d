"""Phrases whose words occur together far more often than apart.

Words are numbered by frequency, so the common pairs lie in few tiles of the table of
all pairs.  A well filled tile is counted by direct addressing; what lies elsewhere is
sorted and counted in coordinate form.  Pairs that turn out frequent are numbered anew
and combined in the same way: with a word into three, with another pair into four.

Only the first numbers and a filter of fixed size reach every executor.  The filter may
let rare pairs through, but never loses a frequent one, so all counts are exact.  Words
are told apart by 64-bit hashes.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from shelfcast.llm.stored import stored
from shelfcast.llm.words import SLICE_BYTES, batch_words, mix

#: Numbered words or pairs, and the side of a tile.
NUMBERED = 1 << 16
TILE = 1 << 10
#: A tile with at least one pair for this many cells is counted by direct addressing.
CELLS_A_PAIR = 8
#: Pairs, and different words, that a task gathers before it hands their counts on.
GATHERED = 1 << 20
GATHERED_WORDS = 1 << 19
#: Bits of the filter: 16 MB.
FILTER_BITS = 27

_ENDS = b".,;:!?\n\x0b\x0c\r"
_END = re.compile("[.,;:!?\n-\r]")
_WORD = np.array([b not in {*_ENDS, *b" \t"} for b in range(256)])
_IS_END = np.array([b in _ENDS for b in range(256)])
_STEP = np.uint64(0x9E3779B97F4A7C15)


class _Known(NamedTuple):
    """The frequent words or pairs: the keys of the first ones, sorted and by number, and a filter for all."""

    keys: np.ndarray
    numbers: np.ndarray
    by_number: np.ndarray
    bits: np.ndarray

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        at = keys >> np.uint64(64 - FILTER_BITS)
        return (self.bits[at >> np.uint64(6)] >> (at & np.uint64(63)) & np.uint64(1)).astype(bool)

    def number(self, keys: np.ndarray) -> np.ndarray:
        """Numbers of the keys, -1 without one."""
        if not len(self.keys):
            return np.full(len(keys), -1)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.numbers[at], -1)


def _joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return mix(left * _STEP + right)


class _Run(NamedTuple):
    langs: list[str]
    rows: np.ndarray  # row of each word
    keys: np.ndarray  # hash of each word and its language
    follows: np.ndarray  # whether the next word belongs to the same piece
    text: bytes
    starts: np.ndarray
    ends: np.ndarray


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[_Run]:
    """The words of (text, lang) rows; long texts are read in stretches that end with a piece."""
    for batch in batches:
        texts, langs = [], []
        for text, lang in zip(batch.column(0), batch.column(1).to_pylist()):
            text, start = text.as_py() or "", 0
            while len(text) - start > SLICE_BYTES:
                end = _END.search(text, start + SLICE_BYTES)
                if end is None:
                    break
                texts.append(text[start : end.end()])
                langs.append(lang)
                start = end.end()
            texts.append(text[start:])
            langs.append(lang)
        seeds = {lang: int.from_bytes(blake2b(lang.encode(), digest_size=8).digest()) for lang in set(langs)}
        for words in batch_words(pa.array(texts, pa.large_string()), _WORD):
            own = langs[words.first : words.first + words.rows]
            rows = np.repeat(np.arange(words.rows), np.diff(words.bounds))
            keys = mix(words.hashes + np.array([seeds[lang] for lang in own], np.uint64)[rows])
            ended = np.zeros(len(words.data) + 1, np.int64)
            np.cumsum(_IS_END[words.data], out=ended[1:])
            follows = np.zeros(len(keys), bool)
            follows[:-1] = (rows[1:] == rows[:-1]) & (ended[words.starts[1:]] == ended[words.ends[:-1]])
            yield _Run(own, rows, keys, follows, words.data.tobytes(), words.starts, words.ends)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[int, int] = {}
    words: dict[int, tuple[str, str]] = {}

    def out() -> pa.RecordBatch:
        langs, texts = zip(*(words[key] for key in counts), strict=True)
        keys = np.fromiter(counts, np.uint64, len(counts)).view(np.int64)
        columns = [pa.array(langs, pa.string()), pa.array(texts, pa.string()), pa.array(keys), pa.array(counts.values(), pa.int64())]
        return pa.RecordBatch.from_arrays(columns, ["lang", "phrase", "key", "n"])

    for run in _runs(batches):
        keys, first, n = np.unique(run.keys, return_index=True, return_counts=True)
        for key, at, k in zip(keys.tolist(), first.tolist(), n.tolist(), strict=True):
            if key in counts:
                counts[key] += k
            else:
                counts[key] = k
                words[key] = run.langs[run.rows[at]], run.text[run.starts[at] : run.ends[at]].decode()
        if len(counts) > GATHERED_WORDS:
            yield out()
            counts.clear()
            words.clear()
    if counts:
        yield out()


def count_pairs(left: np.ndarray, right: np.ndarray, lefts: _Known, rights: _Known) -> list[tuple[np.ndarray, ...]]:
    """(left, right, count) arrays of all different pairs, well filled tiles first."""
    out = []
    i, j = lefts.number(left), rights.number(right)
    tiles = np.where((i >= 0) & (j >= 0), i // TILE * NUMBERED + j // TILE, -1)
    numbers, sizes = np.unique(tiles, return_counts=True)
    for tile in numbers[(numbers >= 0) & (sizes * CELLS_A_PAIR >= TILE * TILE)]:
        own = tiles == tile
        cells = np.bincount(i[own] % TILE * TILE + j[own] % TILE)
        filled = np.flatnonzero(cells)
        first = tile // NUMBERED * TILE, tile % NUMBERED * TILE
        out.append((lefts.by_number[first[0] + filled // TILE], rights.by_number[first[1] + filled % TILE], cells[filled]))
        tiles[own] = -2
    rest = tiles != -2
    left, right = left[rest], right[rest]
    _, at, n = np.unique(_joined(left, right), return_index=True, return_counts=True)
    return [*out, (left[at], right[at], n)]


_COUNTED = "size int, left long, right long, n long"


def _count_phrases(words, pairs=None):
    """Counts of two words, or with frequent ``pairs`` of three and four."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = words.value
        known_pairs = pairs.value if pairs is not None else None
        gathered: dict[int, list] = {}

        def out(size: int) -> Iterator[pa.RecordBatch]:
            left, right = (np.concatenate(x) for x in zip(*gathered.pop(size), strict=True))
            for a, b, n in count_pairs(left, right, known if size == 2 else known_pairs, known_pairs if size == 4 else known):
                columns = [np.full(len(n), size, np.int32), a.view(np.int64), b.view(np.int64), n.astype(np.int64)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["size", "left", "right", "n"])

        for own in _runs(batches):
            keys = own.keys
            frequent = known.may_hold(keys)
            found = np.flatnonzero(own.follows[:-1] & frequent[:-1] & frequent[1:]) if len(keys) else np.zeros(0, np.int64)
            new = {2: (keys[found], keys[found + 1])}
            if known_pairs is not None:
                pair = np.zeros(len(keys) + 3, np.uint64)
                pair[found] = _joined(*new[2])
                held = np.zeros(len(pair), bool)
                held[found] = known_pairs.may_hold(pair[found])
                three = np.flatnonzero(held[:-1] & held[1:])
                four = three[held[three + 2]]
                new = {3: (pair[three], keys[three + 2]), 4: (pair[four], pair[four + 2])}
            for size, both in new.items():
                gathered.setdefault(size, []).append(both)
                if sum(len(x[0]) for x in gathered[size]) >= GATHERED:
                    yield from out(size)
        for size in list(gathered):
            yield from out(size)

    return run


def _known(frequent: DataFrame) -> _Known:
    """What executors need of the frequent words or pairs (``key``, ``n``), in bounded size."""
    first = frequent.orderBy(F.desc("n"), "key").select("key").limit(NUMBERED).toPandas()["key"].to_numpy(np.int64).view(np.uint64)
    place = F.shiftrightunsigned("key", 64 - FILTER_BITS)
    bit = F.expr(f"shiftleft(1L, cast(shiftrightunsigned(key, {64 - FILTER_BITS}) & 63 AS int))")
    held = frequent.groupBy(F.shiftright(place, 6).alias("at")).agg(F.bit_or(bit).alias("bits")).toPandas()
    bits = np.zeros(1 << (FILTER_BITS - 6), np.uint64)
    bits[held["at"].to_numpy(np.int64)] = held["bits"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(first)
    return _Known(first[order], order, first, bits)


@F.arrow_udf(LongType())
def _pair_key(left: pa.Array, right: pa.Array) -> pa.Array:
    return pa.array(_joined(*(x.to_numpy().view(np.uint64) for x in (left, right))).view(np.int64))


def frequent_phrases(docs: DataFrame, least: int, text_column: str = "text", lang_column: str = "lang") -> tuple[DataFrame, DataFrame]:
    """(lang, phrase, size, n) of all phrases of one to four words with ``n >= least``, and (lang, words) in all."""
    context = docs.sparkSession.sparkContext
    texts = docs.select(F.col(text_column).cast("string"), F.coalesce(F.col(lang_column).cast("string"), F.lit("und")))
    counted = texts.mapInArrow(_count_words, "lang string, phrase string, key long, n long")
    words = stored(counted.groupBy("lang", "phrase", "key").agg(F.sum("n").alias("n")), "words")
    frequent = words.where(F.col("n") >= least)
    known = context.broadcast(_known(frequent))

    def counts(run) -> DataFrame:
        found = texts.mapInArrow(run, _COUNTED).groupBy("size", "left", "right").agg(F.sum("n").alias("n"))
        return found.where(F.col("n") >= least)

    def spelled(found: DataFrame, left: DataFrame, right: DataFrame) -> DataFrame:
        """The counted phrases with their language and text."""
        return (
            found.join(left.select(F.col("key").alias("left"), "lang", F.col("phrase").alias("_first")), "left")
            .join(right.select(F.col("key").alias("right"), F.col("phrase").alias("_rest")), "right")
            .withColumn("phrase", F.concat_ws(" ", "_first", "_rest"))
        )

    two = spelled(counts(_count_phrases(known)), frequent, frequent)
    pairs = stored(two.select("lang", "phrase", _pair_key("left", "right").alias("key"), "n"), "pairs")
    longer = stored(counts(_count_phrases(known, context.broadcast(_known(pairs)))), "longer-phrases")
    parts = [
        frequent.withColumn("size", F.lit(1)),
        pairs.withColumn("size", F.lit(2)),
        spelled(longer.where("size = 3"), pairs, frequent),
        spelled(longer.where("size = 4"), pairs, pairs),
    ]
    phrases = [part.select("lang", "phrase", "size", "n") for part in parts]
    totals = words.groupBy("lang").agg(F.sum("n").alias("words"))
    return stored(phrases[0].unionByName(phrases[1]).unionByName(phrases[2]).unionByName(phrases[3]), "phrases"), totals


def _part(words: Column, first: int | Column, size: int | Column) -> Column:
    return F.array_join(F.slice(words, first, size), " ")


def mine_phrases(
    docs: DataFrame,
    least: int = 30,
    best: int = 2000,
    covered_percent: int = 80,
    text_column: str = "text",
    lang_column: str = "lang",
) -> DataFrame:
    """The ``best`` phrases of two to four words of each language, with their counts and rank.

    Texts are cut into pieces at ``.,;:!?`` and line ends, and pieces into words at spaces
    and tabs; A-Z count as a-z, and a null language as ``und``.  A phrase that occurs ``a``
    times scores ``floor(2000000 * a / (l + r))``, where ``l`` and ``r`` count its first
    words and the rest, at the cut where that is least.  Phrases with fewer than ``least``
    occurrences are left out, and so are those inside a longer one with ``covered_percent``
    of theirs.  Returns lang, rank, phrase, a, l, r, n (words of the language) and score;
    nothing for null and empty texts.
    """
    phrases, totals = frequent_phrases(docs, least, text_column, lang_column)
    words = F.split("phrase", " ")
    candidates = phrases.where("size > 1").withColumn("_words", words)
    cuts = candidates.select("lang", "phrase", "size", F.col("n").alias("a"), "_words", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    cuts = cuts.select(
        "lang", "phrase", "a", "k",
        _part(F.col("_words"), 1, F.col("k")).alias("_first"),
        _part(F.col("_words"), F.col("k") + 1, F.col("size") - F.col("k")).alias("_rest"),
    )
    for part, name in (("_first", "l"), ("_rest", "r")):
        cuts = cuts.join(phrases.select("lang", F.col("phrase").alias(part), F.col("n").alias(name)), ["lang", part])
    wide = "decimal(30,0)"
    score = F.expr(f"cast(2000000 AS {wide}) * cast(a AS decimal(19,0)) div (cast(l AS {wide}) + cast(r AS {wide}))").cast("long")
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("_cut"))

    inner = candidates.where("size > 2").select(
        "lang", "n", "size", "_words", F.explode(F.sequence(F.lit(2), F.col("size") - 1)).alias("_size")
    ).select("lang", "n", "_size", "_words", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("_size") + 1)).alias("_at"))
    longest = inner.groupBy("lang", _part(F.col("_words"), F.col("_at"), F.col("_size")).alias("phrase")).agg(F.max("n").alias("_longer"))
    covered = F.col("_longer").cast("decimal(19,0)") * 100 >= F.col("a").cast("decimal(19,0)") * covered_percent
    left = scored.join(longest, ["lang", "phrase"], "left").where(~F.coalesce(covered, F.lit(False)))

    order = Window.partitionBy("lang").orderBy(F.desc("_cut.score"), F.desc("a"), "phrase")
    ranked = left.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    return ranked.join(totals, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "_cut.l", "_cut.r", F.col("words").alias("n"), "_cut.score"
    )
