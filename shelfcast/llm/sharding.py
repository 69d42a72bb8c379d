"""Shards of nearly equal size: ranges of a key between sampled splitters.

Records are ordered by a hash of their text.  A size-weighted sample of the keys
gives splitters that cut the order into many ranges of about equal bytes.  Exact
sums then show the overfull ranges.  These are subdivided: a text whose copies are the
cause gets ranges of its own, which stay together, and the other texts are cut by another
hash.  The ranges are dealt to the shards, largest first, each to the shard that is emptiest.
"""

from __future__ import annotations

import heapq
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.llm.stored import stored

RANGES_PER_SHARD = 256
#: Bytes that a range should not exceed, while there are no more than MOST_RANGES.
RANGE_BYTES = 64_000_000
MOST_RANGES = 500_000
SAMPLES_PER_RANGE = 8


def text_size(text_column: str) -> F.Column:
    """UTF-8 bytes of a text plus 1; a null text counts as empty."""
    return (F.coalesce(F.octet_length(text_column), F.lit(0)) + 1).cast("long")


def weighted_splitters(keys: DataFrame, total: int, ranges: int, samples: int = SAMPLES_PER_RANGE) -> np.ndarray:
    """Splitters of ``keys`` (key, tie, size) into ``ranges`` of about equal size.

    They are quantiles of a sample in which a record is as likely as it is large.
    """
    step = max(1.0, total / (ranges * samples))
    chance = F.pmod(F.xxhash64("key", "tie"), F.lit(1 << 30)) / float(1 << 30)
    drawn = keys.select("key", F.floor(F.col("size") / step + chance).alias("times")).where("times > 0")
    sample = drawn.groupBy("key").agg(F.sum("times").alias("times")).toPandas().sort_values("key")
    weight = np.cumsum(sample["times"].to_numpy(np.float64))
    if not len(weight):
        return np.zeros(0, np.int64)
    at = np.searchsorted(weight, weight[-1] * np.arange(1, ranges) / ranges)
    return np.unique(sample["key"].to_numpy(np.int64)[np.minimum(at, len(weight) - 1)])


def assign_shards(docs: DataFrame, shards: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0 in each shard).

    Equal texts share a shard, but for a text whose copies alone hold more than a shard's
    share of the bytes; a null text counts as an empty one.  The shards' bytes differ by
    no more than the smaller ranges hold, far below a thousandth of a shard in a large
    table.  The result depends on ids and texts alone.  Null ids and texts and any other
    columns are allowed; columns named ``shard`` or ``slot`` are replaced.
    """
    spark = docs.sparkSession
    docs = docs.drop("shard", "slot")
    plain = [f"column_{k}" for k in range(len(docs.columns))]
    text = F.coalesce(text_column, F.lit(""))
    keyed = docs.select("*", F.xxhash64(text), F.xxhash64(id_column, F.lit("tie")), text_size(text_column)).toDF(*plain, "key", "tie", "size")
    keys = stored(keyed.select("key", "tie", "size"), "shard-keys")
    total = keys.agg(F.sum("size")).first()[0] or 0
    ranges = min(max(shards * RANGES_PER_SHARD, total // RANGE_BYTES), MOST_RANGES)
    splitters = spark.sparkContext.broadcast(weighted_splitters(keys, total, ranges))

    @F.arrow_udf("int")
    def range_of(keys: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(splitters.value, keys.to_numpy(), "right").astype(np.int32))

    # Half a shard can still be balanced; beyond that, and beyond what one task should sort, a range is cut.
    most = max(1, min(total // (2 * shards), 2 * max(RANGE_BYTES, total // ranges)))
    sums = keys.groupBy(range_of("key").alias("range")).agg(F.sum("size").alias("bytes"))
    overfull = {x["range"]: x["bytes"] for x in sums.where(F.col("bytes") > most).collect()}
    inside = keys.withColumn("range", range_of("key")).join(F.broadcast(spark.createDataFrame([(k,) for k in overfull], "range int")), "range")
    texts = inside.groupBy("range", "key").agg(F.sum("size").alias("bytes")).where(F.col("bytes") > most)
    large, own_ranges = {}, []
    for number, x in enumerate(texts.orderBy("key").collect(), 1):  # at most total / most texts
        large[-number] = x["bytes"]
        own_ranges.append((x["key"], -number, -(-4 * x["bytes"] // most)))
        overfull[x["range"]] -= x["bytes"]
    own_ranges = F.broadcast(spark.createDataFrame(own_ranges, "key long, own int, own_cuts long"))
    cuts = F.broadcast(spark.createDataFrame([(k, -(-4 * b // most)) for k, b in overfull.items() if b > most], "range int, cuts long"))

    def placed(df: DataFrame) -> DataFrame:
        df = df.withColumn("range", range_of("key")).join(cuts, "range", "left").join(own_ranges, "key", "left")
        cut = F.coalesce(F.expr("pmod(tie, own_cuts)"), F.expr("pmod(xxhash64(key), cuts)"), F.lit(0)).cast("long")
        return df.withColumns({"range": F.coalesce("own", "range"), "cut": cut}).drop("own", "own_cuts", "cuts")

    parts = placed(keys).groupBy("range", "cut").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    together = defaultdict(list)
    for x in parts.collect():  # about 2 * ranges at most
        whole = large.get(x["range"], total) * shards <= total
        together[x["range"], -1 if whole else x["cut"]].append(x)
    sizes = {unit: sum(x["bytes"] for x in held) for unit, held in together.items()}
    fill, slots, starts = [(0, shard) for shard in range(shards)], [0] * shards, []
    for unit in sorted(together, key=lambda unit: (-sizes[unit], unit)):
        size, shard = fill[0]
        heapq.heapreplace(fill, (size + sizes[unit], shard))
        for x in sorted(together[unit], key=lambda x: x["cut"]):
            starts.append((x["range"], x["cut"], shard, slots[shard]))
            slots[shard] += x["rows"]
    starts = spark.createDataFrame(starts, "range int, cut long, shard int, start long")
    order = Window.partitionBy("range", "cut").orderBy("key", "tie", "size")
    return (
        placed(keyed)
        .withColumn("rank", F.row_number().over(order))
        .join(F.broadcast(starts), ["range", "cut"])
        .select(*(F.col(k).alias(name) for k, name in zip(plain, docs.columns, strict=True)), "shard", (F.col("start") + F.col("rank") - 1).alias("slot"))
    )
