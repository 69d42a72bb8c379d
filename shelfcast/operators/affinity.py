"""What a store should list next, from factors that stores and products share."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RANK = 16
ITERATIONS = 10
REGULARISATION = 0.1
# How much more a sold product counts than one that isn't.
CONFIDENCE = 10.0
SEED = 42
# Products whose factors reach the executors at once, and stores scored at once in a task.
BLOCK_PRODUCTS = 100_000
BLOCK_STORES = 256


def fit_affinity(sold: DataFrame) -> ALSModel:
    """Factor the (store, product) pairs that sell; both are integer codes."""
    als = ALS(
        userCol="store", itemCol="product", ratingCol="weight", implicitPrefs=True, alpha=CONFIDENCE,
        rank=RANK, maxIter=ITERATIONS, regParam=REGULARISATION, seed=SEED,
    )
    return als.fit(sold.select("store", "product", F.lit(1.0).alias("weight")))


def best_unlisted(stores: DataFrame, products: DataFrame, listed: DataFrame, most: int = 10) -> DataFrame:
    """(store, rank, product, score): the products with the greatest scalar product that a store doesn't list.

    ``stores`` and ``products`` hold ``id`` and ``features``; ``listed`` one row for each store with
    its ``products``.  Products are taken in blocks of bounded size; each gives its own best, and
    the best of those remain.  Ties go to the lower code.
    """
    context = stores.sparkSession.sparkContext
    blocks = max(1, -(-products.count() // BLOCK_PRODUCTS))
    rows = stores.join(listed, stores["id"] == listed["store"]).select("store", "features", "products")
    found = None
    for k in range(blocks):
        own = products.where(F.pmod("id", F.lit(blocks)) == k).orderBy("id").toPandas()
        factors = np.stack(own["features"]).astype(float) if len(own) else np.zeros((0, 1))
        shared = context.broadcast((own["id"].to_numpy(np.int64), factors))

        def best(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            ids, factors = shared.value
            for batch in batches:
                for start in range(0, batch.num_rows if len(ids) else 0, BLOCK_STORES):
                    part = batch.slice(start, BLOCK_STORES)
                    scores = np.stack(part.column(1).to_pylist()).astype(float) @ factors.T
                    for store, own, held in zip(part.column(0).to_pylist(), scores, part.column(2)):
                        own[np.isin(ids, held.values.to_numpy())] = -np.inf
                        first = np.argsort(-own, kind="stable")[:most]
                        first = first[own[first] > -np.inf]
                        columns = [np.full(len(first), store, np.int64), ids[first], own[first]]
                        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["store", "product", "score"])

        part = rows.mapInArrow(best, "store long, product long, score double")
        found = part if found is None else found.unionByName(part)
    place = F.row_number().over(Window.partitionBy("store").orderBy(F.desc("score"), "product"))
    return found.withColumn("rank", place).where(F.col("rank") <= most).select("store", "rank", "product", "score")
