"""Dense integer codes for store and product ids.

Codes are the 0-based rank of an id among the distinct ids of its kind,
sorted as text by code point ('10' before '2').  They enter the model as plain
numbers.  Distinct ids are found with a map-side partial aggregate and ranked
with a distributed global ordinal, so no single task sees all ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.operators.ordinal import global_ordinal
from shelfcast.session import broadcast_if_small
from shelfcast.sources.feeds import PRODUCT, STORE

KINDS = {"store": STORE, "product": PRODUCT}


def fit_codes(sales: DataFrame, column: str) -> DataFrame:
    """(id, code) for every distinct value of ``column``, coded in text order."""
    ids = sales.select(F.col(column).cast("string").alias("id")).distinct()
    return global_ordinal(ids, ["id"], "code")


def id_codes(sales: DataFrame) -> DataFrame:
    """(kind, id, code) for stores and products, fitted in one ordinal pass.

    Ids of both kinds are numbered together in (kind, id) order; a kind's
    codes are then shifted by its first position (two rows, broadcast).
    """
    both = F.array(
        *[F.struct(F.lit(kind).alias("kind"), F.col(col).cast("string").alias("id")) for kind, col in KINDS.items()]
    )
    ids = sales.select(F.inline(both)).distinct()
    ordered = global_ordinal(ids, ["kind", "id"], "_ord")
    firsts = ordered.groupBy("kind").agg(F.min("_ord").alias("_first"))
    return ordered.join(F.broadcast(firsts), ["kind"]).select(
        "kind", "id", (F.col("_ord") - F.col("_first")).alias("code")
    )


def codes_of(codes: DataFrame, kind: str) -> DataFrame:
    """(id, code) of one kind from an ``id_codes`` table."""
    return codes.where(F.col("kind") == kind).select("id", "code")


def apply_codes(
    df: DataFrame,
    codes: DataFrame,
    column: str,
    code_column: str,
) -> DataFrame:
    """Add ``code_column``: the fitted code of ``column``; an unseen id fails the job.

    The code table is broadcast when its row count is within the broadcast
    bound, otherwise joined with a shuffle.
    """
    table = broadcast_if_small(codes.select(F.col("id").alias("_id"), F.col("code").alias("_code")))
    joined = df.join(table, F.col(column).cast("string") == F.col("_id"), "left")
    checked = F.when(
        F.col("_code").isNull(),
        F.raise_error(F.concat(F.lit(f"{column} has no fitted code: "), F.col(column).cast("string"))),
    ).otherwise(F.col("_code"))
    return joined.withColumn(code_column, checked.cast("long")).drop("_id", "_code")
