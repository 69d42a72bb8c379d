"""The corpus pipeline: raw documents to packed training sequences.

Each stage takes the documents that the one before it kept, writes its result in
the shared work folder, and hands that on.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.decontaminate import find_passages
from shelfcast.llm.jaccard import near_duplicate_groups
from shelfcast.llm.jobs import TOXICITY_CHAIN
from shelfcast.llm.language import identify_language, learn_languages
from shelfcast.llm.packing import pack_documents
from shelfcast.llm.stored import stored, stored_alone
from shelfcast.llm.toxicity import labelled_documents, learn_chain, score_toxicity


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose text lies near a language of the corpus."""
    found = identify_language(docs, learn_languages(docs), result_column="_language")
    return found.where("NOT _language.rejected").select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity chain, learned from the labelled ones, doesn't call toxic."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    chain = learn_chain(labelled_documents(docs, labels, TOXICITY_CHAIN), TOXICITY_CHAIN)
    found = score_toxicity(docs, chain, result_column="_toxicity")
    return found.where("NOT _toxicity.is_toxic").select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group of near duplicates (five words, 80 %), that with the smallest id.

    Rows are told apart by a key of their own, since ids may be null or repeated.
    """
    keyed = stored(docs.withColumn("_row", F.monotonically_increasing_id()), "keyed-documents")
    groups = near_duplicate_groups(keyed, "_row", shingle_words=5, percent=80)
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row")).getField("_row")
    kept = groups.join(keyed.select("_row", "doc_id"), "_row").groupBy("component_id").agg(first.alias("_row"))
    return keyed.join(kept, "_row", "left_semi").select(docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without any ten consecutive words of a benchmark item."""
    items = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return find_passages(docs, items, result_column="_passages").where("_passages.n_hit = 0").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of the documents and their places in sequences of 2048.

    ``shelfcast.llm.packing.token_sequences`` joins them to whole sequences.
    """
    return pack_documents(docs, with_ids=True)


STAGES = [
    ("language", keep_known_languages),
    ("toxicity", drop_toxic),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark passages", drop_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table of ``sf_dir``; write the result elsewhere to keep it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored_alone(spark, partial(stage, spark, docs, sf_dir), f"stage-{name.replace(' ', '-')}")
    return docs
