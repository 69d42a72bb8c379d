"""Jobs over whole tables: each reads its tables from a folder and applies one operator."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.decontaminate import find_passages
from shelfcast.llm.fertility import fails_base_rules, judge_texts, learn_bands, measure_texts
from shelfcast.llm.jaccard import near_duplicate_groups
from shelfcast.llm.language import identify_language, learn_languages
from shelfcast.llm.packing import pack_documents
from shelfcast.llm.phrases import mine_phrases
from shelfcast.llm.scoring import score_texts
from shelfcast.llm.sharding import assign_shards, text_size
from shelfcast.llm.stored import delete_at_exit, stored
from shelfcast.llm.toxicity import labelled_documents, learn_chain, score_toxicity
from shelfcast.llm.vectors import near_duplicate_vectors
from shelfcast.llm.warc import read_archives, write_archives
from shelfcast.llm.whitening import fit_whitening, identity_error, whiten
from shelfcast.session import new_work_dir

#: Label columns that the toxicity chain predicts, in this order.
TOXICITY_CHAIN = ["quality", "toxic"]

#: Tokenizer files that judge texts: one that writes characters it lacks as bytes, and one for many languages.
QUALITY_VOCABULARIES = ["piece_bpe_32k.model", "byte_bpe_multi_50k.tiktoken"]


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _remainder(divisor: int) -> F.Column:
    """A fixed split of the documents: the CRC-32 of the id as text, modulo ``divisor``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % divisor


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose four-word shingles overlap by 85 % of their union."""
    return near_duplicate_groups(_table(spark, tables_dir, "documents"), shingle_words=4, percent=85)


def benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of each document inside a benchmark passage of ten words, and the items found."""
    found = find_passages(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"), window=10)
    items = F.col("passages.items")
    return found.select(
        "doc_id",
        F.col("passages.n_words").alias("n_words"),
        F.col("passages.n_hit").alias("n_hit"),
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", F.array_sort(items.cast("array<string>"))), 256).alias("items_sha256"),
        (F.col("passages.n_hit") > 0).alias("contaminated"),
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of each document, learned from two thirds of those with a language."""
    docs = _table(spark, tables_dir, "documents").withColumn("held_out", _remainder(3) == 1)
    found = identify_language(docs, learn_languages(docs.where("NOT held_out")))
    return found.select("doc_id", "held_out", F.col("language.lang").alias("lang_pred"), F.col("language.score").alias("score"), F.col("language.rejected").alias("rejected"))


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place of each document in eight shards of nearly equal bytes."""
    docs = _table(spark, tables_dir, "documents").withColumns(
        {"size": text_size("text"), "text_crc32": F.crc32(F.coalesce("text", F.lit("")).cast("binary"))}
    )
    return assign_shards(docs, 8).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place of each document's tokens in sequences of 2048."""
    return pack_documents(_table(spark, tables_dir, "documents"))


def text_log_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """log10 probability of each document, learned from six sevenths of them."""
    docs = _table(spark, tables_dir, "documents")
    found = score_texts(docs, docs.where(_remainder(7) != 2))
    return found.select("doc_id", (_remainder(7) == 2).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability that each document is toxic, learned from the labelled ones."""
    docs = _table(spark, tables_dir, "documents")
    chain = learn_chain(labelled_documents(docs, _table(spark, tables_dir, "labels"), TOXICITY_CHAIN), TOXICITY_CHAIN)
    found = score_toxicity(docs, chain)
    return found.select(
        "doc_id",
        F.col("toxicity.is_toxic").alias("toxic"),
        F.col("toxicity.toxic").alias("toxic_probability"),
        F.col("toxicity.quality").alias("quality_probability"),
    )


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to WARC archives in the shared work folder and read them back.

    The archives are deleted when the application ends; to keep them, call ``write_archives``.
    """
    folder = new_work_dir(spark, "archives")
    write_archives(_table(spark, tables_dir, "pages"), folder)
    delete_at_exit(spark, folder)
    return read_archives(spark, folder).select(
        F.col("id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of equally labelled embeddings with a cosine of 0.93 or more."""
    return near_duplicate_vectors(_table(spark, tables_dir, "embeddings"), limit=0.93)


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The eight widest whitened components of each embedding, one row for each.

    Entries are first made integers, in steps of 1/1024, so that sums over all rows are exact.
    """
    steps = F.transform("embedding", lambda c: F.when(F.abs(c) < float("inf"), F.floor(c.cast("double") * 1024) + 100_000))
    rows = _table(spark, tables_dir, "embeddings").select("vec_id", steps.alias("embedding"))
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    fitted = fit_whitening(rows, most=8)
    if fitted is None:
        return spark.createDataFrame([], schema)
    whitened = whiten(rows, fitted).where(F.col("whitened").isNotNull())
    n, sums = F.lit(fitted.count).cast("long"), F.lit([int(total) for total in fitted.sums]).cast("array<long>")
    apart = F.zip_with("embedding", sums, lambda x, total: n * x - total)
    deviation = F.aggregate(apart, F.lit(0).cast("long"), lambda total, x: total + x * x)
    explained = F.lit([float(value / fitted.trace) for value in fitted.eigenvalues]).cast("array<double>")
    error = identity_error(whitened)
    return whitened.select("vec_id", deviation.alias("deviation"), F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        n.alias("n"),
        "deviation",
        "whitened",
        F.get(explained, "at").alias("explained"),
        F.lit(error).alias("identity_error"),
    )


def corpus_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 phrases of each language whose words belong together most."""
    return mine_phrases(_table(spark, tables_dir, "documents"), least=30, best=2000)


def document_quality(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Counts of each document and whether to keep it, by length, repetition and tokenizer measures."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    measured = measure_texts(docs, [os.path.join(folder, name) for name in QUALITY_VOCABULARIES]).drop("text")
    measured = stored(measured, "measured-texts")
    counts = [F.col("fertility")[n].alias(n) for n in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    fails = fails_base_rules()
    return judge_texts(measured, learn_bands(measured)).select(
        "doc_id", *counts, fails.alias("base_failed"), (~fails & (F.size("outside") == 0)).alias("kept"), "outside"
    )
