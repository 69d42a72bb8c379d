"""Language of texts: the nearest of several centroids per language, by cosine.

A text is a vector of hashed three-byte runs of its letters, weighted by TF-IDF
and of length one.  Document frequencies come from all labelled texts.  Centroids
are clustered, a few for each language, on a sample of bounded size.  A text too
far from its nearest centroid is rejected.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.words import LETTERS, slices, text_buffers

GRAMS = 4096
ROWS = 256
CENTROIDS = 3
#: Labelled texts that centroids are fitted on: for each language, and in all.  Many
#: languages have fewer texts each, but at least one; ``SAMPLE`` languages can be learned.
SAMPLE_PER_LANGUAGE = 500
SAMPLE = 8000
#: A text is rejected when its cosine is below this share of what is usual for its
#: centroid's own texts (their lowest hundredth).
NEAR_ENOUGH = 0.5
#: Runs from which on a text is expected to look like its language as a whole.
FULL_LENGTH = 300

# Bytes of letters keep their lower-case value, everything else is a space.
_FOLD = bytes(b if LETTERS[b] else 0x20 for b in bytes(range(256)).lower())


class Model(NamedTuple):
    languages: list[str]
    weights: np.ndarray  # inverse document frequency of each run
    centroids: np.ndarray  # centroids x GRAMS, each of length one
    owners: np.ndarray  # language of each centroid
    usual: np.ndarray  # lowest usual cosine of each centroid's own texts


def gram_counts(texts: pa.Array) -> Iterator[np.ndarray]:
    """Counts of hashed three-byte runs, a row for each text; texts start and end with a space."""
    data, offsets = text_buffers(texts)
    for start, end in slices(offsets):
        for first in range(start, end, ROWS):
            last = min(first + ROWS, end)
            raw = data[offsets[first] : offsets[last]].tobytes().translate(_FOLD)
            x = np.frombuffer(raw, np.uint8).astype(np.uint32)
            rows = offsets[first : last + 1] - offsets[first]
            if len(x) < 3:
                yield np.zeros((last - first, GRAMS))
                continue
            gram = ((x[:-2] * np.uint32(66049) + x[1:-1] * np.uint32(257) + x[2:]) * np.uint32(2654435761)) >> np.uint32(20)
            # Two spaces in a row say nothing, and keep runs from joining two texts.
            space = x == 0x20
            kept = ~((space[:-2] & space[1:-1]) | (space[1:-1] & space[2:]))
            row = np.repeat(np.arange(last - first, dtype=np.int64) * GRAMS, np.diff(rows))[:-2]
            yield np.bincount(row[kept] + gram[kept], minlength=(last - first) * GRAMS).reshape(-1, GRAMS)


def _vectors(counts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    x = np.sqrt(counts, dtype=np.float32) * weights
    return x / np.maximum(np.sqrt((x * x).sum(axis=1, keepdims=True)), 1e-9)


def _document_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held, texts = np.zeros(GRAMS, np.int64), 0
    for batch in batches:
        for counts in gram_counts(batch.column(0)):
            held += (counts > 0).sum(axis=0)
            texts += len(counts)
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(GRAMS + 1)), pa.array(np.append(held, texts))], ["gram", "n"])


def _sample_vectors(weights: np.ndarray) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for_all = [c for counts in gram_counts(batch.column(0)) for c in _vectors(counts, weights)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([x.astype(np.float16).tobytes() for x in for_all], pa.binary()), batch.column(1)], ["vector", "lang"]
            )

    return run


def cluster(vectors: np.ndarray, k: int, steps: int = 10) -> tuple[np.ndarray, np.ndarray]:
    """Centroids of length one, and each vector's centroid; starts far apart and is repeatable."""
    chosen = [int(np.argmax(vectors @ vectors.mean(axis=0)))]
    while len(chosen) < min(k, len(vectors)):
        chosen.append(int(np.argmin((vectors @ vectors[chosen].T).max(axis=1))))
    centroids = vectors[chosen]
    for _ in range(steps):
        own = np.argmax(vectors @ centroids.T, axis=1)
        kept = [vectors[own == c].sum(axis=0) for c in np.unique(own)]
        centroids = np.array([x / max(np.linalg.norm(x), 1e-9) for x in kept], np.float32)
    return centroids, np.argmax(vectors @ centroids.T, axis=1)


def _padded(text: str) -> Column:
    return F.concat(F.lit(" "), F.col(text), F.lit(" "))


def learn_languages(labelled: DataFrame, text_column: str = "text", lang_column: str = "lang") -> Model:
    """Fit centroids to labelled texts; rows without text or language are left out.

    ``SAMPLE_PER_LANGUAGE`` and ``SAMPLE`` bound the texts that centroids are fitted on.
    Texts are drawn by their hash, each once however often it is repeated, and always
    the first by hash of each language.
    """
    rows = labelled.select(_padded(text_column).alias("text"), F.col(lang_column).alias("lang"))
    rows = rows.where("text IS NOT NULL AND lang IS NOT NULL")
    held = np.zeros(GRAMS + 1)
    for gram, n in rows.select("text").mapInArrow(_document_frequencies, "gram bigint, n bigint").groupBy("gram").agg(F.sum("n")).collect():
        held[gram] = n
    weights = (np.log((1 + held[-1]) / (1 + held[:-1])) + 0.1).astype(np.float32)
    place = F.shiftrightunsigned(F.xxhash64("text"), 1) / F.lit(2.0**63)
    sizes = rows.groupBy("lang").agg(F.count(F.lit(1)).alias("n"), F.min(place).alias("first"))
    counts = sizes.orderBy(F.desc("n"), "lang").limit(SAMPLE).collect()
    languages = sorted(x["lang"] for x in counts)
    model = Model(languages, weights, np.zeros((0, GRAMS), np.float32), np.zeros(0, np.int64), np.zeros(0))
    if not languages:
        return model
    each = min(SAMPLE_PER_LANGUAGE, SAMPLE // len(languages))
    up_to = labelled.sparkSession.createDataFrame([(x["lang"], max(x["first"], each / x["n"])) for x in counts], "lang string, up_to double")
    drawn = rows.withColumn("place", place).join(F.broadcast(up_to), "lang").where("place <= up_to")
    drawn = drawn.groupBy("lang", "place").agg(F.first("text").alias("text")).select("text", "lang")
    sample = drawn.mapInArrow(_sample_vectors(weights), "vector binary, lang string").orderBy("lang", "vector").toPandas()
    centroids, owners, usual = [], [], []
    for k, lang in enumerate(languages):
        own = sample["vector"][sample["lang"] == lang]
        if not len(own):
            continue
        vectors = np.stack([np.frombuffer(x, np.float16) for x in own]).astype(np.float32)
        found, at = cluster(vectors, CENTROIDS)
        near = (vectors * found[at]).sum(axis=1)
        centroids.append(found)
        owners += [k] * len(found)
        usual += [float(np.quantile(near[at == c], 0.01)) if (at == c).any() else 0.0 for c in range(len(found))]
    return model._replace(centroids=np.concatenate(centroids), owners=np.array(owners), usual=np.array(usual)) if centroids else model


def identify_language(docs: DataFrame, model: Model, text_column: str = "text", result_column: str = "language") -> DataFrame:
    """``docs`` with a struct (lang, score, rejected) for each whole text.

    ``score`` is the cosine with the nearest centroid, 0 to 1.  A text that is null
    or has no letter is ``und`` with score 0 and rejected; others get the nearest
    language and are rejected when they lie far from all centroids, with allowance
    for short texts.  A model that learned no language gives ``und`` throughout.  A
    column named like the result is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang: string, score: double, rejected: boolean>")
    def nearest(texts: pa.Array) -> pa.Array:
        m = shared.value
        lang, score, rejected = [], [], []
        for counts in gram_counts(texts):
            near = _vectors(counts, m.weights) @ m.centroids.T
            at = near.argmax(axis=1)
            cosine = np.clip(near[np.arange(len(at)), at].astype(float), 0, 1)
            length = np.sqrt(np.minimum(1, counts.sum(axis=1) / FULL_LENGTH))
            lang += [m.languages[k] for k in m.owners[at]]
            score.append(cosine)
            rejected.append((cosine < NEAR_ENOUGH * length * m.usual[at]) | (cosine == 0))
        return pa.StructArray.from_arrays(
            [pa.array(lang, pa.string()), pa.array(np.concatenate([[], *score])), pa.array(np.concatenate([np.zeros(0, bool), *rejected]))],
            ["lang", "score", "rejected"],
        )

    unknown = F.struct(F.lit("und").alias("lang"), F.lit(0.0).alias("score"), F.lit(True).alias("rejected"))
    if not len(model.centroids):
        return docs.withColumn(result_column, unknown)
    has_letter = F.coalesce(F.col(text_column).rlike(r"\p{L}"), F.lit(False))
    return docs.withColumn(result_column, F.when(has_letter, nearest(_padded(text_column))).otherwise(unknown))
