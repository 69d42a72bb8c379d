"""Toxicity categories of texts: a chain of linear models over the words present.

The models run in a fixed order.  Each sees the words of the text and what the
earlier models said about it.  In training, those earlier probabilities come from
models that didn't see the text (out of fold), so later models learn how far to
trust them.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.words import LETTERS, batch_words
from shelfcast.session import broadcast_if_small

#: Labelled texts that the models are fitted on at most.
SAMPLE = 12_000
FOLDS = 3
#: Words that a model looks at: those that tell its classes apart best.
FEATURES = 256
LEAST_TEXTS = 3
LEAST_EVIDENCE = 4.0


class Link(NamedTuple):
    """One category's model."""

    category: str
    words: np.ndarray  # sorted word hashes
    weights: np.ndarray  # of the words, the earlier categories' log-odds, and the bias
    threshold: float


def _short(hashes: np.ndarray) -> np.ndarray:
    """The upper half of word hashes; enough to tell the words of a sample apart."""
    return (hashes >> np.uint64(32)).astype(np.uint32)


def _present(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct words of each text."""
    for batch in batches:
        for words in batch_words(batch.column(0), LETTERS):
            hashes = _short(words.hashes)
            own = [np.unique(hashes[a:b]).tobytes() for a, b in zip(words.bounds[:-1], words.bounds[1:], strict=True)]
            labels = batch.column(1).slice(words.first, words.rows)
            yield pa.RecordBatch.from_arrays([pa.array(own, pa.binary()), labels], ["words", "labels"])


def _telling_words(code: np.ndarray, row: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Words whose share of positive texts is furthest from the overall share, in standard errors."""
    texts = np.bincount(code)
    positive = np.bincount(code, weights=y[row])
    share = y.mean()
    evidence = np.abs(positive - texts * share) / np.sqrt(np.maximum(texts * share * (1 - share), 1e-9))
    evidence[texts < LEAST_TEXTS] = 0
    best = np.argsort(-evidence, kind="stable")[:FEATURES]
    return np.sort(best[evidence[best] >= LEAST_EVIDENCE])


def _matrix(code: np.ndarray, row: np.ndarray, chosen: np.ndarray, earlier: np.ndarray) -> np.ndarray:
    """A row for each text: which of the ``chosen`` words it has, what earlier models said, and 1."""
    x = np.zeros((len(earlier), len(chosen) + earlier.shape[1] + 1), np.float32)
    column = np.full(max(code.max(initial=0), chosen.max(initial=0)) + 1, -1)
    column[chosen] = np.arange(len(chosen))
    at = column[code]
    x[row[at >= 0], at[at >= 0]] = 1
    x[:, len(chosen) : -1] = earlier
    x[:, -1] = 1
    return x


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 0.3, steps: int = 25) -> np.ndarray:
    """Weights of a logistic regression by Newton's method; the last column is the bias."""
    w = np.zeros(x.shape[1])
    ridge = np.full(len(w), penalty)
    ridge[-1] = 1e-3
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        curve = (x * (p * (1 - p)).astype(x.dtype)[:, None]).T @ x
        step = np.linalg.solve(curve + np.diag(ridge), (y - p) @ x - ridge * w)
        w += step
        if np.abs(step).max() < 1e-4:
            break
    return w


def _log_odds(x: np.ndarray, w: np.ndarray) -> np.ndarray:
    return np.clip(x @ w, -12, 12)


def _best_threshold(odds: np.ndarray, y: np.ndarray) -> float:
    """Log-odds from which on calling a text positive gives the best F1."""
    order = np.argsort(-odds, kind="stable")
    hits = np.cumsum(y[order])
    f1 = 2 * hits / (np.arange(1, len(y) + 1) + max(1.0, y.sum()))
    last = np.append(np.diff(odds[order]) != 0, True)
    at = int(np.argmax(np.where(last, f1, 0)))
    below = odds[order][at + 1] if at + 1 < len(y) else odds[order][at] - 1
    return float((odds[order][at] + below) / 2)


def learn_chain(labelled: DataFrame, categories: list[str], text_column: str = "text") -> list[Link]:
    """Fit one model for each category, in the order given, to 0/1 label columns.

    Rows without text or with a null label are left out.  At most ``SAMPLE`` texts
    are used, drawn by a hash of the text.  A category whose texts all have one label
    gives a model that always says so.
    """
    rows = labelled.select(F.col(text_column).alias("text"), F.array(*(F.col(c).cast("int") for c in categories)).alias("labels"))
    rows = rows.where("text IS NOT NULL").where(~F.exists("labels", lambda x: x.isNull()))
    share = SAMPLE / max(1, rows.count())
    drawn = rows.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share * 1_000_000).limit(2 * SAMPLE)
    sample = drawn.mapInArrow(_present, "words binary, labels array<int>").toPandas()
    labels = np.array(sample.pop("labels").tolist(), float).reshape(-1, len(categories))
    sets = [np.frombuffer(x, np.uint32) for x in sample.pop("words")]
    # Equal texts share a fold: it follows from the words present.
    fold = np.array([int(np.bitwise_xor.reduce(x) % FOLDS) if len(x) else 0 for x in sets], np.int64)
    row = np.repeat(np.arange(len(sets), dtype=np.int32), [len(x) for x in sets])
    words, code, texts = np.unique(np.concatenate([np.zeros(0, np.uint32), *sets]), return_inverse=True, return_counts=True)
    del sets
    # Words of too few texts can't tell anything; without them the arrays are much shorter.
    held = (texts >= LEAST_TEXTS)[code]
    words, row = words[texts >= LEAST_TEXTS], row[held]
    code = (np.cumsum(texts >= LEAST_TEXTS) - 1)[code[held]].astype(np.int32)
    earlier = np.zeros((len(fold), 0))
    chain = []
    for k, category in enumerate(categories):
        y = labels[:, k]
        if not len(y) or y.min() == y.max():
            always = 12.0 if len(y) and y.max() else -12.0
            weights = np.append(np.zeros(k), always)
            chain.append(Link(category, np.zeros(0, np.uint32), weights, 0.0))
            earlier = np.column_stack([earlier, np.full(len(fold), always)])
            continue
        unseen = np.zeros(len(y))
        for f in range(FOLDS):
            held = fold == f
            if not held.any() or not (~held).any():
                continue
            known = ~held[row]
            # Shares are taken over the texts that are known in this fold.
            place = np.cumsum(~held) - 1
            chosen = _telling_words(code[known], place[row[known]], y[~held])
            x = _matrix(code, row, chosen, earlier)
            unseen[held] = _log_odds(x[held], fit_logistic(x[~held], y[~held]))
        chosen = _telling_words(code, row, y)
        weights = fit_logistic(_matrix(code, row, chosen, earlier), y)
        chain.append(Link(category, words[chosen], weights, _best_threshold(unseen, y)))
        earlier = np.column_stack([earlier, unseen])
    return chain


def labelled_documents(docs: DataFrame, labels: DataFrame, categories: list[str], id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Texts of the documents that have labels, with the label columns."""
    return docs.select(id_column, text_column).join(broadcast_if_small(labels.select(id_column, *categories)), id_column)


def score_toxicity(docs: DataFrame, chain: list[Link], text_column: str = "text", result_column: str = "toxicity") -> DataFrame:
    """``docs`` with a struct holding, for each category, its probability and whether it applies.

    The fields are the category and the category with ``is_`` before it.  Whole texts
    count; a null or empty text has no words and gets what the models say of that,
    but no category applies to it.  A column named like the result is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(chain)
    names = [n for link in chain for n in (link.category, f"is_{link.category}")]
    fields = ", ".join(f"`{link.category}`: double, `is_{link.category}`: boolean" for link in chain)

    @F.arrow_udf(f"struct<{fields}>")
    def judge(texts: pa.Array) -> pa.Array:
        found: list[list[np.ndarray]] = [[] for _ in names]
        for words in batch_words(texts, LETTERS):
            row, hashes = np.repeat(np.arange(words.rows), np.diff(words.bounds)), _short(words.hashes)
            earlier = np.zeros((words.rows, 0))
            for k, link in enumerate(shared.value):
                odds = earlier @ link.weights[len(link.words) : -1] + link.weights[-1]
                if len(link.words):
                    at = np.minimum(np.searchsorted(link.words, hashes), len(link.words) - 1)
                    held = link.words[at] == hashes
                    pairs = np.unique(row[held] * len(link.words) + at[held])
                    odds += np.bincount(pairs // len(link.words), link.weights[pairs % len(link.words)], words.rows)
                odds = np.clip(odds, -12, 12)
                found[2 * k].append(1 / (1 + np.exp(-odds)))
                found[2 * k + 1].append((odds > link.threshold) & (np.diff(words.bounds) > 0))
                earlier = np.column_stack([earlier, odds])
        kinds = [np.zeros(0), np.zeros(0, bool)]
        return pa.StructArray.from_arrays([pa.array(np.concatenate([kinds[k % 2], *x])) for k, x in enumerate(found)], names)

    return docs.withColumn(result_column, judge(F.col(text_column)))
