"""Log-probability of texts under a log-bilinear neural model trained on the corpus.

The model predicts the class of each token from the classes of the two before it.
The most frequent words and the end of a text are classes of their own; all other
words share one, and within it follow their counts in the whole training corpus.
Word vectors are trained with noise-contrastive estimation on every token of the
training texts: these are cut into strips and dealt out evenly, and in each round all
partitions go on from the same weights over strips of their own, and their results are
averaged.  Since the model is bilinear, matrix products over the vectors give the exact normaliser of every
context beforehand, and each token then takes three look-ups.

Counts of the many rare words stay distributed: a text's rare words are joined with
their counts, while those of the most frequent words are broadcast.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.stored import stored
from shelfcast.llm.words import SPACED, Words, batch_words

#: Words that are classes of their own, and words whose counts are broadcast.
CLASSES = 1000
FREQUENT = 200_000
#: Rounds of training.  Each takes twice the strips of the one before, the last one half of all.
ROUNDS = 8
STRIP_TOKENS = 4096
STRIPS_AT_ONCE = 64
PARTITION_TOKENS = 4_000_000
#: Rows of weights that are averaged together, and partitions whose weights are.
ROWS_AT_ONCE = 64
AVERAGED_AT_ONCE = 64
DIMENSIONS = 24
NOISE = 64
BATCH = 1024
END = np.uint64(1)  # stands for the end of a text among the word hashes
COUNTED_AT_ONCE = 1 << 20


class Counts(NamedTuple):
    """Training tokens: how many, how many different ones, and the most frequent."""

    tokens: int
    different: int
    words: np.ndarray  # sorted hashes
    counts: np.ndarray
    classes: np.ndarray  # class of each, CLASSES for those that share one


class Model(NamedTuple):
    """log10 probability of class w after a, b: near[b, w] + far[a, w] - normal[a, b]."""

    near: np.ndarray
    far: np.ndarray
    normal: np.ndarray
    other_tokens: int  # training tokens and different words of the shared class
    other_different: int


def with_ends(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of a slice with END after each row's words, and where the rows start."""
    bounds = words.bounds + np.arange(words.rows + 1)
    out = np.full(len(words.hashes) + words.rows, END)
    inside = np.ones(len(out), bool)
    inside[bounds[1:] - 1] = False
    out[inside] = words.hashes
    return out, bounds


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of words, added up over stretches of a task's texts."""

    def added(held: list[np.ndarray]) -> pa.RecordBatch:
        words, n = np.unique(np.concatenate(held), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(n)], ["word", "n"])

    held, size = [], 0
    for batch in batches:
        for words in batch_words(batch.column(0), SPACED):
            held.append(with_ends(words)[0])
            size += len(held[-1])
            if size > COUNTED_AT_ONCE:
                yield added(held)
                held, size = [], 0
    if held:
        yield added(held)


def count_words(training: DataFrame, text_column: str = "text") -> tuple[DataFrame, Counts]:
    """Counts of all words of the training texts, as a table and summed up."""
    table = training.select(text_column).mapInArrow(_count, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    table = stored(table, "word-counts")
    total = table.agg(F.sum("n"), F.count("*")).first()
    top = table.orderBy(F.desc("n"), "word").limit(FREQUENT).toPandas()
    hashes, n = top["word"].to_numpy(np.int64).view(np.uint64), top["n"].to_numpy(np.int64)
    own = hashes != END
    classes = np.where(own, np.minimum(np.cumsum(own) - 1, CLASSES), CLASSES + 1)
    order = np.argsort(hashes)
    return table, Counts(total[0] or 0, total[1], hashes[order], n[order], classes[order])


def _look_up(counts: Counts, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Position of each word among the frequent ones, and whether it is one."""
    if not len(counts.words):
        return np.zeros(len(hashes), np.int64), np.zeros(len(hashes), bool)
    at = np.minimum(np.searchsorted(counts.words, hashes), len(counts.words) - 1)
    return at, counts.words[at] == hashes


def _classes(counts: Counts, at: np.ndarray, frequent: np.ndarray, ends: np.ndarray) -> np.ndarray:
    out = np.full(len(at), CLASSES)
    out[frequent] = counts.classes[at[frequent]]
    out[ends] = CLASSES + 1
    return out


def _strips(shared) -> Callable:
    """Classes of all tokens in strips, each after the two classes before it, and each strip's round."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made = 0
        for batch in batches:
            for words in batch_words(batch.column(0), SPACED):
                hashes, bounds = with_ends(words)
                found = _classes(shared.value, *_look_up(shared.value, hashes), bounds[1:] - 1)
                found = np.concatenate([[CLASSES + 1] * 2, found]).astype(np.int16)
                strips = [found[k : k + STRIP_TOKENS + 2].tobytes() for k in range(0, len(found) - 2, STRIP_TOKENS)]
                numbers = np.arange(made + 1, made + 1 + len(strips))
                made += len(strips)
                halvings = np.log2(numbers & -numbers).astype(np.int32)  # 0 for every second strip, 1 for every fourth
                rounds = ROUNDS - 1 - np.minimum(halvings, ROUNDS - 1)
                yield pa.RecordBatch.from_arrays([pa.array(rounds, pa.int32()), pa.array(strips, pa.binary())], ["round", "classes"])

    return run


def _contexts(classes: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The classes one and two places before each token; before a text's start stands its end class."""
    near = np.concatenate([[CLASSES + 1], classes[:-1]])
    near[starts] = CLASSES + 1
    far = np.concatenate([[CLASSES + 1], near[:-1]])
    far[starts] = CLASSES + 1
    return near, far


def _first_weights(counts: Counts, seed: int = 7) -> tuple[np.ndarray, np.ndarray]:
    """Share of each class among the tokens, and a row of weights for each class.

    A row holds the target vector, both context vectors and the bias, then the sums of
    their squared gradients.
    """
    size = CLASSES + 2
    share = np.bincount(counts.classes, counts.counts, size) + 1.0
    share[CLASSES] += counts.tokens - counts.counts.sum()
    share /= share.sum()
    vectors = np.random.default_rng(seed).normal(0, 0.01, (size, 3 * DIMENSIONS))
    return share, np.hstack([vectors, np.log(share)[:, None], np.full((size, 3 * DIMENSIONS + 1), 1e-2)])


def _tokens(strips: Iterator[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Class of each token and of the one and two before it, for ``STRIPS_AT_ONCE`` strips at a time."""
    while held := list(islice(strips, STRIPS_AT_ONCE)):
        w, near, far = (np.concatenate([x[k : len(x) - 2 + k] for x in held]).astype(np.int64) for k in (2, 1, 0))
        yield w, near, np.where(near == CLASSES + 1, near, far)


def train(weights: np.ndarray, share: np.ndarray, strips: Iterator[np.ndarray], seed: int = 7) -> tuple[np.ndarray, int]:
    """The weights after noise-contrastive estimation on all tokens of ``strips``, and how many these are."""
    rng = np.random.default_rng(seed)
    size, tokens = len(share), 0
    cuts = np.cumsum([DIMENSIONS, DIMENSIONS, DIMENSIONS, 1, DIMENSIONS, DIMENSIONS, DIMENSIONS])
    target, near, far, bias, *squares = (np.ascontiguousarray(x) for x in np.split(weights, cuts, axis=1))
    log_noise = np.log(NOISE * share)
    up_to = np.cumsum(share)

    def update(k: int, x: np.ndarray, rows: np.ndarray, gradient: np.ndarray) -> None:
        """Add up the gradient of repeated rows, then take one AdaGrad step."""
        width = x.shape[1]
        places = (rows[:, None] * width + np.arange(width)).ravel()
        total = np.bincount(places, gradient.ravel(), x.size).reshape(x.shape)
        squares[k] += total * total
        x += 0.05 * total / np.sqrt(squares[k])

    for classes, b, a in _tokens(strips):
        tokens += len(classes)
        for at in np.array_split(rng.permutation(len(classes)), -(-len(classes) // BATCH)):
            w, noise = classes[at], np.minimum(np.searchsorted(up_to, rng.random(NOISE)), size - 1)
            context = near[b[at]] + far[a[at]]
            true = (context * target[w]).sum(axis=1) + bias[w, 0] - log_noise[w]
            false = context @ target[noise].T + bias[noise, 0] - log_noise[noise]
            up = 1 / (1 + np.exp(np.clip(true, -30, 30)))  # the true token should be told from noise
            down = -1 / (1 + np.exp(-np.clip(false, -30, 30)))  # and noise from true tokens
            pull = up[:, None] * target[w] + down @ target[noise]
            rows = np.concatenate([w, noise])
            change = np.concatenate([up[:, None] * context, down.T @ context])
            update(3, bias, rows, np.concatenate([up, down.sum(axis=0)]))
            update(0, target, rows, change)
            update(1, near, b[at], pull)
            update(2, far, a[at], pull)
    return np.hstack([target, near, far, bias, *squares]), tokens


_WEIGHTS = "piece int, part int, tokens bigint, weights binary"


def _train_partition(shared) -> Callable:
    """Train on a partition's strips; gives the weights in pieces of ``ROWS_AT_ONCE`` rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        share, weights = shared.value
        strips = (np.frombuffer(x.as_buffer(), np.int16) for batch in batches for x in batch.column(0))
        part = TaskContext.get().partitionId()
        weights, tokens = train(weights, share, strips, part)
        if tokens:
            pieces = [weights[k : k + ROWS_AT_ONCE].tobytes() for k in range(0, len(weights), ROWS_AT_ONCE)]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(range(len(pieces)), pa.int32()),
                    pa.array([part] * len(pieces), pa.int32()),
                    pa.array([tokens] * len(pieces)),
                    pa.array(pieces, pa.binary()),
                ],
                ["piece", "part", "tokens", "weights"],
            )

    return run


def _average(piece: pa.Table) -> pa.Table:
    """Mean of several partitions' weights, each counted by its tokens."""
    tokens = piece["tokens"].to_numpy()
    total = sum(n * np.frombuffer(x.as_buffer()) for n, x in zip(tokens, piece["weights"], strict=True))
    mean = pa.array([(total / tokens.sum()).tobytes()], pa.binary())
    return pa.table({"piece": piece["piece"][:1], "part": piece["part"][:1], "tokens": [tokens.sum()], "weights": mean})


def averaged(trained: DataFrame, partitions: int) -> DataFrame:
    """One row for each piece: the mean over all partitions, in levels of ``AVERAGED_AT_ONCE``."""
    while partitions > 1:
        partitions = -(-partitions // AVERAGED_AT_ONCE)
        group = F.floor(F.col("part") / AVERAGED_AT_ONCE) if partitions > 1 else F.lit(0)
        trained = trained.withColumn("part", group.cast("int")).groupBy("piece", "part").applyInArrow(_average, _WEIGHTS)
    return trained


def learn_model(training: DataFrame, counts: Counts, text_column: str = "text") -> Model:
    """Train on all texts, each token once, and normalise every context."""
    context = training.sparkSession.sparkContext
    strips = training.select(text_column).mapInArrow(_strips(context.broadcast(counts)), "round int, classes binary")
    partitions = -(-counts.tokens // PARTITION_TOKENS) or 1
    strips = stored(strips.repartition(partitions), "class-strips")
    share, weights = _first_weights(counts)
    for number in range(ROUNDS):
        own = strips.where(F.col("round") == number).select("classes")
        trained = own.mapInArrow(_train_partition(context.broadcast((share, weights))), _WEIGHTS)
        pieces = averaged(trained, max(2, partitions)).collect()
        if pieces:
            weights = np.frombuffer(b"".join(x.weights for x in sorted(pieces, key=lambda x: x.piece))).reshape(weights.shape)
    target, near, far, bias = np.split(weights[:, : 3 * DIMENSIONS + 1], [DIMENSIONS, 2 * DIMENSIONS, 3 * DIMENSIONS], axis=1)
    bias = bias[:, 0]
    near, far = near @ target.T + bias, far @ target.T
    # Probabilities of all contexts at once: sum over w of exp(far[a, w]) * exp(near[b, w]).
    normal = np.log(np.exp(far) @ np.exp(near).T)
    own = counts.classes != CLASSES
    scale = np.log(10)
    return Model(
        (near / scale).astype(np.float32),
        (far / scale).astype(np.float32),
        (normal / scale).astype(np.float32),
        counts.tokens - int(counts.counts[own].sum()),
        counts.different - int(own.sum()),
    )


def _score(shared_counts, shared_model) -> Callable:
    """Each text's sums over its frequent words, and its other words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, model = shared_counts.value, shared_model.value
        logs = np.log10(counts.counts + 1.0)
        row, task = 0, TaskContext.get().partitionId() << 40
        for batch in batches:
            for words in batch_words(batch.column(1), SPACED):
                hashes, bounds = with_ends(words)
                at, frequent = _look_up(counts, hashes)
                classes = _classes(counts, at, frequent, bounds[1:] - 1)
                near, far = _contexts(classes, bounds[:-1])
                known = np.zeros(len(hashes))
                known[frequent] = logs[at[frequent]]
                neural = model.near[near, classes].astype(float) + model.far[far, classes] - model.normal[far, near]
                other = classes == CLASSES
                rare = np.concatenate([[0], np.cumsum(~frequent)])[bounds].astype(np.int32)

                def summed(x: np.ndarray) -> pa.Array:
                    return pa.array(np.add.reduceat(x, bounds[:-1]))

                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(task + row + np.arange(words.rows)),
                        batch.column(0).slice(words.first, words.rows),
                        pa.array(np.diff(bounds)),
                        summed(frequent.astype(np.int64)),
                        summed(other.astype(np.int64)),
                        summed(known),
                        summed(np.where(other, known, 0.0)),
                        summed(neural),
                        pa.ListArray.from_arrays(pa.array(rare), pa.array(hashes[~frequent].view(np.int64))),
                    ],
                    ["row", "id", "n_tokens", "n_frequent", "n_other", "known", "other", "neural", "rare"],
                )
                row += words.rows

    return run


def score_texts(docs: DataFrame, training: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """log10 probabilities of every whole text, with counts and model learned from ``training``.

    Columns: the id, ``n_tokens`` (words between white space, A-Z as a-z, and one end),
    ``n_known`` (tokens that occur in training), ``train_tokens``, ``base_score`` (each
    token by its count, plus one) and ``score`` (the neural model's).  A null text is
    empty: one end.  Without training texts all tokens are unknown.  Other columns are
    ignored.
    """
    spark = docs.sparkSession
    table, counts = count_words(training, text_column)
    model = learn_model(training, counts, text_column)
    run = _score(spark.sparkContext.broadcast(counts), spark.sparkContext.broadcast(model))
    schema = "row bigint, id bigint, n_tokens bigint, n_frequent bigint, n_other bigint, known double, other double, neural double, rare array<bigint>"
    scored = stored(docs.select(F.col(id_column).cast("long"), text_column).mapInArrow(run, schema), "scored-texts")
    rare = (
        scored.select("row", F.explode("rare").alias("word"))
        .join(table, "word")
        .groupBy("row")
        .agg(F.count("*").alias("n_rare"), F.sum(F.log10(F.col("n") + 1.0)).alias("rare_known"))
    )
    log_all = float(np.log10(counts.tokens + counts.different + 1))
    log_other = float(np.log10(model.other_tokens + model.other_different + 1))
    more = F.coalesce("rare_known", F.lit(0.0))
    return (
        scored.drop("rare")
        .join(rare, "row", "left")
        .select(
            F.col("id").alias(id_column),
            "n_tokens",
            (F.col("n_frequent") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
            F.lit(counts.tokens).cast("long").alias("train_tokens"),
            (F.col("known") + more - F.col("n_tokens") * log_all).alias("base_score"),
            (F.col("neural") + F.col("other") + more - F.col("n_other") * log_other).alias("score"),
        )
    )
