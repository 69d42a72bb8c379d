"""Quality rules from how well public tokenizers cover a text.

A vocabulary made from ordinary writing splits ordinary words into few long tokens.
Text with odd characters, debris or monotony needs shorter tokens, more single bytes,
or keeps using the same ones.  What is usual differs between languages, so each
language has a band of its own for each measure, learned from the documents
themselves, and a document outside any band of its language is rejected.

A word is tokenized once for each task, however often it occurs.
"""

from __future__ import annotations

import base64
import math
import re
import unicodedata
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.session import broadcast_if_small

#: Words that a task remembers between batches, and the longest stretch tokenized as one word.
KNOWN_WORDS = 1_000_000
LONGEST_WORD = 1000
#: Bytes of a text whose words are looked up at once.
STRETCH_BYTES = 1 << 20

#: A text needs this many words, and fails when more than this share of them lies in repeated runs of three.
LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50

#: A band reaches this many times the half distance between the quartiles to both sides of
#: the median: about nine standard deviations, where tables still lie but debris doesn't.
BAND_REACH = 13.0
#: Least half distance, as a share of the median, for languages whose documents are all alike.
LEAST_SPREAD = 0.005
#: Languages with fewer different documents share one band.
LEAST_DOCUMENTS = 100

MEASURES = ["chars_per_token", "byte_share", "entropy"]
_SYMBOLS = b"#*$%&|<>"
_SPACE = re.compile(rb"[\x09-\x0D ]")
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class _Pieces:
    """A SentencePiece model, which writes characters it lacks as bytes."""

    def __init__(self, file: bytes):
        self._model = sentencepiece.SentencePieceProcessor(model_proto=file)
        self.is_byte = np.array([self._model.is_byte(k) for k in range(self._model.vocab_size())])

    def encode(self, words: list[str]) -> list[list[int]]:
        return self._model.encode(words, num_threads=1)


class _Ranks:
    """A byte-level vocabulary; tokens that hold no whole character are bytes to it."""

    def __init__(self, file: bytes):
        ranks = {base64.b64decode(token): int(k) for token, k in map(bytes.split, file.splitlines())}
        self._model = tiktoken.Encoding("ranks", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.is_byte = np.zeros(max(ranks.values()) + 1, bool)
        for token, k in ranks.items():
            self.is_byte[k] = not token.decode(errors="ignore")

    def encode(self, words: list[str]) -> list[list[int]]:
        return [self._model.encode_ordinary(f" {word}") for word in words]


@lru_cache(maxsize=4)
def _vocabulary(file: bytes) -> _Pieces | _Ranks:
    """A vocabulary from its file: lines of base64 tokens and ranks, or else a SentencePiece model."""
    return _Ranks(file) if re.match(rb"[A-Za-z0-9+/=]+ \d+\s", file) else _Pieces(file)


@lru_cache(maxsize=1 << 16)
def _script(letter: str) -> str:
    return unicodedata.name(letter, "other").split()[0].lower()


class _Lexicon:
    """Words met so far, with their length, symbols, script and tokens."""

    def __init__(self, vocabularies: Sequence[_Pieces | _Ranks]):
        self.vocabularies = vocabularies
        self.ids: dict[bytes, int] = {}
        self.scripts: list[str] = []
        self.chars, self.symbols, self.script = (np.zeros(0, np.int64) for _ in range(3))
        self.tokens = [(np.zeros(0, np.int32), np.zeros(1, np.int64)) for _ in vocabularies]

    def look_up(self, text: bytes) -> np.ndarray:
        """Ids of the words of a text."""
        ids, found, start = self.ids, [], 0
        while start < len(text):
            space = _SPACE.search(text, start + STRETCH_BYTES)
            end = space.start() if space else len(text)
            found.append(np.array([ids.setdefault(word, len(ids)) for word in text[start:end].split()], np.int64))
            start = end
        return np.concatenate(found) if found else np.zeros(0, np.int64)

    def learn(self) -> None:
        """Measure the words that were looked up since the last call."""
        new = list(self.ids)[len(self.chars) :]
        texts = [word.decode() for word in new]
        script = []
        for text in texts:
            name = next((_script(c) for c in text if c.isalpha()), "none")
            if name not in self.scripts:
                self.scripts.append(name)
            script.append(self.scripts.index(name))
        symbols = [len(word) - len(word.translate(None, _SYMBOLS)) for word in new]
        self.chars = np.concatenate([self.chars, np.array([len(t) for t in texts], np.int64)])
        self.symbols = np.concatenate([self.symbols, np.array(symbols, np.int64)])
        self.script = np.concatenate([self.script, np.array(script, np.int64)])
        stretches = [t[k : k + LONGEST_WORD] for t in texts for k in range(0, len(t), LONGEST_WORD)]
        owners = np.repeat(np.arange(len(texts)), [-(-len(t) // LONGEST_WORD) for t in texts])
        for k, vocabulary in enumerate(self.vocabularies):
            tokens, ends = self.tokens[k]
            found = vocabulary.encode(stretches)
            sizes = np.bincount(owners, [len(f) for f in found], len(texts)).astype(np.int64)
            flat = np.fromiter((token for f in found for token in f), np.int32, int(sizes.sum()))
            self.tokens[k] = np.concatenate([tokens, flat]), np.concatenate([ends, ends[-1] + np.cumsum(sizes)])


def _in_repeats(ids: np.ndarray, size: int = 3) -> int:
    """Words inside runs of ``size`` words that occur twice or more."""
    if len(ids) < size:
        return 0
    runs = ids
    for k in range(1, size):  # runs of k + 1 words, numbered anew so that the numbers stay small
        runs = np.unique(runs[:-1] * (ids.max() + 1) + ids[k:], return_inverse=True)[1]
    repeated = np.bincount(runs)[runs] > 1
    covered = np.zeros(len(ids), bool)
    for k in range(size):
        covered[k : len(ids) - size + 1 + k] |= repeated
    return int(covered.sum())


def _repeated_lines(text: bytes) -> int:
    seen, repeated = set(), 0
    for line in text.split(b"\n"):
        if line.strip():
            repeated += line in seen
            seen.add(line)
    return repeated


def _measures(words: np.ndarray, counts: np.ndarray, lexicon: _Lexicon) -> list[dict]:
    """For each vocabulary: characters in a token, share of bytes, and entropy of the tokens."""
    out = []
    chars = int((lexicon.chars[words] * counts).sum())
    for vocabulary, (tokens, ends) in zip(lexicon.vocabularies, lexicon.tokens):
        sizes = ends[words + 1] - ends[words]
        at = np.repeat(ends[words] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        own, held = np.unique(tokens[at], return_inverse=True)
        n = np.bincount(held, np.repeat(counts, sizes), len(own))
        total = n.sum()
        if not total:
            out.append(dict.fromkeys(MEASURES))
            continue
        entropy = math.log2(total) - float((n * np.log2(n)).sum()) / total
        # The most that so many tokens can have; long texts come to use all common tokens.
        most = math.log2(min(total, 1000.0)) or 1.0
        values = (chars / total, n[vocabulary.is_byte[own]].sum() / total, entropy / most)
        out.append(dict(zip(MEASURES, map(float, values))))
    return out


_MEASURED = pa.struct(
    [(n, pa.int64()) for n in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    + [("script", pa.string()), ("measures", pa.list_(pa.struct([(m, pa.float64()) for m in MEASURES])))]
)


def measure_texts(
    docs: DataFrame, vocabularies: Sequence[str], text_column: str = "text", result_column: str = "fertility"
) -> DataFrame:
    """``docs`` with a struct of counts and tokenizer measures of each whole text.

    ``vocabularies`` are paths of tokenizer files: SentencePiece models or lists of
    ranked tokens.  Words lie between white space.  The struct holds ``n_words``,
    ``word_chars``, ``n_symbols`` (of ``#*$%&|<>``), ``n_dup_lines`` (lines with a word
    that occurred before), ``n_repeat_words`` (words in runs of three that occur twice or
    more), ``script`` (of most words) and ``measures``, one entry for each vocabulary.
    Null and empty texts have no words, script ``none`` and null measures.  A column named
    like the result is replaced.
    """
    files = []
    for path in vocabularies:
        with open(path, "rb") as file:
            files.append(file.read())
    shared = docs.sparkSession.sparkContext.broadcast(files)

    @F.arrow_udf("struct<n_words: long, word_chars: long, n_symbols: long, n_dup_lines: long, n_repeat_words: long, "
                 "script: string, measures: array<struct<chars_per_token: double, byte_share: double, entropy: double>>>")
    def measure(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        models = [_vocabulary(file) for file in shared.value]
        lexicon = _Lexicon(models)
        for texts in batches:
            if len(lexicon.ids) > KNOWN_WORDS:
                lexicon = _Lexicon(models)
            read = []
            for text in texts:
                data = (text.as_py() or "").encode()
                ids = lexicon.look_up(data)
                read.append((len(ids), *np.unique(ids, return_counts=True), _repeated_lines(data), _in_repeats(ids)))
            lexicon.learn()
            rows = []
            for n, words, counts, lines, repeats in read:
                scripts = np.bincount(lexicon.script[words], counts, len(lexicon.scripts))
                rows.append(
                    {
                        "n_words": n,
                        "word_chars": int((lexicon.chars[words] * counts).sum()),
                        "n_symbols": int((lexicon.symbols[words] * counts).sum()),
                        "n_dup_lines": lines,
                        "n_repeat_words": repeats,
                        "script": lexicon.scripts[int(scripts.argmax())] if n else "none",
                        "measures": _measures(words, counts, lexicon),
                    }
                )
            yield pa.array(rows, _MEASURED)

    return docs.withColumn(result_column, measure(F.col(text_column)))


def fails_base_rules(measured: str = "fertility") -> F.Column:
    """Whether a text is too short or mostly repeats itself."""
    own = F.col(measured)
    return (own["n_words"] < LEAST_WORDS) | (100 * own["n_repeat_words"] > MOST_REPEATED_PERCENT * own["n_words"])


def _group(lang_column: str, measured: str) -> F.Column:
    return F.coalesce(F.col(lang_column).cast("string"), F.concat(F.lit("script "), F.col(measured)["script"]))


def learn_bands(measured: DataFrame, lang_column: str = "lang", measured_column: str = "fertility") -> DataFrame:
    """(group, vocabulary, measure, low, high): what is usual in each language, or script without one.

    Learned from all documents that pass the base rules; equal measures in a language count
    once, so copies have no weight.  The row with a null group serves languages with fewer
    than ``LEAST_DOCUMENTS`` such documents.
    """
    rows = measured.where(~fails_base_rules(measured_column)).select(
        _group(lang_column, measured_column).alias("group"), F.col(measured_column)["measures"].alias("measures")
    ).distinct()
    values = rows.select("group", F.posexplode("measures").alias("vocabulary", "of")).select(
        "group", "vocabulary", F.explode(F.create_map(*[x for m in MEASURES for x in (F.lit(m), F.col("of")[m])])).alias("measure", "value")
    )
    bands = values.rollup("vocabulary", "measure", "group").agg(
        F.grouping("measure").alias("_all"), F.grouping("group").alias("_any"),
        F.count(F.lit(1)).alias("_n"), F.percentile_approx("value", [0.25, 0.5, 0.75], 10_000).alias("_at"),
    ).where((F.col("_all") == 0) & ((F.col("_any") == 1) | (F.col("_n") >= LEAST_DOCUMENTS)))
    low, middle, high = (F.col("_at")[k] for k in range(3))
    reach = BAND_REACH * F.greatest((high - low) / 2, F.abs(middle) * LEAST_SPREAD + 0.001)
    return bands.select(
        "group",
        "vocabulary",
        "measure",
        (middle - reach).alias("low"),
        (middle + reach).alias("high"),
    )


def judge_texts(
    measured: DataFrame,
    bands: DataFrame,
    lang_column: str = "lang",
    measured_column: str = "fertility",
    result_column: str = "outside",
) -> DataFrame:
    """``measured`` with the measures outside their band, such as ``entropy 0``; empty for usual texts.

    A column named like the result is replaced.
    """
    own = bands.groupBy("group").agg(F.collect_list(F.struct("vocabulary", "measure", "low", "high")).alias("_bands"))
    shared = own.where("group IS NULL").select(F.col("_bands").alias("_shared"))
    of_group = broadcast_if_small(own.where("group IS NOT NULL").withColumnRenamed("group", "_group"))
    joined = (
        measured.drop(result_column)
        .withColumn("_own", _group(lang_column, measured_column))
        .join(of_group, F.col("_own") == F.col("_group"), "left")
        .withColumn("_used", F.coalesce("_bands", shared.scalar(), F.array()))
    )

    def value(band: F.Column) -> F.Column:
        of = F.get(F.col(measured_column)["measures"], band["vocabulary"])
        return F.coalesce(*[F.when(band["measure"] == m, of[m]) for m in MEASURES])

    outside = F.filter("_used", lambda b: (value(b) < b["low"]) | (value(b) > b["high"]))
    names = F.transform(outside, lambda b: F.concat_ws(" ", b["measure"], b["vocabulary"]))
    return joined.withColumn(result_column, F.array_sort(names)).drop("_own", "_group", "_bands", "_used")
