"""Phrases, tokenizer rules and whitening against brute force, on small rows made up for the tests."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import sentencepiece

from shelfcast.llm import phrases
from shelfcast.llm.fertility import fails_base_rules, judge_texts, learn_bands, measure_texts
from shelfcast.llm.phrases import mine_phrases
from shelfcast.llm.whitening import fit_whitening, identity_error, leading_components, whiten

DOCS = "doc_id long, text string, lang string, phrase string, n long, _words string"


def _texts() -> list[tuple]:
    """Made-up texts in two languages, with phrases that return, odd separators and odd rows."""
    rng = random.Random(11)
    fixed = ["New York City", "of the", "per se", "A b c d", "x x x x x", "é ü *&"]
    rows = []
    for k in range(300):
        words = [rng.choice(fixed) if rng.random() < 0.4 else rng.choice("uvwxyz") for _ in range(rng.choice([0, 1, 5, 40]))]
        text = "".join(w + rng.choice([" ", " ", " ", "  ", "\t", ". ", ",", "\n", "\r", "! "]) for w in words)
        rows.append((k, text, rng.choice(["en", "de", None, "und"]), "clash", 7, "clash"))
    return rows + rows[:40] + [(900, None, "en", None, None, None), (901, "", "fr", None, None, None), (902, " .. \n", None, None, None, None)]


def _expected(rows, least, best):
    counts, totals = {}, Counter()
    for _, text, lang, *_ in rows:
        own = counts.setdefault(lang or "und", Counter())
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lowered):
            words = re.findall("[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            own.update(tuple(words[i : i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    out = []
    for lang, own in counts.items():
        candidates = {p: a for p, a in own.items() if len(p) > 1 and a >= least}
        found = []
        for p, a in candidates.items():
            inside = (q for q in candidates if len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q))))
            if not any(100 * candidates[q] >= 80 * a for q in inside):
                cuts = [(2_000_000 * a // (own[p[:k]] + own[p[k:]]), k, own[p[:k]], own[p[k:]]) for k in range(1, len(p))]
                score, _, left, right = min(cuts)
                found.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:best], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(out)


@pytest.mark.parametrize(("least", "best", "tile"), [(30, 2000, 1024), (5, 2000, 4), (2, 9, 2)])
def test_phrases_match_counting_everything(spark, monkeypatch, least, best, tile):
    monkeypatch.setattr(phrases, "TILE", tile)  # small tiles, so that some are well filled
    monkeypatch.setattr(phrases, "SLICE_BYTES", 50)
    docs = spark.createDataFrame(_texts(), DOCS).repartition(3)
    got = sorted(map(tuple, mine_phrases(docs, least=least, best=best).collect()))
    assert got == _expected(_texts(), least, best) and got


def test_no_texts_have_no_phrases(spark):
    docs = spark.createDataFrame([], DOCS)
    assert mine_phrases(docs).collect() == []


def test_pairs_are_counted_alike_in_tiles_and_by_sorting(monkeypatch):
    rng = np.random.default_rng(5)
    keys = phrases.mix(np.arange(200, dtype=np.uint64))
    order = np.argsort(keys[:50])
    known = phrases._Known(keys[:50][order], order, keys[:50], np.zeros(1, np.uint64))
    left, right = (keys[np.minimum(rng.geometric(0.05, 20_000), 199)] for _ in range(2))
    monkeypatch.setattr(phrases, "TILE", 16)
    found = phrases.count_pairs(left, right, known, known)
    assert len(found) > 2
    got = {(a, b): n for part in found for a, b, n in zip(*(x.tolist() for x in part))}
    assert got == Counter(zip(left.tolist(), right.tolist())) and sum(len(p[0]) for p in found) == len(got)


@pytest.mark.parametrize(
    "values", [[5.0, 4.0, 1.0, 0.5], [3.0, 3.0, 3.0, 1.0, 0.0], [2.0], [7.0, 7.0 - 1e-9, 1e-3, 0.0, 0.0], [*range(60, 0, -1)]]
)
def test_components_solve_the_eigenproblem(values):
    turned = np.linalg.qr(np.random.default_rng(2).normal(size=(len(values), len(values))))[0]
    matrix = (turned * values) @ turned.T
    found, vectors = leading_components((matrix + matrix.T) / 2, 4)
    assert found == pytest.approx([v for v in values[:4] if v > 0], rel=1e-12)
    assert np.abs(matrix @ vectors - vectors * found).max() < 1e-12 * max(values)
    assert np.abs(vectors.T @ vectors - np.eye(len(found))).max() < 1e-13


def test_whitened_vectors_are_uncorrelated(spark):
    rng = np.random.default_rng(4)
    vectors = [[int(x) for x in v] for v in rng.normal(size=(200, 6)) @ rng.normal(size=(6, 6)) * 50 + 100_000]
    odd = [None, [], [1, 2], [None] * 6]
    rows = spark.createDataFrame(list(enumerate(vectors + vectors[:5] + odd)), "id long, embedding array<long>").repartition(3)
    fitted = fit_whitening(rows, 3)
    whole = np.array(vectors + vectors[:5])
    assert (fitted.count, fitted.sums) == (205, whole.sum(axis=0).tolist())
    values, components = np.linalg.eigh(np.cov(whole.T, bias=True))
    assert fitted.eigenvalues == pytest.approx(values[::-1][:3]) and fitted.trace == pytest.approx(values.sum())
    found = whiten(rows, fitted)
    assert identity_error(found) < 1e-9
    got = {r.id: r.whitened for r in found.collect()}
    expected = (whole - whole.mean(axis=0)) @ components[:, ::-1][:, :3] / np.sqrt(values[::-1][:3])
    assert np.abs([got[k] for k in range(205)]) == pytest.approx(np.abs(expected), abs=1e-7)
    assert all(got[205 + k] is None for k in range(len(odd)))


def test_vectors_without_variance_have_no_components(spark):
    schema = "id long, embedding array<float>, whitened string"
    assert fit_whitening(spark.createDataFrame([(1, None, None), (2, [float("nan")], None)], schema)) is None
    rows = spark.createDataFrame([(1, [1.0, 2.0], "x"), (2, [1.0, 2.0], None), (3, [float("inf"), 0.0], "x")], schema)
    fitted = fit_whitening(rows)
    assert [r.whitened for r in whiten(rows, fitted).orderBy("id").collect()] == [[], [], None]
    assert identity_error(whiten(rows, fitted)) == 0


def _vocabularies() -> list[str]:
    return [os.path.join(os.environ["TOKENIZER_DIR"], n) for n in ("piece_bpe_32k.model", "byte_bpe_multi_50k.tiktoken")]


def test_text_measures_match_counting_one_by_one(spark):
    texts = [t for _, t, *_ in _texts()[:60]] + [None, "", "a b c a b c d", "x\nx\n \n\nx \nx", "日本語 Привет 🎉 é" * 3, "ab#*$%&|<>" * 400]
    rows = spark.createDataFrame([(k, t, "clash") for k, t in enumerate(texts)], "id long, text string, fertility string")
    encode = sentencepiece.SentencePieceProcessor(model_file=_vocabularies()[0])
    got = {r.id: r.fertility for r in measure_texts(rows.repartition(2), _vocabularies()).collect()}
    for k, text in enumerate(texts):
        words = re.findall("[^ \t-\r]+", text or "")
        runs = Counter(zip(words, words[1:], words[2:]))
        repeated = {i + d for i in range(len(words) - 2) for d in range(3) if runs[tuple(words[i : i + 3])] > 1}
        lines = [line for line in (text or "").split("\n") if re.search("[^ \t-\r]", line)]
        chars = sum(map(len, words))
        expected = (len(words), chars, len(re.findall("[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated))
        assert tuple(got[k])[:5] == expected
        measures = got[k].measures[0]
        if not words:
            assert measures.chars_per_token is None and got[k].script == "none"
            continue
        tokens = Counter(t for w in words for i in range(0, len(w), 1000) for t in encode.encode(w[i : i + 1000]))
        total = sum(tokens.values())
        entropy = -sum(n / total * math.log2(n / total) for n in tokens.values()) / (math.log2(min(total, 1000)) or 1)
        bytes_ = sum(n for t, n in tokens.items() if encode.is_byte(t)) / total
        assert tuple(measures) == pytest.approx((chars / total, bytes_, entropy))


def test_debris_is_rejected_and_copies_set_no_band(spark):
    """Made-up prose, symbol debris, and one text that makes up most rows."""
    rng = random.Random(1)
    common = "the of and to in that it is was for on are with as his they at be this from have or by one had not but what".split()
    prose = [" ".join(rng.choices(common, k=rng.randint(60, 200))) for _ in range(300)]
    debris = [" ".join(w + "%$&#" * 3 for w in rng.choices(common, k=90)) for _ in range(10)]
    short = ["too short"] * 3
    texts = prose + debris + short + [prose[0]] * 700
    rows = spark.createDataFrame([(k, t, "en" if k % 2 else None) for k, t in enumerate(texts)], "id long, text string, lang string")
    measured = measure_texts(rows, _vocabularies())
    judged = judge_texts(measured, learn_bands(measured)).withColumn("fails", fails_base_rules()).collect()
    assert {r.id for r in judged if r.outside and not r.fails} == set(range(300, 310))
    assert {r.id for r in judged if r.fails} == {310, 311, 312} and len(judged) == len(texts)
    empty = measured.limit(0)
    assert judge_texts(empty, learn_bands(empty)).collect() == []
    assert {len(r.outside) for r in judge_texts(measured, learn_bands(empty)).collect()} == {0}
