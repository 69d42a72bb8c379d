"""Document operators against brute force, on small rows made up for the tests."""

from __future__ import annotations

import math
import os
import random
import re
import subprocess
import sys
import time
import zlib
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from shelfcast.llm import packing
from shelfcast.llm.components import connected_components
from shelfcast.llm.decontaminate import build_patterns, find_passages
from shelfcast.llm.jaccard import band_tops, linked_sets, near_duplicate_groups, signatures
from shelfcast.llm.language import identify_language, learn_languages
from shelfcast.llm.packing import pack_documents, plan_patterns, token_sequences
from shelfcast.llm.scoring import averaged, score_texts
from shelfcast.llm.sharding import assign_shards
from shelfcast.llm.toxicity import learn_chain, score_toxicity
from shelfcast.llm.words import SPACED, batch_words
from shelfcast.session import work_root

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, shard string"


def _rows() -> list[tuple]:
    """Made-up texts: near copies, exact copies, odd ones, and one long text."""
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(1, 7))) for _ in range(400)]
    texts: list[str | None] = [" ".join(rng.choices(words, k=rng.choice([1, 3, 6, 40, 300]))) for _ in range(120)]
    for k in range(0, 60, 3):  # a few words changed
        own = (texts[k] or "").split()
        own[rng.randrange(len(own))] = "changed"
        texts.append(" ".join(own).upper())
    texts += texts[:5] * 3 + [None, None, "", " \n ", "!!!", "Ünïcode 中文 <|endoftext|>", " ".join(words * 30)]
    return [(k, t, ["en", "fr", None][k % 3], None, None, "x") for k, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(_rows(), SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _words(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()


@pytest.mark.parametrize(("size", "percent"), [(4, 85), (5, 80), (1, 60)])
def test_near_duplicates_match_all_pairs(docs, size, percent):
    sets = {}
    for k, text, *_ in _rows():
        w = _words(text)
        sets[k] = {tuple(w[a : a + size]) for a in range(max(1, len(w) - size + 1))} if w else set()
    group = {k: k for k in sets}
    for a in sets:
        for b in range(a):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= percent * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {k: low if g == high else g for k, g in group.items()}
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicate_groups(docs, "doc_id", "text", size, percent).collect()}
    assert got == {k: (len(sets[k]), group[k]) for k in sets}


def test_sides_of_a_tile_are_compared_with_each_other_only():
    same = np.arange(1, 50, dtype=np.uint64)
    label = linked_sets([same, same, same], 80, np.array([0, 0, 1]))
    assert len(set(label)) == 1
    assert len(set(linked_sets([same, same], 80, np.array([0, 0])))) == 2


def test_components_over_several_levels(spark, monkeypatch):
    monkeypatch.setattr("shelfcast.llm.components.LINKS_PER_PARTITION", 20)
    links = [(k, k + 1) for k in range(100, 160)] + [(7, 7), (5, 9)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {k: 100 for k in range(100, 161)} | {7: 7, 5: 5, 9: 5}


def test_passages_match_a_window_search(spark, docs):
    texts = {k: t for k, t, *_ in _rows()}
    items = [(1, texts[2]), (2, "x " + " ".join((texts[4] or "").split()[:14])), (3, None), (4, "?"), (5, "changed"), (None, "a b")]
    find = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+").findall
    patterns = {}
    for item, text in items:
        w = find((text or "").lower())
        if item and w:
            n = min(10, len(w))
            for k in range(len(w) - n + 1):
                patterns.setdefault(tuple(w[k : k + n]), set()).add(item)
    got = find_passages(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    for row in got:
        w, hit, held = find((row.text or "").lower()), set(), set()
        for p, owners in patterns.items():
            for k in range(len(w) - len(p) + 1):
                if tuple(w[k : k + len(p)]) == p:
                    hit |= set(range(k, k + len(p)))
                    held |= owners
        assert (row.passages.n_words, row.passages.n_hit, row.passages["items"]) == (len(w), len(hit), sorted(held))
    assert len(got) == len(texts)


def test_base_score_and_known_tokens_match_counts(docs):
    training = docs.where("doc_id % 4 > 0")
    counts = Counter(w for k, t, *_ in _rows() if k % 4 for w in [*_words(t), None])
    total = sum(counts.values())
    rows = score_texts(docs, training).collect()
    texts = {k: t for k, t, *_ in _rows()}
    for r in rows:
        tokens = [*_words(texts[r.doc_id]), None]
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in tokens)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens), sum(counts[w] > 0 for w in tokens), total)
        assert r.base_score == pytest.approx(base) and r.score < 0
    assert len(rows) == len(texts)


def test_neural_model_learns_from_every_training_text(spark):
    """Eight long made-up texts, each with an order of words that no other text shows."""
    texts = [f"{k}a {k}b {k}c " for k in range(8)]
    training = spark.createDataFrame([(k, t * 125_000) for k, t in enumerate(texts)], "doc_id long, text string")
    short = spark.createDataFrame([(k, t * 20) for k, t in enumerate(texts)], "doc_id long, text string")
    for r in score_texts(short, training).collect():
        assert r.score > 0.5 * r.base_score


def test_packing_places_every_token(docs):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    placed = pack_documents(docs, length=256, with_ids=True)
    pieces, sequences = placed.collect(), {r.sequence_id: r.ids for r in token_sequences(placed).collect()}
    back: dict[int, list] = {}
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.piece)):
        assert sequences[p.sequence_id][p.offset : p.offset + p.length] == p.ids
        assert p.start == len(back.get(p.doc_id, [])) and p.ids_crc32 == zlib.crc32(np.array(p.ids, "<u4").tobytes())
        back.setdefault(p.doc_id, []).extend(p.ids)
    assert back == {k: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 0] for k, t, *_ in _rows()}
    total = sum(map(len, sequences.values()))
    assert max(map(len, sequences.values())) <= 256 and total == sum(p.length for p in pieces)
    assert len(sequences) <= 1.02 * total / 256 + 1


def test_plan_fills_gaps_exactly():
    patterns = plan_patterns({60: 2, 40: 1, 25: 1, 15: 1, 50: 1, 20: 1, 30: 1, 100: 3}, 100)
    assert sum(times for _, times in patterns) == 6 and all(sum(sizes) == 100 for sizes, _ in patterns)


def test_shards_are_even_and_keep_copies_together(docs):
    rows = assign_shards(docs, 4).collect()
    slots: dict[int, list] = {}
    size: Counter = Counter()
    for r in rows:
        slots.setdefault(r.shard, []).append(r.slot)
        size[r.shard] += len((r.text or "").encode()) + 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and len(rows) == len(_rows())
    of_text: dict = {}
    for r in rows:
        of_text.setdefault(r.text, set()).add(r.shard)
    assert all(len(s) == 1 for s in of_text.values())


def test_language_is_learned_and_odd_texts_are_unknown(spark):
    rng = random.Random(1)
    sound = {"aa": "abcde", "bb": "mnopq", "cc": "vwxyz"}

    def text(lang: str, n: int) -> str:
        return " ".join("".join(rng.choices(sound[lang], k=5)) for _ in range(n))

    rows = [(k, text(lang, rng.randint(2, 60)), lang) for k in range(300) for lang in [sorted(sound)[k % 3]]]
    table = spark.createDataFrame(rows + [(900, None, "aa"), (901, "", None), (902, "123 !", "bb"), (903, "中文中文中文", None)], "doc_id long, text string, lang string")
    found = identify_language(table, learn_languages(table.where("doc_id < 200"))).collect()
    held = [r for r in found if 200 <= r.doc_id < 300]
    assert sum(r.language.lang == r.lang and not r.language.rejected for r in held) >= 0.98 * len(held)
    odd = {r.doc_id: r.language for r in found if r.doc_id >= 900}
    assert all(odd[k].lang == "und" and odd[k].score == 0 for k in (900, 901, 902)) and odd[903].rejected


def test_toxicity_chain_on_held_out_texts(spark):
    """Made-up insults mark the toxic texts."""
    rng = random.Random(5)
    plain, rude = [f"word{'abcdefghij'[k % 10]}{'abcdefghij'[k // 10]}" for k in range(100)], ["grobbel", "snarf", "wuzzle"]

    def row(k: int) -> tuple:
        bad = k % 5 == 0
        return k, " ".join(rng.choices(plain, k=30) + [rng.choice(rude)] * bad), int(bad), int(bad and k % 2)

    table = spark.createDataFrame([row(k) for k in range(900)] + [(2000, None, None, 1), (2001, "", 0, 0)], "doc_id long, text string, insult int, threat int")
    chain = learn_chain(table.where("doc_id < 600 OR doc_id > 1999"), ["insult", "threat"])
    found = {r.doc_id: r for r in score_toxicity(table, chain).collect()}
    assert sum(found[k].toxicity.is_insult != (k % 5 == 0) for k in range(600, 900)) <= 3
    assert not found[2000].toxicity.is_insult and not found[2001].toxicity.is_insult


def test_empty_tables_give_empty_results(spark, empty):
    items = spark.createDataFrame([], "item_id long, text string")
    assert near_duplicate_groups(empty).count() == 0
    assert find_passages(empty, items).count() == 0
    assert pack_documents(empty).count() == 0
    assert assign_shards(empty, 3).count() == 0
    assert score_texts(empty, empty).count() == 0
    assert identify_language(empty, learn_languages(empty)).count() == 0
    labelled = spark.createDataFrame([], "text string, toxic int")
    assert score_toxicity(empty, learn_chain(labelled, ["toxic"])).count() == 0


def test_pipeline_stages_keep_columns(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    kept = documents
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, folder)
        assert kept.columns == documents.columns
    assert 0 < kept.count() < documents.count()


def test_one_row_of_each_group_stays_whatever_the_ids(spark):
    """Made-up texts with repeated and missing ids."""
    a, b, c = (" ".join(f"{x}{k}" for k in range(30)) for x in "abc")
    rows = [(2, a), (1, a), (1, a), (3, a), (3, b), (None, c), (None, c)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "").collect()
    assert sorted((r.text, r.doc_id) for r in kept) == [(a, 1), (b, 3), (c, None)]


def test_a_task_hands_its_pieces_on_before_it_holds_many(monkeypatch):
    monkeypatch.setattr(packing, "IDS_TOGETHER", 100)
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        vocabulary = SimpleNamespace(value=f.read())
    texts = pa.RecordBatch.from_pydict({"id": pa.array(range(50), pa.int64()), "text": [f"{'word ' * 30}{n}" for n in range(50)]})
    batches = list(packing._cut(vocabulary, 16, True)(iter([texts])))
    assert max(sum(batch["length"].to_pylist()) for batch in batches) < 200
    rows = [row for batch in batches for row in batch.to_pylist()]
    assert {row["id"] for row in rows} == set(range(50)) and all(len(row["ids"]) == row["length"] for row in rows)


def test_a_million_spaces_are_packed(spark):
    """A made-up text that the faster tokenizer can't read."""
    text = "a" + " " * 1_000_000 + "b\n" * 3
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rows = pack_documents(spark.createDataFrame([(1, text), (2, "a b")], "doc_id long, text string")).collect()
    expected = len(Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids) + 1
    assert sum(r.length for r in rows if r.doc_id == 1) == expected


def test_a_language_of_one_repeated_text_is_learned(spark):
    """Two made-up languages; the rarer text's hash alone would leave it out."""
    rng = random.Random(2)
    texts = [(" ".join("".join(rng.choices("abcde", k=5)) for _ in range(30)), "one") for _ in range(50)]
    for k in range(3):
        texts += [(" ".join(["vwxyz zyxwv" + "vwxyz"[k]] * 20), f"two {k}")] * 5000
    docs = spark.createDataFrame(texts, "text string, lang string")
    found = identify_language(docs.distinct(), learn_languages(docs)).collect()
    assert {r.lang for r in found if r.language.lang == r.lang} == {"one", "two 0", "two 1", "two 2"}


def test_texts_below_a_shard_stay_whole_and_shards_even(spark):
    """Made-up texts: one with 8 % of the bytes, one larger than a shard, and pairs; names that clash."""
    rng = random.Random(7)
    texts = ["hot " * 25] * 840 + ["huge" * 25] * 1700
    texts += ["".join(rng.choices("abcdefgh ", k=99)) for _ in range(3700)] * 2
    table = spark.createDataFrame([(k, t, k, -k, 7) for k, t in enumerate(texts)], "doc_id long, text string, range long, start long, Key int")
    rows = assign_shards(table, 8).collect()
    assert sorted((r.doc_id, r.text, r.range, r.start, r.Key) for r in rows) == [(k, t, k, -k, 7) for k, t in enumerate(texts)]
    of_text: dict = {}
    size, slots = Counter(), {}
    for r in rows:
        of_text.setdefault(r.text, set()).add(r.shard)
        size[r.shard] += len(r.text) + 1
        slots.setdefault(r.shard, []).append(r.slot)
    assert all(len(shards) == 1 for text, shards in of_text.items() if text != texts[840])
    assert max(size.values()) < 1.02 * min(size.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_words_of_a_long_text_are_hashed_alike_in_stretches(monkeypatch):
    text = pa.array([" ".join(f"w{k * k}" for k in range(5000)), None, "x" * 300 + " w4"])
    whole = [x.hashes for x in batch_words(text, SPACED)]
    monkeypatch.setattr("shelfcast.llm.words.SLICE_BYTES", 100)
    assert np.array_equal(np.concatenate(whole), np.concatenate([x.hashes for x in batch_words(text, SPACED)]))


def test_a_benchmark_of_several_blocks_gives_the_same_passages(spark, docs, monkeypatch):
    items = spark.createDataFrame([(k, t) for k, t, *_ in _rows()[:40]] + [(900, _rows()[0][1])], "item_id long, text string")

    def found() -> dict:
        rows = find_passages(docs, items).collect()
        return {r.doc_id: (r.passages.n_words, r.passages.n_hit, r.passages["items"]) for r in rows}

    one = found()
    monkeypatch.setattr("shelfcast.llm.decontaminate.ITEM_BLOCK_BYTES", 5000)
    assert found() == one and len(one) == len(_rows())


def test_patterns_take_few_bytes_a_word():
    rng = np.random.default_rng(1)
    texts = pa.array([" ".join(map(str, rng.integers(0, 50_000, 100))) for _ in range(2000)])
    (patterns,) = build_patterns(np.arange(2000), texts, 10)
    assert sum(x.nbytes for x in patterns[1:]) < 60 * 200_000


def test_weights_are_averaged_in_levels(spark, monkeypatch):
    monkeypatch.setattr("shelfcast.llm.scoring.AVERAGED_AT_ONCE", 3)
    rows = [(piece, part, part + 1, np.full(4, float(part + piece)).tobytes()) for piece in range(2) for part in range(20)]
    found = averaged(spark.createDataFrame(rows, "piece int, part int, tokens long, weights binary"), 20).collect()
    mean = np.average(np.arange(20), weights=np.arange(1, 21))
    assert {r.piece: pytest.approx(np.frombuffer(r.weights)) for r in found} == {0: np.full(4, mean), 1: np.full(4, mean + 1)}


def test_intermediate_tables_are_deleted_at_the_end(work_dir):
    script = f"""
from pyspark.sql import SparkSession
from shelfcast.llm.stored import stored
spark = SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false").config("spark.checkpoint.dir", "{work_dir}").getOrCreate()
assert stored(spark.range(5), "numbers").count() == 5
spark.stop()
"""
    subprocess.run([sys.executable, "-c", script], check=True, timeout=120)
    for _ in range(50):  # the JVM ends a moment after Python
        if not any("numbers" in name for name in os.listdir(work_dir)):
            return
        time.sleep(0.2)
    raise AssertionError(os.listdir(work_dir))


@pytest.mark.parametrize("percent", [80, 85])
def test_linked_sets_of_any_size_share_a_signature(percent):
    """Pairs that differ as much as linked sets may, from ten values to twenty thousand."""
    rng = np.random.default_rng(percent)
    tops = band_tops(percent)
    for size in np.repeat([10, 100, 300, 500, 700, 1000, 3000, 20_000], 40):
        apart = size * (100 - percent) // (100 + percent)
        values = rng.integers(0, 1 << 63, size + apart, dtype=np.uint64) * np.uint64(2)
        pair = [np.sort(values[:size]), np.sort(values[apart:])]
        lengths = np.array([size, size])
        band = np.searchsorted(tops, lengths)
        found, row = signatures(np.concatenate(pair), lengths, band, tops[band], percent)
        assert np.intersect1d(found[row == 0], found[row == 1]).size


def test_more_than_a_thousand_languages_are_learned(spark):
    """Made-up languages of one text each, among many copies of another's."""
    rng = random.Random(8)
    texts = [(" ".join("".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(20)), f"l{k}") for k in range(1200)]
    docs = spark.createDataFrame(texts + [("hot text " * 20, "hot")] * 20_000, "text string, lang string")
    found = identify_language(docs.distinct(), learn_languages(docs)).collect()
    assert len(found) == 1201 and all(r.language.lang == r.lang for r in found)


def test_pipeline_gives_whole_sequences_and_deletes_its_tables(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    root = work_root(spark).removeprefix("file:")
    before = set(os.listdir(root))
    placed = corpus_pipeline.run(spark, folder)
    left = {name.rsplit("-", 1)[0] for name in set(os.listdir(root)) - before if name.startswith("shelfcast-")}
    assert left == {f"shelfcast-stage-{name.replace(' ', '-')}" for name, _ in corpus_pipeline.STAGES}
    sequences = token_sequences(placed).collect()
    assert sum(len(r.ids) for r in sequences) == placed.agg({"length": "sum"}).first()[0]
    assert max(len(r.ids) for r in sequences) <= 2048
