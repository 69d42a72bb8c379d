"""Chat records, web archives and vectors, on small rows made up for the tests."""

from __future__ import annotations

import json

import numpy as np
import pytest

from shelfcast.llm.chat import canonical_turns, format_chats, read_chats
from shelfcast.llm.vectors import link_recall, near_duplicate_vectors
from shelfcast.llm.warc import read_archives, write_archives


def test_chats_of_all_layouts_read_back(spark):
    """Made-up turns, some holding control strings."""
    nasty = "a <|end|> <\\|text|> <|turn|>user \\### </turn> < | é\n"
    records = {
        1: ({"messages": [{"role": "system", "content": nasty}, {"role": "assistant", "content": nasty}]}, [("system", nasty), ("assistant", nasty)]),
        2: ({"conversations": [{"from": "human", "value": "q"}, {"from": "gpt", "value": None}]}, [("user", "q"), ("assistant", "")]),
        3: ({"prompt": "p", "response": "<|"}, [("user", "p"), ("assistant", "<|")]),
        4: ({"instruction": "i", "input": "x", "output": "o"}, [("user", "i\n\nx"), ("assistant", "o")]),
        5: ({"messages": []}, None),
        6: ({"other": 1}, None),
    }
    rows = [(k, json.dumps(r)) for k, (r, _) in records.items()] + [(7, None), (8, "{broken")]
    read = read_chats(format_chats(canonical_turns(spark.createDataFrame(rows, "id long, record string")))).collect()
    assert len(read) == 8
    for r in read:
        turns = records.get(r.id, (None, None))[1]
        if turns:
            assert [tuple(t) for t in r.read_turns] == turns
            assert r.loss_texts == [t for role, t in turns if role == "assistant"]
        else:
            assert not r.read_turns


def test_archives_read_back_and_repeat_exactly(spark, work_dir):
    pages = [(k, f"http://x/{k}", f"<p>{k % 7} é</p>" * (k % 5)) for k in range(60)] + [(60, None, None), (61, "http://x/a\r\nb", "")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    manifests = []
    for folder in (f"{work_dir}/a", f"{work_dir}/b"):
        manifest = write_archives(table.repartition(5), folder, roll_bytes=2000)
        manifests.append({r.file: open(f"{folder}/{r.file}", "rb").read() for r in manifest.collect()})
    assert manifests[0] == manifests[1] and len(manifests[0]) > 1
    last = {(h or ""): k for k, _, h in pages}
    rows = {r.id: r for r in read_archives(spark, f"{work_dir}/a").collect()}
    assert len(rows) == len(pages)
    for k, _, html in pages:
        whole, first = (html or "").encode(), last[html or ""]
        assert rows[k].payload_bytes == len(whole)
        assert (rows[k].record_type, rows[k].refers_to) == (("response", None) if first == k else ("revisit", first))
        assert first != k or bytes(rows[k].payload) == whole


def test_archives_keep_every_payload_of_a_repeated_id(spark, work_dir):
    pages = [(1, "u", "first"), (1, "u", "second"), (2, "u", "first"), (1, "u", "third"), (3, "u", "third")]
    write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), f"{work_dir}/a")
    rows = read_archives(spark, f"{work_dir}/a").collect()
    assert sorted((r.id, r.refers_to or 0, bytes(r.payload or b"")) for r in rows) == [
        (1, 0, b"second"), (1, 2, b""), (1, 3, b""), (2, 0, b"first"), (3, 0, b"third")
    ]


def test_vectors_find_groups_and_leave_odd_rows_alone(spark, monkeypatch):
    monkeypatch.setattr("shelfcast.llm.vectors.SHARD_ROWS", 150)  # so that shards are cut into pieces
    rng = np.random.default_rng(2)
    x = rng.normal(size=(700, 16))
    x[300:600] = x[300] + rng.normal(size=(300, 16)) * 0.1
    x[600:650] = x[:50] * 3
    rows = [(k, v.tolist(), int(k % 700 < 0)) for k, v in enumerate(x)]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] + [1.0] * 15]
    rows += [(1000 + k, v, 0) for k, v in enumerate(odd)] + [(1010, x[0].tolist(), None), (1011, x[0].tolist(), 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    result = near_duplicate_vectors(table)
    found = {r.vec_id: r for r in result.collect()}
    assert len(found) == len(rows) and link_recall(table, result) >= 0.9
    assert len({r.audited_recall for r in found.values()}) == 1 and found[0].audited_recall >= 0.95
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    true = (unit @ unit.T >= 0.93).sum(axis=1) - 1
    assert all(found[k].n_links <= true[k] for k in range(700))
    assert all(found[k].n_links == 0 and found[k].kept for k in range(1000, 1012) if k in found)
    assert found[620].component_id == found[20].component_id


def test_vectors_find_partners_across_many_shards(spark, monkeypatch):
    monkeypatch.setattr("shelfcast.llm.vectors.SHARD_ROWS", 40)  # so that there are hundreds of centres
    rng = np.random.default_rng(4)
    x = rng.normal(size=(6000, 64))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    aside = rng.normal(size=x.shape)
    aside -= (aside * x).sum(axis=1, keepdims=True) * x
    partners = 0.935 * x + np.sqrt(1 - 0.935**2) * aside / np.linalg.norm(aside, axis=1, keepdims=True)
    rows = [(k, v.tolist(), 0) for k, v in enumerate(np.concatenate([x, partners]))]
    found = near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    assert max(r.n_links for r in found) == 1
    assert sum(r.n_links for r in found) >= 0.95 * len(rows)


def test_archive_ranges_are_even_and_follow_the_pages_alone(spark, work_dir, monkeypatch):
    """Made-up pages: the first are large, a third have no id, and many share one payload."""
    monkeypatch.setattr("shelfcast.llm.warc.LEAST_RANGE", 50_000)
    rng = np.random.default_rng(3)
    pages = [(k if k % 3 else None, f"u{k}", rng.bytes(1500 if k < 200 else 150).hex()) for k in range(1500)]
    pages += [(2000 + k, None, "same" * 500) for k in range(1500)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    written = []
    for parts, folder in ((2, f"{work_dir}/a"), (11, f"{work_dir}/b")):
        manifest = write_archives(table.repartition(parts), folder).collect()
        written.append({r.file: open(f"{folder}/{r.file}", "rb").read() for r in manifest})
    assert written[0] == written[1] and len(written[0]) > 20
    sizes: dict[str, int] = {}
    for r in read_archives(spark, f"{work_dir}/a").select("id", "url", "payload_bytes", "refers_to").collect():
        sizes[r.url or str(r.id)] = r.payload_bytes
    assert len(sizes) == len(pages)
    packed = [len(x) for x in written[0].values()]
    assert max(packed) < 3 * np.mean(packed)


def test_a_record_too_large_to_parse_stops_the_job(spark):
    """A made-up conversation of 140 MB, built by Spark, and one of 20 MB that is read."""
    row = spark.range(1).selectExpr("concat('{\"prompt\": \"p\", \"response\": \"', repeat('x', 20000000), '\"}') AS record")
    assert canonical_turns(row).selectExpr("length(turns[1].text)").first()[0] == 20_000_000
    row = spark.range(1).selectExpr("concat('{\"prompt\": \"p\", \"response\": \"', repeat('x', 140000000), '\"}') AS record")
    with pytest.raises(Exception, match="too large"):
        canonical_turns(row).selectExpr("length(turns[1].text)").first()
