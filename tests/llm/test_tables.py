"""Archives, mixing, searches and URL rules against plain versions."""

from __future__ import annotations

import base64
import hashlib
from itertools import permutations

import numpy as np
import pytest

from leaguelens.llm import mixing, neighbours, urls, warc
from leaguelens.llm.components import components
from leaguelens.session import new_workspace

HTML = ["<p>a</p>", "<p>a</p>", None, "", "x\r\n\r\nWARC/1.1\r\n" * 9, "é" * 5000, "<p>a</p>"]


@pytest.mark.parametrize("least", [0, 20])
def test_archives_round_trip(spark, least):
    pages = spark.createDataFrame([(9 - k, f"http://h/{k}\n", h, 1) for k, h in enumerate(HTML)], "page_id long, url string, html string, digest int")
    folder = new_workspace(spark, "warc-test")
    warc.write_archives(pages, folder, least)
    chunks = warc.read_archives(spark, folder, chunk_bytes=1000).collect()
    first = {}
    for k, html in enumerate(HTML):
        first[html or ""] = min(first.get(html or "", 99), 9 - k)
    for k, html in enumerate(HTML):
        page, payload = 9 - k, (html or "").encode()
        parts = sorted((c for c in chunks if c.page_id == page), key=lambda c: c.chunk_no)
        revisit = len(payload) >= least and first[html or ""] != page
        assert parts[-1].last and parts[-1].payload_bytes == len(payload)
        assert parts[-1].payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert (parts[-1].record_type, parts[-1].refers_to) == (("revisit", first[html or ""]) if revisit else ("response", None))
        assert revisit or b"".join(c.data for c in parts) == payload
        assert revisit or max(len(c.data) for c in parts) <= 1000


def test_targets_share_excess_by_weight():
    # b may take 3 * 10 = 30 at most; what is left goes to a and c by 5 to 1.
    targets = mixing.source_targets({"a": 100, "b": 10, None: 100}, (5, 2, 1), 3)
    assert targets["b"] == 30 and targets["a"] == pytest.approx(150) and targets[None] == pytest.approx(30)


def test_mix_meets_its_targets_and_repeats_itself(spark):
    rng = np.random.default_rng(2)
    rows = [(k, "w " * int(rng.integers(0, 200)), ["a", "b", None, "a"][k % 4]) for k in range(3000)] + [(None, None, "b"), (5, "w", "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mixing.mix_sources(docs).collect()
    assert len(mixed) == len(rows)
    assert all(0 <= r.taken <= 3 * r.size and r.taken == r.copies * r.size for r in mixed)
    for source in ("a", "b", None):
        part = [r for r in mixed if r.source == source]
        assert abs(sum(r.taken for r in part) - part[0].target) <= 10
    again = mixing.mix_sources(docs.repartition(7)).collect()
    assert sorted(map(str, again)) == sorted(map(str, mixed))
    assert mixing.mix_sources(docs.limit(0)).collect() == []


def test_rounding_keeps_expected_values():
    rng = np.random.default_rng(0)
    chances, sizes = np.array([0.2, 0.7, 0.5, 0.9]), np.array([10.0, 12.0, 9.0, 14.0])
    total = np.zeros(4)
    for _ in range(20_000):
        drawn = chances.copy()
        left = mixing.pivotal(drawn, sizes, rng)
        assert drawn @ sizes == pytest.approx(chances @ sizes)
        assert all(x in (0, 1) or k == left for k, x in enumerate(drawn))
        total += drawn
    assert np.allclose(total / 20_000, chances, atol=0.02)


def test_nearest_vectors_reach_the_recall_of_brute_force(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(3000, 16)).astype(np.float32)
    vectors[50:60] = vectors[0]
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)]
    odd = [(9000, None), (9001, [0.0] * 16), (9002, [float("nan")] * 16), (9003, [None] * 16), (9004, [1.0] * 3), (None, [1.0] * 16)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    found = neighbours.nearest_vectors(table, table.where("vec_id % 100 = 0")).collect()
    hits = 0
    for query in range(0, 3000, 100):
        got = sorted((r.rank, r.vec_id, r.score) for r in found if r.query_id == query)
        exact = np.sqrt(((vectors.astype(float) - vectors[query].astype(float)) ** 2).sum(1))
        assert [r for r, _, _ in got] == list(range(1, 11)) and all(s == pytest.approx(exact[v], abs=1e-12) for _, v, s in got)
        exact[query] = np.inf
        hits += len({v for _, v, _ in got} & set(np.argsort(exact, kind="stable")[:10].tolist()))
    assert hits >= 0.9 * 300
    assert [r.vec_id for r in sorted(found, key=lambda r: r.rank) if r.query_id == 0] == list(range(50, 60))
    assert neighbours.nearest_vectors(table, table.limit(0)).collect() == []


@pytest.mark.parametrize("seed", range(5))
@pytest.mark.parametrize("size", [64, 256])
def test_full_segments_keep_their_recall(seed, size):
    # Unit vectors without any structure, the hardest case for projections.
    rng = np.random.default_rng(seed)
    vectors = rng.normal(size=(neighbours.SEGMENT, size))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    lines = rng.normal(size=(size, 48)) / np.sqrt(size)
    index = neighbours.Projections(np.arange(len(vectors)), vectors, lines)
    hits = 0
    for query in range(0, len(vectors), 200):
        found, _ = index.nearest(vectors[query], vectors[query] @ lines, query, 10, 0.6)
        exact = ((vectors - vectors[query]) ** 2).sum(axis=1)
        exact[query] = np.inf
        hits += len(set(found.tolist()) & set(np.argsort(exact)[:10].tolist()))
    assert hits >= 0.9 * 500


def test_url_rules_and_features(spark):
    rules = [urls.Rule("allow", "org", "/"), urls.Rule("block", "a.org", "/x"), urls.Rule("block", "com", "/")]
    given = {
        "HTTP://B.A.ORG/x?q": ("b.a.org", "/x", "a.org/x", "block"), "http://ba.org/x": ("ba.org", "/x", "org/", "allow"),
        "http://org#/x": ("org", "", None, None), "http://com/": ("com", "/", "com/", "block"), None: ("", "", None, None), "no url": ("", "", None, None),
    }
    pages = spark.createDataFrame([(k, u, "x") for k, u in enumerate(given)], "page_id int, url string, rule string")
    for row in urls.judge_urls(pages, rules, trees=2).collect():
        host, path, rule, verdict = list(given.values())[row.page_id]
        assert (row.host, row.path, row.rule) == (host, path, rule)
        assert row.verdict == verdict if verdict else row.verdict in ("allow", "block")
    assert {r.verdict for r in urls.judge_urls(pages, []).collect()} == {"allow"}


def test_domains_without_labelled_urls_are_judged_alike(spark):
    # The hosts to judge have the same characters in another order, so only statistics of other domains could tell them apart.
    known = [f"http://{k}.{'com' if k % 2 else 'org'}/" for k in range(10_000, 18_000)]
    unknown = [f"http://{''.join(p)}.net/" for p in permutations("12345")]
    pages = spark.createDataFrame(list(enumerate(unknown + known)), "page_id int, url string")
    judged = urls.judge_urls(pages, [urls.Rule("block", "com", "/"), urls.Rule("allow", "org", "/")], trees=2)
    assert len({r.block_score for r in judged.where("rule IS NULL").collect()}) == 1


def test_trees_learn_from_the_form_of_urls(spark):
    # One host per URL; long paths with digits are blocked nine times out of ten.
    rng = np.random.default_rng(3)
    pages = []
    for k in range(2100):
        spam = bool(rng.random() < 0.5)
        path = "".join(rng.choice(list("0123456789" if spam else "abcdefghij"), 30 if spam else 12))
        blocked = spam if rng.random() < 0.9 else not spam
        pages.append((k, f"http://h{k}.{('net' if k >= 1500 else 'com' if blocked else 'org')}/{path}", spam))
    given = spark.createDataFrame(pages, "page_id int, url string, spam boolean")
    judged = urls.judge_urls(given, [urls.Rule("block", "com", "/"), urls.Rule("allow", "org", "/")]).where("rule IS NULL").collect()
    assert len(judged) == 600 and sum((r.verdict == "block") == pages[r.page_id][2] for r in judged) >= 510


def test_components_of_a_long_path_and_a_star(spark):
    links = [(k, k + 1) for k in range(10, 40)] + [(100, k) for k in range(50, 90)] + [(7, 7), (None, 3)]
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {k: 10 for k in range(10, 41)} | {k: 50 for k in [*range(50, 90), 100]}
