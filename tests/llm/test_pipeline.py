"""The corpus pipeline and the named corpus queries on a small corpus written by the tests."""

from __future__ import annotations

import base64
import hashlib
import random
import re
import zlib

import pytest

import corpus_pipeline
from leaguelens.llm import queries
from leaguelens.session import new_workspace

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
ITEM = "Which of the seven listed rivers of the northern plain reaches the inland sea last in a dry year?"
FAKE_KEY = "0123456789abcdef0123"  # made up for the tests
COPY, LEAK, SECRET, EMPTY = 1001, 1002, 1003, 1004


@pytest.fixture(scope="module")
def corpus(spark):
    """Folder with good documents (even ids), junk (odd ids), and a copy, a leak and a credential."""
    rng = random.Random(5)
    text = lambda kind: " ".join(f"{kind}{rng.randrange(60)}" for _ in range(60))
    texts = {k: text("junk" if k % 2 else "good") for k in range(400)}
    good = lambda: text("good")
    texts |= {COPY: texts[10] + " good1", LEAK: f"{good()} {ITEM.lower()} {good()}", SECRET: f"{good()} api_key: {FAKE_KEY} {good()}", EMPTY: None}
    folder = new_workspace(spark, "corpus-test")
    rows = [(k, t, "en", "ab"[k % 3 % 2], len(t or "")) for k, t in texts.items()]
    labels = [(k, int(k % 2 == 0), int(k % 2)) for k in range(400)]
    pages = [(k, f"http://h.org/{k}", h) for k, h in enumerate(["<p>a</p>", None, "<p>é</p>", "<p>a</p>", ""])]
    spark.createDataFrame(rows, DOCUMENTS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, ITEM.lower())], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{folder}/pages.parquet")
    return folder, texts


def test_every_stage_takes_effect(spark, corpus, monkeypatch):
    folder, texts = corpus
    given = []

    def recorded(stage):
        return lambda spark, docs, folder: given.append(docs) or stage(spark, docs, folder)

    monkeypatch.setattr(corpus_pipeline, "STAGES", [(name, recorded(stage)) for name, stage in corpus_pipeline.STAGES])
    mixed = corpus_pipeline.run(spark, folder)
    assert all(docs.columns == given[0].columns for docs in given)
    _, scored, single, clean, masked = ({r.doc_id: r.text for r in docs.collect()} for docs in given)
    good = {k for k in range(0, 400, 2)}
    assert len(good - scored.keys()) <= 4 and len([k for k in scored if k < 400 and k % 2]) <= 4
    assert {COPY, LEAK, SECRET} <= scored.keys()
    assert scored.keys() - single.keys() == {COPY}
    assert single.keys() - clean.keys() == {LEAK}
    assert clean.keys() == masked.keys() and {k for k in clean if clean[k] != masked[k]} == {SECRET}
    assert FAKE_KEY not in masked[SECRET] and "[secret]" in masked[SECRET]
    assert {r.doc_id for r in mixed.collect()} <= masked.keys()


def test_secret_digests_equal_plain_patterns(spark, corpus):
    folder, texts = corpus
    patterns = {
        "assign": (r"(?i:password|passwd|secret|token|api_?key)[\"']? *[:=] *[\"']?([A-Za-z0-9+/_.=-]+)", 1, 12),
        "access": (r"AKIA[A-Z0-9]+", 0, 18), "hex": (r"[0-9a-f]+", 0, 16),
    }
    for row in queries.document_secrets(spark, folder).collect():
        spans = [
            (m.start(), order, f"{kind}:{m.start()}:{m.end()}")
            for order, (kind, (pattern, group, least)) in enumerate(patterns.items())
            for m in re.finditer(pattern, texts[row.doc_id] or "") if len(m[group]) >= least
        ]
        listed = ",".join(span for *_, span in sorted(spans))
        assert row.base_sha256 == hashlib.sha256(listed.encode()).hexdigest() and row.spans == listed
        assert [row.n_assign, row.n_access, row.n_hex] == [listed.count(f"{kind}:") for kind in patterns]


@pytest.mark.parametrize(("query", "least"), [("document_toxicity", 0.7), ("document_quality", 0.5)])
def test_classifiers_judge_every_document(spark, corpus, query, least):
    folder, texts = corpus
    rows = getattr(queries, query)(spark, folder).collect()
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1) for r in rows)
    assert all(0 <= r.score <= 1 and r.predicted == int(r.score >= least) for r in rows)
    wanted = 0 if query == "document_quality" else 1
    held_out = [r for r in rows if r.held_out and r.doc_id < 400]
    assert sum(r.predicted == (r.doc_id % 2 == wanted) for r in held_out) >= 0.95 * len(held_out)


def test_archives_report_every_page(spark, corpus):
    digest = lambda html: base64.b32encode(hashlib.sha1(html.encode()).digest()).decode()
    got = {r.page_id: (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in queries.page_archives(spark, corpus[0]).collect()}
    a, e, empty = digest("<p>a</p>"), digest("<p>é</p>"), digest("")
    assert got == {0: (8, a, "response", None), 1: (0, empty, "response", None), 2: (9, e, "response", None), 3: (8, a, "revisit", 0), 4: (0, empty, "revisit", 1)}
