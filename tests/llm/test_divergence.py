"""Distances between sources against a plain count of every word."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np

from leaguelens.llm import divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def plain_divergence(rows, min_documents, top):
    counts, docs = {}, {}
    for text, lang, source in rows:
        terms = [t.translate(LOWER) for t in TERM.findall(text or "")]
        counts.setdefault((lang or "", source or ""), Counter()).update(terms)
        docs.setdefault(lang or "", Counter()).update(set(terms))
    result = set()
    for lang, held in docs.items():
        kept = [t for t, n in held.items() if n >= min_documents]
        sources = [s for l, s in counts if l == lang]

        def shares(count):
            size = sum(count[t] for t in kept) + 5 * len(kept)
            return {t: 1 + 10**9 * (count[t] + 5) // size for t in kept}

        usual = shares(sum((counts[lang, s] for s in sources), Counter()))
        own = {s: shares(counts[lang, s]) for s in sources}
        for s in sources:
            pairs = sorted((-sum(abs(own[s][t] - own[o][t]) for t in kept), o.encode(), o) for o in sources if o != s)
            terms = sorted((usual[t] - own[s][t], t.encode(), t) for t in kept if counts[lang, s][t] and own[s][t] > usual[t])[:top]
            result |= {(lang, s, "pair", o, -v, k) for k, (v, _, o) in enumerate(pairs, 1)}
            result |= {(lang, s, "term", t, -v, k) for k, (v, _, t) in enumerate(terms, 1)}
    return result


def test_distances_and_terms_equal_plain_counts(spark, monkeypatch):
    monkeypatch.setattr(divergence, "_HELD_SHARES", 40)
    rng = np.random.default_rng(4)
    words = ["Tea", "tea", "Éclair", "éclair", "naïve-x", "a1b", "日本", "[", "the", "of", "gut", "x" * 300]
    rows = [(" ".join(rng.choice(words, rng.integers(0, 12))), ["en", "de"][k % 2], f"s{rng.zipf(1.6) % 5}") for k in range(200)]
    rows += [(None, None, None), ("tea " * 9, "en", None), ("", "fr", "only"), ("tea", "fr", "other"), rows[0], rows[0]]
    docs = spark.createDataFrame([(*row, 1, 2) for row in rows], "text string, lang string, source string, n int, size int")
    for least, top in ((30, 50), (1, 3), (10_000, 50)):
        got = [tuple(r) for r in divergence.source_divergence(docs, least, top).collect()]
        assert len(got) == len(set(got)) and set(got) == plain_divergence(rows, least, top)
    assert divergence.source_divergence(docs.limit(0)).collect() == []


def test_long_texts_are_cut_between_terms(monkeypatch):
    monkeypatch.setattr(divergence, "_PIECE_BYTES", 3)
    text = b"one twoo, three f our!" + "é".encode() * 9
    assert sum(divergence._pieces(text), []) == divergence._TERM.findall(text)
