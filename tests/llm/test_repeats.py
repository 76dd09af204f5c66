"""Removal of repeated strings against a set of all strings seen before."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from leaguelens.llm import repeats


def plain_removal(rows, length=repeats.LENGTH):
    """Per row, what ``remove_repeats`` returns; strings of one document count by their start."""
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first = {}
    for doc_id, data in texts:
        for start in range(len(data) - length + 1):
            place = (doc_id is not None, doc_id or 0, start)
            string = data[start : start + length]
            first[string] = min(first.get(string, place), place)
    result = []
    for doc_id, data in texts:
        gone = np.zeros(len(data), bool)
        for start in range(len(data) - length + 1):
            if first[data[start : start + length]] < (doc_id is not None, doc_id or 0, start):
                gone[start : start + length] = True
        spans = np.count_nonzero(np.diff(np.append(0, gone.astype(int))) == 1)
        kept = bytes(b for b, g in zip(data, gone, strict=True) if not g)
        result.append((doc_id, len(data), int(gone.sum()), int(spans), hashlib.sha256(kept).hexdigest()))
    return sorted(result, key=str)


def test_every_distance_is_a_difference_of_the_cover():
    assert {(a - b) % repeats.PERIOD for a in repeats.COVER for b in repeats.COVER} == set(range(repeats.PERIOD))


def test_names_depend_on_the_string_only():
    data = np.tile(np.random.default_rng(1).integers(0, 256, 1000, np.uint8), 600)
    names = repeats.string_names(data, np.arange(len(data) - 100), 100)
    assert len(set(names[:1000])) == 1000 and (names[:500_000] == names[1000:501_000]).all()


@pytest.mark.parametrize("block_bytes", [1 << 22, 3000])
def test_removal_equals_plain_version(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(repeats, "BLOCK_BYTES", block_bytes)
    monkeypatch.setattr(repeats, "SLOT_BYTES", 4 * block_bytes)
    rng = np.random.default_rng(12)
    letters = list("abcdefgh é日")
    text = lambda n: "".join(rng.choice(letters, n))
    shared = [text(n) for n in (98, 99, 100, 101, 130, 156, 157, 400)]
    rows = [(int(k), text(rng.integers(0, 90)) + shared[rng.integers(8)] + text(rng.integers(0, 90)) + shared[rng.integers(8)][5:]) for k in rng.permutation(60)]
    rows += [(99, "z" * 700), (100, "z" * 99), (101, "z" * 100), (102, None), (103, ""), (104, rows[0][1]), (None, rows[1][1])]
    # An id with two different texts, and a repeated row.
    rows += [(105, shared[7] + "!"), (105, "?" + shared[7]), (106, text(300)), rows[-1], (106, rows[5][1])]
    docs = spark.createDataFrame([(*row, 1, "x") for row in rows], "doc_id long, text string, block int, slot string")
    assert sorted(map(tuple, repeats.remove_repeats(docs).collect()), key=str) == plain_removal(rows)


def test_no_documents(spark):
    assert repeats.remove_repeats(spark.createDataFrame([], "doc_id long, text string")).collect() == []
