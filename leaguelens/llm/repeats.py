"""Removal of long strings that occurred before, anywhere in a corpus.

Two strings of ``length`` bytes are equal where their suffixes share that
prefix.  A difference cover picks a few suffixes out of every period so that
any two positions have a common distance at which both are picked.  The
picked suffixes are sorted by a name for their first bytes; only around names
that repeat are the remaining suffixes named and merged in, and neighbours
with equal prefixes then show which string came first.

Documents are packed into blocks.  A block asks about each name once, so a
passage that every document holds weighs no more than one per block, and
answers come back as one bit per name.  Texts are shuffled once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Generator
from functools import cache, partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leaguelens.llm.storage import prepare
from leaguelens.llm.tokens import mixed

LENGTH = 100
#: Every remainder of PERIOD is a difference of two members of COVER.
PERIOD = 57
COVER = (0, 1, 3, 13, 32, 36, 43, 52)
BLOCK_BYTES = 4 << 20
BLOCKS_PER_TASK = 4
#: Text whose names one group compares.
SLOT_BYTES = 32 << 20

#: Questions that a block asks before it knows its repeated strings.
QUESTIONS = 4

_SEGMENT = 1 << 18
_SAMPLED = np.isin(np.arange(PERIOD), COVER)
_FIRST_DOC = np.iinfo(np.int64).min
#: Bytes of a name that are sent: in part where equal names only start a search, else whole.
_HINT, _WHOLE = 4, 8

_QUESTION = "slot int, block int, names binary, docs binary"
_ANSWER = "slot int, block int, flags binary"
_RESULT = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"

#: Names to compare with other blocks, the first document of each, and the bytes to send of a name.
Question = tuple[np.ndarray, np.ndarray, int]


@cache
def _powers() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A random value per byte, and the powers of an odd number and of its inverse."""
    random = np.random.default_rng(57)
    base = int(random.integers(1 << 62)) * 2 + 1
    size = _SEGMENT + LENGTH + PERIOD
    powers = [np.full(size, pow(base, sign, 1 << 64), np.uint64) for sign in (1, -1)]
    for power in powers:
        power[0] = 1
    return random.integers(0, 1 << 64, 256, np.uint64), *(np.multiply.accumulate(power) for power in powers)


def string_names(data: np.ndarray, places: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit name for the string of ``length`` bytes at each of the ascending ``places``."""
    values, powers, inverse = _powers()
    names = np.empty(len(places), np.uint64)
    for start in range(0, len(data), _SEGMENT):
        low, high = np.searchsorted(places, (start, start + _SEGMENT))
        if low == high:
            continue
        part = data[start : start + _SEGMENT + length]
        sums = np.append(np.uint64(0), np.cumsum(values[part] * powers[: len(part)], dtype=np.uint64))
        at = places[low:high] - start
        names[low:high] = (sums[at + length] - sums[at]) * inverse[at]
    return mixed(names)


def _covered(size: int, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Which of ``size`` positions lie in any range from a start up to its stop."""
    edges = np.bincount(starts, minlength=size + 1) - np.bincount(stops, minlength=size + 1)
    return np.cumsum(edges[:size]) > 0


class _Block:
    """The texts of one block as bytes, with each position's place in its document."""

    def __init__(self, texts: pa.Table):
        self.ids = texts.column("doc_id")
        column = texts.column("text").cast(pa.large_binary()).combine_chunks()
        column = column if isinstance(column, pa.Array) else pa.concat_arrays(column.chunks)
        _, offsets, data = column.buffers()
        bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
        self.data = np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]] if data else np.empty(0, np.uint8)
        self.bounds = bounds - bounds[0]
        sizes = np.diff(self.bounds)
        self.offset = np.arange(len(self.data)) - np.repeat(self.bounds[:-1], sizes)
        self.left = np.repeat(sizes, sizes) - self.offset
        self.docs, self.rank = np.unique(self.ids.fill_null(_FIRST_DOC).to_numpy(), return_inverse=True)

    def _compare(self, places: np.ndarray, length: int, sent: int) -> Generator[Question, np.ndarray, tuple[np.ndarray, np.ndarray]]:
        """Whether the string at each place occurs again, and whether it occurs earlier."""
        names = string_names(self.data, places, length)
        owner = np.searchsorted(self.bounds, places, "right") - 1
        # Documents with one id are one document: the smaller offset comes first.
        when = (self.rank[owner].astype(np.int64) << 32) + self.offset[places]
        order = np.argsort(names, kind="stable")
        names = names[order]
        heads = np.flatnonzero(np.append(True, names[1:] != names[:-1])[: len(names)])
        counts = np.diff(np.append(heads, len(names)))
        first = np.minimum.reduceat(when[order], heads) if len(heads) else when
        elsewhere = yield names[heads], self.docs[first >> 32], sent
        again, earlier = np.empty(len(places), bool), np.empty(len(places), bool)
        again[order] = np.repeat(elsewhere | (counts > 1), counts)
        earlier[order] = np.repeat(elsewhere, counts) | (when[order] > np.repeat(first, counts))
        return again, earlier

    def repeated_strings(self) -> Generator[Question, np.ndarray, np.ndarray]:
        """Positions at which a string of LENGTH bytes starts that also starts earlier.

        Each question is answered with a bit per name: for a hint whether any
        other block has it, for a whole name whether one has it in an earlier document.
        """
        size, short = len(self.data), LENGTH - PERIOD + 1
        picked = np.flatnonzero(_SAMPLED[self.offset % PERIOD] & (self.left >= short))
        again, _ = yield from self._compare(picked, short, _HINT)
        picked = picked[again]
        # Long strings settle all the starts within them, as in copies of whole documents.
        long = picked[self.left[picked] >= LENGTH + PERIOD - 1]
        _, earlier = yield from self._compare(long, LENGTH + PERIOD - 1, _WHOLE)
        settled = _covered(size, long[earlier], long[earlier] + PERIOD)
        near = _covered(size, picked - np.minimum(self.offset[picked], PERIOD - 1), picked + 1)
        rest = np.flatnonzero(near & ~settled & (self.left >= LENGTH))
        again, _ = yield from self._compare(rest, LENGTH, _HINT)
        rest = rest[again]
        _, earlier = yield from self._compare(rest, LENGTH, _WHOLE)
        settled[rest[earlier]] = True
        return np.flatnonzero(settled)


def _slots(names: np.ndarray, bits: int) -> np.ndarray:
    """Where the names of each slot begin in sorted names; a slot is the names' first ``bits`` bits."""
    edges = np.arange(1, 1 << bits, dtype=np.uint64) << np.uint64(64 - bits)
    return np.concatenate(([0], np.searchsorted(names, edges), [len(names)]))


def _pack(values: np.ndarray, width: int) -> bytes:
    """The low bytes of 64-bit values, all lowest bytes first: bytes that hardly vary compress well."""
    return values.view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()


def _unpack(data: bytes, width: int, kind: type) -> np.ndarray:
    planes = np.frombuffer(data, np.uint8).reshape(width, -1)
    values = np.zeros((planes.shape[1], 8), np.uint8)
    values[:, :width] = planes.T
    return values.view(kind).ravel()


def _advance(texts: pa.Table, answers: list[pa.Table], bits: int) -> tuple[_Block, Question | np.ndarray]:
    """Bring a block's search up to its next question, or to its result."""
    block = _Block(texts)
    search = block.repeated_strings()
    state = next(search)
    for answer in answers:
        bounds = _slots(state[0], bits)
        flags = np.zeros(len(state[0]), bool)
        for slot, data in zip(answer.column("slot").to_pylist(), answer.column("flags").to_pylist(), strict=True):
            low, high = bounds[slot : slot + 2]
            flags[low:high] = np.unpackbits(np.frombuffer(data, np.uint8), count=high - low)
        try:
            state = search.send(flags)
        except StopIteration as end:
            return block, end.value
    return block, state


def _ask(number: int, texts: pa.Table, answers: list[pa.Table], bits: int) -> pa.Table:
    _, (names, docs, width) = _advance(texts, answers, bits)
    bounds = _slots(names, bits)
    slots = np.flatnonzero(np.diff(bounds))
    sent = (names << np.uint64(bits)) >> np.uint64(64 - 8 * width) if width < 8 else names
    ranges = [slice(bounds[s], bounds[s + 1]) for s in slots]
    return pa.table({
        "slot": pa.array(slots, pa.int32()),
        "block": pa.array(np.full(len(slots), number), pa.int32()),
        "names": pa.array([_pack(sent[r], width) for r in ranges], pa.binary()),
        "docs": pa.array([_pack(docs[r], 8) if width == _WHOLE else b"" for r in ranges], pa.binary()),
    })


def _answer(questions: pa.Table) -> pa.Table:
    """Sort the names of all blocks and tell each block which of its names others have (earlier, if documents are given)."""
    docs = [_unpack(d, 8, np.int64) for d in questions.column("docs").to_pylist()]
    ordered = any(map(len, docs))
    names = [_unpack(n, _WHOLE if ordered else _HINT, np.uint64) for n in questions.column("names").to_pylist()]
    ends = np.cumsum([len(n) for n in names])
    joined = np.concatenate(names)
    order = np.argsort(joined, kind="stable")
    joined = joined[order]
    heads = np.flatnonzero(np.append(True, joined[1:] != joined[:-1]))
    counts = np.diff(np.append(heads, len(joined)))
    flags = np.empty(len(joined), bool)
    if ordered:
        found = np.concatenate(docs)[order]
        flags[order] = found > np.repeat(np.minimum.reduceat(found, heads), counts)
    else:
        flags[order] = np.repeat(counts > 1, counts)
    parts = np.split(flags, ends[:-1])
    answer = questions.select(["slot", "block"]).append_column("flags", pa.array([np.packbits(p).tobytes() for p in parts], pa.binary()))
    return answer.filter(pa.array([bool(p.any()) for p in parts]))


def _cut(number: int, texts: pa.Table, answers: list[pa.Table], bits: int) -> pa.Table:
    """Remove the repeated strings of a block and describe what is left."""
    block, starts = _advance(texts, answers, bits)
    removed = _covered(len(block.data), starts, starts + LENGTH)
    rows = []
    for doc_id, begin, end in zip(block.ids.to_pylist(), block.bounds[:-1], block.bounds[1:], strict=True):
        gone = removed[begin:end]
        spans = np.count_nonzero(gone[1:] & ~gone[:-1]) + int(gone[:1].any())
        kept = hashlib.sha256(block.data[begin:end][~gone].tobytes()).hexdigest()
        rows.append((doc_id, end - begin, np.count_nonzero(gone), spans, kept))
    kinds = [pa.int64()] * 4 + [pa.string()]
    return pa.table([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])


def _with_answers(texts: DataFrame, answers: list[DataFrame], step: Callable, schema: str) -> DataFrame:
    """Apply ``step`` to each block with the answers that it has got so far."""
    asked = len(answers)

    def apply(key: tuple, block: pa.Table, given: pa.Table) -> pa.Table:
        question = given.column("question").to_numpy()
        return step(key[0].as_py(), block, [given.filter(pa.array(question == k)) for k in range(asked)])

    if not answers:
        return texts.groupBy("block").applyInArrow(lambda key, block: step(key[0].as_py(), block, []), schema)
    numbered = [answer.withColumn("question", F.lit(k)) for k, answer in enumerate(answers)]
    return texts.groupBy("block").cogroup(reduce(DataFrame.unionByName, numbered).groupBy("block")).applyInArrow(apply, schema)


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Remove every byte covered by a string of LENGTH bytes that also starts earlier.

    Earlier means in a document with a smaller ``doc_id``, or before in the
    same document.  Texts are compared as UTF-8, as given, and strings do not
    reach from one document into the next.  Returns for each row ``doc_id,
    n_bytes, n_removed, n_spans`` (runs of removed bytes) and ``kept_sha256``,
    the digest of the other bytes in order.

    A NULL text is empty.  A NULL ``doc_id`` counts as the smallest.  Rows
    that share an id are one document whose texts start at the same point, so
    exact copies among them keep their text.  Other columns are not read.

    Strings are compared by 64-bit names.
    """
    prepare(docs.sparkSession)
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = total // BLOCK_BYTES + 1
    bits = max(1, (total // SLOT_BYTES).bit_length())
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"), F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).cast("int").alias("block"))
    texts = texts.repartition(-(-blocks // BLOCKS_PER_TASK), "block")

    answers: list[DataFrame] = []
    for _ in range(QUESTIONS):
        questions = _with_answers(texts, answers, partial(_ask, bits=bits), _QUESTION)
        answers = [*answers, questions.groupBy("slot").applyInArrow(_answer, _ANSWER)]
    return _with_answers(texts, answers, partial(_cut, bits=bits), _RESULT)
