"""Benchmark items in documents, found through exact pieces and checked by edit distance."""

from __future__ import annotations

import re
import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leaguelens.llm.storage import prepare

FOUND = "array<struct<item_id:long,edits:int>>"
#: Thai to Burmese, Khmer, kana and Han: scripts that put no spaces between words.
UNSPACED = re.compile(r"[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]")


class Item(NamedTuple):
    """A benchmark item as compared: its folded text and how many edits may separate a copy from it.

    A short item has no budget (None): only exact copies between word borders count.
    """

    item_id: int
    text: str
    budget: int | None


def folded(text: str) -> str:
    """Lower case, with single spaces."""
    return " ".join(text.lower().split())


def in_word(char: str) -> bool:
    """Whether a character joins its neighbours to a word: letters, marks and digits of spaced scripts."""
    return (char == "_" or unicodedata.category(char)[0] in "LMN") and not UNSPACED.match(char)


def stands_alone(text: str, begin: int, end: int) -> bool:
    """Whether a passage neither begins nor ends within a word."""
    return not any(0 < at < len(text) and in_word(text[at - 1]) and in_word(text[at]) for at in (begin, end))


def pieces(item: Item) -> Iterator[tuple[str, int]]:
    """Cut an item into one piece more than its error budget; any copy within it keeps one intact."""
    count, size = item.budget + 1, len(item.text)
    for k in range(count):
        begin, end = k * size // count, (k + 1) * size // count
        yield item.text[begin:end], begin


def spans_above(piece: int, count: int) -> list[tuple[int, int]]:
    """The runs of pieces above one in a binary tree over ``count`` pieces, small ones first, without the root."""
    found, begin, end = [], 0, count
    while end - begin > 1:
        middle = (begin + end) // 2
        begin, end = (begin, middle) if piece < middle else (middle, end)
        if end - begin > 1:
            found.append((begin, end))
    return found[::-1]


def least_edits(pattern: str, text: str) -> int:
    """Smallest edit distance between ``pattern`` and any part of ``text`` (Myers' bit vectors)."""
    where: dict[str, int] = defaultdict(int)
    for k, char in enumerate(pattern):
        where[char] |= 1 << k
    full, top = (1 << len(pattern)) - 1, 1 << (len(pattern) - 1)
    up, down, edits = full, 0, len(pattern)
    best = edits
    for char in text:
        same = where.get(char, 0)
        vertical = same | down
        level = (((same & up) + up) ^ up) | same
        more, less = down | (full & ~(level | up)), up & level
        if more & top:
            edits += 1
        elif less & top:
            edits -= 1
            best = min(best, edits)
        more, less = more << 1 & full, less << 1 & full
        up, down = less | (full & ~(vertical | more)), more & vertical
    return best


class Matcher:
    """Finds all items of a block in one pass over a text.

    Most piece hits are chance.  They are checked in growing runs of pieces:
    n pieces with n errors or more in either half have n or more in total, so
    above the intact piece of a true copy some run of n pieces has fewer than
    n errors at every level.
    """

    def __init__(self, items: list[Item]) -> None:
        self.items = items
        places: dict[str, list[tuple[int, int, int]]] = defaultdict(list)
        short: dict[str, list[int]] = defaultdict(list)
        for number, item in enumerate(items):
            if item.budget is None:
                short[item.text].append(item.item_id)
                continue
            for order, (piece, begin) in enumerate(pieces(item)):
                places[piece].append((number, begin, order))
        self.pieces = ahocorasick.Automaton()
        for piece in places.keys() | short.keys():
            self.pieces.add_word(piece, (piece, places.get(piece, ()), short.get(piece, ())))
        self.pieces.make_automaton()

    def find(self, text: str | None) -> list[tuple[int, int]]:
        """Item and edits of each item that ``text`` holds within its budget."""
        text = folded(text or "")
        begins: dict[int, set[int]] = defaultdict(set)
        copied: dict[str, list[int]] = {}
        for end, (piece, where, short) in self.pieces.iter(text):
            begin = end + 1 - len(piece)
            if short and piece not in copied and stands_alone(text, begin, end + 1):
                copied[piece] = short
            for number, offset, order in where:
                start = begin - offset
                if start not in begins[number] and self._likely(self.items[number], order, start, text):
                    begins[number].add(start)
        found = [(item_id, 0) for ids in copied.values() for item_id in ids]
        for number, starts in begins.items():
            if not starts:
                continue
            item = self.items[number]
            edits = min(least_edits(item.text, text[a:b]) for a, b in self._windows(sorted(starts), item))
            if edits <= item.budget:
                found.append((item.item_id, edits))
        return sorted(found)

    @staticmethod
    def _likely(item: Item, piece: int, start: int, text: str) -> bool:
        """Whether every run of pieces above an exact hit lies near it with few enough edits."""
        count, size = item.budget + 1, len(item.text)
        for first, last in spans_above(piece, count):
            errors, begin, end = last - first - 1, first * size // count, last * size // count
            near = text[max(0, start + begin - errors) : max(0, start + end + errors)]
            if least_edits(item.text[begin:end], near) > errors:
                return False
        return True

    @staticmethod
    def _windows(starts: list[int], item: Item) -> Iterator[tuple[int, int]]:
        """The stretches where an item can lie; those that overlap are read as one."""
        begin, end = starts[0] - item.budget, 0
        for start in starts:
            if end and start - item.budget > end:
                yield max(begin, 0), end
                begin = start - item.budget
            end = max(start + len(item.text) + item.budget, 1)
        yield max(begin, 0), end


def item_blocks(benchmark: DataFrame, error_rate: float, min_chars: int, block_chars: int) -> Iterator[list[Item]]:
    """Read the benchmark in blocks of about ``block_chars`` characters, whatever its size."""
    size = F.coalesce(F.length("text"), F.lit(0))
    items = benchmark.where("item_id IS NOT NULL").select(F.col("item_id").cast("long"), "text", size.alias("chars"))
    blocks = items.agg(F.coalesce(F.ceil(F.sum("chars") / block_chars), F.lit(1))).first()[0]
    block = F.pmod(F.xxhash64("item_id"), F.lit(max(blocks, 1)))
    for number in range(blocks):
        rows = items.where(block == number).orderBy("item_id", "text").collect()
        texts = {(r.item_id, folded(r.text or "")): None for r in rows}
        kept = [Item(i, t, int(len(t) * error_rate) if len(t) >= min_chars else None) for i, t in texts if t]
        if kept:
            yield kept


def leaked_items(text: Column, items: list[Item]) -> Column:
    """The items of one block that a text holds, with their edits."""

    @F.pandas_udf(FOUND)
    def find(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        matcher = Matcher(items)
        for batch in texts:
            yield batch.map(matcher.find, na_action=None)

    return find(text)


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, error_rate: float = 0.1, min_chars: int = 40, block_chars: int = 2_000_000
) -> DataFrame:
    """Return ``doc_id, item_id, edits`` for each benchmark item that a document holds.

    Texts are compared in lower case with single spaces.  An item counts if
    some passage of the whole document is within ``error_rate`` edits a
    character of it.  The item is split into one piece more than that budget,
    so one piece of any such passage is intact: exact piece hits find every
    candidate, and bit-parallel edit distance checks it.

    Within a few edits, items shorter than ``min_chars`` characters cannot be
    told from chance: they count where a document has an exact copy that does
    not begin or end within a word.  NULL and empty items are left out, and
    NULL and empty documents hold nothing.
    Repeated documents and items give one row for each pair of ids, with the
    fewest edits.  Other columns are ignored.
    """
    prepare(docs.sparkSession)
    found = [
        docs.select("doc_id", F.explode(leaked_items(F.col("text"), items)).alias("leak"))
        for items in item_blocks(benchmark, error_rate, min_chars, block_chars)
    ]
    if not found:
        return docs.sparkSession.createDataFrame([], "doc_id long, item_id long, edits int")
    pairs = reduce(DataFrame.unionByName, found).select("doc_id", "leak.item_id", "leak.edits")
    return pairs.groupBy("doc_id", "item_id").agg(F.min("edits").alias("edits"))


def drop_leaked(
    docs: DataFrame, benchmark: DataFrame, error_rate: float = 0.1, min_chars: int = 40, block_chars: int = 2_000_000
) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item, with all their columns."""
    prepare(docs.sparkSession)
    for items in item_blocks(benchmark, error_rate, min_chars, block_chars):
        docs = docs.where(F.size(leaked_items(F.col("text"), items)) == 0)
    return docs
