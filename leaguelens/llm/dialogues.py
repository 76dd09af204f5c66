"""Repair of conversations whose turns are missing, repeated, cut off or out of order.

A well-formed conversation has an optional system turn, then user and
assistant turns in pairs.  The cheapest edits that lead there depend only on
each turn's role and fault, so a conversation becomes a word over 16 symbols.
The words are read from their ends as one automaton: equal endings share their
nodes, and so do endings with equal costs.  Cost and edits from a node onwards are
worked out once for each state of the grammar, whatever number of
conversations pass through it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache
from os.path import commonprefix
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leaguelens.llm.storage import prepare, stored

WHITE = " \t\n\x0b\f\r"
SOUND, BLANK, DUPLICATE, TRUNCATED = range(4)
INSERT_COST, REROLE_COST, DELETE_COST, TRUNCATED_COST = 3, 3, 4, 3

#: Grammar states: nothing yet, after the system turn, after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
STATES = range(4)
#: Where a new or re-labelled turn leads, and the role it takes.
_FORWARD = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
_ROLE = {USER: "user", ASSISTANT: "assistant"}
_INITIALS = "sua"
_AFTER = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
_LAWFUL = {"su", "ua", "au"}

_WORDS = "conv_id long, gaps long, word string"
_FACTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
_PLANS = "word string, " + ", ".join(f"{name} long" for name in _FACTS[1:]) + ", audit string"
_REPAIRED = "conv_id long, " + ", ".join(f"{name} long" for name in _FACTS) + ", audit string, repaired_sha256 string"


def keeps(state: int, initial: str) -> int | None:
    """The state after keeping a turn of this role, or None where the grammar forbids it."""
    after = _AFTER.get(initial)
    return after if after == _FORWARD[state] or (after, state) == (SYSTEM, START) else None


class Node(NamedTuple):
    """All endings with the same costs: per state the cost above ``least``, the edits up to the next node, and the state there."""

    costs: tuple[int, ...]
    least: int
    edits: tuple[str, ...]
    leads: tuple[int, ...]


def _with_inserts(direct: list[tuple[int, str, int]]) -> Node:
    """Allow new turns before the step that each state takes; of equal costs the first edit in ASCII order wins."""
    best = list(direct)
    for _ in STATES:
        for state in STATES:
            cost, edits, leads = best[_FORWARD[state]]
            best[state] = min(best[state], (cost + INSERT_COST, "I" + edits, leads))
    least = min(cost for cost, _, _ in best)
    costs, edits, leads = zip(*best, strict=True)
    return Node(tuple(cost - least for cost in costs), least, edits, leads)


@cache
def last_node() -> Node:
    """The end of every conversation, which must not follow a system or user turn."""
    return _with_inserts([(0 if state in (START, ASSISTANT) else 1_000, "", state) for state in STATES])


@cache
def node_before(symbol: str, following: tuple[int, ...]) -> Node:
    """The node for a turn before an ending with the costs ``following``."""
    role, fault = divmod(ord(symbol) - ord("A"), 4)
    direct = []
    for state in STATES:
        steps = [(DELETE_COST + following[state], "D", state)]
        if fault in (SOUND, TRUNCATED):
            extra = TRUNCATED_COST if fault == TRUNCATED else 0
            kept = keeps(state, _INITIALS[role : role + 1])
            if kept is not None:
                steps.append((extra + following[kept], "K", kept))
            steps.append((extra + REROLE_COST + following[_FORWARD[state]], "R", _FORWARD[state]))
        direct.append(min(steps))
    return _with_inserts(direct)


def _faults(word: str) -> dict[str, int]:
    """How often each fault occurs in a word, and how many neighbours break the order of roles."""
    codes = [ord(symbol) - ord("A") for symbol in word]
    faults = [code % 4 for code in codes]
    initials = "".join("sua-"[code // 4] for code in codes)
    return {
        "blank": faults.count(BLANK),
        "duplicate": faults.count(DUPLICATE),
        "truncated": faults.count(TRUNCATED),
        "illegal": sum(initials[k : k + 2] not in _LAWFUL for k in range(len(word) - 1)),
    }


def _plan_repairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Faults, cost and edits of distinct words that arrive sorted by their reverse: each keeps the nodes it shares with the last."""
    schema = pa.schema([("word", pa.string()), *((name, pa.int64()) for name in _FACTS[1:]), ("audit", pa.string())])
    path, total, before = [last_node()], [last_node().least], ""
    for batch in batches:
        planned = []
        for word in batch.column("word").to_pylist():
            backwards = word[::-1]
            shared = len(commonprefix((before, backwards)))
            del path[shared + 1 :], total[shared + 1 :]
            for symbol in backwards[shared:]:
                path.append(node_before(symbol, path[-1].costs))
                total.append(total[-1] + path[-1].least)
            before, state, audit = backwards, START, []
            cost = total[-1] + path[-1].costs[START]
            for node in reversed(path):
                audit.append(node.edits[state])
                state = node.leads[state]
            planned.append({"word": word, **_faults(word), "cost": cost, "audit": "".join(audit)})
        yield pa.RecordBatch.from_pylist(planned, schema)


def _spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One word per conversation from its turns in order, and the gaps in their numbers."""
    current, started, symbols, turns = None, False, [], [None, None, 0]

    def finish() -> tuple:
        first, last, distinct = turns
        return current, last - first + 1 - distinct if distinct else 0, "".join(symbols)

    for batch in batches:
        done = []
        for conv_id, turn, symbol in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "turn", "symbol")), strict=True):
            if not started or conv_id != current:
                if started:
                    done.append(finish())
                current, started, symbols, turns = conv_id, True, [], [None, None, 0]
            if symbol is not None:
                symbols.append(symbol)
            if turn is not None and turn != turns[1]:
                turns = [turn if turns[0] is None else turns[0], turn, turns[2] + 1]
        yield _word_batch(done)
    if started:
        yield _word_batch([finish()])


def _word_batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows, strict=True)) or [[], [], []]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.string()), strict=True)], names=["conv_id", "gaps", "word"])


class _Transcript:
    """Digest of a repaired conversation, fed turn by turn."""

    def __init__(self, audit: str):
        self.edits, self.state, self.digest, self.empty = iter(audit), START, hashlib.sha256(), True

    def add(self, role: str, text: str) -> None:
        self.digest.update(("" if self.empty else "\n").encode() + f"{role}:{text}".encode())
        self.empty = False

    def _forward(self) -> str:
        self.state = _FORWARD[self.state]
        return _ROLE[self.state]

    def turn(self, role: str, text: str) -> None:
        """Apply the edits up to the one that decides about this turn."""
        for edit in self.edits:
            if edit == "I":
                self.add(self._forward(), "")
                continue
            if edit == "K":
                self.state = keeps(self.state, role[:1])
                self.add(role, text)
            elif edit == "R":
                self.add(self._forward(), text)
            return

    def finish(self) -> str:
        for _ in self.edits:
            self.add(self._forward(), "")
        return self.digest.hexdigest()


def _write_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digest each conversation: its plan comes first, then its turns in order."""
    schema = pa.schema([("conv_id", pa.int64()), *((name, pa.int64()) for name in _FACTS), ("audit", pa.string()), ("repaired_sha256", pa.string())])
    plan, transcript = None, None
    for batch in batches:
        done = []
        for row in batch.select(["conv_id", "plan", "role", "text"]).to_pylist():
            if row["plan"] is None:
                transcript.turn(row["role"], row["text"])
                continue
            if plan:
                done.append(plan | {"repaired_sha256": transcript.finish()})
            plan = {"conv_id": row["conv_id"], **row["plan"]}
            transcript = _Transcript(plan["audit"])
        yield pa.RecordBatch.from_pylist(done, schema)
    if plan:
        yield pa.RecordBatch.from_pylist([plan | {"repaired_sha256": transcript.finish()}], schema)


def _symbols(turns: DataFrame) -> DataFrame:
    """Add ``symbol``, the letter for a turn's role and first fault, and ``copy``, its number among equal turns."""
    copies = Window.partitionBy("conv_id", "role", "digest").orderBy(F.asc_nulls_first("turn"))
    shown = F.rtrim("text", F.lit(WHITE))
    fault = (
        F.when(shown == "", BLANK)
        .when(F.col("copy") > 1, DUPLICATE)
        .when(~F.substring(shown, -1, 1).isin(".", "!", "?"), TRUNCATED)
        .otherwise(SOUND)
    )
    initial = F.substring("role", 1, 1)
    role = F.coalesce(*(F.when(initial == letter, k) for k, letter in enumerate(_INITIALS)), F.lit(len(_INITIALS)))
    symbol = F.char(F.lit(ord("A")) + role * 4 + fault)
    return turns.withColumn("copy", F.row_number().over(copies)).select("conv_id", "turn", "role", "digest", "copy", symbol.alias("symbol"))


def repair_conversations(turns: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """Find the faults of every conversation and the cheapest edits that repair it.

    ``turns`` holds ``conv_id, turn, role, text``; ``known`` may name further
    conversations by ``conv_id``, which are reported as empty ones.  Returns per conversation:

    * ``gaps``: turn numbers missing between the first and the last one;
    * ``blank``, ``duplicate``, ``truncated``: turns by their first fault, and
      ``illegal``: neighbours whose roles may not follow each other;
    * ``cost`` and ``audit``: the cheapest edits in order, by their initials
      Keep, Rerole, Delete and Insert; of equal costs the first in ASCII order;
    * ``repaired_sha256``: digest of the repaired ``role:text`` lines.

    NULL roles and texts count as one space; such a role is none of the
    grammar's.  A NULL turn comes first and leaves no gap.  Rows with equal
    turns are taken by role, then by digest of the text.  A NULL ``conv_id`` is a conversation
    too.  Other columns are not read.

    Turns are streamed in order and never gathered, so a conversation may hold
    any number of them; only its edits, a letter each, are kept together.
    """
    prepare(turns.sparkSession)
    blank = F.lit(" ")
    turns = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.coalesce("role", blank).alias("role"), F.coalesce("text", blank).alias("text"))
    turns = turns.withColumn("digest", F.unhex(F.md5("text")))
    in_order = [F.asc_nulls_first("turn"), "role", "digest"]

    symbols = _symbols(turns)
    if known is not None:
        symbols = symbols.unionByName(known.select(F.col("conv_id").cast("long")).distinct(), allowMissingColumns=True)
    spelled = symbols.repartition("conv_id").sortWithinPartitions("conv_id", *in_order, "copy").select("conv_id", "turn", "symbol")
    words = stored(spelled.mapInArrow(_spell, _WORDS), "conversation-words")

    backwards = F.reverse("word")
    distinct = words.select("word").distinct().repartitionByRange(backwards).sortWithinPartitions(backwards)
    plans = words.join(distinct.mapInArrow(_plan_repairs, _PLANS), "word")
    plans = plans.select("conv_id", F.struct(*_FACTS, "audit").alias("plan"))

    script = plans.unionByName(turns, allowMissingColumns=True).repartition("conv_id")
    script = script.sortWithinPartitions("conv_id", F.col("plan").isNull(), *in_order)
    return script.select("conv_id", "plan", "role", "text").mapInArrow(_write_out, _REPAIRED)
