"""Conversation repair against a search for the cheapest edits.  All chat turns here are made up for the tests."""

from __future__ import annotations

import hashlib
import heapq
import re
from collections import defaultdict

import numpy as np

from leaguelens.llm import dialogues

SCHEMA = "conv_id long, turn long, role string, text string, digest int, plan string"


def cheapest(turns):
    """Cost, edits and repaired lines of ``(role, text, fault)`` turns, by trying edits in order of cost."""
    queue, done = [(0, "", 0, "", ())], set()
    while queue:
        cost, audit, k, state, lines = heapq.heappop(queue)
        if k == len(turns) and state in ("", "a"):
            return cost, audit, "\n".join(lines)
        if (k, state) in done:
            continue
        done.add((k, state))
        role = "assistant" if state == "u" else "user"
        heapq.heappush(queue, (cost + 3, audit + "I", k, role[0], (*lines, f"{role}:")))
        if k < len(turns):
            own, text, fault = turns[k]
            heapq.heappush(queue, (cost + 4, audit + "D", k + 1, state, lines))
            if fault not in ("blank", "duplicate"):
                cost += 3 * (fault == "truncated")
                heapq.heappush(queue, (cost + 3, audit + "R", k + 1, role[0], (*lines, f"{role}:{text}")))
                if own[:1] == role[0] or (own[:1], state) == ("s", ""):
                    heapq.heappush(queue, (cost, audit + "K", k + 1, own[0], (*lines, f"{own}:{text}")))


def plain_repair(rows, known=()):
    conversations = defaultdict(list, {c: [] for c in known})
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn, " " if role is None else role, " " if text is None else text))
    result = {}
    for conv_id, turns in conversations.items():
        turns.sort(key=lambda t: (t[0] is not None, t[0] or 0, t[1].encode(), hashlib.md5(t[2].encode()).digest()))
        judged = []
        for k, (_, role, text) in enumerate(turns):
            shown = re.findall(r"[^\x20\x09-\x0D]", text)
            seen = (role, text) in [t[1:] for t in turns[:k]]
            judged.append((role, text, "blank" if not shown else "duplicate" if seen else "" if shown[-1] in ".!?" else "truncated"))
        numbers = {t[0] for t in turns} - {None}
        faults = [j[2] for j in judged]
        illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(judged, judged[1:]))
        cost, audit, lines = cheapest(judged)
        result[conv_id] = (
            max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, *map(faults.count, ("blank", "duplicate", "truncated")),
            illegal, cost, audit, hashlib.sha256(lines.encode()).hexdigest(),
        )
    return result


def test_repairs_equal_a_search(spark):
    rng = np.random.default_rng(7)
    roles = ["user", "assistant", "user", "assistant", "system", "tool", "", None, "ü"]
    texts = ["Yes.", "No!", "So", "", " \t\n", "Why? \n", "…", "a ", None, "Well: fine."]
    rows = [
        (int(conv), None if rng.random() < 0.05 else int(rng.integers(0, 12)), roles[rng.integers(9)], texts[rng.integers(10)])
        for conv in range(300) for _ in range(rng.integers(1, 9))
    ]
    rows += [(None, 1, "user", "Hi."), (None, 2, "assistant", "Hello."), rows[0], rows[0]]
    rows += [(1000, k, ["user", "assistant"][k % 2], f"Line {k}.") for k in range(3000)]
    turns = spark.createDataFrame([(*row, 1, "x") for row in rows], SCHEMA)
    known = spark.createDataFrame([(5,), (2000,), (2000,)], "conv_id long")
    got = dialogues.repair_conversations(turns, known).collect()
    expected = plain_repair(rows, [2000])
    assert len(got) == len(expected) and {r.conv_id: tuple(r)[1:] for r in got} == expected
    assert expected[2000] == (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())


def test_no_conversations(spark):
    assert dialogues.repair_conversations(spark.createDataFrame([], SCHEMA)).collect() == []


def test_endings_with_equal_costs_share_a_node():
    def nodes(word):
        node = dialogues.last_node()
        for symbol in reversed(word):
            node = dialogues.node_before(symbol, node.costs)
            yield node

    # A long sound exchange adds no nodes beyond those of its first pairs.
    assert len(set(map(id, nodes("EI" * 500)))) <= 6
