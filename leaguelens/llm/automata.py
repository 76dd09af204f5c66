"""Probabilistic automata inferred from example strings by merging prefix-tree states."""

from __future__ import annotations

import math
from collections.abc import Iterable

#: Letters by the ranges that credential formats draw on; digits are one symbol, punctuation stands for itself.
SYMBOLS = str.maketrans(
    {c: "9" for c in "0123456789"}
    | {c: "f" for c in "abcdef"} | {c: "z" for c in "ghijklmnopqrstuvwxyz"}
    | {c: "F" for c in "ABCDEF"} | {c: "Z" for c in "GHIJKLMNOPQRSTUVWXYZ"}
)


class Automaton:
    """A deterministic automaton with a probability for each next symbol and for the end.

    The examples form a prefix tree with counts.  States whose futures agree
    within the Hoeffding bound at level ``alpha`` are merged, those nearest to
    the root first, which generalises the examples to their format.
    """

    def __init__(self, examples: Iterable[str], alpha: float = 0.01) -> None:
        self.bound = math.sqrt(0.5 * math.log(2 / alpha))
        self.ends: list[int] = [0]
        self.uses: list[dict[str, int]] = [{}]
        self.next: list[dict[str, int]] = [{}]
        for text in examples:
            state = 0
            for symbol in text.translate(SYMBOLS):
                if symbol not in self.next[state]:
                    self.next[state][symbol] = len(self.ends)
                    self.ends.append(0)
                    self.uses.append({})
                    self.next.append({})
                self.uses[state][symbol] = self.uses[state].get(symbol, 0) + 1
                state = self.next[state][symbol]
            self.ends[state] += 1
        self._merge_states()

    def _seen(self, state: int) -> int:
        return self.ends[state] + sum(self.uses[state].values())

    def _compatible(self, a: int, b: int) -> bool:
        """Whether two states, and all that follow them, end and go on equally often."""
        pairs = [(a, b)]
        while pairs:
            a, b = pairs.pop()
            n, m = self._seen(a), self._seen(b)
            most = self.bound * (n**-0.5 + m**-0.5)
            if abs(self.ends[a] / n - self.ends[b] / m) > most:
                return False
            for symbol in self.uses[a].keys() | self.uses[b].keys():
                if abs(self.uses[a].get(symbol, 0) / n - self.uses[b].get(symbol, 0) / m) > most:
                    return False
                if symbol in self.next[a] and symbol in self.next[b]:
                    pairs.append((self.next[a][symbol], self.next[b][symbol]))
        return True

    def _fold(self, state: int, tree: int) -> None:
        """Add the counts of a tree to a state and those that follow it."""
        pairs = [(state, tree)]
        while pairs:
            a, b = pairs.pop()
            self.ends[a] += self.ends[b]
            for symbol, child in self.next[b].items():
                self.uses[a][symbol] = self.uses[a].get(symbol, 0) + self.uses[b][symbol]
                if symbol in self.next[a]:
                    pairs.append((self.next[a][symbol], child))
                else:
                    self.next[a][symbol] = child

    def _merge_states(self) -> None:
        kept = [0]
        done = {0}
        while True:
            border = ((k, s) for k in kept for s in sorted(self.next[k]) if self.next[k][s] not in done)
            parent, symbol = next(border, (None, ""))
            if parent is None:
                return
            state = self.next[parent][symbol]
            match = next((k for k in kept if self._compatible(k, state)), None)
            if match is None:
                kept.append(state)
                done.add(state)
            else:
                self.next[parent][symbol] = match
                self._fold(match, state)

    def score(self, text: str, strict: bool = True) -> float:
        """Mean log-likelihood of the symbols and the end of ``text``; minus infinity if the format excludes it.

        If not ``strict``, what was never seen after a state counts as seen half a
        time, and the rest is read from the start state.
        """
        state, total = 0, 0.0
        for symbol in [*text.translate(SYMBOLS), None]:
            uses = self.ends[state] if symbol is None else self.uses[state].get(symbol, 0)
            if strict and not uses:
                return -math.inf
            total += math.log((uses or 0.5) / self._seen(state))
            state = self.next[state].get(symbol, 0)
        return total / (len(text) + 1)
