"""Secrets in texts: known patterns, and formats inferred from the credentials they find."""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leaguelens.llm.automata import Automaton
from leaguelens.llm.storage import prepare, stored

#: Kinds in the order that breaks ties between spans with one start; the last one is found by format alone.
KINDS = ("assign", "access", "hex", "format")
ASSIGN = re.compile(
    r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
ASSIGN_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_.=-])[A-Za-z0-9+/_.=-]{12,}")
SPANS = "array<struct<kind:string,start:int,end:int>>"
#: Longer credentials tell no more about a format.
LONGEST_EXAMPLE = 256
#: How many times likelier as a credential than as an ordinary token a token must be; most tokens are ordinary.
LIKELIER = 1000

#: Automata of credentials, each with the least score that it accepts.
Formats = list[tuple[Automaton, float]]


def known_secrets(text: str) -> list[tuple[str, int, int, str]]:
    """Kind, start, end and credential of every match of the known patterns."""
    found = []
    folded = text.lower() if ":" in text or "=" in text else ""
    if any(word in folded for word in ASSIGN_WORDS):
        found += [("assign", *m.span(), m[2]) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    if "AKIA" in text:
        found += [("access", *m.span(), m[0]) for m in ACCESS.finditer(text)]
    return found + [("hex", *m.span(), m[0]) for m in HEX.finditer(text)]


def looks_secret(token: str, formats: Formats, ordinary: Automaton | None) -> bool:
    """Whether a format accepts the token and makes it ``LIKELIER`` than the automaton of ordinary tokens does."""
    fits = [score for model, least in formats if (score := model.score(token)) >= least]
    if not fits or ordinary is None:
        return bool(fits)
    return (max(fits) - ordinary.score(token, strict=False)) * (len(token) + 1) > math.log(LIKELIER)


def all_secrets(text: str | None, formats: Formats, ordinary: Automaton | None = None) -> list[tuple[str, int, int]]:
    """Spans of the known patterns, and of other tokens that look like credentials, in order."""
    if not text:
        return []
    found = [x[:3] for x in known_secrets(text)]
    if formats:
        known = sorted((start, end) for _, start, end in found)
        for m in CANDIDATE.finditer(text):
            if looks_secret(m[0], formats, ordinary):
                if not any(start < m.end() and m.start() < end for start, end in known):
                    found.append(("format", *m.span()))
    return sorted(found, key=lambda x: (x[1], KINDS.index(x[0])))


def ordinary_token(text: str) -> str | None:
    """One long token of the text outside known secrets, chosen by hash."""
    known = [(start, end) for _, start, end, _ in known_secrets(text)]
    tokens = (m for m in CANDIDATE.finditer(text) if len(m[0]) <= LONGEST_EXAMPLE)
    free = (m[0] for m in tokens if not any(start < m.end() and m.start() < end for start, end in known))
    return min(free, key=lambda t: (crc32(t.encode()), t), default=None)


def infer_formats(docs: DataFrame, max_examples: int = 2000, strictness: float = 0.05) -> tuple[Formats, Automaton | None]:
    """Infer one automaton for each kind of credential that the known patterns find in ``docs``, and one for ordinary tokens.

    At most ``max_examples`` distinct examples of each are used, chosen by
    hash, and none over ``LONGEST_EXAMPLE`` characters.  A format accepts what
    is at least as likely as all but the ``strictness`` least likely share of
    its examples.
    """
    prepare(docs.sparkSession)

    def examples_of(text: str | None) -> list[tuple[str, str]]:
        found = [(k, v) for k, _, _, v in known_secrets(text or "") if len(v) <= LONGEST_EXAMPLE]
        token = ordinary_token(text or "")
        return found + [("ordinary", token)] if token else found

    @F.pandas_udf("array<struct<kind:string,value:string>>")
    def examples(texts: pd.Series) -> pd.Series:
        return texts.map(examples_of, na_action=None)

    found = stored(docs.select(F.explode(examples("text")).alias("found")).select("found.*").distinct(), "secret-examples")

    def chosen(kind: str) -> list[str]:
        rows = found.where(F.col("kind") == kind).orderBy(F.xxhash64("value"), "value").limit(max_examples)
        return [r.value for r in rows.select("value").collect()]

    formats = []
    for kind in KINDS[:-1]:
        if values := chosen(kind):
            model = Automaton(values)
            formats.append((model, float(np.quantile([model.score(x) for x in values], strictness, method="lower"))))
    usual = chosen("ordinary") if formats else []
    return formats, Automaton(usual) if usual else None


def secret_spans(text: Column, formats: Formats, ordinary: Automaton | None) -> Column:
    """The secrets of a text as an array of kind, start and end in code points."""

    @F.pandas_udf(SPANS)
    def spans(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield batch.map(lambda t: all_secrets(t, formats, ordinary), na_action=None)

    return spans(text)


def find_secrets(docs: DataFrame, max_examples: int = 2000) -> DataFrame:
    """Return ``doc_id, secrets`` for every row of ``docs``: kind, start and end of each secret, in order.

    Known patterns always count.  Other tokens of 12 characters or more count
    as kind ``format`` if an automaton inferred from the known credentials of
    the same corpus finds them likely, and much likelier than one of ordinary tokens does.  A NULL or empty text has none; repeated
    rows get equal results; other columns are ignored.
    """
    formats, ordinary = infer_formats(docs, max_examples)
    return docs.select("doc_id", secret_spans(F.col("text"), formats, ordinary).alias("secrets"))


def redact_secrets(docs: DataFrame, max_examples: int = 2000, mask: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mask``; all rows and columns stay."""
    formats, ordinary = infer_formats(docs, max_examples)

    def masked(text: str | None) -> str | None:
        parts, at = [], 0
        for _, start, end in all_secrets(text, formats, ordinary):
            if start >= at:
                parts += [text[at:start], mask]
            at = max(at, end)
        return "".join([*parts, text[at:]]) if parts else text

    @F.pandas_udf("string")
    def redact(texts: pd.Series) -> pd.Series:
        return texts.map(masked, na_action="ignore")

    return docs.withColumn("text", redact("text"))
