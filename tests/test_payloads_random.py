"""Randomised payload documents against a plain-Python reading of the same rules.

Documents are generated for the test: valid league documents with random
standings and entries (missing names, repeated and unknown teams, NULL
keys), truncated copies, HTML error pages, empty text, arrays and objects
without standings.
"""

from __future__ import annotations

import json
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from leaguelens.operators.snapshots import build_snapshots
from leaguelens.sources import payloads
from tests.builders import feeds, utc

small = st.one_of(st.none(), st.integers(-5, 40))
names = st.one_of(st.none(), st.sampled_from(["Ana", "Ben", " Kalo", "Zoë", "", "Ωmega", "Team  X"]))

standing = st.fixed_dictionaries(
    {"event_total": small, "last_rank": st.one_of(st.none(), st.integers(1, 5)),
     "league_entry": st.one_of(st.none(), st.integers(1, 6)), "rank": st.integers(1, 5),
     "rank_sort": st.integers(1, 5), "total": small}
)
entry = st.fixed_dictionaries(
    {"id": st.integers(1, 6), "entry_name": names},
    optional={"player_first_name": names, "player_last_name": names},
)
valid_doc = st.fixed_dictionaries(
    {"league": st.just({"id": 1, "name": "Invented League"}),
     "league_entries": st.lists(entry, max_size=5), "standings": st.lists(standing, max_size=6)}
)


@st.composite
def document(draw):
    kind = draw(st.sampled_from(["valid", "valid", "valid", "truncated", "html", "empty", "array", "detail", "null"]))
    doc = draw(valid_doc)
    text = json.dumps(doc, ensure_ascii=draw(st.booleans()))
    if kind == "truncated":
        return text[: draw(st.integers(1, len(text) - 1))]
    return {
        "valid": text,
        "html": "<html><body><h1>502 Bad Gateway</h1></body></html>",
        "empty": "",
        "array": json.dumps(doc["standings"]),
        "detail": '{"detail": "Not found."}',
        "null": json.dumps({"league_entries": doc["league_entries"], "standings": None}),
    }[kind]


def expected_reason(text: str):
    try:
        doc = json.loads(text)
    except ValueError:
        return "malformed"
    if not isinstance(doc, dict):
        return "malformed"
    return None if isinstance(doc.get("standings"), list) else "no_standings"


def expected_snapshots(league: int, texts: list[str]) -> Counter:
    rows = Counter()
    for text in texts:
        if expected_reason(text) is not None:
            continue
        doc = json.loads(text)
        points = [s["event_total"] for s in doc["standings"] if s["event_total"] is not None]
        top = max(points) if points else None
        for s in doc["standings"]:
            matches = [e for e in doc.get("league_entries") or [] if s["league_entry"] is not None and e["id"] == s["league_entry"]]
            best = "best" if s["event_total"] is not None and s["event_total"] == top else ""
            if s["rank"] is not None and s["last_rank"] is not None and s["rank"] < s["last_rank"]:
                progress = "green"
            elif s["rank"] is not None and s["last_rank"] is not None and s["rank"] > s["last_rank"]:
                progress = "red"
            else:
                progress = ""
            found = [
                (e.get("entry_name"), (e.get("player_first_name") or "") + " " + (e.get("player_last_name") or ""))
                for e in matches
            ] or [(None, None)]
            for name, player in found:
                rows[(league, s["event_total"], s["last_rank"], s["league_entry"], s["rank"], s["rank_sort"],
                      s["total"], name, player, best, progress)] += 1
    return rows


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(texts=st.lists(document(), min_size=1, max_size=12))
def test_reasons_and_snapshots_match_plain_reading(spark, texts):
    rows = [(i, utc(2026, 2, 1, 0, 0, i), utc(2026, 2, 1, 1), text) for i, text in enumerate(texts)]
    landed = feeds(spark, rows)
    got_reasons = {r.league_id: r.reason for r in payloads.validate_payloads(landed).collect()}
    want_reasons = {i: expected_reason(t) for i, t in enumerate(texts) if expected_reason(t) is not None}
    assert got_reasons == want_reasons
    got = Counter(
        (r.league_id, r.event_total, r.last_rank, r.league_entry, r.rank, r.rank_sort, r.total,
         r.entry_name, r.player_name, r.best_gw, r.progress)
        for r in build_snapshots(landed).collect()
    )
    want = Counter()
    for i, text in enumerate(texts):
        want += expected_snapshots(i, [text])
    assert got == want
