"""Reference SQL (DuckDB dialect) that states what each query returns.

Each query's statement lives in ``<name>.sql`` beside the module that
implements it; shared common-table expressions live in fragment files and
are spliced in where a statement writes ``{{fragment}}``.  A fragment that
reads log rows names them ``{{log}}``; ``{{fragment:relation}}`` binds that
to another relation (default ``standings_log``).  The statements read the
input tables as views under their own names.
"""

from __future__ import annotations

import re
from pathlib import Path

_ROOT = Path(__file__).parent
_FOLDERS = ("sources", "operators", "plans")
_INCLUDE = re.compile(r"\{\{(\w+)(?::(\w+))?\}\}")


def _find(name: str) -> Path:
    for folder in _FOLDERS:
        path = _ROOT / folder / f"{name}.sql"
        if path.exists():
            return path
    raise KeyError(name)


def _strip_comments(text: str) -> str:
    return "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--")).strip()


def expand(text: str, depth: int = 0) -> str:
    """Splice fragments into ``text``."""
    if depth > 8:
        raise RecursionError("fragment includes nest too deeply")

    def splice(match: re.Match) -> str:
        name, relation = match.group(1), match.group(2) or "standings_log"
        if name == "log":
            return relation
        body = _strip_comments(_find(name).read_text())
        return expand(body.replace("{{log}}", relation), depth + 1)

    return _INCLUDE.sub(splice, text)


def load(name: str) -> str:
    """The complete statement of query ``name``."""
    return expand(_strip_comments(_find(name).read_text()))


# Queries whose result the reference SQL states exactly.
QUERIES = (
    "read_calendar",
    "next_deadline",
    "validate_calendar",
    "calendar_changes",
    "validate_payloads",
    "read_standings",
    "read_entries",
    "current_entries",
    "build_snapshots",
    "backfill_history",
    "gameweek_lookup",
    "assign_gameweeks",
    "rebuild_gameweeks",
    "high_water_mark",
    "latest_gameweek",
    "team_summary",
    "last_standings",
    "standings_history",
    "gameweek_flag_counts",
    "weekly_top_scorers",
    "rank_trajectory",
    "rank_movement",
    "gameweek_coverage",
    "unassigned_snapshots",
    "last_update",
    "history_present",
    "poll_gaps",
    "team_name_history",
    "manager_changes",
    "snapshot_replays",
    "feed_latency",
    "duplicate_deliveries",
    "late_feeds",
    "league_health_report",
    "as_of_standings",
    "calendar_impact",
    "head_to_head_table",
    "missed_points",
    "overall_rank",
    "rebuild_after_calendar_change",
    "gameweek_versions",
    "restore_gameweeks",
    "poller_outages",
)


def all_queries() -> dict[str, str]:
    return {name: load(name) for name in QUERIES}
