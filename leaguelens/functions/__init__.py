"""Column expressions shared by the operators (all built-in, codegen-friendly)."""

from leaguelens.functions.expressions import (
    best_flag,
    format_instant,
    full_name,
    gameweek_label,
    gameweek_number,
    parse_instant,
    period_end,
    progress_symbol,
    rank_progress,
    utc_day,
)

__all__ = [
    "best_flag",
    "format_instant",
    "full_name",
    "gameweek_label",
    "gameweek_number",
    "parse_instant",
    "period_end",
    "progress_symbol",
    "rank_progress",
    "utc_day",
]
