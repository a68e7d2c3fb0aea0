"""Plain-SQL statements of what the tables hold, for checking the Spark plans.

Each file in ``sql/`` is one SELECT written over the raw tables and the other
named results it depends on. ``reference_sql(name)`` inlines those results as
common table expressions in dependency order, so the statement runs on any SQL
engine that has the raw tables registered under their own names.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"

# The named results each statement reads, besides the raw tables.
DEPENDS_ON: dict[str, list[str]] = {
    "game_dimension": ["current_apps", "current_metadata", "current_reviews"],
    "hourly_activity": ["hourly_readings", "game_dimension"],
    "daily_activity": ["hourly_activity"],
    "publisher_player_kpis": ["daily_activity", "game_dimension"],
    "developer_player_kpis": ["daily_activity", "game_dimension"],
    "genre_daily_players": ["daily_activity", "game_dimension"],
    "rating_vs_players": ["daily_activity", "game_dimension"],
    "release_year_activity": ["daily_activity", "game_dimension"],
    "growing_games": ["hourly_activity"],
    "weekday_profile": ["hourly_activity"],
    "game_lifetime_summary": ["hourly_activity"],
    "game_activity_streaks": ["hourly_activity"],
    "peak_hour_profile": ["daily_activity"],
    "daily_player_ranks": ["daily_activity"],
    "daily_player_share": ["daily_activity"],
    "daily_coverage_gaps": ["daily_activity"],
    "top_played": ["daily_activity"],
    "cross_source_name_conflicts": ["game_dimension", "current_metadata"],
    "metadata_match_rate": ["game_dimension"],
    "watchlist_silent_apps": ["hourly_readings"],
    "orphan_readings": ["hourly_readings", "current_apps"],
    "late_reading_backfill": ["hourly_readings"],
    "quality_suite": ["hourly_readings", "current_apps", "current_metadata", "current_reviews",
                      "game_dimension", "hourly_activity", "daily_activity"],
    "coverage_gate": ["hourly_activity"],
    "table_high_water_marks": ["hourly_readings", "hourly_activity", "daily_activity"],
    "review_label_changes": ["review_history"],
    "label_change_impact": ["review_label_changes", "daily_activity"],
    "players_by_reputation": ["review_history", "hourly_activity"],
    "genre_weekly_share": ["daily_activity", "game_dimension"],
    "restated_days": ["game_dimension"],
    "review_velocity": ["daily_activity"],
    "publisher_weekly_momentum": ["daily_activity", "game_dimension"],
    "game_retention_cohorts": ["daily_activity"],
    "full_refresh": ["hourly_readings", "current_apps", "current_metadata", "current_reviews",
                     "game_dimension", "hourly_activity", "daily_activity"],
}


def available() -> list[str]:
    """Names that have a statement."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def _text(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text().strip().rstrip(";")


def _ordered(name: str, seen: list[str]) -> list[str]:
    for dep in DEPENDS_ON.get(name, []):
        _ordered(dep, seen)
    if name not in seen:
        seen.append(name)
    return seen


def reference_sql(name: str) -> str:
    """A self-contained statement for ``name`` over the raw tables."""
    order = _ordered(name, [])
    if len(order) == 1:
        return _text(name)
    ctes = [f"{n} AS (\n{_text(n)}\n)" for n in order]
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
