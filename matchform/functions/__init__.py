"""Column expressions shared by the jobs: all built-in Spark functions, so
they stay inside whole-stage code generation."""

from matchform.functions.columns import (
    over_label, total_score, is_iso_date, clean_team, valid_match, team_key,
    hash_bucket, in_training, cv_fold, pinned_score, sigmoid, utc_hour, utc_day,
    week_start, parse_day_month_year,
)

__all__ = [
    "over_label", "total_score", "is_iso_date", "clean_team", "valid_match", "team_key",
    "hash_bucket", "in_training", "cv_fold", "pinned_score", "sigmoid", "utc_hour", "utc_day",
    "week_start", "parse_day_month_year",
]
