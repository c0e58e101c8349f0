"""Column expressions shared by the jobs."""

from hydrolake.functions.columns import (
    FEATURE_LABELS,
    SENTINEL,
    day_ordinal,
    feature_label,
    is_valid,
    masked,
    month_end,
    season_of,
    shifted_season_year,
)

__all__ = [
    "FEATURE_LABELS",
    "SENTINEL",
    "day_ordinal",
    "feature_label",
    "is_valid",
    "masked",
    "month_end",
    "season_of",
    "shifted_season_year",
]
