"""Column-level helpers shared by the operators."""

from vitrine.functions.money import money, money_sum, round_half_up, pct_of_counts
from vitrine.functions.dates import (month_start, week_start, parse_export_timestamp,
                                     calendar_days, season_of_month, season_year)
from vitrine.functions.text import has_text

__all__ = ["money", "money_sum", "round_half_up", "pct_of_counts", "month_start", "week_start",
           "parse_export_timestamp", "calendar_days", "season_of_month", "season_year", "has_text"]
