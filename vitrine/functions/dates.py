"""Calendar helpers: week and month buckets, strict export timestamps, seasons."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def week_start(c) -> Column:
    """Monday of the Monday-to-Sunday week holding the timestamp, as a date."""
    return F.date_trunc("week", _col(c)).cast("date")


def month_start(c) -> Column:
    """First day of the month holding the timestamp, as a date."""
    return F.trunc(F.to_date(_col(c)), "month")


# Layout of date text in the review export.
EXPORT_TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def parse_export_timestamp(c) -> Column:
    """Parse 'YYYY-MM-DD HH:MM:SS' into a naive timestamp.

    Any other layout, an impossible date or time, year 0000 and null give
    null.  No time zone is applied.
    """
    s = _col(c)
    ok = s.rlike(EXPORT_TIMESTAMP_PATTERN) & (F.substring(s, 1, 4) != F.lit("0000"))
    return F.when(ok, s.try_cast("timestamp_ntz"))


def calendar_days(later, earlier) -> Column:
    """Whole calendar days from the date of ``earlier`` to the date of ``later``."""
    return F.datediff(F.to_date(_col(later)), F.to_date(_col(earlier))).cast("int")


# Southern-hemisphere seasons by calendar month, labelled in French as in the
# dashboard: summer (Dec-Feb), autumn (Mar-May), winter (Jun-Aug), spring (Sep-Nov).
SEASON_SUMMER = "Été"
SEASON_AUTUMN = "Automne"
SEASON_WINTER = "Hiver"
SEASON_SPRING = "Printemps"


def season_of_month(month) -> Column:
    m = _col(month)
    return (F.when(m.isin(12, 1, 2), F.lit(SEASON_SUMMER))
            .when(m.isin(3, 4, 5), F.lit(SEASON_AUTUMN))
            .when(m.isin(6, 7, 8), F.lit(SEASON_WINTER))
            .otherwise(F.lit(SEASON_SPRING)))


def season_year(ts) -> Column:
    """Year of the season: December belongs to the next year's summer."""
    t = _col(ts)
    return (F.year(t) + F.when(F.month(t) == 12, 1).otherwise(0)).cast("int")
