"""Review export: date parsing and the one-row-per-review import."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions.dates import parse_export_timestamp
from vitrine.functions.text import has_text

REVIEW_DATE_COLUMNS = ["review_creation_date", "review_answer_timestamp"]
REVIEW_COLUMNS = ["review_id", "order_id", "review_score", "review_comment_title",
                  "review_comment_message", "review_creation_date", "review_answer_timestamp"]


def parse_review_dates(reviews: DataFrame) -> DataFrame:
    """Row for row: review_id, order_id and the two text dates as naive timestamps."""
    return reviews.select("review_id", "order_id",
                          *[parse_export_timestamp(c).alias(c) for c in REVIEW_DATE_COLUMNS])


def review_preference(answer_ts, order_id, message):
    """Sort key of review rows: earliest answer first (missing last), then order
    id, then message (missing first), text compared by code point."""
    return F.struct(answer_ts.isNull().alias("no_answer"), answer_ts.alias("answer"),
                    order_id.alias("order_id"), message.isNotNull().alias("has_message"),
                    message.alias("message"))


def with_parsed_dates(reviews: DataFrame) -> DataFrame:
    return reviews.select(*[parse_export_timestamp(c).alias(c) if c in REVIEW_DATE_COLUMNS
                            else F.col(c) for c in REVIEW_COLUMNS])


def clean_reviews(reviews: DataFrame) -> DataFrame:
    """Keep the first row of each review_id, then drop it if its comment is blank.

    The first row is chosen before blank comments are dropped, so a review
    whose first export has no text is removed even if a later copy has some.
    Kept text is not trimmed.  The choice is an aggregate, so it is combined
    map-side before the shuffle on review_id.
    """
    parsed = with_parsed_dates(reviews)
    key = review_preference(F.col("review_answer_timestamp"), F.col("order_id"),
                            F.col("review_comment_message"))
    first = (parsed.groupBy("review_id")
             .agg(F.min_by(F.struct(*[c for c in REVIEW_COLUMNS if c != "review_id"]), key)
                  .alias("r"))
             .select("review_id", "r.*"))
    return first.filter(has_text("review_comment_message")).select(*REVIEW_COLUMNS)
