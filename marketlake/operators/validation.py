"""Row validation as data: an ordered list of named rules applied in one projection.

A rule is a code and a boolean Column that is true when the row breaks it.  A
comparison with a NULL operand is NULL and therefore never fires, so a missing
value fires only its own ``*_null`` rule.  The error list keeps the rule order
and is empty, never NULL, for a valid row.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    code: str
    fires: Column


def with_verdict(df: DataFrame, rules: Sequence[Rule], errors_col: str = "validation_errors",
                 valid_col: str = "is_valid") -> DataFrame:
    """Add the array of broken rule codes, in rule order, and a validity flag.

    The list is a concatenation of one-element arrays, one per broken rule,
    which keeps the projection inside generated code (no lambda functions).
    """
    none = F.array().cast("array<string>")
    codes = F.concat(*[F.when(r.fires, F.array(F.lit(r.code))).otherwise(none) for r in rules])
    return df.withColumn(errors_col, codes).withColumn(valid_col, F.size(F.col(errors_col)) == 0)


def product_rules(allowed_categories: Sequence[str], max_release_year: int,
                  min_release_year: int = 2010, min_price: float = 0.0, max_price: float = 10000.0,
                  min_rating: float = 1.0, max_rating: float = 5.0) -> list[Rule]:
    """The nine catalogue rules in reporting order.

    Prices must lie strictly between ``min_price`` and ``max_price``; release
    years and ratings are inclusive ranges.
    """
    c = F.col
    return [
        Rule("product_id_null", c("product_id").isNull()),
        Rule("category_null", c("category").isNull()),
        Rule("price_null", c("price").isNull()),
        Rule("price_out_of_range", (c("price") <= min_price) | (c("price") >= max_price)),
        Rule("release_year_null", c("release_year").isNull()),
        Rule("release_year_out_of_range",
             (c("release_year") < min_release_year) | (c("release_year") > max_release_year)),
        Rule("rating_null", c("rating").isNull()),
        Rule("rating_out_of_range", (c("rating") < min_rating) | (c("rating") > max_rating)),
        Rule("category_invalid", ~c("category").isin(list(allowed_categories))),
    ]


def quote_rules() -> list[Rule]:
    """The nine daily-quote rules in reporting order; ``Open`` is never checked."""
    c = F.col
    return [
        Rule("date_null", c("Date").isNull()),
        Rule("close_null", c("Close").isNull()),
        Rule("high_null", c("High").isNull()),
        Rule("low_null", c("Low").isNull()),
        Rule("low_gt_high", c("Low") > c("High")),
        Rule("close_outside_range", (c("Close") < c("Low")) | (c("Close") > c("High"))),
        Rule("volume_null", c("Volume").isNull()),
        Rule("volume_negative", c("Volume") < 0),
        Rule("ticker_null", c("Ticker").isNull()),
    ]


# Error codes in reporting order, for audits and reports.
PRODUCT_CODES = ("product_id_null", "category_null", "price_null", "price_out_of_range", "release_year_null",
                 "release_year_out_of_range", "rating_null", "rating_out_of_range", "category_invalid")
QUOTE_CODES = ("date_null", "close_null", "high_null", "low_null", "low_gt_high", "close_outside_range",
               "volume_null", "volume_negative", "ticker_null")
