"""Yearly pricing that stays exact from load to load without reading all products again.

A median can't be updated from the median before.  So the refined products are
kept as counts of equal prices and ratings per release year and category.
Counts of products that left can be taken out, counts of new ones added, and
every figure of the pricing table follows from what remains, without rounding
that builds up.  Prices and ratings have few decimals, so the table of counts
is bounded by their range, not by the number of products.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.operators.rollups import PRICING_COLUMNS

COUNTED = ["release_year", "category", "price", "rating", "is_premium", "is_luxury"]


def count_prices(products: DataFrame) -> DataFrame:
    """How many refined products share each combination of the columns ``COUNTED``."""
    return products.groupBy(*COUNTED).agg(F.count(F.lit(1)).alias("products"))


def merge_counts(known: DataFrame, entered: DataFrame, left: DataFrame) -> DataFrame:
    """``known`` counts with those of the products that entered and without those of the products that left."""
    changes = known.unionByName(entered).unionByName(left.withColumn("products", -F.col("products")))
    return changes.groupBy(*COUNTED).agg(F.sum("products").alias("products")).where("products <> 0")


def pricing_from_counts(counts: DataFrame) -> DataFrame:
    """The yearly pricing table with its exact lower median price."""
    group = ["release_year", "category"]
    # A range of values holds all rows of the current price, so ratings of one price count together.
    upto = F.sum("products").over(Window.partitionBy(*group).orderBy("price"))
    total = F.sum("products").over(Window.partitionBy(*group))

    def mean(column: str) -> F.Column:
        known = F.when(F.col(column).isNotNull(), F.col("products"))
        return F.try_divide(F.sum(F.col(column) * F.col("products")), F.sum(known))

    return (counts.withColumns({"_upto": upto, "_total": total}).groupBy(F.col("release_year").alias("year_event"), "category")
            .agg(F.sum("products").alias("products_count"), mean("price").alias("avg_price"),
                 F.min(F.when(F.col("_upto") * 2 >= F.col("_total"), F.col("price"))).alias("median_price"),
                 mean("rating").alias("avg_rating"), mean("is_premium").alias("premium_ratio"), mean("is_luxury").alias("luxury_ratio"))
            .select(*PRICING_COLUMNS))
