"""Aggregates, rankings and the distributed row numbering."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from marketlake.operators import rollups
from marketlake.operators.ranking import ntile_from_position, number_rows


def priced(spark, rows):
    return spark.createDataFrame(rows, "product_id string, category string, release_year int, price double, "
                                       "rating double, release_month int, model_name string, price_tier string, "
                                       "review_count bigint, is_premium int, is_luxury int")


def p(pid, price, category="iPhone", year=2020, month=9):
    return (pid, category, year, float(price), 4.0, month, "M", "T", 1, int(price >= 1000), int(price >= 2000))


def test_pricing_example(spark):
    df = priced(spark, [p("A", 400), p("B", 800), p("C", 1200), p("D", 2400)])
    for exact in (False, True):
        r = rollups.pricing_yearly(df, exact).collect()[0]
        assert (r.products_count, r.avg_price, r.median_price, r.premium_ratio, r.luxury_ratio) == \
            (4, 1200.0, 800.0, 0.5, 0.25)


def test_exact_median_is_the_lower_middle(spark):
    df = priced(spark, [p(str(i), i) for i in (1, 2, 3, 4)])
    assert rollups.pricing_yearly(df, exact_median=True).collect()[0].median_price == 2.0


def test_top_products_break_price_ties_by_id(spark):
    df = priced(spark, [p(f"P{i:02d}", 500) for i in range(12)])
    ids = sorted(r.product_id for r in rollups.top_products(df).collect())
    assert ids == [f"P{i:02d}" for i in range(10)]


def test_quartiles_of_five(spark):
    df = priced(spark, [p(f"P{i}", 100 * i) for i in range(1, 6)] + [p("Q1", 5, year=2021)])
    got = {r.product_id: r.price_quartile for r in rollups.price_quartiles(df).collect()}
    assert [got[f"P{i}"] for i in range(1, 6)] == [1, 1, 2, 3, 4]
    assert got["Q1"] == 1


def test_number_rows_matches_a_window_with_a_hot_group(spark):
    rng = random.Random(7)
    rows = [("hot" if i % 3 else f"g{i % 17}", rng.randint(0, 40), f"id{i:05d}") for i in range(3000)]
    rows += [(None, 1, "n1"), (None, 1, "n2")]
    df = spark.createDataFrame(rows, "g string, v int, id string")
    order = [F.col("v").desc(), F.col("id")]
    got = number_rows(df, ["g"], order, size_col="n", num_partitions=7)
    w = Window.partitionBy("g").orderBy(*order)
    want = df.withColumn("position", F.row_number().over(w)).withColumn("n", F.count(F.lit(1)).over(
        Window.partitionBy("g")))
    def key(r):
        return (r.g or "", r.id)

    assert sorted(got.collect(), key=key) == sorted(want.select(*got.columns).collect(), key=key)


def test_ntile_rule_matches_spark(spark):
    df = spark.range(0, 60).select((F.col("id") % 13).alias("g"), F.col("id"))
    w = Window.partitionBy("g").orderBy("id")
    want = df.withColumn("q", F.ntile(4).over(w))
    got = number_rows(df, ["g"], [F.col("id")], "pos", "n").withColumn(
        "q", ntile_from_position(F.col("pos"), F.col("n"), 4)).select("g", "id", "q")
    assert sorted(got.collect()) == sorted(want.collect())


def test_monthly_returns_and_labels(spark):
    import datetime as dt
    q = spark.createDataFrame([("AAPL", dt.date(2020, 3, 2), 10.0, 2020, 3), ("AAPL", dt.date(2020, 3, 31), 12.0, 2020, 3),
                               ("AAPL", dt.date(2020, 4, 1), 0.0, 2020, 4), ("AAPL", dt.date(2020, 4, 2), 5.0, 2020, 4)],
                              "Ticker string, Date date, Close double, year_event int, month_event int")
    got = {(r.month_event): r for r in rollups.monthly_return(q).collect()}
    assert got[3].period == "2020-03" and round(got[3].monthly_return_pct, 9) == 20.0 and got[3].trading_days == 2
    assert got[4].monthly_return_pct is None
