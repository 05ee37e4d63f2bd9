"""The jobs as commands: what they change, and what they refuse."""

from __future__ import annotations

import os

import pytest

from marketlake import commands


@pytest.fixture()
def files(scratch):
    # Made-up deliveries.
    products, quotes = f"{scratch}/catalog.csv", f"{scratch}/quotes.csv"
    with open(products, "w") as f:
        f.write("product_id,category,model_name,release_year,price,rating\nP1,iPhone,A,2020,100,4\nP2,iPad,B,2020,300,4\nP3,MacBook,C,2020,500,4\n")
    with open(quotes, "w") as f:
        f.write("Date,Ticker,Open,High,Low,Close,Volume\n2020-01-02,AAPL,1,12,8,10,5\n")
    return products, quotes


def test_three_commands_publish_the_allowed_categories(spark, scratch, files):
    where = ["--run-date", "2025-01-15", "--hive-db", "commands_test"]
    steps = [["ingest", "--products-csv", files[0], "--stocks-csv", files[1], "--raw-base", f"{scratch}/r"],
             ["refine", "--raw-base", f"{scratch}/r", "--silver-base", f"{scratch}/s", "--allowed-categories", " iPhone, MacBook ,"],
             ["publish", "--gold-base", f"{scratch}/g"]]
    assert commands.main([*steps[2], *where]) == 1
    assert not os.path.exists(f"{scratch}/g")
    for _ in range(2):
        assert [commands.main([*step, *where]) for step in steps] == [0, 0, 0]
        rows = spark.table("commands_test.dm_product_pricing_strategy").collect()
        assert {(r.category, r.products_count, r.avg_price, r.day) for r in rows} == {("iPhone", 1, 100.0, 15), ("MacBook", 1, 500.0, 15)}
    assert sorted(os.listdir(f"{scratch}")) == ["catalog.csv", "g", "quotes.csv", "r", "s"]
    assert commands.main([*steps[2], "--run-date", "2025-01-14", "--hive-db", "commands_test"]) == 1


@pytest.mark.parametrize("change", [{"--run-date": "15/01/2025"}, {"--run-date": None}, {"--stocks-csv": "/nowhere.csv"}, {"--speed": "9"}])
def test_wrong_arguments_change_nothing(spark, scratch, files, change):
    options = {"--products-csv": files[0], "--stocks-csv": files[1], "--raw-base": f"{scratch}/r", "--run-date": "2025-01-15",
               "--hive-db": "commands_wrong"} | change
    assert commands.main(["ingest", *(x for k, v in options.items() if v is not None for x in (k, v))]) != 0
    assert not os.path.exists(f"{scratch}/r") and not spark.catalog.databaseExists("commands_wrong")


def test_ingest_takes_a_folder_of_parts(spark, scratch, files):
    folder = f"{scratch}/parts/catalog.csv"
    os.makedirs(folder)
    for i in range(2):
        with open(f"{folder}/part-{i}.csv", "w") as f:
            f.write(f"product_id,price\nP{i},{i}\n")
    assert commands.main(["ingest", "--products-csv", folder, "--stocks-csv", files[1], "--raw-base", f"{scratch}/r",
                          "--run-date", "2025-01-15", "--hive-db", "commands_parts"]) == 0
    assert {(r.product_id, r.source_file) for r in spark.table("commands_parts.raw_products").collect()} == {
        ("P0", "catalog.csv"), ("P1", "catalog.csv")}
