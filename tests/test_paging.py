"""Pages from a stored index equal the same pages of the table sorted as a whole."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from marketlake.operators.paging import page_ranges, read_page, store_pages

SCHEMA = "id bigint, kind string, year int, price double"


def dearest_first():
    return [F.desc_nulls_last("price"), F.asc_nulls_last("id")]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    # Two thirds of the rows share one price; some have no price, kind or year.
    return [(i, rng.choice(["a", "a", "a", "b", None]), rng.choice([2020, 2021, None]), rng.choice([5.0, 5.0, None, float(i % 97)]))
            for i in range(2_000)]


@pytest.fixture(scope="module")
def folder(spark, rows, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("pages"))
    store_pages(spark.createDataFrame(rows, SCHEMA), path, dearest_first(), ["kind", "year"], range_rows=150)
    return path


@pytest.mark.parametrize("equal", [{}, {"kind": "b"}, {"kind": "a", "year": 2021}, {"kind": "none"}])
@pytest.mark.parametrize("page, size", [(1, 10), (3, 70), (4, 500), (999, 100)])
def test_pages_equal_the_sorted_table(spark, rows, folder, equal, page, size):
    kept = [r for r in rows if all(dict(zip(("id", "kind", "year"), r))[k] == v for k, v in equal.items())]
    kept.sort(key=lambda r: (r[3] is None, -(r[3] or 0), r[0]))
    expected = [(*r, i) for i, r in enumerate(kept, 1)][(page - 1) * size:page * size]
    assert [tuple(r) for r in read_page(spark, folder, page, size, **equal).orderBy("position").collect()] == expected


def test_a_page_reads_few_ranges(spark, folder):
    assert len(page_ranges(spark, folder, 1, 2_000)) > 8
    assert all(1 <= len(page_ranges(spark, folder, first, first + 49)) <= 2 for first in range(1, 2_000, 333))
    plan = read_page(spark, folder, 20, 50)._jdf.queryExecution().toString()
    assert re.search(r"PartitionFilters: \[.*_range#\d+ (=|IN)", plan)


def test_an_empty_table_has_empty_pages(spark, tmp_path):
    store_pages(spark.createDataFrame([], SCHEMA), str(tmp_path), dearest_first(), ["kind"])
    page = read_page(spark, str(tmp_path), kind="a")
    assert page.columns == ["id", "kind", "year", "price", "position"] and page.count() == 0


def test_pages_start_at_one(spark, folder):
    with pytest.raises(ValueError):
        read_page(spark, folder, 0)
