"""Batch jobs: land deliveries (bronze), refine a run date (silver), publish marts (gold).

Every job is idempotent per run date: it replaces whole run-date partitions
(or whole marts), so rerunning after a stop at any point converges to the
result of one clean run.  Within the refining job the validated frames are
persisted only while both of their outputs are written; downstream
aggregates read the written refined tables back, which cuts the lineage at
durable storage rather than in executor memory.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlake.functions.parsing import run_date as run_date_col
from marketlake.functions.parsing import standardize_category
from marketlake.operators import rollups
from marketlake.operators.audit import load_audit
from marketlake.operators.paging import read_page, store_pages
from marketlake.operators.price_counts import count_prices, merge_counts, pricing_from_counts
from marketlake.operators.products import (TYPED_PRODUCT_COLUMNS, enrich_products, latest_versions, loads_until,
                                           raw_loads_until, type_products)
from marketlake.operators.quotes import with_quote_windows
from marketlake.operators.serving import MARTS, stamp_publish_date
from marketlake.operators.validation import product_rules, with_verdict
from marketlake.plans.study import Study
from marketlake.sources.feeds import PRODUCT_SOURCE_COLUMNS, QUOTE_SOURCE_COLUMNS, Feeds
from marketlake.sources.files import base_name, date_in_name, has_odd_quotes, read_delivery, with_lineage
from marketlake.sources.lake import Lake, checkpointed, fresh_folder, hadoop_fs, list_files, path_exists

RAW, REFINED, GOLD = "raw", "silver", "gold"
# Raw table of each feed.
RAW_TABLES = {"products": "raw_products", "quotes": "raw_quotes"}
SOURCE_COLUMNS = {"products": PRODUCT_SOURCE_COLUMNS, "quotes": QUOTE_SOURCE_COLUMNS}
REFINED_TABLES = ("silver_products", "silver_quotes", "reject_products", "reject_quotes", "pricing_yearly",
                  "stock_monthly", "stock_yearly", "product_stock_yearly", "top_products")

_RESULT_LANDED = "feed string, run_date date, rows_written bigint"


# -- bronze ------------------------------------------------------------------------------------------

def land_file(lake: Lake, feed: str, path: str, run_date: dt.date | None = None,
              loaded_at: dt.datetime | None = None, line_breaks: bool | None = None) -> int:
    """Land one delivered CSV file into the feed's raw table; returns the rows written.

    The run date defaults to the date in the file name and the load time to
    now.  Only this file's rows of the run date are replaced, so landing it
    again never doubles them and other files of the same date stay.  With
    ``line_breaks`` False the file isn't searched for fields that span lines.
    """
    if feed not in RAW_TABLES:
        raise ValueError(f"unknown feed {feed!r}; expected one of {sorted(RAW_TABLES)}")
    run_date = run_date or date_in_name(path)
    loaded_at = loaded_at or dt.datetime.now(dt.timezone.utc)
    # Tasks share the file while it is parsed, so each writes its rows without a shuffle.
    raw = with_lineage(read_delivery(lake.spark, path, line_breaks), run_date, loaded_at, base_name(path))
    return lake.write_partition(raw, RAW, RAW_TABLES[feed], run_date, base_name(path))


def bronze_ingest(lake: Lake, deliveries: Sequence[tuple[str, str]], run_date: dt.date | None = None,
                  loaded_at: dt.datetime | None = None) -> DataFrame:
    """Land (feed, path) deliveries and report rows written per feed and run date."""
    rows = []
    for feed, path in deliveries:
        d = run_date or date_in_name(path)
        rows.append((feed, d, land_file(lake, feed, path, d, loaded_at)))
    return (lake.spark.createDataFrame(rows, _RESULT_LANDED).groupBy("feed", "run_date")
            .agg(F.sum("rows_written").alias("rows_written")))


LANDINGS = "landings"
_LANDING = "feed string, file string, bytes bigint, changed_at bigint, lines bigint, digest string"


def _contents(lake: Lake, path: str) -> tuple[int, str, bool]:
    """Number of lines of a delivered file, a digest of them and whether fields may span lines, from one scan by tasks."""
    lines = lake.spark.read.text(path)
    total = lines.agg(F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64("value").cast("decimal(38,0)")).cast("string").alias("sum"),
                      F.sum(F.xxhash64(F.lit(1), "value").cast("decimal(38,0)")).cast("string").alias("other"),
                      F.bool_or(has_odd_quotes("value")).alias("broken")).first()
    return total.n, f"{total.sum} {total.other}", bool(total.broken)


def _size_and_time(lake: Lake, path: str) -> tuple[int, int]:
    """Bytes of a delivered file, or of a folder's part files, and when they last changed."""
    fs, p = hadoop_fs(lake.spark, path)
    files = [fs.getFileStatus(p), *fs.listStatus(p)]
    return fs.getContentSummary(p).getLength(), max(f.getModificationTime() for f in files)


def _landings(lake: Lake) -> DataFrame | None:
    return lake.read(RAW, LANDINGS) if path_exists(lake.spark, lake.path(RAW, LANDINGS)) else None


def _last_landings(lake: Lake) -> dict[tuple[str, dt.date], dt.datetime]:
    """When files of each feed and run date were last landed by :func:`land_changed`."""
    known = _landings(lake)
    if known is None:
        return {}
    return {(r.feed, r.d): r.at for r in known.groupBy("feed", run_date_col().alias("d")).agg(F.max("landed_at").alias("at")).collect()}


def land_changed(lake: Lake, drops: dict[str, str], run_date: dt.date, loaded_at: dt.datetime | None = None) -> list[str]:
    """Land the files up to ``run_date`` that are new or changed since they were landed; the paths landed.

    ``drops`` maps each feed to the folder its files arrive in.  A file whose
    size and time are as before is taken as unchanged; otherwise its lines
    decide.  What is landed of a corrected file replaces what it held before.
    A file counts as landed once it is listed in the table ``landings``, so
    one that a stop interrupted is landed again.
    """
    known = _landings(lake)
    seen = {} if known is None else {(r.feed, r.file): r for r in known.collect()}
    landed = []
    for feed, folder in drops.items():
        for path in list_files(lake.spark, folder):
            day, name = date_in_name(path), base_name(path)
            if day > run_date:
                continue
            (size, changed_at), before = _size_and_time(lake, path), seen.get((feed, name))
            if before and (before.bytes, before.changed_at) == (size, changed_at):
                continue
            lines, digest, broken = _contents(lake, path)
            same = before is not None and (before.bytes, before.lines, before.digest) == (size, lines, digest)
            if not same:
                land_file(lake, feed, path, day, loaded_at, line_breaks=None if broken else False)
                landed.append(path)
            _list_landing(lake, day, (feed, name, size, changed_at, lines, digest), before.landed_at if same else None)
    return landed


def _list_landing(lake: Lake, day: dt.date, landing: tuple, landed_at: dt.datetime | None = None) -> None:
    """Enter a delivered file in the table ``landings``, as landed now unless another time is given."""
    at = F.lit(landed_at) if landed_at else F.current_timestamp()
    lake.write_partition(lake.spark.createDataFrame([landing], _LANDING).withColumn("landed_at", at), RAW, LANDINGS, day,
                         f"{landing[0]} {landing[1]}")


# -- catalogue ---------------------------------------------------------------------------------------

CATALOGUE = "catalogue"
# Rows of a bucket; the number of buckets doubles as the catalogue grows.
BUCKET_ROWS = 1_000_000
# Joins the ids of loads that are merged together.
_AND = " and "


def _bucket(buckets: int) -> F.Column:
    return F.pmod(F.xxhash64("product_id"), F.lit(buckets)).cast("int")


def _catalogue_buckets(lake: Lake) -> int | None:
    """The catalogue table's number of buckets, which its folder carries; None before the first merge."""
    names = [base_name(p) for p in list_files(lake.spark, lake.path(REFINED, CATALOGUE))]
    return max((int(n.removeprefix("buckets=")) for n in names if n.startswith("buckets=")), default=None)


def upsert_catalogue(lake: Lake, typed: DataFrame, merge_id: dt.date | str, bucket_rows: int = BUCKET_ROWS,
                     replaced: Sequence[dt.date] = (), counted: bool = True) -> int | None:
    """Merge typed catalogue rows into the catalogue table, which keeps every version of every product.

    A version is the row that stands after one load.  It counts from that
    load's ``run_date`` until ``ended_on``, the date of the product's next load,
    so the table shows the catalogue as of any date.  What earlier merges knew
    of the loads in ``replaced`` is dropped: products that a corrected load no
    longer has lose that version, and the one before it counts again.

    The table is partitioned by a hash bucket of the product id; only the
    buckets the new rows touch are read, merged and replaced, so a load
    rewrites the part of the catalogue it changes and never appends
    duplicates.  Once buckets hold over ``bucket_rows`` rows on average, the
    next merge deals the whole table out to more of them, in a new folder.
    The merged buckets are first written as a staged table and logged under
    ``merge_id``.  If a run stops while replacing buckets, the next merge,
    whatever it brings, first replaces them from the staged table, so no
    product is lost in between.  Returns the number of products in the current catalogue,
    which takes another scan of it, or None unless ``counted``.
    """
    spark, log, merge_id = lake.spark, lake.path(REFINED, "catalogue_merges"), str(merge_id)
    resumed = _unfinished_merges(lake, log)
    for earlier, staged in resumed:
        _replace_buckets(lake, log, earlier, staged)
    buckets = _catalogue_buckets(lake)
    if merge_id not in dict(resumed):
        incoming = typed.where(F.col("product_id").isNotNull()).select(*TYPED_PRODUCT_COLUMNS)
        known = _catalogue(lake, buckets) if buckets else None
        old = F.col("run_date").isin(list(replaced))
        held = (known.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"), F.bool_or(old).alias("outdated")).collect()
                if buckets else [])
        size = sum(r.n for r in held) if buckets else incoming.count()
        wanted = 1 << max(0, -(-size // bucket_rows) - 1).bit_length()
        rows, settled = incoming, None
        if buckets:
            arrived = incoming.select("run_date", _bucket(buckets).alias("bucket")).distinct().collect()
            touched = {r.bucket for r in arrived} | {r.bucket for r in held if r.outdated}
            known = known.where(~old)
            if wanted <= buckets:
                known = known.where(F.col("bucket").isin(sorted(touched)))
            # The table has one version a load already; only loads that bring more rows are deduplicated with them.
            shared = F.coalesce(F.col("run_date").isin(list({r.run_date for r in arrived} - {None, *replaced})), F.lit(False))
            rows = known.where(shared).select(*TYPED_PRODUCT_COLUMNS).unionByName(incoming)
            settled = known.where(~shared).select(*TYPED_PRODUCT_COLUMNS)
        if not buckets or wanted > buckets:
            buckets, touched = wanted, range(wanted)
        versions = latest_versions(rows, ["product_id", "run_date"], TYPED_PRODUCT_COLUMNS, "price")
        versions = (versions.unionByName(settled) if settled else versions).withColumn("bucket", _bucket(buckets))
        # A row without a product in each bucket makes sure that one left empty is replaced, too.
        markers = spark.createDataFrame([(b,) for b in touched], "bucket int")
        # A product has one version a load, so these windows stay as short as the list of loads.
        following = F.lead("run_date").over(Window.partitionBy("bucket", "product_id").orderBy("run_date"))
        staged = fresh_folder(spark, "marketlake-catalogue-merge")
        # Dealt out by bucket, the rows need no other shuffle for the windows or for replacing the buckets.
        (versions.unionByName(markers, allowMissingColumns=True).repartition("bucket")
         .withColumns({"ended_on": following, "buckets": F.lit(buckets)}).write.option("compression", "snappy").parquet(staged))
        _log_merge(spark, log, merge_id, "staged", staged)
        _replace_buckets(lake, log, merge_id, staged)
    if not counted:
        return None
    return read_catalogue(lake).count() if _catalogue_buckets(lake) else 0


def _replace_buckets(lake: Lake, log: str, merge_id: str, staged: str) -> None:
    (lake.spark.read.parquet(staged).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").option("compression", "snappy").partitionBy("buckets", "bucket")
     .parquet(lake.path(REFINED, CATALOGUE)))
    _log_merge(lake.spark, log, merge_id, "done", staged)


def _log_merge(spark, log: str, merge_id: str, state: str, staged: str) -> None:
    (spark.createDataFrame([(merge_id, state, staged)], "merge_id string, state string, staged string")
     .withColumn("at", F.current_timestamp()).coalesce(1).write.mode("append").parquet(log))


def _unfinished_merges(lake: Lake, log: str) -> list[tuple[str, str]]:
    """Id and staged table of every merge that was staged but not finished, oldest first."""
    if not path_exists(lake.spark, log):
        return []
    open_ = (lake.spark.read.parquet(log).groupBy("merge_id", "staged")
             .agg(F.min("at").alias("at"), F.count_if(F.col("state") == "done").alias("done")).where("done = 0"))
    return [(r.merge_id, r.staged) for r in open_.orderBy("at").collect()]


def _merged(lake: Lake) -> dict[str, str]:
    """For each merged load's date, the load as it was last merged."""
    log = lake.path(REFINED, "catalogue_merges")
    if not path_exists(lake.spark, log):
        return {}
    finished = lake.spark.read.parquet(log).where("state = 'done'").orderBy("at").select("merge_id").collect()
    return {load.split(" ")[0]: load for r in finished for load in r.merge_id.split(_AND)}


def sync_catalogue(lake: Lake, feeds: Feeds, run_date: dt.date, counted: bool = True) -> int | None:
    """Merge every load up to ``run_date`` not merged yet into the catalogue.

    Returns its size as of that date, or None unless ``counted``.

    Loads can be merged in any order, whenever they land.  A load is known by
    its date, its rows, its last load time and when its files landed: one that
    was landed again or has grown replaces what it brought before.
    """
    loads = (raw_loads_until(feeds.products, run_date).groupBy("year", "month", "day")
             .agg(F.count(F.lit(1)).alias("n"), F.max("ingestion_ts").cast("string").alias("at")).collect())
    landed = {day: str(at) for (feed, day), at in _last_landings(lake).items() if feed == "products"}
    done = _merged(lake)
    missing = {}
    for y, m, d, n, at in sorted(loads):
        day = dt.date(y, m, d)
        load = " ".join(filter(None, [str(day), str(n), at, landed.get(day)]))
        if done.get(str(day)) != load:
            missing[day] = load
    if missing:
        number = F.col("year") * 10_000 + F.col("month") * 100 + F.col("day")
        rows = feeds.products.where(number.isin([d.year * 10_000 + d.month * 100 + d.day for d in missing]))
        upsert_catalogue(lake, type_products(rows, feeds.categories), _AND.join(missing.values()), replaced=list(missing),
                         counted=False)
    if not counted:
        return None
    return read_catalogue(lake, run_date).count() if _catalogue_buckets(lake) else 0


def _catalogue(lake: Lake, buckets: int) -> DataFrame:
    return lake.spark.read.parquet(f"{lake.path(REFINED, CATALOGUE)}/buckets={buckets}").where("product_id IS NOT NULL")


def read_catalogue(lake: Lake, as_of: dt.date | None = None) -> DataFrame:
    """The catalogue as loads up to ``as_of`` left it, or the current one: one row per product id."""
    versions = _catalogue(lake, _catalogue_buckets(lake))
    return versions.where(F.col("ended_on").isNull() if as_of is None else _standing(as_of)).select(*TYPED_PRODUCT_COLUMNS)


PRICE_COUNTS, PRICE_BASIS = "price_counts", "price_counts_basis"


def _standing(as_of: dt.date) -> F.Column:
    return (F.col("run_date") <= as_of) & (F.col("ended_on").isNull() | (F.col("ended_on") > as_of))


def _valid_prices(rows: DataFrame, categories: Sequence[str], run_date: dt.date) -> DataFrame:
    """Price counts of the catalogue rows that are valid at ``run_date``."""
    rows = rows.withColumn("category", standardize_category("category", categories))
    return count_prices(enrich_products(with_verdict(rows, product_rules(categories, run_date.year)).where("is_valid")))


def update_price_counts(lake: Lake, categories: Sequence[str], run_date: dt.date) -> DataFrame:
    """Bring the price counts to ``run_date`` and return its yearly pricing table with exact medians.

    Needs :func:`sync_catalogue` to have run for that date.  The latest
    earlier counts are changed by the products whose version or validity
    differs between the two dates.  They only serve if the loads they were
    made from still stand as they were and the categories are the same;
    after a correction of an older load, the catalogue is counted anew.
    """
    merged = _merged(lake)

    def basis(day: dt.date) -> str:
        return _AND.join([*(merged[d] for d in sorted(merged) if d <= str(day)), *sorted(categories)])

    versions, before = _catalogue(lake, _catalogue_buckets(lake)), None
    if path_exists(lake.spark, lake.path(REFINED, PRICE_BASIS)):
        earlier = lake.read(REFINED, PRICE_BASIS).select(run_date_col().alias("day"), "basis").where(F.col("day") < run_date)
        before = max((r.day for r in earlier.collect() if r.basis == basis(r.day)), default=None)
    if before is None:
        counts = _valid_prices(versions.where(_standing(run_date)), categories, run_date)
    else:
        # Products announced for a later year become valid when that year comes.
        changed = (_standing(before) != _standing(run_date)) | (F.col("release_year") > before.year)
        counts = merge_counts(refined_table(lake, PRICE_COUNTS, before),
                              entered=_valid_prices(versions.where(changed & _standing(run_date)), categories, run_date),
                              left=_valid_prices(versions.where(changed & _standing(before)), categories, before))
    lake.write_partition(counts, REFINED, PRICE_COUNTS, run_date)
    # Written last, so counts that a stop left unfinished are never built upon.
    lake.write_partition(lake.spark.createDataFrame([(basis(run_date),)], "basis string"), REFINED, PRICE_BASIS, run_date)
    return pricing_from_counts(refined_table(lake, PRICE_COUNTS, run_date))


# -- silver ------------------------------------------------------------------------------------------

def _write(lake: Lake, df: DataFrame, table: str, run_date: dt.date, counts: dict[str, int]) -> None:
    counts[table] = lake.write_partition(df, REFINED, table, run_date)


def loose_products(feeds: Feeds, run_date: dt.date) -> DataFrame:
    """Typed rows without a product id of loads up to ``run_date``, which the catalogue doesn't hold."""
    return type_products(raw_loads_until(feeds.products, run_date).where("product_id IS NULL"), feeds.categories)


def catalogue_verdicts(lake: Lake, feeds: Feeds, run_date: dt.date, loose: DataFrame | None = None) -> DataFrame:
    """Verdicts on the catalogue as of ``run_date`` and on the rows without a product id, which it doesn't hold.

    Loads merged earlier are not read again, but for rows without an id, unless
    ``loose`` has those of all loads up to this date or a later one.
    """
    loose = loose_products(feeds, run_date) if loose is None else loads_until(loose, run_date)
    # The allowed spellings may have changed since a load was merged.
    known = read_catalogue(lake, run_date).withColumn("category", standardize_category("category", feeds.categories))
    return with_verdict(known.unionByName(loose), product_rules(feeds.categories, run_date.year))


def silver_refine(lake: Lake, feeds: Feeds, run_date: dt.date, from_catalogue: bool = False,
                  loose: DataFrame | None = None) -> DataFrame:
    """Refine raw loads up to ``run_date`` into the nine refined tables of that run date.

    Returns one row per table with the rows written; the load's counts are
    recorded beside them in the table ``load_audit``.  Only run-date
    partitions of ``run_date`` are replaced.  With ``from_catalogue``, which
    needs :func:`sync_catalogue` to have run, products come from the catalogue
    table instead of a deduplication of all loads; ``loose`` is as in :func:`catalogue_verdicts`.
    """
    spark = lake.spark
    feeds = Feeds(products=raw_loads_until(feeds.products, run_date), quotes=raw_loads_until(feeds.quotes, run_date),
                  categories=feeds.categories, tracked=feeds.tracked, primary=feeds.primary)
    study = Study(feeds, run_date)
    counts: dict[str, int] = {}

    product_verdicts = (catalogue_verdicts(lake, feeds, run_date, loose) if from_catalogue else study.product_verdicts).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        _write(lake, enrich_products(product_verdicts.where(F.col("is_valid"))), "silver_products", run_date, counts)
        _write(lake, product_verdicts.where(~F.col("is_valid")), "reject_products", run_date, counts)
    finally:
        product_verdicts.unpersist()

    quote_verdicts = study.quote_verdicts.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        _write(lake, with_quote_windows(quote_verdicts.where(F.col("is_valid"))), "silver_quotes", run_date, counts)
        _write(lake, quote_verdicts.where(~F.col("is_valid")), "reject_quotes", run_date, counts)
    finally:
        quote_verdicts.unpersist()

    # Valid rows were counted as they were written, so only the rejects are read for their codes.
    rejects = [lake.read_partition(REFINED, f"reject_{t}", run_date).select("validation_errors", "is_valid") for t in ("products", "quotes")]
    audit = load_audit(feeds.products, rejects[0], feeds.quotes, rejects[1], feeds.tracked, run_date,
                       valid=(counts["silver_products"], counts["silver_quotes"]))
    lake.write_partition(audit, REFINED, "load_audit", run_date)

    products = lake.read_partition(REFINED, "silver_products", run_date).drop("year", "month", "day")
    quotes = lake.read_partition(REFINED, "silver_quotes", run_date).drop("year", "month", "day")
    _write(lake, rollups.pricing_yearly(products), "pricing_yearly", run_date, counts)
    _write(lake, rollups.stock_monthly(quotes), "stock_monthly", run_date, counts)
    _write(lake, rollups.stock_yearly(quotes), "stock_yearly", run_date, counts)
    _write(lake, rollups.top_products(products), "top_products", run_date, counts)
    pricing = lake.read_partition(REFINED, "pricing_yearly", run_date).drop("year", "month", "day")
    stock = lake.read_partition(REFINED, "stock_yearly", run_date).drop("year", "month", "day")
    _write(lake, rollups.product_stock_yearly(pricing, stock), "product_stock_yearly", run_date, counts)
    return spark.createDataFrame([(t, counts[t]) for t in REFINED_TABLES], "table_name string, rows_written bigint")


def refined_table(lake: Lake, table: str, run_date: dt.date) -> DataFrame:
    """A refined table's rows at ``run_date`` without the partition columns."""
    return lake.read_partition(REFINED, table, run_date).drop("year", "month", "day")


PRODUCT_PAGES = "product_pages"


def index_products(lake: Lake, run_date: dt.date) -> None:
    """Sort the run date's refined products once, dearest first, so that :func:`product_page` needs no sort."""
    products = refined_table(lake, "silver_products", run_date).select(
        "product_id", "category", "model_name", "release_year", "price", "price_tier", "rating")
    order = [F.desc_nulls_last("price"), F.asc_nulls_last("product_id")]
    store_pages(products, f"{lake.path(REFINED, PRODUCT_PAGES)}/{run_date}", order, ["category", "release_year"])


def product_page(lake: Lake, run_date: dt.date, page: int = 1, page_size: int = 100, category: str | None = None,
                 release_year: int | None = None) -> DataFrame:
    """One page of the run date's valid products, dearest first, of one category or release year if given."""
    equal = {k: v for k, v in {"category": category, "release_year": release_year}.items() if v is not None}
    return read_page(lake.spark, f"{lake.path(REFINED, PRODUCT_PAGES)}/{run_date}", page, page_size, **equal)


# -- gold --------------------------------------------------------------------------------------------

PUBLICATIONS = "publications"


def gold_publish(lake: Lake, run_date: dt.date, published: dt.date | None = None) -> DataFrame:
    """Publish the run date's five refined aggregates as marts, all at once."""
    rows = publish(lake, {name: refined_table(lake, spec.source, run_date) for name, spec in MARTS.items()}, published or run_date)
    return lake.spark.createDataFrame(list(rows.items()), "mart_name string, rows_published bigint")


def publish(lake: Lake, marts: dict[str, DataFrame], published: dt.date) -> dict[str, int]:
    """Publish ``marts`` together, stamped with the publishing date; the rows written of each.

    Every mart goes to a new folder.  Readers, by catalog name too, see none of
    them before one last entry in the table ``publications`` names them all,
    so a run that stops anywhere leaves the earlier marts as they were.
    """
    folder = f"{published:%Y%m%d}-{uuid.uuid4().hex[:12]}"
    rows = {name: lake.write_folder(stamp_publish_date(df, published), GOLD, name, folder) for name, df in marts.items()}
    _announce(lake, {name: folder for name in marts}, published)
    for name in marts:
        _name_mart(lake, name)
    return rows


def _publications(lake: Lake) -> DataFrame:
    return lake.spark.read.schema("number bigint, mart string, folder string, published date").parquet(lake.path(GOLD, PUBLICATIONS))


def _announce(lake: Lake, folders: dict[str, str], published: dt.date) -> None:
    """Show these folders as the marts from now on, by adding one file to the list of publications."""
    known = path_exists(lake.spark, lake.path(GOLD, PUBLICATIONS))
    last = _publications(lake).agg(F.max("number")).first()[0] if known else None
    entry = [((last or 0) + 1, mart, folder, published) for mart, folder in folders.items()]
    (lake.spark.createDataFrame(entry, "number bigint, mart string, folder string, published date")
     .coalesce(1).write.mode("append").parquet(lake.path(GOLD, PUBLICATIONS)))


def _name_mart(lake: Lake, name: str) -> None:
    """Let the mart's catalog name show whatever is published last."""
    columns = ", ".join(f"`{c}`" for c in read_mart(lake, name).columns)
    lake.create_view(name, f"SELECT {columns} FROM parquet.`{lake.path(GOLD, name)}` WHERE folder = (SELECT max_by(folder, number) "
                           f"FROM parquet.`{lake.path(GOLD, PUBLICATIONS)}` WHERE mart = '{name}')")


def restore_publication(lake: Lake, published: dt.date) -> None:
    """Put the marts back to their latest publication of the date ``published``, all at once and without computing any.

    Raises ``ValueError``, and changes nothing, if none was published then.
    Later publications are kept and can be restored the same way.
    """
    def last(entries: DataFrame) -> dict[str, str]:
        return {r.mart: r.folder for r in entries.groupBy("mart").agg(F.max_by("folder", "number").alias("folder")).collect()}

    known = path_exists(lake.spark, lake.path(GOLD, PUBLICATIONS))
    folders = last(_publications(lake).where(F.col("published") == published)) if known else {}
    if not folders:
        raise ValueError(f"nothing was published on {published}")
    shown = last(_publications(lake))
    if any(shown[mart] != folder for mart, folder in folders.items()):
        _announce(lake, folders, published)


def read_mart(lake: Lake, name: str) -> DataFrame:
    """A mart as it was published last."""
    if name not in MARTS:
        raise ValueError(f"unknown mart {name!r}")
    shown = _publications(lake).where(F.col("mart") == name).agg(F.max_by("folder", "number")).first()[0]
    return lake.spark.read.parquet(f"{lake.path(GOLD, name)}/folder={shown}")


def published_marts(lake: Lake) -> dict[str, DataFrame]:
    return {name: read_mart(lake, name) for name in MARTS}


def raw_table(lake: Lake, feed: str) -> DataFrame:
    """A feed's landed rows with all its source columns and lineage."""
    columns = ", ".join(f"`{c}` string" for c in SOURCE_COLUMNS[feed])
    return lake.read(RAW, RAW_TABLES[feed], T.StructType.fromDDL(
        f"{columns}, ingestion_ts timestamp, year int, month int, day int, source_file string"))


# -- orchestration -----------------------------------------------------------------------------------

def raw_feeds(lake: Lake, categories: Sequence[str], tracked: Sequence[str], primary: Sequence[str]) -> Feeds:
    """The landed raw tables as the refining job's input; columns that a delivery lacked are NULL in its rows."""
    return Feeds(products=raw_table(lake, "products"), quotes=raw_table(lake, "quotes"),
                 categories=tuple(categories), tracked=tuple(tracked), primary=tuple(primary))


def daily_refresh(lake: Lake, drops: dict[str, str], run_date: dt.date, categories: Sequence[str],
                  tracked: Sequence[str], primary: Sequence[str],
                  loaded_at: dt.datetime | None = None) -> DataFrame:
    """Land every new or corrected delivery up to ``run_date``, merge what changed into the catalogue,
    refine and publish ``run_date``.

    ``drops`` maps each feed to the folder its files arrive in.  Returns the
    published product-stock mart without its publish stamp.  Each step
    replaces whole partitions or marts, so a rerun after a stop completes
    the work without duplicates.
    """
    land_changed(lake, drops, run_date, loaded_at)
    raw = raw_feeds(lake, categories, tracked, primary)
    sync_catalogue(lake, raw, run_date, counted=False)
    silver_refine(lake, raw, run_date, from_catalogue=True)
    gold_publish(lake, run_date)
    return read_mart(lake, "dm_product_stock_correlation_yearly").drop("year", "month", "day")


def run_dates(feeds: Feeds) -> list[dt.date]:
    """Distinct run dates of both feeds, ascending (one small aggregate per feed)."""
    dates = set()
    for df in (feeds.products, feeds.quotes):
        dates.update(r[0] for r in df.select(run_date_col().alias("d")).distinct().collect())
    return sorted(dates)


_BACKFILL = "run_date date, products_valid bigint, products_rejected bigint, quotes_valid bigint, " \
            "quotes_rejected bigint, catalogue_size bigint"


def backfill_run_dates(lake: Lake, feeds: Feeds) -> DataFrame:
    """Refine every run date in ascending order against the loads up to it, resuming after a stop.

    All loads are merged into the catalogue table at once, which shows the products as
    of each date; ``catalogue_size`` is its size as of that date.  A date counts as finished once its
    outcome row is written to the ``backfill_status`` table, after all of its
    tables; a rerun skips finished dates and redoes an unfinished one.
    """
    spark = lake.spark
    open_dates = [d for d in run_dates(feeds) if not lake.has_partition(REFINED, "backfill_status", d)]
    if open_dates:
        sync_catalogue(lake, feeds, open_dates[-1])
    for d in open_dates:
        snapshot = read_catalogue(lake, d).count()
        counts = {r["table_name"]: r["rows_written"] for r in silver_refine(lake, feeds, d, from_catalogue=True).collect()}
        status = spark.createDataFrame([(d, counts["silver_products"], counts["reject_products"],
                                         counts["silver_quotes"], counts["reject_quotes"], snapshot)], _BACKFILL)
        lake.write_partition(status, REFINED, "backfill_status", d)
    return lake.read(REFINED, "backfill_status").drop("year", "month", "day")


# -- journal -----------------------------------------------------------------------------------------

JOBS = ("bronze_ingest", "silver_refine", "gold_publish")
JOURNAL_COUNTS = ("rows_read", "rows_filtered_out", "duplicates_removed", "rows_rejected", "rows_written")


def _journaled(lake: Lake, run_date: dt.date, job: str, run: Callable[[], dict[str, dict[str, int]]]) -> None:
    """Run one job for a run date and record its counts per item and its duration, replacing earlier entries."""
    began = time.monotonic()
    items = run()
    seconds = time.monotonic() - began
    rows = [(job, item, *(counts.get(c, 0) for c in JOURNAL_COUNTS), seconds) for item, counts in items.items()]
    entries = lake.spark.createDataFrame(
        rows, f"job string, item string, {', '.join(f'{c} bigint' for c in JOURNAL_COUNTS)}, seconds double")
    lake.write_partition(entries, REFINED, f"journal_{job}", run_date)


def journaled_refresh(lake: Lake, drops: dict[str, str], categories: Sequence[str], tracked: Sequence[str],
                      primary: Sequence[str], loaded_at: dt.datetime | None = None) -> DataFrame:
    """Land, refine and publish every delivered run date in order, keeping a journal; the journal read back.

    All dates are landed first and merged into the catalogue table at once,
    which shows the products as of each date, so no date deduplicates the
    earlier loads again.  The merge serves all dates and counts towards none,
    as does the one search of the loads for rows without a product id.
    """
    files = [(feed, path) for feed, folder in drops.items() for path in list_files(lake.spark, folder)]
    days = sorted({date_in_name(path) for _, path in files})
    for day in days:
        def land() -> dict[str, dict[str, int]]:
            own = [(feed, path) for feed, path in files if date_in_name(path) == day]
            landed = {r.feed: r.rows_written for r in bronze_ingest(lake, own, loaded_at=loaded_at).collect()}
            # Without its lines and their digest: the listed time alone tells the catalogue that a load was landed again.
            for feed, path in own:
                _list_landing(lake, day, (feed, base_name(path), *_size_and_time(lake, path), None, None))
            return {feed: dict.fromkeys(("rows_read", "rows_written"), landed.get(feed, 0)) for feed in drops}

        _journaled(lake, day, "bronze_ingest", land)

    raw = raw_feeds(lake, categories, tracked, primary)
    if days:
        sync_catalogue(lake, raw, days[-1], counted=False)
    # There is no catalogue as long as no products were delivered.
    merged = _catalogue_buckets(lake) is not None
    loose = checkpointed(loose_products(raw, days[-1])) if days and merged else None
    for day in days:
        def refine() -> dict[str, dict[str, int]]:
            silver_refine(lake, raw, day, from_catalogue=merged, loose=loose)
            counts: dict[str, dict[str, int]] = {feed: {} for feed in drops}
            for r in refined_table(lake, "load_audit", day).where("code IS NULL").collect():
                counts[r.feed]["rows_written" if r.measure == "rows_valid" else r.measure] = r.value
            return counts

        def publish() -> dict[str, dict[str, int]]:
            return {r.mart_name: dict.fromkeys(("rows_read", "rows_written"), r.rows_published)
                    for r in gold_publish(lake, day).collect()}

        _journaled(lake, day, "silver_refine", refine)
        _journaled(lake, day, "gold_publish", publish)
    journal = reduce(DataFrame.unionByName, [lake.read(REFINED, f"journal_{job}") for job in JOBS])
    return journal.select(run_date_col().alias("run_date"), "job", "item", *JOURNAL_COUNTS, "seconds")
