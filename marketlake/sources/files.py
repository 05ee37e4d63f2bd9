"""File sources and sinks: delivered CSV, Parquet exports and CSV exports."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlake.sources.lake import PARTITION_COLUMNS, checkpointed, partition_suffix

_DATE_IN_NAME = re.compile(r"(\d{4})(\d{2})(\d{2})")


def has_odd_quotes(line: str) -> Column:
    """Whether a line has an odd number of quotes, as one has in which a field begins or ends that spans lines."""
    return (F.length(line) - F.length(F.replace(F.col(line), F.lit('"'), F.lit("")))) % 2 == 1


def has_line_breaks(spark: SparkSession, path: str) -> bool:
    """Whether a quoted field may run over the end of a line: some line then has an odd number of quotes."""
    return not spark.read.text(path).where(has_odd_quotes("value")).isEmpty()


def _with_ends(rows: DataFrame, group: list[str], order: str) -> DataFrame:
    """Whether a quoted field is open after each row, if it was closed or open before the group's first row.

    ``closed`` and ``open`` say the same of the row alone.  A row may keep the
    state, turn it round, or set it whatever it was; so the state follows from
    the last row that set it and the turns since.
    """
    so_far = Window.partitionBy(*group).orderBy(order)
    turns = F.sum((F.col("closed") & ~F.col("open")).cast("int")).over(so_far)
    last = F.last(F.when(F.col("closed") == F.col("open"), F.struct("closed", "turns")), ignorenulls=True).over(so_far)
    rows = rows.withColumn("turns", turns).withColumn("last", last)
    since = F.col("last.closed").cast("int") + F.col("turns") - F.col("last.turns")
    return rows.withColumns({name: F.coalesce(since, F.lit(begun) + F.col("turns")) % 2 == 1
                             for name, begun in (("after_closed", 0), ("after_open", 1))}).drop("turns", "last")


def whole_records(spark: SparkSession, path: str) -> DataFrame:
    """The records of CSV files whose fields may span lines: ``file``, ``block``, ``record`` (numbered from 1) and ``value``.

    Tasks share a file.  Each finds out for its block of lines which of them
    start a record, once for the case that the block starts inside a quoted
    field and once for the other; which case holds follows from the blocks
    before.  Lines of a record are joined even where blocks meet.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(
        "value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("line"))
    # Doubled quotes are text.  Another quote opens a field only right after a comma or at the start.
    parts = F.split(F.concat(F.lit(","), F.replace("value", F.lit('""'), F.lit(""))), '"')
    quotes = F.slice(parts, F.lit(1), F.size(parts) - 1)
    after = lambda opened: F.aggregate(quotes, F.lit(opened), lambda o, text: ~o & text.endswith(","))
    lines = _with_ends(lines.withColumns({"closed": after(False), "open": after(True)}), ["file", "block"], "line")
    in_block = Window.partitionBy("file", "block").orderBy("line")
    for case, begun in (("closed", False), ("open", True)):
        inside = F.lag(f"after_{case}", 1, begun).over(in_block)
        lines = lines.withColumn(f"inside_{case}", inside).withColumn(f"records_{case}", F.count_if(~F.col(f"inside_{case}")).over(in_block))
    lines = checkpointed(lines.select("file", "block", "line", "value", "after_closed", "after_open", "records_closed", "records_open"))
    blocks = lines.groupBy("file", "block").agg(
        F.max_by("after_closed", "line").alias("closed"), F.max_by("after_open", "line").alias("open"),
        F.max("records_closed").alias("most_closed"), F.max("records_open").alias("most_open"))
    in_file = Window.partitionBy("file").orderBy("block")
    blocks = _with_ends(blocks, ["file"], "block").withColumn("inside", F.lag("after_closed", 1, False).over(in_file))
    blocks = blocks.withColumn("most", F.when(F.col("inside"), F.col("most_open")).otherwise(F.col("most_closed")))
    earlier = F.last(F.when(F.col("most") > 0, F.struct("block", F.col("most").alias("record"))), ignorenulls=True)
    blocks = blocks.select("file", "block", "inside", earlier.over(in_file.rowsBetween(Window.unboundedPreceding, -1)).alias("earlier"))
    number = F.when(F.col("inside"), F.col("records_open")).otherwise(F.col("records_closed"))
    owner = F.when(number > 0, F.struct("block", number.alias("record"))).otherwise(F.col("earlier"))
    joined = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("block", "line", "value"))), lambda v: v["value"]), "\n")
    return (lines.join(blocks, ["file", "block"]).select("file", owner.alias("owner"), "block", "line", "value")
            .groupBy("file", "owner").agg(joined.alias("value"))
            .select("file", "owner.*", F.regexp_replace(F.regexp_replace("value", "\r\n", "\n"), r"\r\z", "").alias("value")))


def read_delivery(spark: SparkSession, path: str, line_breaks: bool | None = None, empty: str = "") -> DataFrame:
    """Read a headered CSV delivery, a file or a folder of part files, with every column as text under its header name.

    Quoted fields may hold commas, quotes (doubled) and line breaks.  Tasks
    share a file either way: one that may have line breaks in its fields is
    first cut into whole records.  With ``line_breaks`` False the file isn't
    searched for such fields; with True, one task parses each file, which
    suits many small ones.  An empty field is NULL; so is a quoted empty text,
    unless ``empty`` names what to read it as.
    """
    options = {"escape": '"', "maxCharsPerColumn": "-1", "emptyValue": empty}
    plain = spark.read.options(header=True, multiLine=line_breaks is not False, **options).csv(path)
    if line_breaks is not None:
        return plain
    if not has_line_breaks(spark, path):
        return read_delivery(spark, path, False, empty)
    records = whole_records(spark, path).where("value <> '' AND NOT (block = 0 AND record = 1)")
    schema = ", ".join(f"`{c.replace('`', '``')}` string" for c in plain.columns)
    return records.select(F.from_csv("value", schema, options).alias("row")).select("row.*")


def base_name(path: str) -> str:
    return path.rstrip("/").rsplit("/", 1)[-1]


def date_in_name(path: str) -> dt.date:
    """The ``YYYYMMDD`` date in a delivery's file name."""
    m = _DATE_IN_NAME.search(base_name(path))
    if not m:
        raise ValueError(f"no YYYYMMDD date in file name {base_name(path)!r}")
    return dt.date(int(m.group(1)), int(m.group(2)), int(m.group(3)))


def with_lineage(df: DataFrame, run_date: dt.date, loaded_at: dt.datetime, source_file: str | Column) -> DataFrame:
    """Stamp the load: run-date ``year, month, day`` (replacing source columns of those names),
    the load time (UTC unless it names another zone) and the delivered file's base name."""
    loaded_at = loaded_at if loaded_at.tzinfo else loaded_at.replace(tzinfo=dt.timezone.utc)
    src = F.lit(source_file) if isinstance(source_file, str) else source_file
    return df.drop(*PARTITION_COLUMNS).withColumns({
        "year": F.lit(run_date.year).cast("int"),
        "month": F.lit(run_date.month).cast("int"),
        "day": F.lit(run_date.day).cast("int"),
        "ingestion_ts": F.lit(loaded_at).cast("timestamp"),
        "source_file": src,
    })


def export_parquet(df: DataFrame, target: str, run_date: dt.date, mode: str = "append") -> DataFrame:
    """Write ``df`` as Snappy Parquet partitioned by the run date; return that partition read back.

    ``overwrite`` replaces only the run date's partition, ``append`` adds files to it.
    """
    if mode not in ("append", "overwrite"):
        raise ValueError(f"mode must be 'append' or 'overwrite', got {mode!r}")
    stamped = df.drop(*PARTITION_COLUMNS).withColumns({
        "year": F.lit(run_date.year).cast("int"),
        "month": F.lit(run_date.month).cast("int"),
        "day": F.lit(run_date.day).cast("int"),
    })
    # Written into the partition's own folder, so that even no rows replace the earlier ones.
    (stamped.drop(*PARTITION_COLUMNS).write.mode(mode).option("compression", "snappy")
     .parquet(f"{target}/{partition_suffix(run_date)}"))
    spark = df.sparkSession
    back = spark.read.parquet(target)
    return back.where((F.col("year") == run_date.year) & (F.col("month") == run_date.month)
                      & (F.col("day") == run_date.day)).select(*stamped.columns)


def plain_decimal_text(c: Column) -> Column:
    """A double as plain decimal text with all digits needed to read it back exactly; NULL stays NULL.

    Spark prints large and small doubles in scientific notation; here the
    point moves to its place and zeros fill the gap.
    """
    text = c.cast("string")
    part = lambda group: F.regexp_extract(text, r"^-?([0-9]+)\.([0-9]+)E(-?[0-9]+)$", group)
    digits = F.concat(part(1), part(2))
    point = F.length(part(1)) + F.coalesce(part(3).try_cast("int"), F.lit(0))
    moved = (F.when(point <= 0, F.concat(F.lit("0."), F.repeat(F.lit("0"), -point), digits))
             .when(point >= F.length(digits), F.concat(digits, F.repeat(F.lit("0"), point - F.length(digits))))
             .otherwise(F.concat(F.substring(digits, F.lit(1), point), F.lit("."), F.substring(digits, point + 1, F.length(digits)))))
    plain = F.when(text.contains("E"), F.concat(F.when(text.startswith("-"), "-").otherwise(""), moved)).otherwise(text)
    return F.regexp_replace(F.regexp_replace(plain, r"(\.[0-9]*?)0+$", "$1"), r"\.$", "")


def export_csv(df: DataFrame, target: str) -> None:
    """Write headered CSV files: doubles as plain decimal text, NULL as an empty field, text with all its spaces."""
    out = df.select(*[plain_decimal_text(F.col(f.name)).alias(f.name) if isinstance(f.dataType, T.DoubleType)
                      else F.col(f.name) for f in df.schema.fields])
    (out.write.mode("overwrite").option("header", True).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(target))


def read_csv_export(spark: SparkSession, target: str, schema: T.StructType) -> DataFrame:
    """Read an export back: columns found by their header names and cast to the given types."""
    empty = "\x01"
    text = read_delivery(spark, target, empty=empty)
    return text.select(*[F.when(F.col(f.name) == empty, "").otherwise(F.col(f.name)).cast(f.dataType).alias(f.name)
                         for f in schema.fields])
