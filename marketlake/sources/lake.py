"""The lake: partitioned Parquet tables under one root, registered in the Spark catalog.

Layout: ``<root>/<layer>/<table>/year=Y/month=M/day=D/part-*.parquet`` for
run-date partitioned layers (raw, refined) and ``<root>/gold/<mart>`` for the
published marts.  Writing a run date replaces exactly that partition's
directory, even when the new contents are empty, so reruns never append
duplicates and other run dates are untouched.  Raw tables are partitioned by the
delivered file as well, so several files of one run date stand side by side.
"""

from __future__ import annotations

import datetime as dt
import re
import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PARTITION_COLUMNS = ("year", "month", "day")
_IDENTIFIER = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def work_root(spark: SparkSession) -> str:
    """The shared folder the session names for checkpoints, where jobs may write working tables."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise ValueError("spark.checkpoint.dir is not set; name a shared folder for working tables")
    return root.rstrip("/")


def fresh_folder(spark: SparkSession, prefix: str) -> str:
    """A new, unused folder under the session's shared work root."""
    return f"{work_root(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def checkpointed(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into a Parquet table in the session's shared work folder and read it back.

    Used where one query reads the same refined rows along several branches:
    the deduplication shuffles run once instead of once per branch, a lost
    executor costs a re-read rather than a recomputation, and every branch
    still gets column pruning and filter pushdown on the written table.
    """
    target = fresh_folder(df.sparkSession, "marketlake-stage")
    df.write.mode("errorifexists").option("compression", "snappy").parquet(target)
    return df.sparkSession.read.parquet(target)


def partition_suffix(run_date: dt.date) -> str:
    return f"year={run_date.year}/month={run_date.month}/day={run_date.day}"


def hadoop_fs(spark: SparkSession, path: str):
    """The Hadoop file system serving ``path`` and the path object, for listings and existence checks."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = hadoop_fs(spark, path)
    return bool(fs.exists(p))


def list_files(spark: SparkSession, folder: str) -> list[str]:
    """Full paths of the entries directly inside ``folder`` (empty if it does not exist)."""
    fs, p = hadoop_fs(spark, folder)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().toString()) for s in fs.listStatus(p))


def _write_counted(df: DataFrame, target: str) -> int:
    """Overwrite ``target`` with ``df`` as Snappy Parquet; the rows written, counted during the write."""
    seen = Observation()
    (df.observe(seen, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").option("compression", "snappy")
     .parquet(target))
    return int(seen.get["rows"])


def _escaped(value: str) -> str:
    """A text as it stands in a partition folder's name."""
    return re.sub(r"""["#%'*/:=?\\\x7f{\[\]^\x00-\x1f]""", lambda m: f"%{ord(m[0]):02X}", value)


@dataclass(frozen=True)
class Lake:
    """Tables of one study under ``root``, registered in catalog database ``database``.

    ``location`` is where the database keeps tables of its own, if it has to be created.
    ``folders`` names the folder of a layer that doesn't lie under ``root``.
    """

    spark: SparkSession
    root: str
    database: str = "marketlake"
    location: str | None = None
    folders: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self):
        if not _IDENTIFIER.match(self.database):
            raise ValueError(f"invalid database name {self.database!r}")

    def ensure_database(self) -> None:
        """Create the catalog namespace if it does not exist."""
        place = f" LOCATION {_quoted(self.location)}" if self.location else ""
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}`{place}")

    def path(self, layer: str, table: str) -> str:
        return f"{self.folders.get(layer, f'{self.root.rstrip('/')}/{layer}').rstrip('/')}/{table}"

    def table(self, name: str) -> DataFrame:
        """A table of this lake by its catalog name."""
        return self.spark.table(f"`{self.database}`.`{name}`")

    def folder_of(self, name: str) -> str | None:
        """The folder of the layer that a catalog name's table lies in; None if there is no such table."""
        place = self._location(name)
        return place and place.rstrip("/").rsplit("/", 1)[0]

    def _location(self, name: str) -> str | None:
        if not self.spark.catalog.tableExists(f"{self.database}.{name}"):
            return None
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED `{self.database}`.`{name}`").where("col_name = 'Location'").collect()
        return rows[0].data_type if rows else None

    def _register(self, layer: str, table: str, written: DataFrame, partition: dict[str, int | str]) -> None:
        """Make the catalog name show what this lake holds, ``written`` having just been added.

        The table is created again if the name belongs to another lake or the
        written rows have a column it lacks; otherwise only the new partition
        is added.  Data files are never touched.
        """
        name, path = f"`{self.database}`.`{table}`", self.path(layer, table)
        self.ensure_database()
        fs, p = hadoop_fs(self.spark, path)
        own = self._location(table) == str(fs.makeQualified(p).toString())
        if own and set(written.columns) <= set(self.table(table).columns):
            if partition:
                values = ", ".join(f"`{k}` = {v}" if isinstance(v, int) else f"`{k}` = {_quoted(v)}" for k, v in partition.items())
                self.spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS PARTITION ({values})")
            self.spark.sql(f"REFRESH TABLE {name}")
            return
        known = self.table(table).schema.fields if own else self.read(layer, table).schema.fields
        fields = {f.name: f.dataType.simpleString() for f in [*known, *written.schema.fields] if f.name not in partition}
        fields |= {k: "int" if isinstance(v, int) else "string" for k, v in partition.items()}
        self.spark.sql(f"DROP TABLE IF EXISTS {name}")
        self.spark.sql(f"CREATE TABLE {name} ({', '.join(f'`{k}` {t}' for k, t in fields.items())}) USING parquet"
                       + (f" PARTITIONED BY ({', '.join(partition)})" if partition else "") + f" LOCATION {_quoted(path)}")
        if partition:
            self.spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")

    def write_partition(self, df: DataFrame, layer: str, table: str, run_date: dt.date,
                        source_file: str | None = None) -> int:
        """Replace the run date's partition of ``table`` with ``df`` and return its row count.

        Columns named ``year``, ``month`` or ``day`` are dropped: the partition
        path carries the run date.  With ``source_file``, the table is also
        partitioned by that column and only the file's rows are replaced.  An
        empty ``df`` still replaces the partition, leaving it empty.
        """
        partition: dict[str, int | str] = dict(zip(PARTITION_COLUMNS, (run_date.year, run_date.month, run_date.day)))
        target = f"{self.path(layer, table)}/{partition_suffix(run_date)}"
        if source_file is not None:
            partition["source_file"] = source_file
            target += f"/source_file={_escaped(source_file)}"
        df = df.drop(*partition)
        rows = _write_counted(df, target)
        self._register(layer, table, df, partition)
        return rows

    def read(self, layer: str, table: str, schema: T.StructType | None = None) -> DataFrame:
        """All partitions of a table, with every column any of them has, or with the declared ``schema``.

        With a declared schema, a table that nothing was written to yet has no rows.
        """
        if schema and not path_exists(self.spark, self.path(layer, table)):
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read.schema(schema) if schema else self.spark.read.option("mergeSchema", True)
        return reader.parquet(self.path(layer, table))

    def read_partition(self, layer: str, table: str, run_date: dt.date) -> DataFrame:
        """One run date's partition, listing no other."""
        path = self.path(layer, table)
        return self.spark.read.option("basePath", path).parquet(f"{path}/{partition_suffix(run_date)}")

    def has_partition(self, layer: str, table: str, run_date: dt.date, source_file: str | None = None) -> bool:
        """Whether the run date's partition, or one file's part of it, was completely written."""
        part = "" if source_file is None else f"/source_file={_escaped(source_file)}"
        return path_exists(self.spark, f"{self.path(layer, table)}/{partition_suffix(run_date)}{part}/_SUCCESS")

    def write_folder(self, df: DataFrame, layer: str, table: str, folder: str) -> int:
        """Write ``df`` beside the table's other folders, as its partition ``folder``, and return its row count."""
        return _write_counted(df, f"{self.path(layer, table)}/folder={folder}")

    def create_view(self, name: str, query: str) -> None:
        """Let a catalog name of this lake show what ``query`` finds whenever it is read."""
        self.ensure_database()
        if self._location(name):
            self.spark.sql(f"DROP TABLE `{self.database}`.`{name}`")
        self.spark.sql(f"CREATE OR REPLACE VIEW `{self.database}`.`{name}` AS {query}")

    def replace_table(self, df: DataFrame, layer: str, table: str) -> int:
        """Overwrite a whole table (used for marts) and return its row count."""
        rows = _write_counted(df, self.path(layer, table))
        self._register(layer, table, df, {})
        return rows


def _quoted(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
