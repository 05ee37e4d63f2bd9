"""A hash tree over a dataset, with a proof for every row.

Rows are leaves; every 16 neighbours become one node, level by level, until a
group has one node left.  The groups' nodes are the leaves of one last tree,
whose top is the root of the dataset.

Builders take aligned runs of leaves, so that each builds whole subtrees, and
append nodes to their part of the log in the order in which these are complete:
a node follows its children at once.  Where a node stands in such a log follows
from the sizes of the subtrees before it, so a proof finds the siblings of a
leaf by calculation.  The tops of the builders' subtrees are the leaves of the
next builders; no builder, group or task ever holds a whole large group.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlake.operators.ranking import number_rows
from marketlake.sources.lake import checkpointed

FAN_OUT = 16
# Levels that one builder adds above its leaves, which are at most FAN_OUT ** LEVELS.
LEVELS = 3

# What stands before and after a node among its siblings, as joined digests.
_STEP = pa.struct([("before", pa.string()), ("after", pa.string())])
_STEPS = "array<struct<before: string, after: string>>"


def leaf_digest(*columns: str | Column) -> Column:
    """SHA-256 of a row's values: ``-`` for NULL, otherwise the length in UTF-8 bytes, a colon and the value."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]).cast("binary"), 256)


def combined(digests: Sequence[str]) -> str:
    """The digest of digests, each as lowercase hexadecimal text."""
    return hashlib.sha256("".join(digests).encode()).hexdigest()


def append_log(leaves: Sequence[str], levels: int) -> list[str]:
    """Digests of the leaves and of ``levels`` levels above them, in the order in which they are complete."""
    log: list[str] = []
    waiting: list[list[str]] = [[] for _ in range(levels + 1)]

    def complete(level: int, digest: str) -> None:
        log.append(digest)
        waiting[level].append(digest)
        if level < levels and len(waiting[level]) == FAN_OUT:
            close(level)

    def close(level: int) -> None:
        run, waiting[level] = waiting[level], []
        complete(level + 1, combined(run))

    for leaf in leaves:
        complete(0, leaf)
    for level in range(levels):
        if waiting[level]:
            close(level)
    return log


def places(leaves: int, levels: int) -> list[np.ndarray]:
    """Where a log of ``leaves`` leaves and ``levels`` levels above them holds the nodes of each level.

    By a node's last leaf, all nodes of its own level and below are complete
    that end there or earlier; of the levels above, those that end earlier.
    """
    found = []
    for level in range(levels + 1):
        last = np.minimum((np.arange(-(-leaves // FAN_OUT**level)) + 1) * FAN_OUT**level, leaves)
        at = np.full(len(last), -1)
        for height in range(levels + 1):
            seen, size = last - (height > level), FAN_OUT**height
            at += np.where(seen == leaves, -(-seen // size), seen // size)
        found.append(at)
    return found


def _levels(size: int, most: int) -> int:
    """Levels that a builder adds in a tree of ``size`` leaves: ``most``, unless one node is left before."""
    levels = 0
    while levels < most and size > 1:
        size, levels = -(-size // FAN_OUT), levels + 1
    return levels


def _build(leaves: DataFrame, most: int) -> DataFrame:
    """One row per builder with its log, from ``leaves``: ``tree, size, position`` (from 0), ``leaf`` and more columns."""
    more = [c for c in leaves.columns if c not in ("tree", "size", "position", "leaf")]
    runs = (leaves.groupBy("tree", "size", F.floor(F.col("position") / F.lit(FAN_OUT**most)).alias("block"))
            .agg(F.array_sort(F.collect_list(F.struct("position", "leaf", *more))).alias("rows"))
            .select("tree", "size", "block", F.col("rows.leaf").alias("log"), *[F.col(f"rows.{c}").alias(c) for c in more]))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            logs = [append_log(run.as_py(), _levels(size.as_py(), most)) for run, size in zip(batch.column("log"), batch.column("size"))]
            yield batch.set_column(batch.schema.get_field_index("log"), "log", pa.array(logs, pa.list_(pa.string())))

    return checkpointed(runs.mapInArrow(write, runs.schema))


def _grow(leaves: DataFrame, most: int) -> tuple[list[DataFrame], DataFrame]:
    """Logs of the builders at the leaves, of those above them and so on, and the last node of each tree."""
    logs, tops = [], None
    while True:
        logs.append(_build(leaves, most))
        ends = logs[-1].select("tree", F.ceil(F.col("size") / F.lit(FAN_OUT**most)).alias("size"), F.col("block").alias("position"),
                               F.element_at("log", -1).alias("leaf"))
        done = ends.where("size = 1").select("tree", F.col("leaf").alias("top"))
        tops = done if tops is None else tops.unionByName(done)
        leaves = ends.where("size > 1")
        if leaves.isEmpty():
            return logs, tops


def _siblings(log: Sequence[str], levels: int, leaves: int) -> Iterator[list[dict[str, str]]]:
    """For each leaf of a builder, what stands beside it and the nodes above it that the builder made."""
    nodes = [[log[at] for at in level.tolist()] for level in places(leaves, levels)]
    beside = [[{"before": "".join(row[i - i % FAN_OUT:i]), "after": "".join(row[i + 1:i - i % FAN_OUT + FAN_OUT])} for i in range(len(row))]
              for row in nodes[:levels]]
    for leaf in range(leaves):
        yield [row[leaf // FAN_OUT**level] for level, row in enumerate(beside)]


def _meet(logs: DataFrame, above: DataFrame) -> DataFrame:
    """Each builder's log with the steps from its last node to the root."""
    known = above.withColumnsRenamed({"tree": "_tree", "block": "_block"})
    return logs.join(known, F.col("tree").eqNullSafe(F.col("_tree")) & (F.col("block") == F.col("_block"))).drop("_tree", "_block")


def _steps(logs: list[DataFrame], above: DataFrame, most: int) -> DataFrame:
    """The logs at the leaves with the steps to the root, handed down from builder to builder.

    ``above`` has ``tree`` and the ``steps`` from that tree's last node on.
    """
    above = above.withColumn("block", F.lit(0).cast("long")).select("tree", "block", "steps")

    def hand_down(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                first = row["block"] * FAN_OUT**most
                count = min(FAN_OUT**most, row["size"] - first)
                steps = [own + row["steps"] for own in _siblings(row["log"], _levels(row["size"], most), count)]
                yield pa.RecordBatch.from_arrays([pa.array([row["tree"]] * count, pa.string()), pa.array(range(first, first + count), pa.int64()),
                                                  pa.array(steps, pa.list_(_STEP))], names=["tree", "block", "steps"])

    for own in reversed(logs[1:]):
        # Trees that end further down wait until their builder's turn comes.
        lower = above.join(own.select(F.col("tree").alias("_tree")).distinct(), F.col("tree").eqNullSafe(F.col("_tree")), "left_anti")
        above = checkpointed(_meet(own, above).select("tree", "size", "block", "log", "steps")
                             .mapInArrow(hand_down, f"tree string, block long, steps {_STEPS}").unionByName(lower))
    return _meet(logs[0], above)


def prove(rows: DataFrame, tree_col: str, id_col: str, leaf: Column, claimed: Column | None = None,
          levels: int = LEVELS) -> DataFrame:
    """The hash tree of ``rows`` and a proof for each of them.

    ``leaf`` is a row's digest.  Every value of ``tree_col``, NULL included,
    has a tree of its own with its leaves in order of id (then digest, so
    repeated ids are no trouble); these trees' ``subroot`` nodes, NULL's first,
    then in order of their UTF-8 bytes, lead to ``root``.  ``proof_sha256`` is
    the digest of all siblings from the leaf to the root.  ``folded_root`` is
    what these siblings make of the digest ``claimed``, or of the leaf itself where
    that is NULL, and ``verified`` says whether that is the root.  An empty
    table gives an empty result.  A builder adds ``levels`` levels to at most
    ``FAN_OUT ** levels`` leaves.
    """
    read = checkpointed(rows.select(F.col(tree_col).cast("string").alias("tree"), F.col(id_col).alias("id"), leaf.alias("leaf"),
                                    (leaf if claimed is None else F.coalesce(claimed, leaf)).alias("claimed")))
    leaves = number_rows(read, ["tree"], [F.col("id"), F.col("leaf"), F.col("claimed")], size_col="size")
    logs, subroots = _grow(leaves.withColumn("position", F.col("position") - 1), levels)
    subroots = checkpointed(subroots)
    order = number_rows(subroots, [], [F.col("tree")], size_col="size").select(
        F.lit("").alias("tree"), "size", (F.col("position") - 1).alias("position"), F.col("top").alias("leaf"), F.col("tree").alias("name"))
    upper, last = _grow(order, levels)
    top = last.first()
    root = top.top if top else ""
    start = rows.sparkSession.createDataFrame([("", [])], f"tree string, steps {_STEPS}")

    def name_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                steps = [own + row["steps"] for own in _siblings(row["log"], _levels(row["size"], levels), len(row["name"]))]
                yield pa.RecordBatch.from_arrays([pa.array(row["name"], pa.string()), pa.array(steps, pa.list_(_STEP))], names=["tree", "steps"])

    above = checkpointed(_steps(upper, start, levels).mapInArrow(name_trees, f"tree string, steps {_STEPS}"))

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, (log, size, claims, rest) in enumerate(zip(*(batch.column(c) for c in ("log", "size", "claimed", "steps")))):
                log, claims, rest, height = log.as_py(), claims.as_py(), rest.as_py(), _levels(size.as_py(), levels)
                upwards = "".join(s["before"] + s["after"] for s in rest)
                proofs, folded = [], []
                for digest, own in zip(claims, _siblings(log, height, len(claims))):
                    proofs.append(combined([*(s["before"] + s["after"] for s in own), upwards]))
                    for step in (*own, *rest):
                        digest = combined((step["before"], digest, step["after"]))
                    folded.append(digest)
                ids = batch.column("id").slice(i, 1).flatten()
                own = pa.array(log).take(pa.array(places(len(claims), height)[0]))
                yield pa.RecordBatch.from_arrays([batch.column("tree").take(pa.array([i] * len(ids))), ids, own, pa.array(proofs), pa.array(folded)],
                                                 names=["tree", "id", "leaf", "proof_sha256", "folded_root"])

    fields = [T.StructField("tree", T.StringType()), T.StructField("id", rows.schema[id_col].dataType),
              *[T.StructField(c, T.StringType()) for c in ("leaf", "proof_sha256", "folded_root")]]
    proved = _steps(logs, above, levels).mapInArrow(check, T.StructType(fields))
    named = subroots.select(F.col("tree").alias("_tree"), F.col("top").alias("subroot"))
    return (proved.join(named, F.col("tree").eqNullSafe(F.col("_tree")))
            .select(F.col("id").alias(id_col), "leaf", "subroot", F.lit(root).alias("root"), "proof_sha256", "folded_root",
                    (F.col("folded_root") == root).alias("verified")))
