"""URL filter: explicit host and path rules, and boosted trees over lexical features for all other URLs.

The trees are trained on labelled URLs.  Their features are the URL's length,
depth, digits, entropy and parameters, and how often labelled URLs with the
same host endings were to be blocked.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlake.llm.batches import with_columns
from marketlake.llm.boosting import BoostedTrees, fit_trees

# Labelled URLs that the trees are fitted on, about; the endings' statistics use all of them.
SAMPLE = 20_000
# Host endings share this many cells of the statistics.
CELLS = 4096


@dataclass(frozen=True)
class Rule:
    """``host/path`` with the verdict for that host, its subdomains, and paths that start like this one."""

    pattern: str
    verdict: str

    def fits(self, host: Column, path: Column) -> Column:
        name, slash, rest = self.pattern.partition("/")
        return ((host == name) | host.endswith("." + name)) & path.startswith(slash + rest)


def split_url(url: Column) -> tuple[Column, Column]:
    """Host with A-Z in lower case, and path; both empty for NULL or a URL without ``://``."""
    part = lambda group: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(part(1), capitals, capitals.lower()), part(2)


def apply_rules(urls: DataFrame, rules: Sequence[Rule], url_col: str = "url") -> DataFrame:
    """``urls`` with ``host``, ``path`` and the longest ``rule`` that fits (or NULL) with its ``ruled`` verdict.

    Rules are configuration: a list short enough to be part of the query.
    """
    host, path = split_url(F.col(url_col))
    out = urls.withColumns({"host": host, "path": path})
    fitting = [(r, r.fits(F.col("host"), F.col("path"))) for r in sorted(rules, key=lambda r: (-len(r.pattern), r.pattern))]
    nothing = F.lit(None).cast("string")
    return out.withColumns({
        "rule": F.coalesce(*[F.when(fits, F.lit(r.pattern)) for r, fits in fitting], nothing),
        "ruled": F.coalesce(*[F.when(fits, F.lit(r.verdict)) for r, fits in fitting], nothing)})


def ending_cells(host: Column) -> list[Column]:
    """Cells of the statistics for the host's last label and its last two."""
    return [F.pmod(F.xxhash64(F.substring_index(host, ".", -n), F.lit(n)), F.lit(CELLS)).cast("int") for n in (1, 2)]


def lexical(url: str, cells: Sequence[int], blocked: np.ndarray) -> list[float]:
    _, _, rest = url.partition("://")
    size = max(len(rest), 1)
    _, counts = np.unique(np.frombuffer(rest.encode(), dtype="u1"), return_counts=True)
    share = counts / max(counts.sum(), 1)
    place, _, query = rest.partition("?")
    host, _, path = place.partition("/")
    return [len(rest), path.count("/"), sum(map(str.isdigit, rest)) / size, float(-(share * np.log2(share)).sum()),
            query.count("=") + query.count("&"), len(host), host.count("."), host.count("-"),
            sum(map(str.isdigit, host)), *(blocked[c] for c in cells)]


@dataclass(frozen=True)
class UrlModel:
    blocked: np.ndarray
    trees: BoostedTrees

    def chance(self, urls: list[str | None], cells: np.ndarray) -> np.ndarray:
        rows = [lexical(u or "", c, self.blocked) for u, c in zip(urls, cells)]
        return self.trees.chance(np.array(rows).reshape(len(urls), -1)) if rows else np.zeros(0)


def fit(labelled: DataFrame, url_col: str = "url", label_col: str = "blocked") -> UrlModel:
    """Learn from URLs labelled true (block) or false (allow); NULL labels and URLs are ignored."""
    host, _ = split_url(F.col(url_col))
    rows = (labelled.where(F.col(url_col).isNotNull() & F.col(label_col).isNotNull())
            .select(F.col(url_col).alias("url"), F.col(label_col).cast("int").alias("label"), F.array(*ending_cells(host)).alias("cells")))
    sums = (rows.select(F.explode("cells").alias("cell"), "label").groupBy("cell")
            .agg(F.count(F.lit(1)).alias("n"), F.sum("label").alias("bad"))).toArrow()
    blocked = np.full(CELLS, 0.5)
    n, bad = (sums.column(c).to_numpy() for c in ("n", "bad"))
    blocked[sums.column("cell").to_numpy()] = (bad + 1) / (n + 2)
    share = min(1.0, 2 * SAMPLE / max(int(n.sum()), 1))
    sample = rows.where(F.pmod(F.xxhash64("url"), F.lit(1 << 30)) < share * (1 << 30)).limit(2 * SAMPLE).toArrow().sort_by("url")
    if not sample.num_rows:
        return UrlModel(blocked, fit_trees(np.zeros((1, 11)), np.zeros(1)))
    x = np.array([lexical(u, c, blocked) for u, c in zip(sample.column("url").to_pylist(), sample.column("cells").to_pylist())])
    return UrlModel(blocked, fit_trees(x, sample.column("label").to_numpy().astype("f8"), trees=30, depth=3))


def judge(urls: DataFrame, rules: Sequence[Rule], model: UrlModel, url_col: str = "url") -> DataFrame:
    """``urls`` with ``host, path, rule`` and ``verdict``: the longest fitting rule's, else the model's.

    A URL that is NULL or has no ``://`` has an empty host and path, and the
    model judges it like any other.
    """
    ruled = apply_rules(urls, rules, url_col).withColumn("_cells", F.array(*ending_cells(F.col("host"))))

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[list[pa.Array]]:
        for batch in batches:
            cells = np.array(batch.column("_cells").to_pylist()).reshape(-1, 2)
            bad = model.chance(batch.column(url_col).to_pylist(), cells) >= 0.5
            yield [pa.array(np.where(bad, "block", "allow").tolist(), pa.string())]

    judged = with_columns(ruled, compute, [T.StructField("_judged", T.StringType())])
    return (judged.withColumn("verdict", F.coalesce("ruled", "_judged"))
            .select(*[c for c in urls.columns if c not in ("host", "path", "rule", "verdict")], "host", "path", "rule", "verdict"))
