"""The hash tree against one built level by level from lists."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from marketlake.llm import manifest


def _h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _value(v):
    return "-" if v is None else f"{len(str(v).encode())}:{v}"


def _tree(nodes):
    """The last node, and for each leaf the runs and its place in them on the way up."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, i in zip(paths, at):
            path.append((nodes[i // 16 * 16:i // 16 * 16 + 16], i % 16))
        nodes = [_h(*nodes[i:i + 16]) for i in range(0, len(nodes), 16)]
        at = [i // 16 for i in at]
    return nodes[0], paths


def _plain(rows):
    """Expected results of ``(id, source, text)`` rows whose claimed texts are lower-cased."""
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: sorted((i, _h(_value(i), _value(t)), _h(_value(i), _value(t and t.lower()))) for i, o, t in rows if o == s) for s in sources}
    tops = {s: _tree([leaf for _, leaf, _ in own]) for s, own in trees.items()}
    root, above = _tree([tops[s][0] for s in sources])
    found = set()
    for s, up in zip(sources, above):
        for (i, leaf, digest), path in zip(trees[s], tops[s][1]):
            siblings = []
            for run, at in path + up:
                siblings += run[:at] + run[at + 1:]
                digest = _h(*run[:at], digest, *run[at + 1:])
            found.add((i, leaf, tops[s][0], root, _h(*siblings), digest, digest == root))
    return found


@pytest.mark.parametrize("leaves, levels", [(1, 0), (1, 3), (2, 1), (16, 1), (17, 2), (255, 2), (257, 3), (4096, 3), (4000, 3)])
def test_nodes_stand_where_the_sizes_say(leaves, levels):
    names = [f"{i:064}" for i in range(leaves)]
    log = manifest.append_log(names, levels)
    row = names
    for at in manifest.places(leaves, levels):
        assert [log[i] for i in at] == row
        row = [_h(*row[i:i + 16]) for i in range(0, len(row), 16)]


@pytest.mark.parametrize("levels", [1, 3])
def test_proofs_equal_those_of_lists(spark, levels):
    """With one level a builder holds 16 leaves, so that builders stack up as they do over millions of rows."""
    texts = ["Ab", "ab", None, "", "É x", "Z" * 100_000]
    rows = [(i, "hot", texts[i % 5]) for i in range(700)] + [(i, None, "Q") for i in range(1000, 1017)]
    rows += [(i, f"s{i % 20}", texts[i % 6]) for i in range(2000, 2060)] + [(3000, "é", "Lone")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, source string, text string, root string").repartition(7)
    found = manifest.prove(docs, "source", "doc_id", manifest.leaf_digest("doc_id", "text"), manifest.leaf_digest("doc_id", F.lower("text")), levels)
    assert {tuple(r) for r in found.collect()} == _plain([(i, s, t) for i, s, t in rows])


def test_repeated_missing_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "a", "x"), (1, "a", "x"), (None, "a", None)], "doc_id long, source string, text string")
    found = manifest.prove(docs, "source", "doc_id", manifest.leaf_digest("doc_id", "text")).collect()
    assert len(found) == 3 and all(r.verified and r.root == r.subroot for r in found)
    assert {r.leaf for r in found} == {_h("1:1", "1:x"), _h("--")}
    assert manifest.prove(docs.limit(0), "source", "doc_id", manifest.leaf_digest("doc_id", "text")).count() == 0
