"""Exact copies, near documents and near vectors against brute force on small made-up rows."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from marketlake.llm import embeddings, exact, neighbours, simhash

DOCS = "doc_id long, text string, kept string, fingerprint string"


def _docs(spark, texts):
    """Documents with two columns whose names the results use too."""
    return spark.createDataFrame([(i, t, "x", "y") for i, t in texts], DOCS)


def test_fingerprints_of_joined_texts_follow_from_their_parts():
    rng = random.Random(1)
    text = bytes(rng.randrange(256) for _ in range(3 * exact.CHUNK + 17))
    for cut in (0, 1, exact.CHUNK, exact.CHUNK + 5, len(text)):
        left, right = text[:cut], text[cut:]
        assert exact.combine(exact.fingerprint(left), exact.fingerprint(right), len(right)) == exact.fingerprint(text)
    number = int.from_bytes(text[:50], "big")
    assert exact.fingerprint(text[:50])[0] == sum(
        b * pow(exact.BASES[0], 49 - i, exact.PRIMES[0]) for i, b in enumerate(text[:50])) % exact.PRIMES[0]
    assert number


@pytest.mark.parametrize("bits", [62, 2])
def test_equal_texts_form_groups_even_when_fingerprints_collide(spark, bits):
    long = "word " * 40_000
    texts = [(5, "a b"), (2, "a \t\n b"), (9, "a b "), (7, None), (8, ""), (1, long), (3, long + "x"), (4, long), (6, "\u00a0a b"),
             (10, "c"), (None, "c"), (11, "c"), (11, "c")]
    got = {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in exact.group_copies(_docs(spark, texts), bits=bits).collect()}
    assert got == {(5, 2, 2, False), (2, 2, 2, True), (9, 9, 1, True), (7, 7, 2, True), (8, 7, 2, False), (1, 1, 2, True),
                   (4, 1, 2, False), (3, 3, 1, True), (6, 6, 1, True), (10, 10, 4, True), (None, 10, 4, False),
                   (11, 10, 4, False)}


def test_digest_is_of_the_normalized_text(spark):
    row = exact.group_copies(_docs(spark, [(1, "é \r\n x")])).first()
    assert row.text_sha256 == hashlib.sha256("é x".encode()).hexdigest()


def test_simhash_is_the_majority_of_shingle_hashes():
    text = "The cat sat on the  mat\nthe cat sat on"
    words = text.lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]), 42) for i in range(len(words) - 2)]
    expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.simhash(text.encode(), 3) == expected
    assert simhash.simhash(b"One two", 3) == xxhash.xxh64_intdigest("one two", 42)
    assert simhash.simhash(None, 3) == simhash.simhash(b" \n", 3) == 0


@pytest.mark.parametrize("radius", [0, 1, 3, 5])
def test_bit_planes_find_the_same_links_as_counting_bits(radius):
    rng = np.random.default_rng(radius)
    base = rng.integers(0, 2**63, 12, dtype="u8")
    flips = np.array([np.bitwise_xor.reduce(np.uint64(1) << rng.integers(0, 64, k).astype("u8")) if k else np.uint64(0)
                      for k in rng.integers(0, 9, 300)], dtype="u8")
    prints = base[rng.integers(0, 12, 300)] ^ flips
    unit = np.sort(rng.integers(0, 4, 300))
    a, b = np.nonzero((np.bitwise_count(prints[:, None] ^ prints[None]) <= radius) & (unit[:, None] == unit[None]))
    expected = np.arange(300)
    neighbours.merge_links(expected, a, b)
    assert (simhash.near_labels(prints, unit, radius) == expected).all()


@pytest.mark.parametrize("block_rows", [8192, 4])
def test_near_fingerprints_are_grouped_over_chains(spark, block_rows):
    rng = random.Random(4)
    prints = []
    for start in range(0, 60, 6):
        value = rng.getrandbits(64)
        for i in range(6):
            prints.append((1000 - start - i, value))
            for bit in rng.sample(range(64), 3):
                value ^= 1 << bit
    prints += [(2000, prints[0][1]), (3, 0), (4, 0)]
    value = dict(prints)
    label = {i: i for i in value}
    for _ in value:
        for i in value:
            label[i] = min(label[j] for j in value if (value[i] ^ value[j]).bit_count() <= 3)
    signed = [(i, v - (1 << 64) if v >> 63 else v) for i, v in prints]
    rows = simhash.group_near(spark.createDataFrame(signed, "doc_id long, fingerprint long"), block_rows=block_rows).collect()
    assert {r.doc_id: r.component_id for r in rows} == label


def test_connected_groups_take_their_smallest_node(spark):
    chain = [(i, i + 1) for i in range(40, 60)] + [(7, 59), (100, 101), (5, 5)]
    rows = neighbours.connected(spark.createDataFrame(chain, "a long, b long")).collect()
    assert {r.node: r.component for r in rows} == {**{i: 7 for i in range(40, 61)}, 101: 100}


@pytest.mark.parametrize("block_rows", [4096, 8])
def test_vectors_link_by_exact_cosine(spark, block_rows):
    rng = np.random.default_rng(3)
    centre = rng.normal(size=(6, 10))
    x = centre[rng.integers(0, 6, 90)] + rng.normal(size=(90, 10)) * 0.25
    x[80:] = x[0]
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    label = np.arange(90)
    neighbours.merge_links(label, *np.nonzero(near))
    odd = [(200, None), (201, [0.0] * 10), (202, [float("nan")] * 10), (203, [None] + [1.0] * 9), (204, [float("inf")] + [1.0] * 9),
           (205, [1.0, 2.0]), (206, []), (207, (x[0] * 3).tolist())]
    rows = [(i, v.tolist(), 0) for i, v in enumerate(x)] + [(i, v, 0) for i, v in odd]
    got = {r.vec_id: r for r in embeddings.link_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>, n_links int"), block_rows=block_rows).collect()}
    scaled = near[0].astype(int)
    assert [got[i].n_links for i in range(90)] == (near.sum(axis=1) - 1 + scaled).tolist()
    assert [got[i].component_id for i in range(90)] == label.tolist()
    assert got[207].n_links == scaled.sum() and got[207].component_id == label[0]
    assert all(got[i].n_links == 0 and got[i].component_id == i and got[i].kept for i in range(200, 207))


def test_pairs_count_once_whatever_the_order_of_their_rows():
    rng = np.random.default_rng(8)
    centre = rng.normal(size=(5, 16))
    x = centre[rng.integers(0, 5, 60)] + rng.normal(size=(60, 16)) * 0.3
    codes = embeddings.bucket_codes(x / np.linalg.norm(x, axis=1, keepdims=True), 6, (16, 16)).reshape(60, -1)
    met = (codes[:, None, :, None] == codes[None, :, None, :]).any(axis=(2, 3))
    times = np.zeros((60, 60), dtype=int)
    for bucket in np.unique(codes):
        members = rng.permutation(np.flatnonzero((codes == bucket).any(axis=1)))
        i, j = np.triu_indices(len(members), 1)
        a, b = members[i], members[j]
        first = embeddings._first_meeting(codes, a, b, np.full(len(a), bucket))
        np.add.at(times, (np.minimum(a, b)[first], np.maximum(a, b)[first]), 1)
    assert (times == np.triu(met, 1)).all()


def test_pairs_just_above_the_threshold_are_found(spark):
    rng = np.random.default_rng(9)
    for length, pairs in ((64, 2000), (256, 400)):
        a, other = rng.normal(size=(2, pairs, length))
        a /= np.linalg.norm(a, axis=1, keepdims=True)
        other -= (other * a).sum(axis=1, keepdims=True) * a
        b = 0.901 * a + np.sqrt(1 - 0.901**2) * other / np.linalg.norm(other, axis=1, keepdims=True)
        rows = [(i, v.tolist()) for i, v in enumerate(np.concatenate([a, b]))]
        linked = embeddings.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
        assert linked.where("n_links = 1").count() >= 2 * (pairs - 1)


def test_chance_meetings_stay_level_as_vectors_grow():
    rng = np.random.default_rng(3)
    met = []
    for rows in (5_000, 80_000):
        plan = embeddings.search_plan(64, rows)
        _, members = np.unique(embeddings.bucket_codes(rng.normal(size=(rows, 64)), *plan), return_counts=True)
        met.append((members * (members - 1) / 2).sum() / rows)
    # Sixteen times the vectors, and with a fixed number of buckets sixteen times the pairs for each of them.
    assert met[1] < 3 * met[0]


@pytest.mark.parametrize("length, rows", [(2, 10**6), (8, 10**6), (64, 100), (64, 10**7), (256, 10**5)])
def test_near_vectors_share_a_bucket_at_any_size(length, rows):
    rng = np.random.default_rng(5)
    a, other = rng.normal(size=(2, 1000, length))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    other -= (other * a).sum(axis=1, keepdims=True) * a
    b = 0.9 * a + np.sqrt(1 - 0.9**2) * other / np.linalg.norm(other, axis=1, keepdims=True)
    left, right = (embeddings.bucket_codes(x, *embeddings.search_plan(length, rows)) for x in (a, b))
    assert (left[:, :, :, None] == right[:, :, None, :]).any(axis=(1, 2, 3)).mean() >= 0.998


def test_vectors_of_different_lengths_never_share_a_bucket():
    lowest = 0
    for length in range(1, 300):
        codes = embeddings.bucket_codes(np.eye(length)[:1], *embeddings.search_plan(length, 1000))
        assert codes.min() > lowest
        lowest = codes.max()


def test_a_full_table_of_repeated_fingerprints_changes_no_group(spark):
    docs = _docs(spark, [(i, f"text {i % 700 if i < 1400 else i}") for i in range(2000)])
    usual = exact.group_copies(docs).collect()
    assert sorted(exact.group_copies(docs, most_bits=64).collect()) == sorted(usual)
    assert sum(r.kept for r in usual) == 1300 and {r.group_size for r in usual} == {1, 2}


def test_few_single_texts_pass_the_table_at_any_size(spark):
    for repeated in (100, 40_000):
        keys = spark.range(repeated).select(F.expr("xxhash64(id) & 4611686018427387903").alias("fingerprint"))
        table = exact._bit_table(keys, exact.table_size(repeated))
        assert all(exact.passes(table, r.fingerprint) for r in keys.limit(500).collect())
        rng = random.Random(repeated)
        assert sum(exact.passes(table, rng.getrandbits(62)) for _ in range(4000)) < 4000 / 12


def test_empty_tables_give_empty_results(spark):
    docs = _docs(spark, [])
    assert exact.group_copies(docs).count() == 0
    assert simhash.group_near(simhash.fingerprints(docs, 3)).count() == 0
    assert embeddings.link_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
