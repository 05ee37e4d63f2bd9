"""Restored words, and scores of held-out texts."""

from __future__ import annotations

import random
import zlib

import pytest

from marketlake.llm import toxicity

SYLLABLES = ["the", "an", "er", "tion", "ing", "re", "ou", "st", "ble", "ha"]
INSULTS = ["blockhead", "nitwit", "scoundrel"]


@pytest.fixture(scope="module")
def texts():
    """Made-up texts for the test: prose of joined syllables, every third one with an insult or two."""
    rng = random.Random(5)

    def prose(n):
        return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(n)]

    made = []
    for i in range(600):
        words = prose(rng.randint(3, 80))
        for _ in range(rng.randint(1, 2) if i % 3 == 0 else 0):
            words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
        made.append((i, " ".join(words), int(i % 3 == 0)))
    return made


@pytest.fixture(scope="module")
def model(spark, texts):
    docs = spark.createDataFrame([(i, t, "x") for i, t, _ in texts], "doc_id long, text string, label string")
    odd = [(0, None), (99_999, 1), (5, 7)]
    labels = spark.createDataFrame([(i, y) for i, _, y in texts if i % 2] + odd, "doc_id long, toxic int")
    return toxicity.fit(docs, labels)


@pytest.mark.parametrize("written", ["nitwit", "Nitwit!!", "n1tw1t", "niiitwit", "n.i.t.w.i.t", "n1tw!t$$$", "nitw*t"])
def test_disguised_words_are_restored(model, written):
    assert toxicity.Restorer(model.prices).words(written.lower()) == ("nitwit",)


def test_spaced_out_letters_join_and_plain_words_stay(model):
    restorer = toxicity.Restorer(model.prices)
    assert zlib.crc32(b"nitwit") in restorer.cells("you n i t w i t here")
    for word in ("station", "thing", "2021", "été"):
        assert restorer.words(word) == (word,)


def test_held_out_texts_are_told_apart(spark, texts, model):
    # Made up for the test: the same insults in disguise.
    disguised = [(1000, "the ation blockhe4d hare"), (1001, "an n i t w i t er the"), (1002, "ing sc0undrel!! the")]
    odd = [(2000, None), (2001, ""), (2002, " \n"), (2003, "ouer thest " * 200_000), (2004, "x" * 300_000), (2004, "...")]
    rows = [(i, t, 0.5) for i, t, _ in texts] + [(i, t, None) for i, t in disguised + odd]
    scored = toxicity.score(spark.createDataFrame(rows, "doc_id long, text string, score double"), model).collect()
    assert len(scored) == len(rows)
    toxic = {r.doc_id for r in scored if r.score >= 0.7}
    assert toxic == {i for i, _, y in texts if y} | {i for i, _ in disguised}
    assert all(0 <= r.score <= 1 for r in scored)


def test_without_labels_or_texts(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, toxic int")
    assert toxicity.score(docs, toxicity.fit(docs, none)).first().score < 0.1
    assert toxicity.score(docs.limit(0), toxicity.fit(docs.limit(0), none)).count() == 0
