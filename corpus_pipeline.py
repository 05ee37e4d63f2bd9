"""From raw documents to packed training sequences, in stages that are each written and read again.

Each stage takes ``(spark, docs, tables)`` and keeps the columns of ``docs``;
the last one returns the packed pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlake.llm import exact, language, packing, quality, simhash
from marketlake.llm.queries import GOOD, SHINGLE_WORDS
from marketlake.sources.feeds import read_table
from marketlake.sources.lake import checkpointed


def good_quality(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents whose quality score reaches the threshold, learned from all labels."""
    model = quality.fit(docs, read_table(spark, tables, "labels"))
    return quality.score(docs, model, column="_good").where(f"_good >= {GOOD}").select(*docs.columns)


def known_language(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents near a language that the corpus knows; texts without a letter go."""
    judged = language.identify(docs, language.fit(docs), lang_col="_lang", score_col="_cosine", near_col="_near")
    return judged.where("_near").select(*docs.columns)


def first_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group of equal texts."""
    copies = exact.group_copies(docs).where("NOT kept").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def first_near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group of near duplicates."""
    groups = simhash.group_near(simhash.fingerprints(docs, SHINGLE_WORDS))
    return docs.join(groups.where("doc_id <> component_id").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The place of every remaining document's pieces in training sequences."""
    return packing.pack(packing.cut_pieces(docs, packing.read_vocabulary()))


STAGES = [("quality", good_quality), ("language", known_language), ("exact copies", first_copies),
          ("near copies", first_near_copies), ("packing", packed)]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages in order, from the table ``documents``; each result is written to the shared folder."""
    docs = read_table(spark, tables, "documents")
    for _, stage in STAGES:
        docs = checkpointed(stage(spark, docs, tables))
    return docs
