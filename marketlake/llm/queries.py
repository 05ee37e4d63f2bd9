"""Ready-made corpus queries: each applies one operator to its whole table.

The tables ``documents``, ``labels``, ``embeddings`` and ``pages`` are Parquet
tables in one folder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm import (chat, clusters, embeddings, exact, language, main_text, manifest, packing, quality, simhash,
                            subwords, toxicity, urls)
from marketlake.sources.feeds import read_table

GOOD = 0.3
TOXIC = 0.7
SHINGLE_WORDS = 3
RULES = (urls.Rule("net/", "block"), urls.Rule("example.net/en/", "allow"), urls.Rule("example.com/de/", "block"),
         urls.Rule("org/fr/", "allow"))


def _fold(folds: int) -> Column:
    """The part of a cross-validation that a document belongs to, by the checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds, F.lit(0))


def quality_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Quality score and prediction of every document; a fifth of the labels is held out."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    labels = read_table(spark, tables, "labels").where(_fold(5) != 0)
    scored = quality.score(docs, quality.fit(docs, labels))
    return scored.select("doc_id", (_fold(5) == 0).alias("held_out"), "score",
                         F.when(F.col("score") >= GOOD, 1).otherwise(0).alias("predicted"))


def exact_copies(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's group of equal texts and the copy that stays."""
    return exact.group_copies(read_table(spark, tables, "documents"))


def languages(spark: SparkSession, tables: str) -> DataFrame:
    """Predicted language of every document; a quarter of the known languages is held out."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text", "lang")
    model = language.fit(docs.where(_fold(4) != 2))
    return (language.identify(docs.select("doc_id", "text"), model)
            .select("doc_id", (_fold(4) == 2).alias("held_out"), "lang_pred", "score", "near"))


def near_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """Links, group and survivor of every embedding at cosine 0.9."""
    return embeddings.link_vectors(read_table(spark, tables, "embeddings"))


def near_documents(spark: SparkSession, tables: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    prints = simhash.fingerprints(read_table(spark, tables, "documents"), SHINGLE_WORDS)
    return (simhash.group_near(prints)
            .select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"))


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """Main text of every page."""
    pages = read_table(spark, tables, "pages").select("page_id", "url", "html")
    return (main_text.extract(pages, main_text.fit(pages))
            .select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars")))


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Place of every document's pieces in training sequences of 1,024 tokens."""
    return packing.pack(packing.cut_pieces(read_table(spark, tables, "documents"), packing.read_vocabulary()))


def chat_digests(conversations: DataFrame) -> DataFrame:
    """What the formatted training text of each conversation says when it is read back."""
    return chat.read_back(chat.format_conversations(conversations))


def subword_digests(spark: SparkSession, tables: str) -> DataFrame:
    """Number and digest of every document's subword ids, and the digest of the text decoded from them."""
    docs, model = read_table(spark, tables, "documents").select("doc_id", "text"), subwords.read_model()
    both = subwords.decode(subwords.encode(docs, model), model)
    return both.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                       F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
                       F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def url_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Verdict on every page's URL: a rule's, or that of trees trained on the URLs that the rules decide."""
    pages = read_table(spark, tables, "pages").select("page_id", "url")
    labelled = urls.apply_rules(pages, RULES).where("ruled IS NOT NULL")
    model = urls.fit(labelled.select("url", (F.col("ruled") == "block").alias("blocked")))
    return urls.judge(pages, RULES, model).select("page_id", "host", "path", "rule", "verdict")


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity score and prediction of every document; a third of the labels is held out."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    labels = read_table(spark, tables, "labels").where(_fold(3) != 1)
    return toxicity.score(docs, toxicity.fit(docs, labels)).select(
        "doc_id", (_fold(3) == 1).alias("held_out"), "score", F.when(F.col("score") >= TOXIC, 1).otherwise(0).alias("predicted"))


def document_proofs(documents: DataFrame) -> DataFrame:
    """The documents' hash tree, one subtree per source, and what it says of the texts that were received.

    ``received_text`` holds the texts to check; where it is NULL, the document's own text is checked.
    """
    own = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    received = F.when(F.col("received_text").isNotNull(), manifest.leaf_digest(*own, "received_text"))
    return manifest.prove(documents, "source", "doc_id", manifest.leaf_digest(*own, "text"), received)


def vector_clusters(spark: SparkSession, tables: str) -> DataFrame:
    """The embeddings of 64 numbers in 40 clusters after five rounds."""
    return clusters.cluster(read_table(spark, tables, "embeddings"), count=40, rounds=5, length=64, seed=2)
