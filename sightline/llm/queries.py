"""The text, page and vector operators applied to the tables of a dataset folder.

Each query takes (spark, dataset folder) and returns one row for each thing it
judged, with digests in place of long texts and token lists.  Tokenizer files are
read from the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.llm import (
    bpe_automaton,
    language,
    lexical_search,
    near_duplicates,
    nearest,
    packing,
    personal_data,
    quality,
    secret_scan,
    text_score,
    token_count,
)
from sightline.sources.tables import read_table

#: Longest training sequence, in tokens.
CONTEXT = 2048


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fold(count: int) -> Column:
    """Fold number of a document, by the CRC-32 of its id as text."""
    return F.crc32(F.col("doc_id").cast("string")) % count


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack all documents into training sequences; one row per piece."""
    documents = read_table(spark, sf_dir, "documents")
    pieces = packing.pack(documents, "doc_id", F.col("text"), tokenizer("byte_bpe_50k.json"), CONTEXT)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    vectors = read_table(spark, sf_dir, "embeddings")
    return nearest.nearest(vectors, "vec_id", "embedding", F.col("vec_id") % 20 == 0, k=20)


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token count of every document, and whether it exceeds the training context."""
    documents = read_table(spark, sf_dir, "documents")
    return documents.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        token_count.token_count(F.col("text"), tokenizer("word_bpe_49k.json")).alias("n_tokens"),
    ).withColumn("over_limit", F.col("n_tokens") > CONTEXT)


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality measures and verdict of every document, its source counting as its host."""
    documents = read_table(spark, sf_dir, "documents")
    judged = quality.judge(documents, F.col("text"), F.col("source"), ["doc_id"])
    return judged.select("doc_id", *(f"quality.{m}" for m in (*quality.MEASURES, "base_failed", "kept", "host_share")))


def document_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Log-probabilities of every document under models of nine tenths of them."""
    documents = read_table(spark, sf_dir, "documents")
    scored = text_score.score(documents, "doc_id", F.col("text"), fold(10) != 0)
    return scored.select("doc_id", (~F.col("trained")).alias("held_out"), *scored.columns[2:])


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of the labelled ones."""
    documents = read_table(spark, sf_dir, "documents")
    held_out = fold(4) == 2
    model = language.learn(documents.where(~held_out), F.col("text"), F.col("lang"), tokenizer("piece_bpe_32k.model"))
    predicted = documents.select(
        "doc_id", held_out.alias("held_out"), language.predict(spark, F.col("text"), model).alias("of")
    )
    return predicted.select("doc_id", "held_out", F.col("of.language").alias("lang_pred"), F.col("of.score").alias("score"))


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    documents = read_table(spark, sf_dir, "documents")
    groups = near_duplicates.near_duplicate_groups(documents, "doc_id", F.col("text"), shingle_words=4, radius=4)
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def listed(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    span = lambda x: F.concat_ws(":", x["kind"], x["start"].cast("string"), x["end"].cast("string"))
    return F.array_join(F.transform(spans, span), ",")


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Number and places of the secrets in every document."""
    documents = read_table(spark, sf_dir, "documents")
    found = documents.select("doc_id", secret_scan.find_secrets(F.col("text")).alias("found"))
    of_kind = lambda kind: F.size(F.filter("found", lambda x: x["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        *(of_kind(kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")),
        F.sha2(listed(F.filter("found", lambda x: x["kind"] != "novel")), 256).alias("base_sha256"),
        listed(F.col("found")).alias("spans"),
    )


def encoded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text that they decode to."""
    path = tokenizer("word_bpe_49k.json")
    documents = read_table(spark, sf_dir, "documents")
    encoded = bpe_automaton.encode(documents, "doc_id", F.col("text"), path)
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2(bpe_automaton.decode(F.col("ids"), path), 256).alias("decoded_sha256"),
    )


def matching_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 50 documents that share most with each benchmark item, by weighted terms."""
    documents, items = (read_table(spark, sf_dir, name) for name in ("documents", "benchmark"))
    return lexical_search.search(documents, "doc_id", F.col("text"), items, "item_id", F.col("text"), k=50)


def document_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Number and places of the addresses, card and phone numbers in every document."""
    documents = read_table(spark, sf_dir, "documents")
    field = personal_data.learn(documents, F.col("text"))
    found = documents.select("doc_id", personal_data.find_personal_data(spark, F.col("text"), field).alias("found"))
    found = found.withColumn("base", F.filter("found", lambda x: x["matched"]))
    of_kind = lambda kind: F.size(F.filter("base", lambda x: x["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        *(of_kind(kind).alias(f"n_{kind}") for kind in personal_data.KINDS),
        F.sha2(listed(F.col("base")), 256).alias("base_sha256"),
        listed(F.col("found")).alias("spans"),
    )
