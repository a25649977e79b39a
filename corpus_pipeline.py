"""From raw documents to packed training sequences.

Each stage takes (spark, docs, dataset folder) and returns a DataFrame; it is written
as Parquet and read again as the next stage's docs.  All but the last keep the
columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.llm import language, near_duplicates, packing, quality, secret_scan
from sightline.llm.queries import CONTEXT, tokenizer
from sightline.sources.parquet import stage
from sightline.sources.tables import read_table


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language can't be told: those without any letter."""
    model = language.learn(docs, F.col("text"), F.col("lang"), tokenizer("piece_bpe_32k.model"))
    predicted = docs.withColumn("__language", language.predict(spark, F.col("text"), model))
    return predicted.where(F.col("__language.language") != language.UNDETERMINED).drop("__language")


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    judged = quality.judge(docs, F.col("text"), F.col("source"), name="__quality")
    return judged.where("__quality.kept").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group: the one with the smallest id, of equal ids the first."""
    # Ids can be missing or repeated, so rows are told apart by a number.
    missing, doc_id = F.col("doc_id").isNull().alias("missing"), F.coalesce("doc_id", F.lit(0)).alias("doc_id")
    numbered = stage(docs.withColumn("__row", F.struct(missing, doc_id, F.monotonically_increasing_id().alias("number"))))
    groups = near_duplicates.near_duplicate_groups(numbered, "__row", F.col("text"), shingle_words=4, radius=4)
    kept = stage(groups.where(F.col("__row") == F.col("component_id")).select("__row"))
    return numbered.join(kept, "__row", "left_semi").select(*docs.columns)


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put a mark in place of every secret; no document is dropped."""
    clean = docs.withColumn("text", secret_scan.redact(F.col("text")))
    return clean.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of all documents, cut and packed into training sequences."""
    return packing.pack(docs, "doc_id", F.col("text"), tokenizer("byte_bpe_50k.json"), CONTEXT)


STAGES = [
    ("language identification", identify_language),
    ("quality rules", apply_quality_rules),
    ("near-duplicates", drop_near_duplicates),
    ("secrets", remove_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table of a dataset folder."""
    docs = read_table(spark, sf_dir, "documents")
    for _, step in STAGES:
        docs = stage(step(spark, docs, sf_dir))
    return docs
