"""Prepares a text corpus for training: five stages from raw documents to token ids.

Low-quality documents go, one document of each group of near duplicates stays, personal
data is masked, sources are mixed to target weights, and the texts are encoded. Every
stage is written as Parquet before the next one reads it, so a stage that fails can be
run again by itself.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwise.llm.near_duplicates import near_duplicates
from slotwise.llm.personal_data import mask_personal_data
from slotwise.llm.pieces import encode_texts
from slotwise.llm.quality import quality_scores
from slotwise.llm.queries import KEEP_QUALITY, mixture_copies, tokenizer_model
from slotwise.session import materialize, shared_dir


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality model, learned from the labels table, rejects."""
    labels = spark.read.parquet(f"{sf_dir.rstrip('/')}/labels.parquet")
    rejected = quality_scores(docs, labels).where(F.col("score") < KEEP_QUALITY)
    return docs.join(rejected.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates.

    Of rows that repeat both id and text, one stays.
    """
    found = near_duplicates(docs).groupBy("doc_id").agg(F.min("kept").alias("kept"), F.count("*").alias("rows"))
    found = materialize(found.where("NOT kept OR rows > 1"))
    single = docs.join(found, "doc_id", "left_anti").select(docs.columns)
    repeated = found.where("kept AND doc_id IS NOT NULL")
    if repeated.isEmpty():
        return single
    return single.unionByName(docs.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"]))


def mask_private_details(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind and count the characters anew."""
    return mask_personal_data(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_to_target_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their weights."""
    copies = mixture_copies(docs).select("doc_id", "copies").dropDuplicates(["doc_id"])
    rows = docs.select(F.col("doc_id").alias("id"), F.struct("*").alias("row"))
    rows = rows.join(copies, F.col("id").eqNullSafe(F.col("doc_id")))
    return rows.select("row", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("row.*")


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document."""
    return encode_texts(docs, tokenizer_model())


STAGES = [
    ("quality", keep_good_documents),
    ("near duplicates", keep_one_of_near_duplicates),
    ("personal data", mask_private_details),
    ("mixture", mix_to_target_weights),
    ("token ids", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table; their outputs stay in the shared folder."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    folder = f"{shared_dir(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (name, stage) in enumerate(STAGES, 1):
        path = f"{folder}/{number}-{name.replace(' ', '-')}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
