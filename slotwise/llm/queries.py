"""Training-data operators applied to whole tables with production settings.

Each function takes the session and the folder that holds the Parquet tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwise.llm.centroids import cluster_vectors
from slotwise.llm.fill_in_middle import fill_in_middle, restored
from slotwise.llm.inner_products import largest_products
from slotwise.llm.language_model import score_texts
from slotwise.llm.main_text import extract_main_texts
from slotwise.llm.mixing import mix_sources
from slotwise.llm.near_duplicates import near_duplicates
from slotwise.llm.personal_data import find_personal_data
from slotwise.llm.pieces import encode_texts
from slotwise.llm.quality import quality_scores
from slotwise.llm.sharding import shard_documents
from slotwise.llm.similar_vectors import similar_vectors
from slotwise.llm.token_counts import count_tokens
from slotwise.session import materialize

#: Target weights of the training mixture; languages and sources not named weigh 1.
MIXTURE = {"domain": {"long": 3.0, "medium": 2.0}, "lang": {"en": 3.0}}
#: Lowest quality score of a document that is kept.
KEEP_QUALITY = 0.3


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's group of near-equal texts (five-word shingles, similarity 0.75)."""
    return near_duplicates(_table(spark, source_dir, "documents"))


def near_duplicate_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every vector's links with vectors of its label at a cosine of 0.93 or more."""
    return similar_vectors(_table(spark, source_dir, "embeddings"), cosine=0.93)


def largest_inner_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five largest inner products for every fiftieth vector, against all vectors."""
    vectors = _table(spark, source_dir, "embeddings")
    return largest_products(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def source_mixture(spark: SparkSession, source_dir: str) -> DataFrame:
    """How often each document enters a training mixture of domains, languages and sources."""
    return mixture_copies(_table(spark, source_dir, "documents"))


def mixture_copies(documents: DataFrame) -> DataFrame:
    """Copies of each used document; its domain is the length of its text, in words."""
    words = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(r"\S+"))
    narrow = materialize(documents.select("doc_id", "lang", "source", words.cast("bigint").alias("n_words")))
    domain = F.when(F.col("n_words") < 200, "short").when(F.col("n_words") < 1000, "medium").otherwise("long")
    return mix_sources(narrow.withColumn("domain", domain), ["domain", "lang", "source"], "n_words", weights=MIXTURE)


def sharded_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents dealt out to 24 shards of even size, equal texts together."""
    return shard_documents(_table(spark, source_dir, "documents"), shards=24)


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality of every document, learned from four fifths of the labels."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = _table(spark, source_dir, "labels").where(~held_out)
    scored = quality_scores(_table(spark, source_dir, "documents"), labels)
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= KEEP_QUALITY).cast("int").alias("predicted")
    )


def personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal data in every document, by fixed patterns and learned labels."""
    return find_personal_data(_table(spark, source_dir, "documents"))


def main_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main text of every page, without menus, adverts and other boilerplate."""
    return extract_main_texts(_table(spark, source_dir, "pages"))


def language_model_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Log-probability of every document under a model of six sevenths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    scored = score_texts(_table(spark, source_dir, "documents"), ~held_out)
    return scored.select(
        "doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def tokenizer_model(folder: str | None = None) -> bytes:
    """The SentencePiece model in a folder of tokenizer files (default: TOKENIZER_DIR)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def encoded_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document as SentencePiece ids, with a check that they decode to its text."""
    return encode_texts(_table(spark, source_dir, "documents"), tokenizer_model())


def fill_in_middle_examples(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document as a fill-in-the-middle example, with digests that prove it can be undone."""
    examples = fill_in_middle(_table(spark, source_dir, "documents"))
    return examples.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )


def token_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tokens of every document, and which documents exceed a context of 4,096."""
    return count_tokens(_table(spark, source_dir, "documents"), tokenizer_model())


def embedding_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every embedding's cluster among 16, after three rounds."""
    return cluster_vectors(_table(spark, source_dir, "embeddings"))
