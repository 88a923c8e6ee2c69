"""Named queries that run each corpus operator with production settings on a full table in a dataset folder.

The folder contains ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality), ``embeddings``
(vec_id, embedding) and ``conversations`` (conv_id, turn, role, text), each stored as ``NAME.parquet``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, sha2

from roadflow.llm import recipe
from roadflow.llm.chat import format_chats
from roadflow.llm.exact_dedup import mark_exact_duplicates
from roadflow.llm.language_id import fit_language_model, identify_languages
from roadflow.llm.lm_scoring import cross_entropy_difference
from roadflow.llm.packing import pack
from roadflow.llm.quality import (
    compute_document_statistics,
    fit_quality_model,
    score_quality,
)
from roadflow.llm.quality_rules import apply_quality_rules
from roadflow.llm.simhash import cluster_near_duplicates
from roadflow.llm.substring_dedup import remove_repeated_passages
from roadflow.llm.top_k import quantize, top_k
from roadflow.session import stash


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a Parquet table from a dataset folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Map each document to the copy retained by exact deduplication, ignoring whitespace differences."""
    return mark_exact_duplicates(table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words used from each document when mixing sources to their target weights."""
    return recipe.plan_source_mix(table(spark, folder, "documents")).usage()


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove word 13-grams that occur in an earlier document, and hash the remaining text."""
    deduplicated_df = remove_repeated_passages(
        table(spark, folder, "documents"), window=13
    )
    return deduplicated_df.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Find the five nearest neighbours by inner product for every 50th embedding, excluding itself."""
    vectors_df = table(spark, folder, "embeddings").select(
        "vec_id", quantize(col("embedding"), 256).alias("vector")
    )
    return top_k(vectors_df.filter(col("vec_id") % 50 == 0), vectors_df, k=5).drop(
        "depth"
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all tokenized documents into training sequences, with a checksum for each chunk."""
    chunks_df = recipe.pieces(table(spark, folder, "documents"))
    return pack(
        chunks_df.withColumn("ids_crc32", crc32("ids")).drop("ids"),
        recipe.SEQUENCE_LENGTH,
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score the quality of every document, with a quarter of the labels held out of training."""
    is_held_out = _fold_id(4) == 2
    stats_df = stash(compute_document_statistics(table(spark, folder, "documents")))
    labels_df = (
        table(spark, folder, "labels")
        .filter(~is_held_out)
        .select("doc_id", col("quality").alias("label"))
    )
    scores_df = score_quality(stats_df, fit_quality_model(stats_df, labels_df))
    return scores_df.select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (col("score") >= 0.7).cast("int").alias("predicted"),
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate cluster."""
    return cluster_near_duplicates(
        table(spark, folder, "documents"), recipe.SHINGLE_WORDS, recipe.MAX_BIT_DISTANCE
    )


def target_likeness(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document by cross-entropy difference between the high-quality subset and the full corpus."""
    high_quality_df = table(spark, folder, "labels").filter(col("quality") == 1)
    return cross_entropy_difference(table(spark, folder, "documents"), high_quality_df)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of each document and its spans, with a fifth of the documents held out of training."""
    is_held_out = _fold_id(5) == 0
    documents_df = table(spark, folder, "documents")
    pred_df = identify_languages(
        documents_df, fit_language_model(documents_df.filter(~is_held_out))
    )
    return pred_df.select(
        "doc_id",
        is_held_out.alias("held_out"),
        col("lang").alias("lang_pred"),
        "score",
        "spans",
    )


def formatted_chats(spark: SparkSession, folder: str) -> DataFrame:
    """Format conversations with their training spans, skipping any that are a prefix of a longer conversation."""
    return format_chats(table(spark, folder, "conversations"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each document's quality counts and check them against the thresholds for its language and source."""
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    results_df = apply_quality_rules(table(spark, folder, "documents"))
    return results_df.select(
        "doc_id",
        *count_cols,
        "base_failed",
        "kept",
        array_join("outlying", ",").alias("outlying"),
    )


def _fold_id(n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % n_folds
