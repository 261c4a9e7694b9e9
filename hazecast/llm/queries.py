"""Predefined corpus queries. Each is ``query(spark, folder)`` over the tables in :mod:`hazecast.llm.tables`."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hazecast.llm.chat_digests import compute_conversation_digests
from hazecast.llm.chat_trees import format_trees
from hazecast.llm.collocations import count_phrases, score_phrases, top_collocations
from hazecast.llm.columns import sanitize_text, expand_struct
from hazecast.llm.decontamination import find_contamination
from hazecast.llm.embedding_dedup import find_near_duplicate_vectors
from hazecast.llm.html_text import extract_text
from hazecast.llm.language import fit_identifier
from hazecast.llm.line_dedup import drop_common_lines
from hazecast.llm.packing import build_piece_manifest
from hazecast.llm.quality import fit_classifier
from hazecast.llm.sharding import assign_shards, file_position, write_shards
from hazecast.llm.simhash import find_near_duplicates
from hazecast.llm.tables import read_table
from hazecast.llm.url_filter import ALLOW, BLOCK, Rule, filter_urls
from hazecast.session import new_scratch_path

URL_RULES = (
    Rule(ALLOW, "org", "/"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)
SHARDS = 24
SHARD_DIMENSIONS = ("lang", "source", "n_chars")


def _in_fold(fold: int, num_folds: int) -> Column:
    """Return whether the CRC32 of ``doc_id`` assigns a row to ``fold``. Null ids belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def chat_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Format conversations as prefix trees and compute a digest of each one as decoded from the trees' tokens."""
    return compute_conversation_digests(
        format_trees(read_table(spark, folder, "conversations"))
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality score and prediction, holding out a third of the labels from training."""
    held_out = _in_fold(1, 3)
    train_labels = read_table(spark, folder, "labels").filter(~held_out)
    classifier, ranked = fit_classifier(
        read_table(spark, folder, "documents"), train_labels
    )
    scored = expand_struct(ranked, classifier.verdict(F.col("strength")))
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", "predicted", "strength"
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarize the matching benchmark items."""
    contamination = find_contamination(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )
    return contamination.select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("bigint").alias("n_hit"),
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    return find_near_duplicates(read_table(spark, folder, "documents"))


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return the position of each document piece after packing into 2,048-token sequences."""
    return build_piece_manifest(read_table(spark, folder, "documents"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block each page's URL by rule, falling back to its similarity to URLs that match a rule."""
    classified = filter_urls(read_table(spark, folder, "pages"), URL_RULES)
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "block_chance"
    )


def hilbert_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Write the documents to 24 shards, clustered by language, source and length, and return a manifest."""
    docs = read_table(spark, folder, "documents").withColumn(
        "position", file_position()
    )
    sharded = assign_shards(
        docs, SHARD_DIMENSIONS, SHARDS, row_bytes="n_chars", position="position"
    ).drop("position")
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    return write_shards(sharded, new_scratch_path(spark, "shards")).select(
        "doc_id",
        (F.octet_length(text_bytes).cast("bigint") + 8).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "curve_index",
    )


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = read_table(spark, folder, "documents")
    held_out = _in_fold(2, 4)
    predictions = fit_identifier(docs.filter(~held_out)).identify(docs)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's same-label neighbor count at cosine similarity >= 0.98, its component and a keep flag."""
    return find_near_duplicate_vectors(read_table(spark, folder, "embeddings"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the visible text of each page, preserving block, list and table layout."""
    return extract_text(read_table(spark, folder, "pages")).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def common_line_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Drop lines found in ten or more documents; return per-document line counts and a hash of the remaining text."""
    cleaned = drop_common_lines(read_table(spark, folder, "documents"))
    return cleaned.select(
        "doc_id",
        "n_lines",
        "n_dropped",
        F.sha2(sanitize_text("text"), 256).alias("kept_sha256"),
    )


def best_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Return each language's top 2,000 collocations of two to four words that occur at least 30 times."""
    return top_collocations(
        score_phrases(count_phrases(read_table(spark, folder, "documents")))
    )
