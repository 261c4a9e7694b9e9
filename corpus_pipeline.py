"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the corpus tables.
All stages but the last are filters that preserve every input column, regardless of its name. Every stage
processes texts of any length without truncation and returns an empty result for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazecast.llm.decontamination import drop_contaminated
from hazecast.llm.language import fit_identifier
from hazecast.llm.packing import write_sequences
from hazecast.llm.quality import fit_classifier
from hazecast.llm.simhash import drop_near_duplicates
from hazecast.llm.tables import read_table
from hazecast.session import materialize, new_scratch_path


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents ranked below the quality threshold learned from ``labels``, scoring each text once.

    Null text is treated as empty. Tied texts, including duplicate rows, are kept or dropped together.
    """
    classifier, ranked_docs = fit_classifier(docs, read_table(spark, sf_dir, "labels"))
    return classifier.keep_ranked(docs, ranked_docs)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, have no letters, are gibberish, or are not in a language learned from ``docs``.

    Duplicate rows are kept or dropped together. A recognized text is kept even if two languages tie for it.
    """
    return fit_identifier(docs).keep(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the row with the smallest id in each near-duplicate cluster.

    Documents are linked when their SimHashes over four-word shingles are within Hamming distance 4.
    Null ids sort last and ties are broken by content. Duplicate rows collapse to one row, and all null
    and blank texts form a single cluster.
    """
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with ``benchmark``.

    Null and empty texts are kept. Duplicate rows are kept or dropped together.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(
    spark: SparkSession, docs: DataFrame, sf_dir: str, dest: str | None = None
) -> DataFrame:
    """Write sequences of at most 2,048 token ids to the new directory ``dest`` and return one row per piece.

    Null text yields only the end token, long texts are split into pieces, and duplicate rows are each packed.
    If ``dest`` is omitted, the sequences are written to the shared scratch directory.
    """
    return write_sequences(docs, dest or new_scratch_path(spark, "sequences")).select(
        F.inline("pieces")
    )


STAGES = [
    ("quality", keep_good_quality),
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", keep_uncontaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, dest: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, materializing each intermediate result as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage) = STAGES
    for _, stage in filter_stages:
        docs = materialize(stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir, dest)
