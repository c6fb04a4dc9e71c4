"""Build packed training sequences from raw documents: filter, exact and fuzzy deduplication, PII redaction, packing.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All stages but the last
preserve the input schema. Null text is treated as empty and dropped by the first stage; nulls in other columns,
and extra columns, pass through. Duplicate rows are reduced to one. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.llm import exact_dedup, jaccard_join, jobs, pii, quality
from feedloom.runtime import materialize_to_scratch


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, are repetitive or do not match their declared language."""
    return quality.drop_low_quality(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by exact text, keeping the largest id."""
    return exact_dedup.drop_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (Jaccard similarity >= 0.8 on five-word shingles), keeping each cluster's smallest id."""
    return jaccard_join.drop_near_duplicates(
        docs, jaccard_join.SimilarityConfig(width=5, threshold=0.8)
    )


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with a placeholder for its type and recompute `n_chars`."""
    return pii.redact_personal_data(docs).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and assign each chunk a position in a training sequence."""
    return jobs.packing_manifest(docs)


STAGES = [
    ("quality_rules", keep_good_quality),
    ("exact_dedup", drop_exact_copies),
    ("ngram_jaccard_join", drop_near_copies),
    ("pii", redact),
    ("best_fit_packing", pack),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each result to shared scratch storage."""
    docs = jobs.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_to_scratch(stage(spark, docs, sf_dir))
    return docs
