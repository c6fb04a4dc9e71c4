"""Each operator applied to its whole table, in a folder that holds `documents.parquet` and `pages.parquet`."""

import os
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.llm import (
    exact_dedup,
    jaccard_join,
    packing,
    pii,
    quality,
    sentence_pieces,
    sharding,
    url_filter,
    warc,
)
from feedloom.llm.columns import text_or_empty
from feedloom.llm.tokenizing import tokenize_and_chunk
from feedloom.runtime import scratch_folder

TOKENIZER_SETTING = "TOKENIZER_DIR"

# Each rule is (verdict, host, path).
URL_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)
NEAR_DUPLICATE_SIMILARITY = jaccard_join.SimilarityConfig(width=4, threshold=0.85)
N_SHARDS = 8
SEQUENCE_LENGTH, END_OF_DOCUMENT = 4096, 1
WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify each page's URL using `URL_RULES`. URLs that match no rule are allowed."""
    rules = spark.createDataFrame(
        pa.table(list(zip(*URL_RULES, strict=True)), names=["verdict", "host", "path"])
    )
    classified = url_filter.classify_urls(
        read_table(spark, sf_dir, "pages"), url_filter.build_index(rules)
    )
    return classified.select("page_id", "host", "path", "rule", "verdict")


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's PII spans, plus counts and a digest of only the rule-based matches."""
    annotated = pii.find_personal_data(read_table(spark, sf_dir, "documents"))
    rule_spans = F.filter("spans", lambda span: span.by_rule)
    return annotated.select(
        "doc_id",
        *(
            pii.count_spans(rule_spans, kind).alias(f"n_{kind}")
            for kind in pii.SEED_KINDS
        ),
        F.sha2(pii.format_spans(rule_spans), 256).alias("base_sha256"),
        pii.format_spans(F.col("spans")).alias("spans"),
    )


def archived_pages(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to a WARC archive, then read it back and return the record metadata."""
    path = output_dir or scratch_folder(spark, "archive")
    warc.write_archive(read_table(spark, sf_dir, "pages"), path)
    records = warc.resolve_revisits(
        warc.read_records(spark, path).drop("url", "payload")
    )
    refers_to = F.col("original_page_id").alias("refers_to")
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", refers_to
    )


def shard_assignments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign documents to `N_SHARDS` shards with equal row counts, stratified by source."""
    text = text_or_empty("text")
    size = F.octet_length(text).cast("long") + 1
    checksum = F.crc32(text)
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "source", "text")
    sharded = sharding.assign_shards(docs, N_SHARDS, keys=["doc_id", checksum, size])
    return sharded.withColumns({"size": size, "text_crc32": checksum}).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
        "source",
    )


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each document's quality metrics and evaluate them against the corpus baselines for its language."""
    evaluated = quality.evaluate_quality(read_table(spark, sf_dir, "documents"))
    return evaluated.select(
        "doc_id",
        *quality.COUNT_COLUMNS,
        "base_failed",
        "kept",
        "char_distance",
        "word_distance",
        "reason",
    )


def piece_encodings(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document with the SentencePiece model and report whether its token ids decode back to the text."""
    docs = read_table(spark, sf_dir, "documents")
    encoded = sentence_pieces.encode(
        docs, _get_tokenizer_path(tokenizer_dir, PIECE_MODEL), verify=True
    )
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids", "round_trips"
    )


def exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Map each document to the canonical document retained among those with identical text."""
    marked = exact_dedup.mark_duplicates(
        read_table(spark, sf_dir, "documents").select("doc_id", "text")
    )
    return marked.select(
        "doc_id",
        *exact_dedup.DEDUP_COLUMNS,
        F.sha2(text_or_empty("text"), 256).alias("text_sha256"),
    )


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group documents into connected components of near-duplicates, as defined by `NEAR_DUPLICATE_SIMILARITY`."""
    grouped = jaccard_join.group_near_duplicates(
        read_table(spark, sf_dir, "documents"), NEAR_DUPLICATE_SIMILARITY
    )
    return grouped.select("doc_id", "n_shingles", "component_id", "component_size")


def packed_pieces(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize all documents and pack them into sequences of `SEQUENCE_LENGTH` tokens."""
    return packing_manifest(read_table(spark, sf_dir, "documents"), tokenizer_dir)


def packing_manifest(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return the sequence and offset of each document piece, with a checksum of its packed token ids."""
    pieces = tokenize_and_chunk(
        docs,
        _get_tokenizer_path(tokenizer_dir, WORD_TOKENIZER),
        SEQUENCE_LENGTH,
        END_OF_DOCUMENT,
    )
    packed = packing.pack_pieces(
        pieces, SEQUENCE_LENGTH, keys=["doc_id", "piece", F.crc32("ids")]
    )
    return packed.withColumn("ids", F.crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )


def _get_tokenizer_path(tokenizer_dir: str | None, filename: str) -> str:
    if not (tokenizer_dir := tokenizer_dir or os.environ.get(TOKENIZER_SETTING)):
        raise ValueError(
            f"Pass the folder that holds {filename}, or name it in {TOKENIZER_SETTING}."
        )
    return str(Path(tokenizer_dir) / filename)
