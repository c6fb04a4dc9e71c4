import zlib
from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

from feedloom.duckdb_sql import build_query
from feedloom.llm import jobs, packing, sharding
from feedloom.llm.identifiers import SEED_KINDS, find_seed_spans
from tests.compare import assert_same_rows


@pytest.mark.parametrize(
    "job", [jobs.url_verdicts, jobs.exact_duplicates, jobs.archived_pages]
)
def test_job_matches_duckdb_query(spark, sample_dir, job):
    connection = duckdb.connect()
    for name in ("documents", "pages"):
        connection.read_parquet(f"{sample_dir}/{name}.parquet").create_view(name)
    result_df = job(spark, sample_dir)
    expected = connection.sql(build_query(job.__name__))
    assert result_df.columns == expected.columns
    assert_same_rows(result_df, expected.fetchall())


def test_pii_job_reports_only_seed_spans_without_learnable_contexts(
    spark, sample_dir, documents
):
    expected = {row.doc_id: find_seed_spans(row.text) for row in documents.collect()}
    rows = jobs.personal_data(spark, sample_dir).collect()
    assert len(rows) == len(expected)
    for row in rows:
        assert row.spans == ",".join(
            f"{kind}:{start}:{end}" for start, end, kind in expected[row.doc_id]
        )
        assert [row[f"n_{kind}"] for kind in SEED_KINDS] == [
            row.spans.count(kind) for kind in SEED_KINDS
        ]


@pytest.mark.parametrize(
    ("job", "module", "operator", "payload"),
    [
        (jobs.shard_assignments, sharding, "assign_shards", "text"),
        (jobs.packed_pieces, packing, "pack_pieces", "ids"),
    ],
)
def test_checksums_are_computed_from_operator_output(
    spark, tmp_path, monkeypatch, job, module, operator, payload
):
    original_operator = getattr(module, operator)

    def run_and_corrupt_payload(df, *args, **kwargs):
        """Run the operator, then overwrite its payload column to simulate corruption."""
        result_df = original_operator(df, *args, **kwargs)
        assert payload in result_df.columns
        return result_df.withColumn(payload, F.lit("damaged"))

    monkeypatch.setattr(module, operator, run_and_corrupt_payload)
    docs_df = spark.createDataFrame(
        [(1, "one two", "web"), (2, "three", "web")], ["doc_id", "text", "source"]
    )
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    assert [row[f"{payload}_crc32"] for row in job(spark, str(tmp_path)).collect()] == [
        zlib.crc32(b"damaged")
    ] * 2


def test_sample_is_split_into_equal_shards(spark, sample_dir, documents):
    rows = jobs.shard_assignments(spark, sample_dir).collect()
    encoded = ((row.doc_id, row.text.encode()) for row in documents.collect())
    assert sorted(row[:3] for row in rows) == sorted(
        (n, len(text) + 1, zlib.crc32(text)) for n, text in encoded
    )
    assert Counter(row.shard for row in rows) == dict.fromkeys(
        range(jobs.N_SHARDS), len(rows) // jobs.N_SHARDS
    )
