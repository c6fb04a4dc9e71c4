"""Filter URLs against allowlists and blocklists of any size, stored as sorted, memory-mapped 64-bit digests.

Spark hashes the rules with xxHash, sorts them and writes them as Arrow files. Each executor fetches the files
once and memory-maps them, so its workers share one copy, only accessed pages use memory, and nothing is parsed
at startup. URLs are never shuffled: each batch's keys are hashed, looked up by vectorised binary search, and
compared with the stored strings, so a hash collision cannot change a verdict.

A rule consists of a host and a path prefix. Each host with rules also has an entry listing its prefix lengths.
A URL therefore needs one lookup per host label plus one per prefix length of each matching host, regardless of
how many rules that host has.
"""

import weakref
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import SparkContext, SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.llm import shared_files
from feedloom.llm.columns import unused_column_names, text_or_empty
from feedloom.runtime import scratch_folder
from feedloom.storage import filesystem

ALLOW, BLOCK = "allow", "block"

_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Must match the seed used by Spark's `xxhash64`.
_SEED = 42

_distributed_indexes: weakref.WeakKeyDictionary[SparkContext, set[str]] = (
    weakref.WeakKeyDictionary()
)


@dataclass(frozen=True)
class UrlIndex:
    """A persisted rule index, sharded by digest modulo `n_shards`. Empty shards have no file."""

    folder: str
    n_shards: int
    files: Mapping[int, str]

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "UrlIndex":
        """Open the index that `build_index` wrote to `path`. Its manifest has one row per file."""
        path = filesystem.qualify_path(spark, path)
        rows = spark.read.parquet(f"{path}/manifest").collect()
        return cls(
            f"{path}/arrays",
            rows[0].n_shards if rows else 1,
            {row.shard: row.file for row in rows},
        )


def build_index(
    rules: DataFrame, path: str | None = None, *, rules_per_file: int = 2_000_000
) -> UrlIndex:
    """Build an index of rules (`verdict`, `host`, `path`) in the new directory `path`, or in shared scratch space.

    Hosts are lowercased (ASCII only). A null path is treated as empty and matches every URL on its host;
    non-empty paths get a leading slash if it is missing. Rules whose host is missing or contains a slash are
    dropped. Rules are deduplicated, and `block` takes precedence on conflict. Raises `ValueError` for any
    verdict other than `allow` or `block`.
    """
    spark = rules.sparkSession
    path = filesystem.qualify_path(spark, path or scratch_folder(spark, "url-index"))
    n_rules, n_valid = rules.agg(
        F.count("*"), F.count_if(F.col("verdict").isin(ALLOW, BLOCK))
    ).first()
    if n_valid < n_rules:
        raise ValueError(
            f"{n_rules - n_valid} rule(s) have a verdict other than {ALLOW} or {BLOCK}."
        )
    n_shards = n_rules // rules_per_file + 1

    entries = _entries(rules).withColumn("digest", F.xxhash64("key"))
    sharded = entries.withColumn("shard", F.pmod("digest", F.lit(n_shards)).cast("int"))
    sorted_entries = sharded.repartitionById(n_shards, "shard").sortWithinPartitions(
        "digest"
    )
    manifest = sorted_entries.mapInArrow(
        lambda batches: _write_index_shards(batches, f"{path}/arrays"),
        "shard int, file string",
    )
    manifest.withColumn("n_shards", F.lit(n_shards)).write.parquet(f"{path}/manifest")
    return UrlIndex.open(spark, path)


def classify_urls(
    pages: DataFrame,
    index: UrlIndex,
    url_column: str = "url",
    *,
    default: str = ALLOW,
    max_index_bytes: int = 2**35,
) -> DataFrame:
    """Add each URL's `host` and `path`, the matching `rule` (host plus path prefix) and its `verdict`.

    A rule matches URLs on its host or any subdomain whose path starts with its prefix. The longest rule takes
    precedence, with ties broken by the longer host. If no rule matches, `rule` is null and the verdict is
    `default`. This includes null URLs and URLs without `://`, which get an empty host and path. URL length is
    not limited, duplicate rows are preserved, and empty input returns an empty DataFrame.

    The index is copied to local disk on every executor. Raises `ValueError` if it exceeds `max_index_bytes`.
    """
    if default not in (ALLOW, BLOCK):
        raise ValueError(f"The default must be {ALLOW} or {BLOCK}, not {default!r}.")
    _distribute_index(pages.sparkSession, index, max_index_bytes)
    files, n_shards = index.files, index.n_shards

    @F.arrow_udf("rule string, verdict string")
    def match_rules(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        shards = {
            shard_id: DigestArray.mapped(SparkFiles.get(name))
            for shard_id, name in files.items()
        }
        for hosts, paths in batches:
            yield _match_longest_rules(
                hosts.to_pylist(), paths.to_pylist(), shards, n_shards
            )

    (match_column,) = unused_column_names(pages, "decision")
    host, path = parse_host_and_path(text_or_empty(url_column))
    classified = pages.withColumns({"host": host, "path": path}).withColumn(
        match_column, match_rules("host", "path")
    )
    columns = {
        "rule": F.col(match_column).rule,
        "verdict": F.coalesce(F.col(match_column).verdict, F.lit(default)),
    }
    return classified.withColumns(columns).drop(match_column)


def parse_host_and_path(url: Column) -> tuple[Column, Column]:
    """Extract the lowercased host and the path from a URL.

    The host runs from the first `://` to the next `/`, `?` or `#`. The path excludes the query and fragment.
    """
    host, path = (
        F.regexp_extract(url, "://([^/?#]*)([^?#]*)", group) for group in (1, 2)
    )
    return _lower_ascii(host), path


class DigestArray:
    """Index entries (`digest`, `key`, `verdict`, `path_lengths`) sorted by digest."""

    def __init__(self, entries: pa.RecordBatch) -> None:
        self.entries = entries
        self._digests = entries["digest"].to_numpy()

    @classmethod
    def mapped(cls, path: str) -> "DigestArray":
        return cls(pa.ipc.open_file(pa.memory_map(path)).get_batch(0))

    def find(self, digests: np.ndarray, keys: pa.Array) -> np.ndarray:
        """Return the row index of each key, or -1 if absent. Hash collisions are resolved by a linear scan."""
        matched_rows = np.full(len(digests), -1)
        pending = np.arange(len(digests))
        rows = np.searchsorted(self._digests, digests)
        while len(pending):
            same_digest = (rows < len(self._digests)) & (
                self._digests.take(rows, mode="clip") == digests[pending]
            )
            pending = pending[same_digest]
            rows = rows[same_digest]
            same_key = pc.equal(
                self.entries["key"].take(rows), keys.take(pending)
            ).to_numpy(zero_copy_only=False)
            matched_rows[pending[same_key]] = rows[same_key]
            pending = pending[~same_key]
            rows = rows[~same_key] + 1
        return matched_rows


def _entries(rules: DataFrame) -> DataFrame:
    """Build one index entry per rule and per host.

    Keys are unambiguous because hosts contain no slash and non-empty paths start with one.
    """
    path = F.regexp_replace(text_or_empty("path"), r"\A(?=[^/])", "/")
    cleaned = rules.select(
        _lower_ascii(F.col("host")).alias("host"), path.alias("path"), "verdict"
    )
    cleaned = cleaned.where(F.col("host").rlike(r"\A[^/]+\z"))
    rule_entries = cleaned.select(F.concat("host", "path").alias("key"), "verdict")
    host_entries = cleaned.select(
        F.col("host").alias("key"), F.length("path").alias("path_length")
    )
    grouped = rule_entries.unionByName(host_entries, allowMissingColumns=True).groupBy(
        "key"
    )
    return grouped.agg(
        F.max("verdict").alias("verdict"),
        F.collect_set("path_length").alias("path_lengths"),
    )


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, _UPPER_CASE, _UPPER_CASE.lower())


def _write_index_shards(
    batches: Iterator[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    for shard_id, shard_batches in groupby(
        filter(len, batches), key=lambda batch: batch["shard"][0].as_py()
    ):
        entries = (
            pa.Table.from_batches(list(shard_batches))
            .drop_columns("shard")
            .combine_chunks()
        )
        name = shared_files.generate_unique_name("url-digests", ".arrow")
        with shared_files.create(folder, name) as file, pa.ipc.new_file(
            file, entries.schema
        ) as writer:
            writer.write_table(entries)
        yield pa.record_batch(
            {"shard": pa.array([shard_id], pa.int32()), "file": [name]}
        )


def _distribute_index(spark: SparkSession, index: UrlIndex, max_bytes: int) -> None:
    """Register the index files so that all executors, including those added later, fetch them from shared storage."""
    if (
        index.files
        and (size := filesystem.total_bytes(spark, index.folder)) > max_bytes
    ):
        raise ValueError(
            f"The index has {size} bytes; raise max_index_bytes if every executor's disk can hold it."
        )
    registered_files = _distributed_indexes.setdefault(spark.sparkContext, set())
    for name in set(index.files.values()) - registered_files:
        spark.sparkContext.addFile(shared_files.as_uri(f"{index.folder}/{name}"))
        registered_files.add(name)


def _match_longest_rules(
    hosts: list[str], paths: list[str], shards: Mapping[int, DigestArray], n_shards: int
) -> pa.Array:
    domains_by_host = _find_domains_with_rules(set(hosts), shards, n_shards)
    candidates = [
        (row, domain + path[:length])
        for row, (host, path) in enumerate(zip(hosts, paths, strict=True))
        for domain, prefix_lengths in domains_by_host.get(host, ())
        for length in prefix_lengths
        if length <= len(path)
    ]
    verdicts = _lookup_values(
        {rule for _, rule in candidates}, "verdict", shards, n_shards
    )
    best_rules: list[str | None] = [None] * len(hosts)
    for row, rule in candidates:
        if rule in verdicts and len(rule) > len(best_rules[row] or ""):
            best_rules[row] = rule
    columns = [
        pa.array(values, pa.string())
        for values in (best_rules, [verdicts.get(rule) for rule in best_rules])
    ]
    return pa.StructArray.from_arrays(columns, ["rule", "verdict"])


def _find_domains_with_rules(
    hosts: set[str], shards: Mapping[int, DigestArray], n_shards: int
) -> dict[str, list]:
    """Map each host to its domain suffixes that have rules, longest first, with their path prefix lengths.

    Each iteration strips the leftmost label to check the parent domain.
    """
    domains_by_host: dict[str, list] = {}
    candidates = {host: host for host in hosts if host}
    while candidates:
        prefix_lengths = _lookup_values(
            set(candidates.values()), "path_lengths", shards, n_shards
        )
        for host, domain in candidates.items():
            if prefix_lengths.get(domain):
                domains_by_host.setdefault(host, []).append(
                    (domain, prefix_lengths[domain])
                )
        candidates = {
            host: parent
            for host, domain in candidates.items()
            if (parent := domain.partition(".")[2])
        }
    return domains_by_host


def _lookup_values(
    lookup_keys: set[str], column: str, shards: Mapping[int, DigestArray], n_shards: int
) -> dict:
    """Map each key to its value in `column`, omitting missing keys and null values."""
    key_list = list(lookup_keys)
    hashes = (xxhash.xxh64_intdigest(key.encode(), _SEED) for key in key_list)
    keys = pa.array(key_list, pa.string())
    digests = np.fromiter(hashes, np.uint64, len(key_list)).view(np.int64)
    shard_ids, values = digests % n_shards, {}
    for shard_id in shards.keys() & set(shard_ids.tolist()):
        key_indices = np.flatnonzero(shard_ids == shard_id)
        rows = shards[shard_id].find(digests[key_indices], keys.take(key_indices))
        entries = (
            shards[shard_id]
            .entries.select(["key", column])
            .take(rows[rows >= 0])
            .drop_null()
        )
        values.update(
            zip(entries["key"].to_pylist(), entries[column].to_pylist(), strict=True)
        )
    return values
