"""Exact Jaccard similarity self-join on word shingles, using prefix filtering with multiple global orderings.

Similar sets share a prefix token under any token ordering (Rong et al., "Efficient and Scalable
Processing of String Similarity Join", 2013). The first ordering co-locates candidates across the cluster.
They must then pass the prefix filter for every ordering before their full sets are compared.

1. The first pass counts repeated shingles, so that the orderings can rank boilerplate last.
2. The second computes an extended prefix for each text, about a third of which a similar text must share. Texts
   with too many tokens unique to their prefix are pruned. This removes most texts, even those sharing a passage.
3. The remaining texts are shuffled, with their full sets, into bounded blocks, each keyed by a pivot text that
   shares a prefix token with its members. Each block is joined within one task.
4. If texts in different blocks share a token and are not yet known to be connected, one is sent to probe the
   other's block as a visitor. This covers every remaining candidate, so there are no false negatives.

Candidate pairs are never materialized as rows. A cluster of n near-duplicates takes about n comparisons; only
texts that nearly match many others without meeting the threshold are compared with all of them.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedloom.llm import bloom, jaccard_blocks
from feedloom.llm.batches import (
    array_from_bytes,
    slice_batches,
    build_list_array,
    sizes_to_offsets,
)
from feedloom.llm.columns import unused_column_names, text_digest, text_or_empty
from feedloom.llm.sharing import Shared
from feedloom.llm.shingles import PrefixFilter, shingle_sets
from feedloom.operators.components import find_connected_components
from feedloom.operators.dedupe import keep_first
from feedloom.operators.joins import lookup
from feedloom.runtime import materialize, shuffle_partitions, materialize_to_scratch

_BATCH_BYTES = 2**20
_TOKENS_PER_BATCH = 4_000_000
# Size limit of the token frequency table (one byte per cell), and the minimum number of cells per stored token.
_MOST_CELLS, _CELLS_PER_COMMON_TOKEN = 2**24, 16


@dataclass(frozen=True)
class SimilarityConfig:
    """Join settings. Texts match if their `width`-word shingle sets have a Jaccard similarity of at least `threshold`.

    The other fields affect only performance. A block holds about `block_texts` texts or `block_tokens` shingles.
    """

    width: int = 5
    threshold: float = 0.8
    n_orders: int = 3
    block_texts: int = 500
    block_tokens: int = 1_000_000

    def __post_init__(self) -> None:
        if (
            min(self.width, self.n_orders, self.block_texts, self.block_tokens) < 1
            or not 0 < self.ratio <= 1
        ):
            raise ValueError(
                f"The sizes must be positive, and the threshold above 0 and at most 1: {self}"
            )

    @property
    def ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(1_000_000)


DEFAULT_SIMILARITY = SimilarityConfig()


def group_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = DEFAULT_SIMILARITY,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Group near-duplicate documents into connected components.

    Adds `n_shingles`, `component_id` (the smallest id in the component) and `component_size` (its row count).

    Shingles are computed by `shingle_sets` over the full text, regardless of length. Null texts and texts without
    words have no shingles and match nothing. Duplicate rows match like any identical texts. `component_id` is
    null only if every id in the component is null. Empty input produces empty output.
    """
    key_column, component_column = unused_column_names(docs, "text_key", "found")
    components = _JaccardJoin(docs, similarity, id_column, text_column).classes()
    keyed_docs = docs.withColumn(key_column, text_digest(text_column))
    joined = lookup(
        keyed_docs,
        components.select("text_key", F.struct("*")).toDF(key_column, component_column),
        [key_column],
    )
    component = F.col(component_column)
    output_columns = {
        "n_shingles": component.n_shingles,
        "component_id": F.when(
            component.n_shingles > 0, component.component_id
        ).otherwise(F.col(id_column)),
        "component_size": F.when(
            component.n_shingles > 0, component.component_size
        ).otherwise(1),
    }
    return joined.withColumns(output_columns).drop(key_column, component_column)


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = DEFAULT_SIMILARITY,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the row with the smallest id in each `group_near_duplicates` component, with only the input columns.

    Ties on id are broken by the smallest SHA-256 of the text. Rows without duplicates are not shuffled.
    """
    key_column, survivor_column = unused_column_names(docs, "text_key", "keeper")
    components = (
        _JaccardJoin(docs, similarity, id_column, text_column)
        .classes()
        .where("n_shingles > 0 AND component_size > 1")
    )
    survivor_lookup = materialize_to_scratch(
        components.select("text_key", F.struct("component_id", "kept_text")).toDF(
            key_column, survivor_column
        )
    )
    keyed_docs = docs.withColumn(key_column, text_digest(text_column))
    candidates, unique_docs = bloom.build_filter(
        survivor_lookup, F.xxhash64(key_column)
    ).split(keyed_docs, F.xxhash64(key_column))

    is_survivor = (F.col(survivor_column).kept_text == F.col(key_column)) & F.col(
        survivor_column
    ).component_id.eqNullSafe(F.col(id_column))
    remaining = materialize(
        lookup(candidates, survivor_lookup, [key_column]).where(
            F.col(survivor_column).isNull() | is_survivor
        )
    )
    survivors = keep_first(
        remaining.where(F.col(survivor_column).isNotNull()), [key_column], [id_column]
    )
    return unique_docs.union(
        survivors.union(remaining.where(F.col(survivor_column).isNull())).drop(
            survivor_column
        )
    ).drop(key_column)


def find_similar_pairs(
    docs: DataFrame,
    similarity: SimilarityConfig = DEFAULT_SIMILARITY,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return every similar pair of distinct texts as `left_id`, `right_id`, `n_shared` and `n_union`.

    Identical texts are represented by their smallest id. A cluster of near-duplicates produces a quadratic
    number of pairs, so prefer `group_near_duplicates` unless you need the pairs themselves.
    """
    return _JaccardJoin(docs, similarity, id_column, text_column).pairs()


class _JaccardJoin:
    """Intermediate tables for one join, stored in shared scratch space. Each `node` identifies a distinct text."""

    def __init__(
        self,
        docs: DataFrame,
        similarity: SimilarityConfig,
        id_column: str,
        text_column: str,
    ) -> None:
        columns = text_digest(text_column), id_column, text_or_empty(text_column)
        keyed_docs = docs.select(*columns).toDF("text_key", "id", "text")
        prefix_filter = PrefixFilter(
            similarity.ratio,
            similarity.n_orders,
            _estimate_token_frequencies(keyed_docs, similarity.width),
        )
        # At most `_MOST_CELLS` bytes, regardless of corpus size.
        self._filters = Shared(docs.sparkSession, prefix_filter)
        prefixes = materialize_to_scratch(
            _with_long_prefixes(keyed_docs, self._filters, similarity.width)
        )
        self._texts = materialize_to_scratch(_deduplicate_texts(prefixes))
        self._postings = materialize_to_scratch(
            _build_shared_postings(
                prefixes, self._texts.where("is_candidate"), similarity.ratio
            )
        )
        block_assignments = lookup(
            self._texts.select("node", "text_key"),
            _assign_blocks(self._postings, similarity),
            ["node"],
            "inner",
        )
        self._sets = materialize_to_scratch(
            _build_shingle_sets(
                keyed_docs, materialize_to_scratch(block_assignments), similarity.width
            )
        )

    def classes(self) -> DataFrame:
        """Return one row per `text_key` with `n_shingles`, `component_id`, `component_size` and the `kept_text` key."""
        # A cluster too large for one block is partitioned twice with different seeds, which connects its blocks.
        block_ids = F.explode(F.array_compact(F.array("block", "second_block"))).alias(
            "block"
        )
        residents = self._sets.select(
            block_ids, F.lit(False).alias("is_visitor"), "node", "tokens"
        )
        roots = find_connected_components(self._compare(residents, jaccard_blocks.ties))
        cross_block_edges = materialize_to_scratch(
            self._compare(self._visits(roots), jaccard_blocks.ties)
        )
        if not cross_block_edges.isEmpty():
            roots = find_connected_components(roots.union(cross_block_edges))

        texts = lookup(self._texts, roots, ["node"]).withColumn(
            "least", F.coalesce("least", "node")
        )
        survivor = F.min(F.struct(F.col("id").isNull(), "id", "text_key"))
        components = texts.groupBy("least").agg(
            survivor.id.alias("component_id"),
            F.sum("n_rows").alias("component_size"),
            survivor.text_key.alias("kept_text"),
        )
        return lookup(
            texts.select("least", "text_key", "n_shingles"),
            components,
            ["least"],
            "inner",
        ).drop("least")

    def pairs(self) -> DataFrame:
        residents = self._sets.select(
            "block", F.lit(False).alias("is_visitor"), "node", "tokens"
        )
        visitors = self._visits(self._sets.selectExpr("node", "node AS least")).where(
            "is_visitor"
        )
        edges = self._compare(
            residents.unionByName(visitors), jaccard_blocks.links, "n_shared", "n_union"
        )
        edges = edges.selectExpr(
            "least(a, b) AS a", "greatest(a, b) AS b", "n_shared", "n_union"
        ).distinct()
        for endpoint in "ab":
            edges = lookup(
                edges,
                self._texts.select("node", "id").toDF(endpoint, f"id_{endpoint}"),
                [endpoint],
                "inner",
            )
        ids = F.sort_array(F.array("id_a", "id_b"))
        return edges.select(
            ids[0].alias("left_id"), ids[1].alias("right_id"), "n_shared", "n_union"
        )

    def _visits(self, roots: DataFrame) -> DataFrame:
        """Return each block's visitors (probe side) and residents (build side), given the components in `roots`.

        Texts in a token's largest component are not sent to other blocks, so a connected cluster is not reshuffled.
        """
        node_assignments = lookup(self._sets, roots, ["node"]).selectExpr(
            "node", "block", "coalesce(least, node) AS least"
        )
        postings = lookup(
            self._postings.drop("pivot"), node_assignments, ["node"], "inner"
        )
        component_stats = postings.groupBy("token", "least").agg(
            *map(F.expr, ("count(*) n", "min(block) a", "max(block) b"))
        )
        token_stats = component_stats.groupBy("token").agg(
            F.max(F.struct("n", "least")).least.alias("largest"),
            F.expr("count(*) > 1 AND min(a) < max(b) AS is_open"),
        )
        unresolved = lookup(postings, token_stats.where("is_open"), ["token"], "inner")
        unresolved = materialize_to_scratch(
            unresolved.selectExpr(
                "* EXCEPT (least, largest, is_open)", "least = largest AS stays"
            )
        )

        target_blocks = unresolved.groupBy("token", F.col("block").alias("host")).agg(
            F.min("size").alias("least_size"),
            F.max("reach").alias("most_reach"),
            F.bool_or("stays").alias("any_stays"),
        )
        # If two texts could each probe the other's block, send only one of them.
        probe_condition = "host != block AND (any_stays OR host < block) AND least_size <= reach AND size <= most_reach"
        visitors = lookup(
            unresolved.where("NOT stays"), target_blocks, ["token"], "inner"
        ).where(probe_condition)
        residents = unresolved.selectExpr("block", "false AS is_visitor", "node")
        members = materialize_to_scratch(
            residents.union(visitors.selectExpr("host", "true", "node")).distinct()
        )
        return bloom.prefilter_by_key(
            self._sets.select("node", "tokens"), members, "node"
        ).join(members, "node")

    def _compare(
        self, members: DataFrame, compare_fn: Callable, *metric_columns: str
    ) -> DataFrame:
        prefix_filter = self._filters
        output_columns = ["a", "b", *metric_columns]
        partitioned = members.repartition(
            shuffle_partitions(members.sparkSession), "block"
        )
        return partitioned.sortWithinPartitions(
            "block", "is_visitor", "node"
        ).mapInArrow(
            lambda batches: jaccard_blocks.compare_blocks(
                batches, prefix_filter.value, compare_fn, output_columns
            ),
            ", ".join(f"{name} long" for name in output_columns),
        )


def _estimate_token_frequencies(docs: DataFrame, width: int) -> np.ndarray:
    """Build a table of log-scaled token repeat counts, indexed by token modulo the table size.

    Repeats are only counted among texts in the same batch. The table is bounded, so it holds only the most
    frequent tokens. The join is exact regardless of its contents.
    """

    def count_repeated_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        token_buffer = []
        for batch in slice_batches(batches, "text", _BATCH_BYTES):
            token_buffer.append(shingle_sets(batch["text"].unique(), width)[0])
            if sum(map(len, token_buffer)) >= _TOKENS_PER_BATCH:
                yield _count_repeats(token_buffer)
                token_buffer = []
        if token_buffer:
            yield _count_repeats(token_buffer)

    counts = (
        docs.select("text")
        .mapInArrow(count_repeated_tokens, "token long, n long")
        .groupBy("token")
        .agg(F.sum("n").alias("n"))
    )
    log_counts = materialize_to_scratch(
        counts.select("token", (F.log2("n") + 1).cast("byte").alias("grade"))
    )
    n_selected, min_log_count = 0, 2**7
    for log_count, n_tokens in sorted(
        log_counts.groupBy("grade").count().collect(), reverse=True
    ):
        if (n_selected + n_tokens) * _CELLS_PER_COMMON_TOKEN >= _MOST_CELLS:
            break
        n_selected = n_selected + n_tokens
        min_log_count = log_count
    frequent_tokens = log_counts.where(F.col("grade") >= min_log_count).toArrow()
    table = np.zeros(2 ** (n_selected * _CELLS_PER_COMMON_TOKEN).bit_length(), np.uint8)
    np.maximum.at(
        table,
        frequent_tokens["token"].to_numpy() % len(table),
        frequent_tokens["grade"].to_numpy().astype(np.uint8),
    )
    return table


def _count_repeats(token_arrays: list[np.ndarray]) -> pa.RecordBatch:
    tokens = np.concatenate(token_arrays)
    tokens.sort()
    repeated_tokens, n_repeats = np.unique(
        tokens[1:][tokens[1:] == tokens[:-1]], return_counts=True
    )
    return pa.record_batch({"token": repeated_tokens, "n": n_repeats})


def _with_long_prefixes(
    docs: DataFrame, prefix_filter: Shared[PrefixFilter], width: int
) -> DataFrame:
    """Replace each row's text with a `node` id, `n_shingles`, its extended `prefix` and `most_alone`.

    `most_alone` is the maximum number of tokens unique to that prefix for which a match is still possible.
    """

    def add_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text", _BATCH_BYTES):
            tokens, offsets = shingle_sets(batch["text"], width)
            prefixes, max_singletons = zip(
                *map(prefix_filter.value.long_prefix, np.split(tokens, offsets[1:-1])),
                strict=True,
            )
            prefix_columns = {
                "n_shingles": np.diff(offsets),
                "most_alone": max_singletons,
                "prefix": _to_list_array(prefixes),
            }
            yield pa.record_batch(
                {"text_key": batch["text_key"], "id": batch["id"], **prefix_columns}
            )

    prefix_schema = StructType.fromDDL(
        "n_shingles long, most_alone long, prefix array<long>"
    )
    with_prefixes = docs.mapInArrow(
        add_prefixes, StructType([*docs.drop("text").schema, *prefix_schema])
    )
    return with_prefixes.withColumn("node", F.monotonically_increasing_id())


def _deduplicate_texts(prefixes: DataFrame) -> DataFrame:
    """Return one row per `text_key` with its minimum `node` and `id`, `n_shingles`, `n_rows` and `is_candidate`."""
    token_groups = prefixes.select("node", F.explode("prefix").alias("token")).groupBy(
        "token"
    )
    singleton_counts = (
        token_groups.agg(F.min("node").alias("node"), F.count("*").alias("n"))
        .where("n = 1")
        .groupBy("node")
        .count()
    )
    return (
        prefixes.drop("prefix")
        .join(singleton_counts, "node", "left")
        .groupBy("text_key")
        .agg(
            *(F.min(name).alias(name) for name in ("node", "id", "n_shingles")),
            F.count("*").alias("n_rows"),
            F.bool_or(F.zeroifnull("count") <= F.col("most_alone")).alias(
                "is_candidate"
            ),
        )
    )


def _build_shingle_sets(
    docs: DataFrame, block_assignments: DataFrame, width: int
) -> DataFrame:
    """Compute `tokens` for texts assigned to a block. Deferred because shingle sets are larger than their texts."""

    def add_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text", _BATCH_BYTES):
            tokens, offsets = shingle_sets(batch["text"], width)
            packed_tokens = array_from_bytes(
                tokens, offsets * tokens.itemsize, pa.binary()
            )
            yield batch.drop_columns("text").append_column("tokens", packed_tokens)

    texts = keep_first(
        bloom.prefilter_by_key(docs, block_assignments, "text_key"),
        ["text_key"],
        ["id"],
    ).join(block_assignments, "text_key")
    return texts.select("node", "block", "second_block", "text").mapInArrow(
        add_shingles, "node long, block long, second_block long, tokens binary"
    )


def _to_list_array(arrays: Sequence[np.ndarray]) -> pa.ListArray:
    return build_list_array(
        np.concatenate(arrays), sizes_to_offsets(np.array(list(map(len, arrays))))
    )


def _build_shared_postings(
    prefixes: DataFrame, candidates: DataFrame, threshold: Fraction
) -> DataFrame:
    """Build postings (`token`, `node`, `size`, `reach`, `pivot`) for prefix tokens that could produce a match.

    `pivot` is the token's smallest node. The prefix and `reach` (the maximum size of a matching set) follow
    `PrefixFilter`; the standard prefix is the start of the extended one.
    """
    numerator, denominator = threshold.as_integer_ratio()
    standard_prefixes = bloom.prefilter_by_key(prefixes, candidates, "node").selectExpr(
        "node",
        "n_shingles AS size",
        f"slice(prefix, 1, int(n_shingles * {denominator - numerator} DIV {denominator}) + 1) AS prefix",
    )
    exploded = standard_prefixes.join(candidates, "node", "left_semi").selectExpr(
        "*", "posexplode(prefix) AS (place, token)"
    )
    max_size_expr = (
        f"(size - place) * {numerator + denominator} DIV {numerator} - size AS reach"
    )
    postings = exploded.selectExpr("token", "node", "size", max_size_expr)
    agg_exprs = (
        "min(node) AS pivot",
        "max(node) AS last",
        "min(size) AS least_size",
        "max(reach) AS most_reach",
    )
    token_stats = (
        postings.groupBy("token").agg(*map(F.expr, agg_exprs)).where("pivot < last")
    )
    shared_postings = lookup(postings, token_stats, ["token"], "inner").where(
        "least_size <= reach AND size <= most_reach"
    )
    return shared_postings.select(*postings.columns, "pivot")


def _assign_blocks(postings: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Assign each node a `block` by its smallest pivot. Only oversized groups are salted and get a `second_block`."""
    node_pivots = postings.groupBy("node").agg(
        F.min("pivot").alias("home"), F.max("size").alias("size")
    )
    n_blocks = F.greatest(
        F.count("*") / similarity.block_texts, F.sum("size") / similarity.block_tokens
    )
    with_block_counts = lookup(
        node_pivots,
        node_pivots.groupBy("home").agg(F.ceil(n_blocks).alias("n")).where("n > 1"),
        ["home"],
    )

    def hash_to_block(seed: int):
        return F.xxhash64(
            "home", F.lit(seed), F.pmod(F.xxhash64("node", F.lit(seed)), "n")
        )

    return with_block_counts.select(
        "node",
        hash_to_block(0).alias("block"),
        F.when(F.col("n") > 1, hash_to_block(1)).alias("second_block"),
    )
