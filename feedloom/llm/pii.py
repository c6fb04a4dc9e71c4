"""Detect and redact PII using bootstrapped contextual extraction.

Regular expressions and checksums find identifiers with known formats, which serve as seeds. Their surrounding
words become context patterns, such as `call me on <>`, and the corpus is modeled as a bipartite graph of patterns
and the distinct identifiers (instances) they match. Spark scores the graph iteratively: a pattern's confidence
reflects how consistently its instances are labeled with one kind, and an unlabeled instance takes the kind of its
highest-confidence pattern. Each iteration can therefore discover identifiers that no regex matches and patterns
that never occur with a seed.

Confidence scoring follows Agichtein and Gravano, "Snowball" (2000). Instances are deduplicated, so duplicate pages
add no weight to a pattern. Intermediate tables store hashes and offsets rather than raw identifiers.

Seeds depend only on their own text, so the final pass recomputes them map-side. Only texts with pattern matches
are shuffled for the join with their learned spans.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from feedloom.llm import bloom
from feedloom.llm.batches import slice_batches
from feedloom.llm.columns import unused_column_names, text_digest, text_or_empty
from feedloom.llm.identifiers import (
    SEED_KINDS,
    PII_HINT_PATTERN,
    find_candidate_spans,
    extract_context_patterns,
    find_seed_spans,
)
from feedloom.operators.joins import lookup
from feedloom.runtime import materialize_to_scratch

SPANS = "array<struct<start: int, end: int, kind: string, by_rule: boolean, confidence: double>>"

_MENTIONS_SCHEMA = "text_key binary, start int, end int, kind string, value string, patterns array<string>"
_BATCH_BYTES = 2**20


@dataclass(frozen=True)
class BootstrapConfig:
    """Settings that control how far labels propagate from the seeds.

    A pattern's confidence for a kind is `support / (support + penalty)`. Support is the total score of its instances
    of that kind, where a seed scores 1. The penalty is `prior_doubt`, plus `conflict_weight` times the total score of
    its instances of other kinds, plus `unknown_weight` per unlabeled instance. With the defaults, labeling one
    instance requires nine seeds, and a pattern never labels more new instances than it has labeled ones.

    Iteration stops when no confident pattern has an unlabeled instance, or at the `iterations` limit if set. Each
    iteration permanently labels at least one instance, which guarantees termination.
    """

    iterations: int | None = None
    min_confidence: float = 0.8
    prior_doubt: float = 2.0
    conflict_weight: float = 2.0
    unknown_weight: float = 0.25


DEFAULT_BOOTSTRAP = BootstrapConfig()


def find_personal_data(
    docs: DataFrame,
    text_column: str = "text",
    *,
    known: DataFrame | None = None,
    bootstrap: BootstrapConfig = DEFAULT_BOOTSTRAP,
) -> DataFrame:
    """Add a `spans` column of type `SPANS`, sorted by start offset and then in `SEED_KINDS` order.

    Offsets are zero-based code point positions with an exclusive end. Spans flagged `by_rule` come from
    `find_seed_spans`; they are always retained, and those of different kinds may overlap. `known` (`kind`, `value`)
    can supply additional seeds of any kind, such as a list of customer numbers.

    Null and empty texts have no spans, and long texts are scanned without truncation. Spans depend on the text
    rather than any id, so duplicate rows get identical spans. Ties between kinds go to the alphabetically last
    one. Empty input produces empty output.
    """
    spans_type = to_arrow_type(DataType.fromDDL(SPANS))

    @F.arrow_udf(SPANS)
    def find_spans(texts: pa.Array, learnt: pa.Array) -> pa.Array:
        return pa.array(
            map(_combine_spans, texts.to_pylist(), learnt.to_pylist()), spans_type
        )

    (learned_col,) = unused_column_names(docs, "learnt")
    candidates, clean = _split_pii_candidates(
        docs, text_column, learned_col, known, bootstrap
    )
    annotated = candidates.withColumn(
        "spans", find_spans(text_or_empty(text_column), learned_col)
    ).drop(learned_col)
    return annotated.union(clean.withColumn("spans", F.array().cast(SPANS)))


def redact_personal_data(
    docs: DataFrame,
    text_column: str = "text",
    *,
    known: DataFrame | None = None,
    bootstrap: BootstrapConfig = DEFAULT_BOOTSTRAP,
) -> DataFrame:
    """Replace each span that `find_personal_data` detects with a placeholder for its kind, such as `[EMAIL]`.

    Overlapping spans are merged and use the first span's kind. Texts without spans, including nulls, are unchanged.
    """

    @F.arrow_udf("string")
    def redact(texts: pa.Array, learnt: pa.Array) -> pa.Array:
        return pa.array(
            map(_redact_text, texts.to_pylist(), learnt.to_pylist()), pa.string()
        )

    (learned_col,) = unused_column_names(docs, "learnt")
    candidates, clean = _split_pii_candidates(
        docs, text_column, learned_col, known, bootstrap
    )
    return (
        candidates.withColumn(
            text_column, redact(text_or_empty(text_column), learned_col)
        )
        .drop(learned_col)
        .union(clean)
    )


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated string of `kind:start:end` entries."""
    return F.array_join(
        F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        ),
        ",",
    )


def count_spans(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda span: span.kind == kind)).cast("long")


def find_mentions(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Return one row per seed or candidate span: `text_key`, `start`, `end`, `kind` (seeds only), `instance`, `patterns`."""
    texts = docs.select(
        text_digest(text_column).alias("text_key"),
        text_or_empty(text_column).alias("text"),
    )
    return texts.mapInArrow(_scan, _MENTIONS_SCHEMA).select(
        *(
            "text_key",
            "start",
            "end",
            "kind",
            _hash_identifier(F.col("value")).alias("instance"),
        ),
        F.transform("patterns", lambda pattern: F.xxhash64(pattern)).alias("patterns"),
    )


def score_instances(
    edges: DataFrame, seeds: DataFrame, bootstrap: BootstrapConfig = DEFAULT_BOOTSTRAP
) -> DataFrame:
    """Return `instance`, `kind` and `score` for the `seeds` and all instances labeled via `edges` (`pattern`, `instance`).

    An instance keeps the kind and score from the iteration that first labeled it. Every step is a sum or max with
    partial aggregation before the shuffle, so a pattern with billions of instances is never collected in one task.
    """
    scored = materialize_to_scratch(
        seeds.groupBy("instance").agg(
            F.max("kind").alias("kind"), F.lit(1.0).alias("score")
        )
    )
    for _ in islice(count(), bootstrap.iterations):
        labeled_edges = lookup(edges, scored, ["instance"])
        confident_patterns = materialize_to_scratch(
            _select_confident_patterns(labeled_edges, bootstrap)
        )
        if confident_patterns.isEmpty():
            break
        matches = lookup(
            labeled_edges.where("kind IS NULL").select("pattern", "instance"),
            confident_patterns,
            ["pattern"],
            "inner",
        )
        best = matches.groupBy("instance").agg(
            F.max(F.struct("score", "kind")).alias("best")
        )
        scored = scored.union(
            materialize_to_scratch(best.select("instance", "best.kind", "best.score"))
        )
    return scored


def _select_confident_patterns(
    labeled_edges: DataFrame, bootstrap: BootstrapConfig
) -> DataFrame:
    """Return `pattern`, `kind` and `score` for patterns that meet `min_confidence` and still have unlabeled instances."""
    kind_stats = labeled_edges.groupBy("pattern", "kind").agg(
        F.sum("score").alias("support"), F.count("*").alias("n")
    )
    patterns = kind_stats.groupBy("pattern").agg(
        F.max(F.struct("support", "kind")).alias("best"),
        F.sum("support").alias("all_support"),
        F.sum(F.when(F.col("kind").isNull(), F.col("n"))).alias("n_unknown"),
    )
    support = F.col("best.support")
    conflict = F.col("all_support") - support
    penalty = (
        bootstrap.prior_doubt
        + bootstrap.conflict_weight * conflict
        + bootstrap.unknown_weight * F.col("n_unknown")
    )
    # Round so that floating-point summation order cannot push a pattern across the threshold.
    scored = patterns.select(
        "pattern", "best.kind", F.round(support / (support + penalty), 6).alias("score")
    )
    return scored.where(F.col("score") >= bootstrap.min_confidence)


def _split_pii_candidates(
    docs: DataFrame,
    text_column: str,
    learned_col: str,
    known: DataFrame | None,
    bootstrap: BootstrapConfig,
) -> tuple[DataFrame, DataFrame]:
    """Split rows into PII candidates, with their learned spans or null, and the rest, which skip the Python UDFs."""
    (join_key,) = unused_column_names(docs, "text_key")
    is_candidate = text_or_empty(text_column).rlike(PII_HINT_PATTERN)
    candidates = docs.where(is_candidate)
    mentions = materialize_to_scratch(find_mentions(candidates, text_column))
    learned_spans = materialize_to_scratch(
        _find_learned_spans(mentions, known, bootstrap).toDF(join_key, learned_col)
    )

    keyed = candidates.withColumn(join_key, text_digest(text_column))
    possible_matches, unmatched = bloom.build_filter(
        learned_spans, F.xxhash64(join_key)
    ).split(keyed, F.xxhash64(join_key))
    joined = lookup(possible_matches, learned_spans, [join_key]).union(
        unmatched.withColumn(learned_col, F.lit(None))
    )
    return joined.drop(join_key), docs.where(~is_candidate)


def _find_learned_spans(
    mentions: DataFrame, known: DataFrame | None, bootstrap: BootstrapConfig
) -> DataFrame:
    """Return the spans of identifiers that the seed rules did not match, grouped by `text_key`."""
    seeds = mentions.where("kind IS NOT NULL").select("instance", "kind")
    if known is not None:
        seeds = seeds.union(
            known.dropna(subset=["kind", "value"]).select(
                _hash_identifier(F.col("value")), "kind"
            )
        )
    edges = materialize_to_scratch(
        mentions.select(F.explode("patterns").alias("pattern"), "instance").distinct()
    )
    scored = score_instances(edges, seeds, bootstrap)
    learned_mentions = lookup(
        mentions.where("kind IS NULL").drop("kind"), scored, ["instance"], "inner"
    )
    span = F.struct(
        "start",
        "end",
        "kind",
        F.lit(False).alias("by_rule"),
        F.col("score").alias("confidence"),
    )
    return learned_mentions.groupBy("text_key").agg(F.collect_set(span).cast(SPANS))


def _hash_identifier(value: Column) -> Column:
    """Hash an identifier, ignoring case, spaces, parentheses and hyphens."""
    return F.xxhash64(F.translate(F.lower(value), " ()-", ""))


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    types = (
        pa.binary(),
        pa.int32(),
        pa.int32(),
        pa.string(),
        pa.string(),
        pa.list_(pa.string()),
    )
    names = ["text_key", "start", "end", "kind", "value", "patterns"]
    for batch in slice_batches(batches, "text", _BATCH_BYTES):
        rows = []
        for key, text in dict(
            zip(batch["text_key"].to_pylist(), batch["text"].to_pylist(), strict=True)
        ).items():
            seeds = find_seed_spans(text)
            for span in (*seeds, *find_candidate_spans(text, seeds)):
                rows.append(
                    (
                        key,
                        *span,
                        text[span.start : span.end],
                        extract_context_patterns(text, span),
                    )
                )
        if rows:
            yield pa.record_batch(
                list(map(pa.array, zip(*rows, strict=True), types)), names=names
            )


def _combine_spans(text: str, learnt: list[dict] | None) -> list[dict]:
    """Merge seed and learned spans by start offset. Learned spans have unique starts, so seed order is preserved."""
    rule_spans = [
        {**span._asdict(), "by_rule": True, "confidence": 1.0}
        for span in find_seed_spans(text)
    ]
    return sorted(rule_spans + (learnt or []), key=itemgetter("start"))


def _redact_text(text: str, learnt: list[dict] | None) -> str:
    parts, offset = [], 0
    for span in _combine_spans(text, learnt):
        if span["start"] >= offset:
            parts += [text[offset : span["start"]], f"[{span['kind'].upper()}]"]
        offset = max(offset, span["end"])
    return "".join(parts) + text[offset:]
