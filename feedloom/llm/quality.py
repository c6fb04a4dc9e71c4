"""Document quality filters based on length, repetition and distance from a language reference.

Each language reference consists of two histograms fitted on the whole corpus: the relative frequencies of the
character classes, and of the language's most common words among all words. A document's histograms are compared
with them by Jensen-Shannon distance, which ranges from 0 for identical distributions to 1 for disjoint ones.
Symbol-heavy, all-caps and mostly numeric texts have a high character distance; keyword lists, menus and text in
another language have a high word distance.

A document whose language has no reference falls back to the nearest one. If the language is null, it could be any
of the fitted languages, so both histograms are used. If it is set but rare, only the character histogram is used,
because valid text also lacks another language's common words. Neither case penalizes caseless scripts.

Short texts have noisy histograms, so histograms below a minimum count are skipped. Above that minimum, the
divergence expected from sampling noise at that sample size is subtracted before applying the thresholds.

All metrics are computed per row, so evaluation does not shuffle any text.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedloom.functions.once import let, with_column_once
from feedloom.llm.columns import unused_column_names, text_or_empty
from feedloom.llm.text_counts import (
    CHARACTER_CLASSES,
    character_counts,
    extract_letter_runs,
    surface_counts,
)
from feedloom.operators.dedupe import keep_top_n
from feedloom.operators.joins import lookup
from feedloom.runtime import materialize_to_scratch

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Indices of the lower-case and caseless letter classes in `CHARACTER_CLASSES`.
_LOWER_AND_CASELESS_INDICES = (0, 3)


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. The first two are the base rules, which need no reference.

    Each maximum distance applies when the other histogram matches its reference. The two form a combined
    threshold: a document is rejected when the sum of (distance / maximum)^2 over both histograms exceeds 1.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_char_distance: float = 0.27
    max_word_distance: float = 0.27
    # Histograms with fewer characters or words than these are skipped.
    min_histogram_chars: int = 100
    min_histogram_words: int = 30


DEFAULT_RULES = QualityRules()


def fit_references(
    docs: DataFrame,
    text_column: str = "text",
    language_column: str = "lang",
    *,
    n_common_words: int = 20,
    min_documents: int = 10,
    rules: QualityRules = DEFAULT_RULES,
) -> DataFrame:
    """Fit one reference row per language: `language`, `char_shares`, `common_words` and `word_shares`.

    Uses every document long enough to be evaluated. Character shares are medians across documents, so they are
    robust to a minority of low-quality ones. Common words are the most frequent words, with ties broken by sort
    order; the last element of `word_shares` is the share of all other words. No reference is fitted for a null
    language or one with fewer than `min_documents` eligible documents. If no language qualifies, the result is a
    single fallback row with a null language and the character shares of the whole corpus.
    """
    texts = docs.select(
        F.col(language_column).cast("string"), text_or_empty(text_column)
    ).toDF("language", "text")
    texts = texts.where(F.length("text") >= rules.min_histogram_chars)
    labeled_texts = texts.where(F.col("language").isNotNull())
    char_shares = (
        _compute_median_char_shares(labeled_texts)
        .where(F.col("n_documents") >= min_documents)
        .drop("n_documents")
    )
    references = materialize_to_scratch(
        char_shares.join(
            _find_common_words(labeled_texts, n_common_words), "language", "left"
        )
    )
    if not references.isEmpty():
        return references
    pooled = _compute_median_char_shares(
        texts.withColumn("language", F.lit(None).cast("string"))
    ).drop("n_documents")
    return materialize_to_scratch(
        references.unionByName(pooled, allowMissingColumns=True)
    )


def evaluate_quality(
    docs: DataFrame,
    references: DataFrame | None = None,
    text_column: str = "text",
    language_column: str = "lang",
    rules: QualityRules = DEFAULT_RULES,
) -> DataFrame:
    """Add `COUNT_COLUMNS` from `surface_counts`, `base_failed`, `kept`, `char_distance`, `word_distance` and `reason`.

    If `references` is omitted, they are fitted on `docs`. `reason` is the first rule that a document fails:
    `too_short`, `repetitive`, or whichever of `characters` and `words` deviates more. If all rules pass,
    `reason` is null and `kept` is true.

    Null text is treated as empty and fails as too short. Long texts are not truncated. If a histogram has too few
    counts, its distance is null and fails no rule. A row whose language is null or has no reference is evaluated
    against the nearest reference; for a non-null language this fallback excludes common words, so the word
    distance is null. Rows are evaluated independently, including duplicates. Empty input gives empty output.
    """
    evaluated_df, result_column = _with_quality_result(
        docs, references, text_column, language_column, rules
    )
    fields = evaluated_df.schema[result_column].dataType.names
    return evaluated_df.withColumns(
        {name: F.col(result_column)[name] for name in fields}
    ).drop(result_column)


def drop_low_quality(
    docs: DataFrame,
    references: DataFrame | None = None,
    text_column: str = "text",
    language_column: str = "lang",
    rules: QualityRules = DEFAULT_RULES,
) -> DataFrame:
    """Return the rows that pass `evaluate_quality`, with only the input columns."""
    evaluated_df, result_column = _with_quality_result(
        docs, references, text_column, language_column, rules
    )
    return evaluated_df.where(F.col(result_column).kept).drop(result_column)


def jensen_shannon_distance(first: Column, second: Column) -> Column:
    """Return the base-2 Jensen-Shannon distance of two weight arrays, or null if either is null or sums to zero."""

    def half_kl_term(share: Column, other: Column) -> Column:
        return F.when(share == 0, 0.0).otherwise(
            share * F.log2(2 * share / (share + other)) / 2
        )

    terms = F.zip_with(
        _normalize_weights(first),
        _normalize_weights(second),
        lambda p, q: half_kl_term(p, q) + half_kl_term(q, p),
    )
    return F.sqrt(F.abs(_sum_weights(terms)))


def _with_quality_result(
    docs: DataFrame,
    references: DataFrame | None,
    text_column: str,
    language_column: str,
    rules: QualityRules,
) -> tuple[DataFrame, str]:
    """Add a struct column with all quality results, and return the DataFrame and the column's name."""
    if references is None:
        references = fit_references(docs, text_column, language_column, rules=rules)
    *temp_columns, result_column = unused_column_names(
        docs,
        "language",
        "reference",
        "fitted",
        "counts",
        "characters",
        "words",
        "verdict",
    )
    (
        language_key,
        reference_column,
        all_references_column,
        counts_column,
        char_metrics_column,
        word_metrics_column,
    ) = temp_columns
    text = text_or_empty(text_column)
    reference = F.col(reference_column)

    lookup_df = references.select(
        "language", F.struct("char_shares", "common_words", "word_shares")
    )
    lookup_df = lookup_df.toDF(language_key, reference_column)
    df = docs.withColumn(language_key, F.col(language_column).cast("string"))
    df = lookup(df, lookup_df.where(F.col(language_key).isNotNull()), [language_key])
    # The broadcast side is a single row containing one reference per language.
    df = df.crossJoin(
        F.broadcast(
            lookup_df.agg(F.collect_list(reference_column).alias(all_references_column))
        )
    )
    df = df.withColumn(
        reference_column,
        F.coalesce(
            reference,
            _select_nearest_reference(
                text, F.col(language_key), F.col(all_references_column), rules
            ),
        ),
    )
    char_metrics, word_metrics = _compare_to_reference(
        text, character_counts(text), reference, rules
    )
    metrics = {
        counts_column: surface_counts(text),
        char_metrics_column: char_metrics,
        word_metrics_column: word_metrics,
    }
    for name, metric in metrics.items():
        df = with_column_once(df, name, metric)
    results = _verdict(
        F.col(counts_column),
        F.col(char_metrics_column),
        F.col(word_metrics_column),
        rules,
    )
    return df.withColumn(result_column, results).drop(*temp_columns), result_column


def _select_nearest_reference(
    text: Column, language: Column, references: Column, rules: QualityRules
) -> Column:
    """Adapt each reference in the array as a fallback, and return the one with the lowest combined distance score."""

    def find_nearest(char_counts: Column) -> Column:
        def adapt_reference(reference: Column) -> Column:
            return F.struct(
                _adjust_shares_for_script(char_counts, reference.char_shares).alias(
                    "char_shares"
                ),
                *(
                    F.when(language.isNull(), reference[name]).alias(name)
                    for name in ("common_words", "word_shares")
                ),
            )

        def score_reference(reference: Column) -> Column:
            char_metrics, word_metrics = _compare_to_reference(
                text, char_counts, reference, rules
            )
            score = F.zeroifnull(char_metrics.used) + F.zeroifnull(word_metrics.used)
            return F.struct(
                score.alias("used"),
                char_metrics.distance.alias("distance"),
                reference.alias("reference"),
            )

        return F.array_min(
            F.transform(F.transform(references, adapt_reference), score_reference)
        ).reference

    return let(character_counts(text), find_nearest)


def _adjust_shares_for_script(char_counts: Column, char_shares: Column) -> Column:
    """Redistribute the combined share of lower-case and caseless letters in proportion to their observed counts."""
    share_per_letter = F.try_divide(
        sum(char_shares[i] for i in _LOWER_AND_CASELESS_INDICES),
        sum(char_counts[i] for i in _LOWER_AND_CASELESS_INDICES),
    )
    return F.transform(
        char_shares,
        lambda share, i: F.coalesce(
            F.when(
                i.isin(*_LOWER_AND_CASELESS_INDICES), char_counts[i] * share_per_letter
            ),
            share,
        ),
    )


def _compare_to_reference(
    text: Column, char_counts: Column, reference: Column, rules: QualityRules
) -> tuple[Column, Column]:
    """Return the `_compare` results for the character and word histograms."""
    word_counts = _word_counts(text, reference.common_words)
    return (
        _compare(
            char_counts,
            reference.char_shares,
            rules.min_histogram_chars,
            rules.max_char_distance,
        ),
        _compare(
            word_counts,
            reference.word_shares,
            rules.min_histogram_words,
            rules.max_word_distance,
        ),
    )


def _verdict(
    counts: Column, char_metrics: Column, word_metrics: Column, rules: QualityRules
) -> Column:
    too_short = counts.n_words < rules.min_words
    repetitive = 100 * counts.n_repeat_words > rules.max_repeat_percent * counts.n_words
    char_score = F.zeroifnull(char_metrics.used)
    word_score = F.zeroifnull(word_metrics.used)
    reason = (
        F.when(too_short, "too_short")
        .when(repetitive, "repetitive")
        .when(
            char_score + word_score > 1,
            F.when(char_score > word_score, "characters").otherwise("words"),
        )
    )
    return F.struct(
        *(counts[name].alias(name) for name in COUNT_COLUMNS),
        (too_short | repetitive).alias("base_failed"),
        reason.isNull().alias("kept"),
        char_metrics.distance.alias("char_distance"),
        word_metrics.distance.alias("word_distance"),
        reason.alias("reason"),
    )


def _compare(
    histogram: Column, reference: Column, min_count: int, max_distance: float
) -> Column:
    """Return a struct of the `distance` and the fraction of the threshold `used`, or null below `min_count`."""

    def evaluate_histogram(counts: Column) -> Column:
        # The expected divergence of n draws from their own distribution over k bins is (k - 1) / (8 n ln 2).
        expected_divergence = (F.size(counts) - 1) / (
            8 * math.log(2) * _sum_weights(counts)
        )

        def score_distance(distance: Column) -> Column:
            score = (
                F.greatest(distance * distance - expected_divergence, F.lit(0.0))
                / max_distance**2
            )
            return F.struct(distance.alias("distance"), score.alias("used"))

        result = let(jensen_shannon_distance(counts, reference), score_distance)
        return F.when(_sum_weights(counts) >= max(min_count, 1), result)

    return let(histogram, evaluate_histogram)


def _word_counts(text: Column, common_words: Column) -> Column:
    """Return the count of each common word, followed by the total count of all other words."""

    def find_word_indices(vocabulary_csv: Column) -> Column:
        return F.transform(
            extract_letter_runs(text), lambda word: F.find_in_set(word, vocabulary_csv)
        )

    def build_histogram(indices: Column) -> Column:
        def count_matches(matches: Column) -> Column:
            counts = F.transform(
                common_words,
                lambda _, i: F.size(matches) - F.size(F.array_remove(matches, i + 1)),
            )
            return F.array_append(counts, F.size(indices) - F.size(matches))

        return let(F.array_remove(indices, 0), count_matches)

    return let(let(F.array_join(common_words, ","), find_word_indices), build_histogram)


def _compute_median_char_shares(texts: DataFrame) -> DataFrame:
    """Compute the median character shares for each language.

    Shares are rounded to thousandths so that an exact median holds at most 1,001 values per task.
    """
    shares = with_column_once(
        texts, "shares", _normalize_weights(character_counts(F.col("text")))
    )
    medians = (
        F.median(F.rint(F.col("shares")[i] * 1000))
        for i in range(len(CHARACTER_CLASSES))
    )
    language_stats = shares.groupBy("language").agg(
        F.array(*medians).alias("medians"), F.count("*").alias("n_documents")
    )
    return language_stats.select(
        "language",
        _normalize_weights(F.col("medians")).alias("char_shares"),
        "n_documents",
    )


def _find_common_words(texts: DataFrame, n_common_words: int) -> DataFrame:
    """Return the most frequent words and their shares for each language.

    Each document adds its word count to an empty-string sentinel, which ranks first and holds the language total.
    """
    tokenized = with_column_once(texts, "runs", extract_letter_runs(F.col("text")))
    with_sentinel = tokenized.select(
        "language",
        F.size("runs").alias("length"),
        F.array_append("runs", "").alias("runs"),
    )
    words = with_sentinel.select("language", "length", F.explode("runs").alias("word"))
    weight = F.when(F.col("word") == "", F.col("length")).otherwise(1)
    counts = words.groupBy("language", "word").agg(F.sum(weight).alias("n"))
    top_words = keep_top_n(
        counts, ["language"], [F.desc("n"), "word"], n_common_words + 1, "place"
    )

    ranked_words = F.sort_array(
        F.collect_list(F.when(F.col("place") > 1, F.struct("place", "word", "n")))
    )
    language_stats = top_words.groupBy("language").agg(
        ranked_words.alias("listed"), F.max("n").alias("total")
    )
    common_counts = F.col("listed.n").cast("array<double>")
    shares = _normalize_weights(
        F.array_append(common_counts, F.col("total") - _sum_weights(common_counts))
    )
    return language_stats.select(
        "language",
        F.col("listed.word").alias("common_words"),
        shares.alias("word_shares"),
    )


def _sum_weights(weights: Column) -> Column:
    return F.aggregate(weights, F.lit(0.0), lambda total, weight: total + weight)


def _normalize_weights(weights: Column) -> Column:
    def normalize(values: Column) -> Column:
        return let(
            _sum_weights(values),
            lambda total: F.transform(
                values, lambda weight: F.try_divide(weight, total)
            ),
        )

    return let(weights, normalize)
