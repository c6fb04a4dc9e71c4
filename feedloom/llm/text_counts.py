"""Column expressions for per-text counts. Each runs in O(n log n) time or better for n words."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedloom.functions.once import let

WHITE_SPACE = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"

# Most frequent classes first, because each class is counted after removing the preceding ones from the text.
CHARACTER_CLASSES = {
    "lower_case": r"\p{Ll}",
    "space": r"[\s\p{Z}]",
    "upper_case": r"[\p{Lu}\p{Lt}]",
    "caseless_letter": r"[\p{L}\p{M}]",
    "digit": r"\p{N}",
    "symbol": r"[\p{S}#*%&@_\\]",
    "punctuation": r"\p{P}",
    "other": r"(?s:.)",
}

_WINDOW_SIZE = 3
_POSITION_BITS = 31


def split_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace. Splitting on a single character avoids a regular expression."""
    for character in WHITE_SPACE.strip(" "):
        text = F.replace(text, F.lit(character), F.lit(" "))
    return F.array_remove(F.split(text, " "), "")


def extract_letter_runs(text: Column) -> Column:
    """Return the lower-cased runs of consecutive letters."""
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{M}]"), "")


def character_counts(text: Column) -> Column:
    """Return an array with the number of code points in each of `CHARACTER_CLASSES`."""

    def count_classes(remaining: Column, patterns: list[str]) -> Column:
        if len(patterns) == 1:
            return F.array(F.length(remaining))
        return let(
            F.regexp_replace(remaining, patterns[0] + "+", ""),
            lambda unmatched: F.concat(
                F.array(F.length(remaining) - F.length(unmatched)),
                count_classes(unmatched, patterns[1:]),
            ),
        )

    return count_classes(text, list(CHARACTER_CLASSES.values()))


def surface_counts(text: Column) -> Column:
    """Return a struct of five text statistics.

    `n_words` and `word_chars` count the words and their code points. `n_symbols` counts characters in `SYMBOLS`.
    `n_dup_lines` counts non-blank lines that duplicate an earlier line. `n_repeat_words` counts the words
    covered by any repeated word trigram, including its first occurrence.
    """
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{WHITE_SPACE}]"))

    def compute_counts(words: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.length(F.regexp_replace(text, f"[^{SYMBOLS}]+", "")),
            "n_dup_lines": let(lines, _count_duplicate_lines),
            "n_repeat_words": _count_repeated_words(words),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    return let(split_words(text), compute_counts)


def _count_duplicate_lines(lines: Column) -> Column:
    return F.size(lines) - F.size(F.array_distinct(lines))


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams.

    Sorting makes duplicates adjacent. Compact hashes are sorted first, then the actual words only where hashes match.
    """
    position_mask = 2**_POSITION_BITS - 1

    def get_ngram(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(_WINDOW_SIZE)]

    def pack_hash_and_position(start: Column) -> Column:
        return F.shiftleft(F.xxhash64(*get_ngram(start)), _POSITION_BITS) + start

    starts = F.sequence(F.lit(0), F.size(words) - _WINDOW_SIZE)
    hash_matches = _keep_duplicate_entries(
        F.transform(starts, pack_hash_and_position),
        lambda packed: F.shiftright(packed, _POSITION_BITS),
    )
    candidate_starts = F.transform(
        hash_matches, lambda packed: packed.bitwiseAND(position_mask).cast("int")
    )
    candidate_ngrams = F.transform(
        candidate_starts,
        lambda start: F.struct(
            F.concat_ws(" ", *get_ngram(start)).alias("words"), start.alias("at")
        ),
    )
    repeated_ngrams = _keep_duplicate_entries(
        candidate_ngrams, lambda entry: entry.words
    )
    covered_positions = F.flatten(
        F.transform(
            repeated_ngrams,
            lambda entry: F.array(
                *(entry.at + offset for offset in range(_WINDOW_SIZE))
            ),
        )
    )
    return F.when(
        F.size(words) > _WINDOW_SIZE, F.size(F.array_distinct(covered_positions))
    ).otherwise(0)


def _keep_duplicate_entries(entries: Column, key) -> Column:
    """Return the entries whose `key` occurs more than once. The key must be the entries' primary sort key."""

    def find_duplicates(sorted_entries: Column) -> Column:
        def has_adjacent_duplicate(entry: Column, i: Column) -> Column:
            return (key(F.get(sorted_entries, i + 1)) == key(entry)) | (
                key(F.get(sorted_entries, i - 1)) == key(entry)
            )

        return F.filter(sorted_entries, has_adjacent_duplicate)

    return let(F.sort_array(entries), find_duplicates)
