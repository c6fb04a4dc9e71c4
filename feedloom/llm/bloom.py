"""Bloom filters built and probed using only DataFrame functions.

These are split-block filters: a 64-bit hash selects one 64-bit word and one bit in each of its four 16-bit
lanes, so a probe is a single broadcast join. A filter is stored as a table of its non-zero words. Word indices
wrap modulo `max_words`, which bounds the broadcast size for any input. A saturated filter produces more
false positives, but never false negatives.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedloom.llm.columns import unused_column_names
from feedloom.runtime import materialize_to_scratch

MAX_WORDS = 2**22

_BITS_PER_HASH = 4
# Filter size is bounded, so a few files are enough regardless of the input partition count.
_N_FILES = 8


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter stored in `words`, with columns `word` (a unique index below `n_words`) and `bits`."""

    words: DataFrame
    n_words: int

    def split(self, df: DataFrame, hash_expr: Column) -> tuple[DataFrame, DataFrame]:
        """Split rows by hash into possible matches and definite non-matches, without a shuffle."""
        hash_col, word_col, bits_col = unused_column_names(df, "hash", "word", "bits")
        probed = df.withColumn(hash_col, hash_expr).join(
            F.broadcast(self.words.toDF(word_col, bits_col)),
            _word_index(F.col(hash_col), self.n_words) == F.col(word_col),
            "left",
        )
        mask = _bit_mask(F.col(hash_col))
        may_match = F.coalesce(bits_col, F.lit(0)).bitwiseAND(mask) == mask
        return probed.where(may_match).drop(hash_col, word_col, bits_col), probed.where(
            ~may_match
        ).drop(hash_col, word_col, bits_col)


def build_filter(
    df: DataFrame, hash_expr: Column, max_words: int = MAX_WORDS
) -> BloomFilter:
    """Build a Bloom filter containing the hash of every row."""
    words = (
        _compute_bit_positions(df, hash_expr, max_words)
        .groupBy("word")
        .agg(F.bit_or("mask").alias("bits"))
    )
    return BloomFilter(materialize_to_scratch(words.coalesce(_N_FILES)), max_words)


def prefilter_by_key(df: DataFrame, small_df: DataFrame, key: str) -> DataFrame:
    """Keep rows whose `key` may occur in `small_df`, so a subsequent join avoids shuffling the rest."""
    return build_filter(small_df, F.xxhash64(key)).split(df, F.xxhash64(key))[0]


def build_duplicate_filter(
    df: DataFrame, hash_expr: Column, max_words: int = MAX_WORDS
) -> BloomFilter:
    """Build a Bloom filter of the hashes that occur in more than one row.

    Each hash is inserted into a first filter, and any of its bits already set there are added to a second.
    The first has at least one word per row and stays distributed; only the second is kept. Duplicate hashes
    are pre-aggregated before the shuffle, so each word collects only a few masks however often they repeat.
    """
    n_words = max_words * (df.count() // max_words + 1)
    masks = (
        _compute_bit_positions(df, hash_expr, n_words)
        .groupBy("word", "mask")
        .agg((F.count("*") > 1).alias("repeated"))
    )

    def insert_mask(acc: Column, entry: Column) -> Column:
        repeated_bits = F.when(entry.repeated, entry.mask).otherwise(
            entry.mask.bitwiseAND(acc.once)
        )
        return F.struct(
            acc.once.bitwiseOR(entry.mask).alias("once"),
            acc.twice.bitwiseOR(repeated_bits).alias("twice"),
        )

    initial_state = F.expr("named_struct('once', 0L, 'twice', 0L)")
    duplicate_bits = F.aggregate(
        F.collect_list(F.struct("mask", "repeated")), initial_state, insert_mask
    ).twice
    # Drop words with fewer set bits than a mask, since no probe can match them.
    words = (
        masks.groupBy("word")
        .agg(duplicate_bits.alias("bits"))
        .where(F.bit_count("bits") >= _BITS_PER_HASH)
    )
    folded = words.groupBy(F.pmod("word", F.lit(max_words)).alias("word")).agg(
        F.bit_or("bits").alias("bits")
    )
    return BloomFilter(materialize_to_scratch(folded.coalesce(_N_FILES)), max_words)


def _compute_bit_positions(df: DataFrame, hash_expr: Column, n_words: int) -> DataFrame:
    hash_value = F.col("hash")
    return df.select(hash_expr.alias("hash")).select(
        _word_index(hash_value, n_words).alias("word"),
        _bit_mask(hash_value).alias("mask"),
    )


def _word_index(hash_expr: Column, n_words: int) -> Column:
    return F.shiftrightunsigned(hash_expr, 4 * _BITS_PER_HASH) % n_words


def _bit_mask(hash_expr: Column) -> Column:
    positions = (
        F.shiftright(hash_expr, 4 * lane).bitwiseAND(15).cast("int") + 16 * lane
        for lane in range(_BITS_PER_HASH)
    )
    bits = (
        F.call_function("shiftleft", F.lit(1).cast("long"), position)
        for position in positions
    )
    return reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)
