"""Helpers for building small test corpora. All text is synthetic."""

import random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COMMON_WORDS = {
    "en": "the of and to a in is that it for was on with as be by are this at from".split(),
    "de": "der die und im den von zu das sich mit des auf für ist nicht dem ein eine als auch".split(),
}
# Disable broadcast joins and AQE coalescing so that small inputs shuffle like a large table.
UNCOALESCED_SHUFFLE_CONF = {
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def generate_text(seed: int, n_words: int, language: str = "en") -> str:
    """Generate random words, twelve per line, drawing about a third from the language's common words."""
    rng = random.Random(seed)

    def generate_word() -> str:
        if rng.random() < 1 / 3:
            return rng.choices(
                COMMON_WORDS[language], [1 / rank for rank in range(1, 21)]
            )[0]
        return "".join(rng.choices("abcdefghiklmnoprstuvw", k=rng.randint(4, 9)))

    words = [generate_word() for _ in range(n_words)]
    return "\n".join(
        " ".join(words[i : i + 12]).capitalize() + "." for i in range(0, n_words, 12)
    )


def table(spark, rows, schema: str = "doc_id long, text string") -> DataFrame:
    return spark.createDataFrame(list(rows), schema)


def with_extra_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add the named columns, plus one whose name needs quoting, all set to the literal `mine`."""
    return df.select("*", *(F.lit("mine").alias(name) for name in (*names, "odd.name")))


def assert_extra_columns_preserved(rows: list, *names: str) -> None:
    assert {row[name] for row in rows for name in (*names, "odd.name")} == {"mine"}


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def assert_no_python_udfs(df: DataFrame) -> None:
    assert not any(
        keyword in get_executed_plan(df) for keyword in ("Python", "Pandas", "Arrow")
    )
