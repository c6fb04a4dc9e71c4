"""Anomaly scoring for transactions that pass rule-based validation but look corrupt.

Each customer's baseline is a leave-one-out estimate, so an outlier cannot mask itself. The baseline is
shrunk toward the peer group when the customer has few transactions. A peer group shares a source,
currency and customer segment.

The signals use different units, so each is calibrated across all transactions by mapping its median and
90th percentile to those of an absolute z-score. A typical transaction then scores about the same on
every signal, so a single threshold applies to all of them.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedloom.functions.measures import line_amount
from feedloom.model import UNKNOWN_CUSTOMER
from feedloom.operators.joins import lookup
from feedloom.plans import transactions
from feedloom.runtime import materialize, materialize_to_scratch

SIGNALS = (
    "amount_score",
    "quantity_score",
    "product_score",
    "price_score",
    "balance_score",
)
# Conventional outlier threshold for robust z-scores.
ANOMALY_THRESHOLD = 3.5

_TRANSACTION_COLUMNS = [
    "client_source",
    "transaction_id",
    "customer_key",
    "currency",
    "total_amount",
]
_PEER_GROUP_KEYS = ["client_source", "currency", "customer_segment"]
_CUSTOMER_GROUP_KEYS = [*_PEER_GROUP_KEYS, "customer_key"]
_BEHAVIOR_FEATURES = {"amount_score": "log_amount", "quantity_score": "log_quantity"}

# Weight of the peer group prior, as an equivalent number of the customer's own transactions.
_PEER_WEIGHT = 5.0
# Lower bound on the z-score scale of a behavior feature, as a log ratio.
_MIN_SCALE = 0.5
# Median and 90th percentile of the absolute value of a standard normal variable.
_NORMAL_MEDIAN, _NORMAL_DECILE = 0.674, 1.645
# Minimum gap between a raw signal's median and 90th percentile, to avoid inflating low-variance signals.
_MIN_CALIBRATION_STEPS = dict.fromkeys(SIGNALS, 0.5) | {
    "price_score": 0.25,
    "balance_score": 0.25,
}
# Z-scores relative to the peer median are clipped to this limit before computing customer baselines.
_CLIP_LIMIT = 3.0
_STDDEVS_PER_IQR = 1.349


def score_transactions(
    fact: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    threshold: float = ANOMALY_THRESHOLD,
) -> DataFrame:
    """Return each transaction's signals, their maximum (`anomaly_score`), the top signal's name and an anomaly flag.

    The signals measure how unusual the total, maximum quantity and main product category are for the
    customer, how far prices deviate from the catalog, and how far the total deviates from the sum of its lines.
    A signal is null when its inputs are missing.
    """
    features = materialize(_build_features(fact, customers, products))
    quartiles = features.groupBy(*_PEER_GROUP_KEYS).agg(
        F.count("*").alias("n_peer"),
        *(
            F.percentile_approx(name, [0.25, 0.5, 0.75]).alias(f"{name}_quartiles")
            for name in _BEHAVIOR_FEATURES.values()
        ),
    )
    enriched = lookup(features, materialize_to_scratch(quartiles), _PEER_GROUP_KEYS)
    customer_aggs = (
        F.struct(
            F.sum(_clipped_z_score(name)).alias("sum"), F.count(name).alias("n")
        ).alias(f"own_{name}")
        for name in _BEHAVIOR_FEATURES.values()
    )
    customer_stats = enriched.groupBy(*_CUSTOMER_GROUP_KEYS).agg(
        F.count("*").alias("n_own"), *customer_aggs
    )
    enriched = lookup(enriched, customer_stats, _CUSTOMER_GROUP_KEYS)
    for keys, name in (
        (_PEER_GROUP_KEYS, "n_peer_in_category"),
        (_CUSTOMER_GROUP_KEYS, "n_own_in_category"),
    ):
        enriched = lookup(
            enriched,
            features.groupBy(*keys, "category").agg(F.count("*").alias(name)),
            [*keys, "category"],
        )

    signals = {
        **{
            signal: _customer_deviation_score(name)
            for signal, name in _BEHAVIOR_FEATURES.items()
        },
        "product_score": _product_score(),
        "price_score": F.col("price_deviation"),
        "balance_score": _log_distance("total_amount", "line_total"),
    }
    score = F.coalesce(F.greatest(*SIGNALS), F.lit(0.0))
    main_signal = F.coalesce(
        *(F.when(F.col(name) == score, name.removesuffix("_score")) for name in SIGNALS)
    )
    raw_scores = enriched.withColumns(signals).select(*_TRANSACTION_COLUMNS, *SIGNALS)
    return _calibrate_scores(materialize(raw_scores)).select(
        "*",
        score.alias("anomaly_score"),
        main_signal.alias("main_signal"),
        (score >= threshold).alias("is_anomaly"),
    )


def _calibrate_scores(scores: DataFrame) -> DataFrame:
    quantiles = scores.agg(
        *(F.percentile(F.round(name, 2), [0.5, 0.9]) for name in SIGNALS)
    ).first()
    for name, (median, p90) in zip(
        SIGNALS, (pair or (0, 0) for pair in quantiles), strict=True
    ):
        slope = (_NORMAL_DECILE - _NORMAL_MEDIAN) / max(
            p90 - median, _MIN_CALIBRATION_STEPS[name]
        )
        calibrated = (
            min(_NORMAL_MEDIAN, median * slope) + (F.col(name) - median) * slope
        )
        scores = scores.withColumn(
            name, F.when(calibrated < 0, 0.0).otherwise(calibrated)
        )
    return scores


def _build_features(
    fact: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    catalog = products.selectExpr(
        "sku", "category", "unit_price AS list_price", "currency AS list_currency"
    )
    amount = line_amount()
    deviation = F.when(
        F.col("currency") == F.col("list_currency"),
        _log_distance("unit_price", "list_price"),
    )
    totals = transactions.totals(
        lookup(fact, catalog, ["sku"]),
        F.log1p(F.max("quantity")).alias("log_quantity"),
        F.max(deviation).alias("price_deviation"),
        F.when(F.count(amount) == F.count("*"), F.sum(amount)).alias("line_total"),
        F.max_by("category", F.struct(amount, "sku")).alias("category"),
    )
    segmented = lookup(
        totals, customers.select("customer_key", "customer_segment"), ["customer_key"]
    )
    return segmented.withColumn("log_amount", F.log1p("total_amount"))


def _log_distance(left: str, right: str) -> Column:
    return F.abs(F.log1p(left) - F.log1p(right))


def _robust_z_score(name: str) -> Column:
    q1, median, q3 = (F.col(f"{name}_quartiles")[index] for index in range(3))
    return (F.col(name) - median) / F.greatest(
        (q3 - q1) / _STDDEVS_PER_IQR, F.lit(_MIN_SCALE)
    )


def _clipped_z_score(name: str) -> Column:
    return F.when(
        F.isnotnull(name),
        F.least(
            F.greatest(_robust_z_score(name), F.lit(-_CLIP_LIMIT)), F.lit(_CLIP_LIMIT)
        ),
    )


def _if_known_customer(value: Column) -> Column:
    """Return `value` for known customers, else 0, since transactions without a customer share no history."""
    return F.when(F.col("customer_key") != UNKNOWN_CUSTOMER, value).otherwise(0)


def _customer_deviation_score(name: str) -> Column:
    customer_stats = F.col(f"own_{name}")
    baseline = (customer_stats["sum"] - _clipped_z_score(name)) / (
        customer_stats["n"] - 1 + _PEER_WEIGHT
    )
    return F.abs(_robust_z_score(name) - _if_known_customer(baseline))


def _product_score() -> Column:
    """Approximate the z-score whose tail probability equals the customer's probability of buying this category."""
    peer_share = (F.col("n_peer_in_category") - 0.5) / F.col("n_peer")
    n_in_category, n_total = (
        _if_known_customer(F.col(name) - 1) for name in ("n_own_in_category", "n_own")
    )
    probability = (n_in_category + _PEER_WEIGHT * peer_share) / (n_total + _PEER_WEIGHT)
    return F.when(F.isnotnull("category"), F.sqrt(-2 * F.log(probability)))
