"""Predict payment failure probability using logistic regression on method, currency and amount."""

import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.functions.measures import timestamp_ntz_literal
from feedloom.plans.orders import FAILED, SETTLED
from feedloom.runtime import materialize

MODEL_NAME = "payment_failure"
HOLDOUT_FROM = datetime.date(2024, 10, 1)

# The amount is log-scaled and rounded, with a cap so that corrupt values cannot skew the fit.
_FEATURE_EXPRESSIONS = {
    "_method": "payment_method",
    "_currency": "upper(currency)",
    "_log_amount": "round(least(ln(1 + coalesce(abs(amount), 0)), 8), 1)",
    "_no_amount": "double(amount IS NULL)",
}


def with_data_role(
    payments: DataFrame, holdout_from: datetime.date = HOLDOUT_FROM
) -> DataFrame:
    """Return settled and failed payments, marked `train` if they first landed before `holdout_from`, else `holdout`."""
    data_split = F.when(
        F.col("first_landed_at") < timestamp_ntz_literal(holdout_from), "train"
    ).otherwise("holdout")
    finalized_payments = payments.where(F.col("status").isin(SETTLED, FAILED))
    return finalized_payments.withColumns(
        {"data_role": data_split, "failed": F.col("status") == FAILED}
    )


def train(examples: DataFrame) -> PipelineModel | None:
    """Fit a model on payments with `failed` as the label. Return None if there are no examples.

    Identical inputs are aggregated into one weighted row, so payments are scanned once rather than per iteration.
    """
    features_sql = ", ".join(
        f"{expression} AS {name}" for name, expression in _FEATURE_EXPRESSIONS.items()
    )
    transformer = SQLTransformer(statement=f"SELECT *, {features_sql} FROM __THIS__")
    label = F.col("failed").cast("double").alias("label")
    weighted_examples = materialize(
        transformer.transform(examples).groupBy(*_FEATURE_EXPRESSIONS, label).count()
    )
    if weighted_examples.isEmpty():
        return None
    stages = [
        FeatureHasher(
            inputCols=list(_FEATURE_EXPRESSIONS),
            outputCol="features",
            numFeatures=2**12,
        ),
        LogisticRegression(
            family="binomial",
            weightCol="count",
            regParam=1e-4,
            standardization=False,
            tol=1e-5,
        ),
    ]
    return PipelineModel(
        [transformer, *Pipeline(stages=stages).fit(weighted_examples).stages]
    )


def predict(payments: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Add `failure_probability`, which is null if `model` is None. Null and unseen feature values are supported."""
    if model is None:
        return payments.withColumn("failure_probability", F.lit(None).cast("double"))
    probability = vector_to_array("probability")[1].alias("failure_probability")
    return model.transform(payments).select(*payments.columns, probability)
