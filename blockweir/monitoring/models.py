"""Models that predict request duration and failure probability from features known before the request is sent.

Both are linear in the endpoint, the method and the log of the request size. Calls with identical features are
pre-aggregated into weighted rows, so training costs a single aggregation regardless of the number of calls.
Every fifth call is held out for evaluation.
"""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import (
    OneHotEncoder,
    SQLTransformer,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    expm1,
    greatest,
    least,
    lit,
    log1p,
    percentile_approx,
)

from blockweir.monitoring.requests import deduplicate_calls, failed
from blockweir.workspace import materialize

INPUTS = ["endpoint_id", "rpc_method", "block_count"]

_FEATURES_SQL = """
    SELECT *, concat('endpoint ', endpoint_id) AS endpoint, concat('method ', rpc_method) AS method,
           ln(greatest(block_count, 1)) AS log_blocks
    FROM __THIS__"""
_CATEGORICAL_COLUMNS = ["endpoint", "method"]
_REG_PARAM = 0.002

# Keeps predictions finite for requests far larger than any in the training data.
_MAX_DURATION_MS = 2.0**63

# Weight of the synthetic rows that keep the fit well defined when the training set is empty or has a single label.
_PRIOR_WEIGHT = 1e-3


def _is_held_out() -> Column:
    return (col("call_id") % 5 == 0).alias("held_out")


def _fit(
    train_df: DataFrame,
    prior_labels: list[float],
    estimator: LinearRegression | LogisticRegression,
) -> PipelineModel:
    """Fit `estimator` on the input features, `label` and `weight`. Unseen categories get the average effect."""
    prior_df = train_df.sparkSession.range(1).select(
        lit(-1).alias("endpoint_id"),
        lit("").alias("rpc_method"),
        explode(lit(prior_labels)).alias("label"),
        lit(_PRIOR_WEIGHT).alias("weight"),
    )
    index_cols, one_hot_cols = (
        [f"{name}_{suffix}" for name in _CATEGORICAL_COLUMNS]
        for suffix in ("index", "indicator")
    )
    stages = [
        SQLTransformer(statement=_FEATURES_SQL),
        StringIndexer(
            inputCols=_CATEGORICAL_COLUMNS,
            outputCols=index_cols,
            handleInvalid="keep",
            stringOrderType="alphabetAsc",
        ),
        OneHotEncoder(inputCols=index_cols, outputCols=one_hot_cols),
        VectorAssembler(inputCols=[*one_hot_cols, "log_blocks"], outputCol="features"),
        estimator.setParams(weightCol="weight", regParam=_REG_PARAM),
    ]
    return Pipeline(stages=stages).fit(
        materialize(train_df.unionByName(prior_df, allowMissingColumns=True))
    )


def timed_calls(calls: DataFrame) -> DataFrame:
    """Return deduplicated successful calls that have a duration, with the input features and `held_out`."""
    return deduplicate_calls(
        calls.filter("failure IS NULL AND duration_ms >= 0"),
        _is_held_out(),
        "duration_ms",
        *INPUTS,
    )


def fit_duration_model(calls: DataFrame) -> PipelineModel:
    """Fit a linear regression of log duration on the training split."""
    grouped = calls.filter("NOT held_out").groupBy(*INPUTS)
    train_df = grouped.agg(
        avg(log1p("duration_ms")).alias("label"), count("*").alias("weight")
    )
    return _fit(train_df, [0.0, 10.0], LinearRegression())


def predict_durations(model: PipelineModel, calls: DataFrame) -> DataFrame:
    """Add `predicted_ms` to logged or planned calls."""
    predicted_ms = least(greatest(expm1("prediction"), lit(0.0)), lit(_MAX_DURATION_MS))
    return model.transform(calls).select(
        *calls.columns, predicted_ms.alias("predicted_ms")
    )


def evaluate_duration_predictions(predictions: DataFrame) -> DataFrame:
    """Compute the held-out mean absolute error in log space for the model and a training-median baseline."""
    train_median = (
        predictions.filter("NOT held_out")
        .agg(percentile_approx("duration_ms", 0.5))
        .scalar()
    )
    actual = log1p("duration_ms")
    errors = predictions.filter("held_out").select(
        F.abs(log1p("predicted_ms") - actual).alias("model"),
        F.abs(log1p(train_median) - actual).alias("baseline"),
    )
    return errors.agg(
        count("*").alias("held_out_calls"),
        avg("model").alias("model_error"),
        avg("baseline").alias("baseline_error"),
    )


def call_outcomes(calls: DataFrame) -> DataFrame:
    """Return deduplicated calls with the input features, `held_out` and `failed`."""
    return deduplicate_calls(calls, _is_held_out(), failed(), *INPUTS)


def fit_failure_model(outcomes: DataFrame) -> PipelineModel:
    """Fit a logistic regression of call failure on the training split."""
    grouped = outcomes.filter("NOT held_out").groupBy(
        *INPUTS, col("failed").cast("double").alias("label")
    )
    return _fit(
        grouped.agg(count("*").alias("weight")),
        [0.0, 1.0],
        LogisticRegression(maxIter=25),
    )


def predict_failures(model: PipelineModel, calls: DataFrame) -> DataFrame:
    """Add `failure_probability` to logged or planned calls."""
    return model.transform(calls).select(
        *calls.columns, vector_to_array("probability")[1].alias("failure_probability")
    )


def evaluate_failure_predictions(predictions: DataFrame) -> DataFrame:
    """Compute ROC AUC and the predicted and actual failure rates on the held-out calls."""
    label = col("failed").cast("double").alias("label")
    counts = materialize(
        predictions.filter("held_out").groupBy("failure_probability", label).count()
    )
    auc = BinaryClassificationEvaluator(
        rawPredictionCol="failure_probability", weightCol="count"
    ).evaluate(counts)
    return counts.agg(
        F.sum("count").alias("held_out_calls"),
        lit(auc).alias("area_under_roc"),
        (F.sum(col("failure_probability") * col("count")) / F.sum("count")).alias(
            "predicted_rate"
        ),
        (F.sum(col("label") * col("count")) / F.sum("count")).alias("failure_rate"),
    )
