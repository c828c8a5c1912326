"""Cluster senders by behaviour to distinguish high-volume automated accounts from occasional payers."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    arrays_zip,
    ceil,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    inline,
    length,
    lit,
    log1p,
    lower,
    sequence,
    transform,
)

from blockweir.blocks.selection import get_current_blocks
from blockweir.functions.common import is_true, lowercase_columns
from blockweir.workspace import materialize

NUM_SEGMENTS = 5

_PORTIONS = 10_000
_FEATURE_COLUMNS = ["tx_count", "receiver_count", "call_share"]


def compute_sender_features(raw_blocks: DataFrame) -> DataFrame:
    """Compute the transaction count, distinct receiver count and share with calldata per chain and sender."""
    # Inputs can be 100 KB, so reduce them to a flag before the shuffle.
    is_call = transform(
        "transactions.tx_input", lambda tx_input: is_true(length(tx_input) > len("0x"))
    )
    address_columns = (
        col(f"transactions.{name}").alias(name)
        for name in ("from_address", "to_address")
    )
    return (
        get_current_blocks(
            raw_blocks,
            arrays_zip(*address_columns, is_call.alias("is_call")).alias(
                "transactions"
            ),
        )
        .select("chain_id", inline("transactions"))
        .dropna(subset="from_address")
        .groupBy("chain_id", *lowercase_columns("from_address"))
        .agg(
            count("*").alias("tx_count"),
            count_distinct(lower("to_address")).alias("receiver_count"),
            (count_if("is_call") / count("*")).alias("call_share"),
        )
    )


def _with_feature_vector(df: DataFrame) -> DataFrame:
    features = array(log1p("tx_count"), log1p("receiver_count"), "call_share")
    return df.withColumn("features", array_to_vector(features))


def fit_segments(
    sender_features: DataFrame, num_segments: int = NUM_SEGMENTS, num_runs: int = 2
) -> KMeansModel:
    """Fit k-means with `num_runs` different seeds and return the model with the lowest training cost.

    Senders with identical features are merged into weighted points. Spark ignores weights when initialising
    centroids, so a frequent feature vector is split into several points of roughly equal weight.
    """
    num_splits = ceil(col("count") * _PORTIONS / sender_features.count())
    points = (
        sender_features.groupBy(*_FEATURE_COLUMNS)
        .count()
        .withColumn("portion", explode(sequence(lit(1), num_splits)))
    )
    points = _with_feature_vector(
        materialize(
            points.select(
                *_FEATURE_COLUMNS, (col("count") / num_splits).alias("weight")
            )
        )
    )
    kmeans = KMeans(k=num_segments, weightCol="weight", predictionCol="segment")
    models = [kmeans.setSeed(seed).fit(points) for seed in range(num_runs)]
    return min(models, key=lambda model: model.summary.trainingCost)


def assign_segments(model: KMeansModel, sender_features: DataFrame) -> DataFrame:
    """Assign each sender to the `segment` with the nearest centroid."""
    return model.transform(_with_feature_vector(sender_features)).drop("features")
