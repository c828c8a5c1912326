"""Measure how much data a query reads from its file scan metrics."""

from collections.abc import Iterator
from typing import NamedTuple

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame


class ScanCost(NamedTuple):
    """The number of partitions and files scanned, and of rows read after row group and page skipping."""

    partitions: int
    files: int
    rows: int


def measure_scan_cost(df: DataFrame) -> ScanCost:
    """Run a count on `df` and sum the metrics of its partitioned table scans."""
    count_df = df.groupBy().count()
    count_df.collect()
    leaf_metrics = (
        leaf.metrics()
        for leaf in _iter_leaf_nodes(count_df._jdf.queryExecution().executedPlan())
    )
    scans = [
        metrics
        for metrics in leaf_metrics
        if metrics.contains("numFiles") and metrics.contains("numPartitions")
    ]
    metric_names = ("numPartitions", "numFiles", "numOutputRows")
    return ScanCost(
        *(
            sum(metrics.apply(name).value() for metrics in scans)
            for name in metric_names
        )
    )


def _iter_leaf_nodes(plan: JavaObject) -> Iterator[JavaObject]:
    node_type = plan.getClass().getSimpleName()
    if node_type == "AdaptiveSparkPlanExec":
        yield from _iter_leaf_nodes(plan.executedPlan())
    elif node_type.endswith("QueryStageExec"):
        yield from _iter_leaf_nodes(plan.plan())
    elif plan.children().isEmpty():
        yield plan
    else:
        for i in range(plan.children().size()):
            yield from _iter_leaf_nodes(plan.children().apply(i))
