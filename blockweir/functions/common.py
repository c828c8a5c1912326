"""Common column expressions shared across jobs."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_size,
    coalesce,
    collect_list,
    greatest,
    lit,
    lower,
    sort_array,
    struct,
)

from blockweir.functions.quantities import div

PARTITION_SIZE = 100_000


def block_partition(partition_size: int = PARTITION_SIZE) -> Column:
    """Return the partition for `block_number`, with `partition_size` block numbers per partition."""
    return div("block_number", partition_size).alias("block_partition")


def array_size_or_zero(array_col: Column | str) -> Column:
    """Return the array size as bigint, or 0 for a null array."""
    return coalesce(array_size(array_col), lit(0)).cast("bigint")


def lowercase_columns(*names: str) -> list[Column]:
    """Normalize the given hex string columns to lowercase, keeping their names."""
    return [lower(name).alias(name) for name in names]


def or_zero(name: str) -> Column:
    """Replace nulls in a count column with 0, such as those from an outer join or an empty sum."""
    return coalesce(name, lit(0)).alias(name)


def collect_sorted_list(name: str, by: Sequence[str]) -> Column:
    """Collect a column's values per group into an array sorted on `by`. Use only for groups of bounded size."""
    return sort_array(collect_list(struct(*by, name)))[name]


def job_size_setting(name: str) -> Column:
    """Return a job's size setting as bigint, clamped to at least 1 because lower values would stall the job."""
    return greatest(name, lit(1)).cast("bigint")


def is_true(condition: Column) -> Column:
    """Return the condition with null treated as false."""
    return coalesce(condition, lit(False))
