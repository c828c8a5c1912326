"""Schedule message groups for a message bus with a rate limit per ordering key."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, lit

from blockweir.functions.quantities import div
from blockweir.operators.running import (
    SEGMENT_SIZE,
    highest,
    with_row_numbers,
    over_earlier,
    total,
)
from blockweir.plans.packing import GroupLimits, pack_groups
from blockweir.workspace import materialize

_MICROS_PER_SECOND = 1_000_000


def pace_groups(
    published: DataFrame,
    limits: GroupLimits,
    bytes_per_second: int,
    stretch: int = SEGMENT_SIZE,
) -> DataFrame:
    """Pack published blocks per chain and second, and compute each group's `send_us`, `done_us` and `wait_us`.

    Each chain sends one group at a time, as soon as it is ready and the previous one has finished. Timestamps are epoch
    microseconds, and durations are rounded up to a whole microsecond.

    In closed form, the send time is `busy`, the total duration of the chain's preceding groups, plus the maximum of
    `ready - busy` over this group and all preceding ones. The running sum and running maximum are both computed in
    segments of `stretch` groups, to avoid processing a whole chain in one task.
    """
    if bytes_per_second < 1:
        raise ValueError("the throughput must be at least one byte a second")
    groups = materialize(
        pack_groups(published, [limits], keys=["chain_id", "created_at"])
    )
    duration = div(
        col("total_bytes") * _MICROS_PER_SECOND + (bytes_per_second - 1),
        bytes_per_second,
    )
    timed_groups = groups.withColumns(
        {"ready": col("created_at") * _MICROS_PER_SECOND, "duration": duration}
    )
    queue = with_row_numbers(
        timed_groups, ["chain_id", "created_at", "first_seq"], "place"
    )

    window_args = (["chain_id"], ["place"], div("place", stretch))
    effective_start = col("ready") - col("busy")
    with_busy_time = materialize(
        over_earlier(queue, *window_args, busy=total("duration"))
    )
    send_time = col("busy") + greatest(effective_start, "latest_start")
    return over_earlier(
        with_busy_time, *window_args, latest_start=highest(effective_start)
    ).select(
        lit(bytes_per_second).cast("bigint").alias("bytes_per_second"),
        "chain_id",
        "first_seq",
        "row_count",
        "total_bytes",
        send_time.alias("send_us"),
        (send_time + col("duration")).alias("done_us"),
        (send_time - col("ready")).alias("wait_us"),
    )
