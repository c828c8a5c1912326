"""Batch published blocks into messages for a message bus that limits bytes and rows per request."""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    col,
    collect_list,
    explode,
    floor,
    lit,
    octet_length,
    posexplode,
    sort_array,
    struct,
)

from blockweir.functions.common import collect_sorted_list
from blockweir.functions.quantities import div
from blockweir.operators.running import over_earlier, row_count
from blockweir.workspace import materialize

PAGE_ROWS = 65_536

_STREAM_KEY = ["chain_id", "block_partition"]
_GROUP_SCHEMA = (
    "first_seq bigint, last_seq bigint, row_count bigint, total_bytes bigint"
)


class GroupLimits(NamedTuple):
    max_bytes: int
    max_rows: int


def pack_groups(
    published: DataFrame,
    limits: Sequence[GroupLimits],
    page_rows: int = PAGE_ROWS,
    keys: Sequence[str] = _STREAM_KEY,
) -> DataFrame:
    """Greedily pack rows with the same `keys` into groups, in publish order, once for each entry in `limits`.

    A row is added to the current group unless that would exceed a limit; a row over `max_bytes` gets its own group.

    Each group's start depends on all preceding groups, but large partitions are still packed in parallel by splitting
    them into pages. A page's first group starts within its first `max_rows` rows, so each page computes a transition
    from every such start offset to the next page's start offset. Applying these transitions in page order resolves
    each page's actual start, after which pages are packed independently.
    """
    lookahead_rows = max(limit.max_rows for limit in limits)
    page_rows = max(page_rows, lookahead_rows)
    limits_sql = ", ".join(
        f"({max_bytes}L AS max_bytes, {max_rows}L AS max_rows)"
        for max_bytes, max_rows in limits
    )
    pages = materialize(
        _build_pages(published, keys, page_rows, lookahead_rows)
    ).selectExpr("*", f"inline(array({limits_sql}))")
    packing_keys = [*GroupLimits._fields, *keys]
    page = struct(
        col("rows.bytes").alias("bytes"),
        *GroupLimits._fields,
        lit(page_rows).alias("own_rows"),
    )

    transitions_udf = arrow_udf(
        _compute_page_transitions, "array<struct<start bigint, groups bigint>>"
    )
    resolve_starts_udf = arrow_udf(
        _resolve_page_starts, "array<struct<start bigint, groups_before bigint>>"
    )
    page_starts = (
        pages.select(*packing_keys, "page", transitions_udf(page).alias("hand_overs"))
        .groupBy(*packing_keys)
        .agg(collect_sorted_list("hand_overs", by=["page"]).alias("pages"))
        .select(
            *packing_keys,
            posexplode(resolve_starts_udf("pages")).alias("page", "entry"),
        )
    )
    pack_udf = arrow_udf(_pack_pages, f"array<struct<{_GROUP_SCHEMA}>>")
    groups = pack_udf(page, "rows.publish_seq", "entry.start")
    return (
        pages.join(page_starts, [*packing_keys, "page"])
        .select(
            *packing_keys,
            "entry.groups_before",
            posexplode(groups).alias("place", "packed"),
        )
        .selectExpr("max_bytes", *keys, "groups_before + place AS group_no", "packed.*")
        .withColumn("oversized", col("total_bytes") > col("max_bytes"))
    )


def _build_pages(
    published: DataFrame, keys: Sequence[str], page_rows: int, lookahead_rows: int
) -> DataFrame:
    """Collect each page's sorted `rows`, plus the lookahead rows from the next page that its last group may include."""
    row_sizes = published.select(
        *keys, "publish_seq", octet_length("block_data").alias("bytes")
    )
    ranked = over_earlier(
        materialize(row_sizes), keys, ["publish_seq"], rank=row_count()
    )
    page_ids = array_distinct(
        array(div("rank", page_rows), floor((col("rank") - lookahead_rows) / page_rows))
    )
    return (
        ranked.withColumn("page", explode(page_ids))
        .filter("page >= 0")
        .groupBy(*keys, "page")
        .agg(sort_array(collect_list(struct("publish_seq", "bytes"))).alias("rows"))
    )


class _Page:
    """A page of rows: `before[i]` is row i's byte offset, and `ends[i]` the exclusive end of a group starting at i."""

    def __init__(self, page: pa.StructScalar):
        sizes = page["bytes"].values.to_numpy()
        self.max_rows = page["max_rows"].as_py()
        self.own_rows = min(page["own_rows"].as_py(), len(sizes))
        self.is_last = self.own_rows == len(sizes)
        self.before = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
        byte_limit_ends = (
            np.searchsorted(
                self.before, self.before[:-1] + page["max_bytes"].as_py(), side="right"
            )
            - 1
        )
        row_indices = np.arange(len(sizes))
        self.ends = np.clip(
            byte_limit_ends, row_indices + 1, row_indices + self.max_rows
        )

    def hand_overs(self) -> list[tuple[int, int]]:
        """Return the next page's start offset and this page's group count for each possible start offset."""
        offsets = np.arange(0 if self.is_last else self.max_rows)
        group_counts = np.zeros_like(offsets)
        while (in_page := offsets < self.own_rows).any():
            offsets[in_page] = self.ends[offsets[in_page]]
            group_counts += in_page
        return list(zip((offsets - self.own_rows).tolist(), group_counts.tolist()))

    def groups(self, seqs: np.ndarray, start: int) -> Iterator[tuple]:
        """Yield the groups that begin on this page, starting from row `start`."""
        while start < self.own_rows:
            end = self.ends[start]
            yield seqs[start], seqs[end - 1], end - start, self.before[
                end
            ] - self.before[start]
            start = end


def _compute_page_transitions(pages: pa.Array) -> pa.Array:
    return pa.array(
        [_Page(page).hand_overs() for page in pages],
        _struct_list_type("start", "groups"),
    )


def _resolve_page_starts(hand_overs: pa.Array) -> pa.Array:
    def iter_page_starts(pages: pa.ListScalar) -> Iterator[tuple[int, int]]:
        start = group_count = 0
        for page in pages:
            yield start, group_count
            if len(page):
                transition = page[start].as_py()
                start = transition["start"]
                group_count = group_count + transition["groups"]

    return pa.array(
        [list(iter_page_starts(pages)) for pages in hand_overs],
        _struct_list_type("start", "groups_before"),
    )


def _pack_pages(pages: pa.Array, seqs: pa.Array, starts: pa.Array) -> pa.Array:
    groups = [
        list(_Page(page).groups(page_seqs.values.to_numpy(), start.as_py()))
        for page, page_seqs, start in zip(pages, seqs, starts)
    ]
    return pa.array(
        groups, _struct_list_type("first_seq", "last_seq", "row_count", "total_bytes")
    )


def _struct_list_type(*field_names: str) -> pa.DataType:
    return pa.list_(pa.struct([(name, pa.int64()) for name in field_names]))
