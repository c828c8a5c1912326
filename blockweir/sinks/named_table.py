"""Register the block table in the session catalog so it can be queried with Spark SQL."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, str_to_map
from pyspark.sql.types import StructType

from blockweir.files import HadoopFileSystem
from blockweir.functions.common import PARTITION_SIZE
from blockweir.functions.quantities import div
from blockweir.monitoring.scans import measure_scan_cost
from blockweir.operators.ranges import (
    CELL_KEY,
    explode_point_cells,
    explode_range_cells,
)
from blockweir.sinks.block_table import BLOCK_TABLE_SCHEMA, BlockTable
from blockweir.sinks.maintenance import FILE_RETENTION, HISTORY_RETENTION
from blockweir.sinks.snapshot import PARTITION_COLUMNS, export_snapshot
from blockweir.workspace import materialize

# Dynamic partition pruning filters on each join key separately. A composite key scans only the requested pairs.
_REQUESTED_ROWS_SQL = """
    SELECT /*+ BROADCAST(asked) */ *
    FROM {name} AS blocks LEFT SEMI JOIN (SELECT * FROM {{partitions}} WHERE hits > 0) AS asked
        ON concat(blocks.chain_id, '/', blocks.block_partition) = concat(asked.chain_id, '/', asked.block_partition)"""

# Pre-aggregate by the hierarchical cells of `operators.ranges`, so each range joins a few aggregates, not every row.
# To avoid double counting, a block number or version counts only in the range's first partition that contains it.
_RANGE_CONTENTS_SQL = """
    WITH versions AS (
        SELECT chain_id, block_partition, block_number, lower(hash) AS hash, count(*) AS row_count,
               sum(octet_length(block_data)) AS payload_bytes, max(publish_seq) AS last_publish_seq
        FROM ({asked_rows})
        GROUP BY ALL
    ), placed AS (
        SELECT *,
               lag(block_partition) OVER (PARTITION BY chain_id, block_number ORDER BY block_partition, hash)
                   AS number_in,
               lag(block_partition) OVER (PARTITION BY chain_id, block_number, hash ORDER BY block_partition)
                   AS hash_in
        FROM versions
    ), sums AS (
        SELECT /*+ REBALANCE */ chain_id, shiftright(block_number, _shift) AS _cell, _shift, block_partition, number_in,
               hash_in, count(*) AS versions, sum(row_count) AS row_count, sum(payload_bytes) AS payload_bytes,
               max(last_publish_seq) AS last_publish_seq
        FROM placed LATERAL VIEW explode(sequence(0, 4 * (length(hex(block_number)) - 1), 4)) AS _shift
        GROUP BY ALL
    )
    SELECT request_id,
           coalesce(sum(row_count), 0) AS row_count,
           coalesce(sum(versions) FILTER (WHERE number_in IS NULL OR number_in < first_partition), 0) AS block_count,
           coalesce(sum(versions) FILTER (WHERE hash_in IS NULL OR hash_in < first_partition), 0) AS version_count,
           count(DISTINCT block_partition) AS partition_count,
           coalesce(sum(payload_bytes), 0) AS payload_bytes,
           max(last_publish_seq) AS last_publish_seq
    FROM {{cells}} AS cells LEFT JOIN sums
        ON cells.chain_id = sums.chain_id AND cells._cell = sums._cell AND cells._shift = sums._shift
        AND block_partition BETWEEN first_partition AND last_partition
    GROUP BY request_id"""


class CatalogBlockTable:
    """External table `name` over the snapshot at `location`, partitioned by `chain_id` and `block_partition`.

    Creates the table and the `canonical` view (latest row per chain and block number) if they do not exist. An existing
    table is never altered; ValueError is raised if its layout or location differs. Table properties describe the
    source block table's storage policy. Spark does not enforce them, so write only through `sync`.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        location: str,
        partition_size: int = PARTITION_SIZE,
    ):
        if not re.fullmatch(r"\w+(\.\w+){0,2}", name, re.ASCII):
            raise ValueError(f"{name!r} is no plain table name")
        self.name = name
        self.canonical = f"{name}_canonical"
        self._spark = spark
        self._files = HadoopFileSystem(spark, location)
        self._partition_size = partition_size
        if not spark.catalog.tableExists(name):
            self._create()
        self._check()
        spark.sql(f"""
            CREATE VIEW IF NOT EXISTS {self.canonical} AS SELECT * EXCEPT (age)
            FROM (SELECT *, row_number() OVER (PARTITION BY chain_id, block_number ORDER BY publish_seq DESC) AS age
                  FROM {name})
            WHERE age = 1""")

    def sync(self, table: BlockTable) -> None:
        """Sync all committed rows of `table` to the catalog table. This operation is idempotent."""
        if table.partition_size != self._partition_size:
            raise ValueError(
                f"{self.name} has partitions of {self._partition_size} blocks, not {table.partition_size}"
            )
        export_snapshot(table, self._files.root)
        self._add_partitions()

    def range_contents(self, ranges: DataFrame) -> DataFrame:
        """Aggregate blocks per `request_id`, matching on `chain_id` and the inclusive `from_block` to `to_block` range.

        Returns counts of rows, distinct block numbers, distinct versions and partitions, plus total payload bytes and
        the maximum `publish_seq`. A range with a null bound or reversed bounds matches no rows.
        """
        query = _RANGE_CONTENTS_SQL.format(
            asked_rows=_REQUESTED_ROWS_SQL.format(name=self.name)
        )
        cells = explode_range_cells(
            self._with_partitions(ranges), col("from_block"), col("to_block")
        )
        return self._spark.sql(query, partitions=self._partitions(ranges), cells=cells)

    def partitions_opened(self, ranges: DataFrame) -> tuple[int, int]:
        """Return the number of partitions read by a join with `ranges` (from scan metrics) and the table's total."""
        partitions = self._partitions(ranges)
        requested_rows = self._spark.sql(
            _REQUESTED_ROWS_SQL.format(name=self.name), partitions=partitions
        )
        return measure_scan_cost(requested_rows).partitions, partitions.count()

    def _with_partitions(self, ranges: DataFrame) -> DataFrame:
        first, last = (
            div(bound, self._partition_size) for bound in ("from_block", "to_block")
        )
        bounds = ranges.select("request_id", "chain_id", "from_block", "to_block")
        return bounds.withColumns({"first_partition": first, "last_partition": last})

    def _partitions(self, ranges: DataFrame) -> DataFrame:
        """List catalog partitions, with `hits` > 0 where a range overlaps. Metadata only, so safe to broadcast."""
        partition_spec = str_to_map("partition", lit("/"), lit("="))
        listing = self._spark.sql(f"SHOW PARTITIONS {self.name}")
        partitions = listing.select(
            *(
                partition_spec[name].cast("bigint").alias(name)
                for name in PARTITION_COLUMNS
            )
        )
        valid_ranges = self._with_partitions(ranges).filter("from_block <= to_block")
        partition_ranges = valid_ranges.select(
            "chain_id", "first_partition", "last_partition"
        ).distinct()
        range_cells = explode_range_cells(
            partition_ranges, col("first_partition"), col("last_partition")
        )
        requested = (
            range_cells.select("chain_id", *CELL_KEY)
            .distinct()
            .withColumn("hit", lit(1))
        )
        joined = explode_point_cells(partitions, "block_partition").join(
            requested, ["chain_id", *CELL_KEY], "left"
        )
        return materialize(
            joined.groupBy(PARTITION_COLUMNS).agg(count("hit").alias("hits"))
        )

    def _properties(self) -> dict[str, str]:
        return {
            "blockweir.appendOnly": "true",
            "blockweir.historyRetention": f"interval {HISTORY_RETENTION.days} days",
            "blockweir.replacedFileRetention": f"interval {FILE_RETENTION.days} days",
            "blockweir.partitionSize": str(self._partition_size),
        }

    def _create(self) -> None:
        properties = ", ".join(
            f"'{key}' = '{value}'" for key, value in self._properties().items()
        )
        location = re.sub(r"['\\]", r"\\\g<0>", self._files.root)
        self._spark.sql(f"""
            CREATE TABLE {self.name} ({BLOCK_TABLE_SCHEMA}) USING parquet PARTITIONED BY ({", ".join(PARTITION_COLUMNS)})
            LOCATION '{location}' TBLPROPERTIES ({properties})""")
        self._add_partitions()

    def _check(self) -> None:
        columns = self._spark.catalog.listColumns(self.name)
        expected = StructType.fromDDL(BLOCK_TABLE_SCHEMA)
        actual = {
            (column.name, column.dataType, column.isPartition) for column in columns
        }
        if actual != {
            (field.name, field.dataType.simpleString(), field.name in PARTITION_COLUMNS)
            for field in expected
        }:
            raise ValueError(
                f"{self.name} exists with other columns or partitions than a block table"
            )
        details = {
            row.col_name: row.data_type
            for row in self._spark.sql(f"DESCRIBE EXTENDED {self.name}").collect()
        }
        if HadoopFileSystem(self._spark, details["Location"]).root != self._files.root:
            raise ValueError(
                f"{self.name} exists at {details['Location']}, not at {self._files.root}"
            )
        if (
            not self._properties().items()
            <= dict(
                self._spark.sql(f"SHOW TBLPROPERTIES {self.name}").collect()
            ).items()
        ):
            raise ValueError(
                f"{self.name} exists with other properties than {self._properties()}"
            )

    def _add_partitions(self) -> None:
        if self._files.exists(self._files.root):
            self._spark.catalog.recoverPartitions(self.name)
        self._spark.catalog.refreshTable(self.name)
