"""Import plain Parquet block tables that have no write sequence, only a write timestamp with second precision."""

from collections.abc import Mapping
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, lower
from pyspark.sql.types import StructType

from blockweir.blocks.selection import BLOCK_NUMBER_KEYS
from blockweir.chain.ancestry import VERSION_KEYS, compute_fork_tip_heights
from blockweir.files import HadoopFileSystem
from blockweir.functions.common import lowercase_columns
from blockweir.operators.keyed import join_lookup
from blockweir.operators.running import with_row_numbers
from blockweir.sinks.block_table import BlockTable
from blockweir.workspace import materialize, temporary_steps

PLAIN_SCHEMA = """
    block_number bigint, hash string, parent_hash string, block_data binary, created_at bigint,
    block_partition bigint"""

_ROW_KEYS = ["file", "row_index"]


@temporary_steps()
def import_plain_tables(
    table: BlockTable, sources: Mapping[str, int], job_id: int = 0
) -> None:
    """Append all rows from `sources`, a mapping of folder to chain ID, unchanged and in a single commit.

    Each row gets a new `publish_seq`. For the same block number, later writes rank higher. Ties within a second go to
    the fork with the highest tip, since that is the one the chain followed, and then to the greater hash.

    Previously imported sources are skipped. Raises ValueError without committing if such a source's row count has
    changed, if a source is not a `PLAIN_SCHEMA` table partitioned by `block_partition`, or if the written row count
    does not match the source row count.
    """
    spark = table.spark
    properties = table.head().properties
    source_dfs = []
    row_counts = {}
    for folder, chain_id in sources.items():
        df = _read_source(spark, folder)
        import_key = f"imported:{HadoopFileSystem(spark, folder).root}"
        row_count = df.count()
        if import_key not in properties and import_key not in row_counts:
            source_dfs.append(df.withColumn("chain_id", lit(chain_id).cast("bigint")))
            row_counts[import_key] = row_count
        elif row_count != (properties | row_counts)[import_key]:
            raise ValueError(
                f"{folder} has {row_count} rows, but had {properties[import_key]} when it was imported"
            )
    if not source_dfs:
        return

    df = reduce(DataFrame.union, source_dfs)
    hash_cols = lower("hash").alias("block_hash"), *lowercase_columns("parent_hash")
    keys = materialize(
        df.select(*_ROW_KEYS, *BLOCK_NUMBER_KEYS, *hash_cols, "created_at")
    )
    keys_with_tips = materialize(
        join_lookup(keys, compute_fork_tip_heights(keys), VERSION_KEYS)
    )
    numbered_keys = with_row_numbers(
        keys_with_tips,
        ["created_at", *BLOCK_NUMBER_KEYS, "reach", "block_hash", *_ROW_KEYS],
        "position",
    )
    publish_seqs = numbered_keys.select(
        *_ROW_KEYS, (col("position") + (table.last_seq() + 1)).alias("publish_seq")
    )
    sequenced = (
        df.join(publish_seqs, _ROW_KEYS)
        .drop(*_ROW_KEYS)
        .withColumn("job_id", lit(job_id).cast("bigint"))
    )
    table.append_counted(sequenced, sum(row_counts.values()), row_counts)


def _read_source(spark: SparkSession, folder: str) -> DataFrame:
    """Validate and read a source table, adding the file path and row index to distinguish duplicate rows."""
    try:
        actual_types = dict(
            spark.read.option("mergeSchema", "true").parquet(folder).dtypes
        )
    except AnalysisException as error:
        raise ValueError(f"{folder} is no Parquet table") from error
    fs = HadoopFileSystem(spark, folder)
    if actual_types.get("block_partition") == "int":
        # Spark infers the narrowest type that fits the partition directory values.
        actual_types["block_partition"] = "bigint"
    expected_types = {
        field.name: field.dataType.simpleString()
        for field in StructType.fromDDL(PLAIN_SCHEMA)
    }
    if actual_types != expected_types or not all(
        name.startswith("block_partition=") for name in fs.names(fs.root)
    ):
        raise ValueError(
            f"{folder} must have the columns {expected_types} and be partitioned by block_partition"
        )
    df = spark.read.schema(PLAIN_SCHEMA).parquet(folder)
    return df.selectExpr("*", "_metadata.file_path AS file", "_metadata.row_index")
