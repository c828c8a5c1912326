"""Streaming source for a table's appends.

The stream reads the commit log rather than the data folder, so consumers never see files from failed writes or
reprocess rows after compaction. Consumer lag must stay within the retention periods.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode

from blockweir.sinks.table import StagedWrite, Table

COMMITS_PER_BATCH = 100


def stream_appends(table: Table) -> DataFrame:
    """Stream each `folder` appended to `table` in commit order. A commit is never split across micro-batches."""
    reader = table.spark.readStream.schema("operation string, added array<string>")
    commits = reader.option("maxFilesPerTrigger", COMMITS_PER_BATCH).json(
        table.commit_folder
    )
    return commits.filter("operation = 'append'").select(
        explode("added").alias("folder")
    )


def read_appended(table: Table, folders: DataFrame) -> DataFrame:
    """Read the rows for one `stream_appends` micro-batch with a batch Parquet scan."""
    return table.scan(
        StagedWrite(table.head().schema, [folder for (folder,) in folders.collect()])
    )
