"""Rebuild and republish faulty payloads from raw blocks and logs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from blockweir.blocks.assemble import encode_selected_blocks
from blockweir.blocks.selection import BLOCK_NUMBER_KEYS
from blockweir.operators.running import with_row_numbers
from blockweir.quality.repairs import find_canonical_faults, merge_fault_ranges
from blockweir.sinks.block_table import BlockTable
from blockweir.sinks.table import Table
from blockweir.workspace import materialize, temporary_steps

# Faults that can be repaired from raw data. Log gaps that also exist in the raw logs require a new download.
_FAULT_SQL = """
    CASE WHEN fault = 'UNREADABLE' THEN fault
         WHEN fault = 'OTHER_BLOCK' THEN 'FOREIGN'
         WHEN is_short THEN 'INCOMPLETE' END"""


@temporary_steps()
def repair_payloads(
    table: BlockTable, raw_blocks: DataFrame, raw_logs: DataFrame, report_folder: str
) -> DataFrame:
    """Append, in one commit, a new version of every UNREADABLE, FOREIGN or INCOMPLETE canonical block with raw data.

    New rows keep their original job ID so that the job's feeds see no chain change. They are read back and validated,
    and a rerun appends nothing. Returns each faulty block with a `repaired` flag and its current transaction and log
    counts. This is written to `repairs` under `report_folder`, alongside `refetch` (ranges to download before repair).
    """
    faulty_blocks = materialize(
        _judged(table.read(), raw_blocks, raw_logs).filter("fault IS NOT NULL")
    )
    repairable = with_row_numbers(
        faulty_blocks.filter("fetch_id IS NOT NULL"), BLOCK_NUMBER_KEYS, "position"
    )
    unrepairable = outcomes = faulty_blocks.filter("fetch_id IS NULL")
    if not repairable.isEmpty():
        previous_max_seq = table.last_seq()
        source_blocks = raw_blocks.drop("job_id").join(
            repairable.select("fetch_id", "job_id"), "fetch_id"
        )
        table.publish(encode_selected_blocks(repairable, source_blocks, raw_logs))
        written_blocks = table.read_around(repairable).filter(
            col("publish_seq") > previous_max_seq
        )
        validated = materialize(_judged(written_blocks, raw_blocks, raw_logs))
        if failure := validated.filter("fault IS NOT NULL").first():
            raise RuntimeError(
                f"block {failure.block_number} of chain {failure.chain_id} is {failure.fault} after its repair"
            )
        outcomes = outcomes.unionByName(
            validated.drop("fault").join(
                repairable.select(*BLOCK_NUMBER_KEYS, "fault"), BLOCK_NUMBER_KEYS
            )
        )

    Table(table.spark, f"{report_folder}/refetch").replace(
        merge_fault_ranges(unrepairable)
    )
    report = Table(table.spark, f"{report_folder}/repairs")
    report.replace(
        outcomes.selectExpr(
            *BLOCK_NUMBER_KEYS,
            "block_hash AS hash",
            "fault",
            "fetch_id IS NOT NULL AS repaired",
            "stored_txs AS tx_count",
            "stored_logs AS log_count",
        )
    )
    return report.read()


def _judged(
    published: DataFrame, raw_blocks: DataFrame, raw_logs: DataFrame
) -> DataFrame:
    return find_canonical_faults(published, raw_blocks, raw_logs).withColumn(
        "fault", expr(_FAULT_SQL)
    )
