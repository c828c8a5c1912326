"""Chain, branch and reorg queries that run against a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from blockweir.blocks.selection import BLOCK_NUMBER_KEYS
from blockweir.chain import ancestry, canonical, devnets, reads, reorgs
from blockweir.chain.hash_index import HashIndex
from blockweir.chain.hash_lookup import look_up_hashes, build_data_skipping_report
from blockweir.chain.probing import locate_forks
from blockweir.chain.rounds import evaluate_rounds, plan_next_steps, extract_round_keys
from blockweir.operators.as_of import join_as_of
from blockweir.operators.keyed import latest
from blockweir.sinks.block_table import BlockTable
from blockweir.sinks.checkpoints import build_checkpoints, parse_resume_points
from blockweir.sinks.table import Table
from blockweir.sources.devnet_chain import LastMinedNodes, select_mined_keys
from blockweir.sources.tables import read_table, read_tables
from blockweir.workspace import materialize, new_folder


def classify_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay each job's download rounds from its checkpoint and return each round's verdict and next step."""
    jobs, resume_points, raw_blocks = read_tables(
        spark, data_dir, "ingest_jobs", "resume_points", "raw_blocks"
    )
    evaluation = evaluate_rounds(
        extract_round_keys(raw_blocks),
        jobs,
        build_checkpoints(parse_resume_points(resume_points), jobs),
    )
    return plan_next_steps(evaluation.verdicts, jobs)


def canonical_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the canonical block for each chain and block number, with its finality status."""
    return canonical.build_canonical_chain(
        read_table(spark, data_dir, "published_blocks")
    )


def published_on_chain_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each published row as canonical or reorged, and as a first or duplicate publish."""
    return canonical.compute_version_flags(
        read_table(spark, data_dir, "published_blocks")
    )


def chain_heads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each chain's published head and tail, and how far fetching is ahead."""
    return canonical.build_chain_overview(
        *read_tables(spark, data_dir, "published_blocks", "raw_blocks")
    )


def reorg_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each chain's rewritten block ranges and their depths."""
    return reorgs.find_rewritten_ranges(read_table(spark, data_dir, "published_blocks"))


def reorg_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each job rewind with the block hash before and after the reorg."""
    return reorgs.find_rewinds(
        *read_tables(spark, data_dir, "published_blocks", "ingest_jobs")
    )


def reorged_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the outcome of each transaction in a replaced block."""
    return reorgs.classify_reorged_transactions(
        read_table(spark, data_dir, "raw_blocks")
    )


def trace_fork_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each replaced block back to the fork point of its branch."""
    return ancestry.find_fork_points(read_table(spark, data_dir, "raw_blocks"))


def longest_branch_by_ancestry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group published blocks into trees by parent hash and find the longest branch of each."""
    return ancestry.find_main_branches(read_table(spark, data_dir, "published_blocks"))


def serve_block_reads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a hash index of the published blocks and serve all read requests from it."""
    requests, published = read_tables(
        spark, data_dir, "read_requests", "published_blocks"
    )
    index = HashIndex(spark, new_folder(spark, "hash-index"))
    index.catch_up(published)
    return index.serve(requests)


def lookup_blocks_by_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each block in `known_counts` by hash and report whether it is still canonical."""
    published, known_counts = read_tables(
        spark, data_dir, "published_blocks", "known_counts"
    )
    folder = new_folder(spark, "hash-lookup")
    table = BlockTable(spark, f"{folder}/blocks")
    table.append(published)
    existing_hashes = [
        tuple(row) for row in published.select("chain_id", "hash").head(1)
    ]
    missing_hashes = [
        (chain_id, f"{block_hash}-absent") for chain_id, block_hash in existing_hashes
    ]
    Table(spark, f"{folder}/report").replace(
        build_data_skipping_report(table, existing_hashes + missing_hashes)
    )
    return look_up_hashes(table, known_counts)


def serve_log_reads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the logs for the requested block numbers, aggregated by block hash."""
    return reads.read_logs(*read_tables(spark, data_dir, "read_requests", "raw_logs"))


def range_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the blocks, transactions and logs in each requested range."""
    requests, raw_blocks, raw_logs = read_tables(
        spark, data_dir, "read_requests", "raw_blocks", "raw_logs"
    )
    range_columns = ["chain_id", "from_block", "to_block"]
    ranges = requests.filter("kind = 'range'").select("request_id", *range_columns)
    return reads.range_contents(ranges, raw_blocks, raw_logs).drop(*range_columns)


def devnet_fork_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the canonical fork and its block for each devnet block number."""
    return devnets.resolve_forks(read_table(spark, data_dir, "devnet_blocks"))


def devnet_verify_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute devnet content hashes to detect altered blocks."""
    return devnets.verify_digests(read_table(spark, data_dir, "devnet_blocks"))


def locate_forks_by_probing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a follower stopped at the tip of each devnet fork and probe for its fork point."""
    mined = read_table(spark, data_dir, "devnet_blocks")
    fork_tips = latest(
        mined.select("net_id", "fork_no", "mined_seq", "block_number"),
        ["net_id", "fork_no"],
        "mined_seq",
    )
    followers = fork_tips.selectExpr(
        "mined_seq AS job_id",
        "net_id AS chain_id",
        "fork_no",
        "block_number AS head_block",
    )

    def get_hashes_as_of_stop(probes: DataFrame) -> DataFrame:
        as_of_keys = probes.selectExpr(
            "job_id", *BLOCK_NUMBER_KEYS, "job_id AS mined_seq"
        )
        return join_as_of(
            as_of_keys,
            select_mined_keys(mined).drop("parent_hash"),
            BLOCK_NUMBER_KEYS,
            "mined_seq",
        )

    result = locate_forks(
        materialize(followers), get_hashes_as_of_stop, LastMinedNodes(mined).headers
    )
    metrics = spark.sql(
        "SELECT bigint(?) AS rounds, bigint(?) AS requests",
        [result.rounds, result.requests],
    )
    Table(spark, new_folder(spark, "fork-search-report")).replace(metrics)
    return result.forks.drop("job_id").withColumnRenamed("chain_id", "net_id")
