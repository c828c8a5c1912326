"""Command-line interface. Run `python -m blockweir COMMAND`, or pass `__main__.py` to spark-submit."""

import argparse
import logging
import tomllib
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from blockweir.catalog import discover_queries
from blockweir.chain.hash_lookup import look_up_hashes, create_hash_df
from blockweir.chain.probing import locate_forks, make_published_hash_lookup
from blockweir.jobs.backfill import backfill
from blockweir.jobs.download import Downloader, find_healthy_endpoints
from blockweir.jobs.exports import export_logs, export_transactions
from blockweir.jobs.node_ingest import NodeIngest
from blockweir.jobs.node_table import NodeTable, summarize_blocks
from blockweir.jobs.plain_import import import_plain_tables
from blockweir.jobs.repair import repair_payloads
from blockweir.jobs.reply_ingest import ingest_replies
from blockweir.plans.downloads import JOB_DEFAULTS
from blockweir.quality.known_counts import admit_endpoints, spot_check
from blockweir.session import build_session
from blockweir.sinks import maintenance
from blockweir.sinks.block_table import BlockTable
from blockweir.sinks.checkpoints import Checkpoints, checkpoint_heads
from blockweir.sinks.named_table import CatalogBlockTable
from blockweir.sinks.recovery import recover_checkpoints
from blockweir.sinks.snapshot import export_snapshot
from blockweir.sinks.table import Table
from blockweir.sources.answers import RoundRobinReplay
from blockweir.sources.call_log import CallLoggingNodes
from blockweir.sources.chains import RpcChain
from blockweir.sources.nodes import FetchSettings, LiveNodes
from blockweir.sources.replay import FILES_PER_BATCH, stream_table
from blockweir.sources.replies import read_landed_replies
from blockweir.sources.tables import SCHEMAS, read_table, read_tables
from blockweir.streaming import dry_run
from blockweir.streaming.alerts import ChainAlerts
from blockweir.streaming.backlog import RELEASES_PER_BATCH
from blockweir.streaming.complete_blocks import CompleteBlockPublisher
from blockweir.streaming.follower import BLOCK_TIME_S, NodeFollower
from blockweir.streaming.formats import (
    DevnetBlockFormat,
    EvmBlockFormat,
    IndexedLogReader,
)
from blockweir.streaming.ingest import LiveIngest
from blockweir.streaming.node_landing import NodeLanding

_OPTIONS = {
    "name": {"help": "a name that the command `list` prints"},
    "--data": {
        "required": True,
        "help": "folder of input tables, each as NAME.parquet",
    },
    "--out": {
        "help": "write the result to this new Parquet folder instead of showing its first rows"
    },
    "--table": {"required": True, "help": "path of the block table"},
    "--folder": {"required": True, "help": "folder for the job's tables and state"},
    "--replies": {"required": True, "help": "landing folder of replies as JSON lines"},
    "--config": {"required": True, "help": "TOML file with [[jobs]] and [[endpoints]]"},
    "--source": {"required": True, "help": "Parquet folder of the table to take over"},
    "--job-id": {
        "type": int,
        "required": True,
        "help": "the job to file the rows under",
    },
    "--chain-id": {
        "type": int,
        "required": True,
        "help": "the chain that the rows belong to",
    },
    "--hash": {"required": True, "help": "a block hash, in any case"},
    "--name": {"required": True, "help": "the table's name in the catalog"},
    "--where": {
        "required": True,
        "help": "a SQL condition, such as 'block_number BETWEEN 100 AND 200'",
    },
    "--light": {"action": "store_true", "help": "ask for headers only"},
    "--start": {"type": int, "help": "lowest block number to load"},
    "--stop": {"type": int, "help": "highest block number to load"},
    "--partition-size": {
        "type": int,
        "help": "block numbers per partition of a new table (default 100000)",
    },
    "--schema": {
        "choices": ["evm", "devnet"],
        "default": "evm",
        "help": "the kind of blocks",
    },
    "--sink": {
        "choices": ["table", *dry_run.SINKS],
        "default": "table",
        "help": "all but table are dry runs",
    },
    "--every": {
        "type": float,
        "help": "run without end, looking again every so many seconds",
    },
    "--files-per-batch": {
        "type": int,
        "default": FILES_PER_BATCH,
        "help": "landed files to read at a time",
    },
    "--releases-per-batch": {
        "type": int,
        "default": RELEASES_PER_BATCH,
        "help": "budgets of a job in one commit",
    },
    "--known": {
        "help": "Parquet table of known counts; endpoints that serve others are refused"
    },
    "--admitted": {
        "help": "use only the endpoints in this table, as the command `admit` wrote it"
    },
    "--give-up-after": {
        "type": float,
        "help": "seconds after which a request counts as failed (default: never)",
    },
    "--adopt": {
        "action": "store_true",
        "help": "start jobs without a checkpoint from the table resume_points",
    },
    "--timeout": {
        "type": float,
        "default": FetchSettings.timeout_s,
        "help": "seconds to wait for a node",
    },
    "--rest-turns": {
        "type": int,
        "default": FetchSettings.rest_turns,
        "help": "turns that a failed node sits out",
    },
    "--block-time": {
        "type": float,
        "default": BLOCK_TIME_S,
        "help": "seconds to sleep at the chain's head",
    },
}


def read_config(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Load the jobs and endpoints tables from a TOML file whose keys match their column names."""
    config = tomllib.loads(Path(path).read_text())

    def create_validated_df(rows: list[dict], name: str) -> DataFrame:
        df = spark.createDataFrame(rows, SCHEMAS[name])
        for row in rows:
            if mismatched_keys := (row.keys() ^ set(df.columns)) - {"stop_block"}:
                raise ValueError(
                    f"{path}: missing or unknown keys {sorted(mismatched_keys)}"
                )
        return df

    jobs = [JOB_DEFAULTS | job for job in config["jobs"]]
    endpoints = [
        {"endpoint_id": index, "weight": 1} | entry
        for index, entry in enumerate(config["endpoints"], 1)
    ]
    return create_validated_df(jobs, "ingest_jobs"), create_validated_df(
        endpoints, "rpc_endpoints"
    )


def _build_fetch_settings(args: argparse.Namespace) -> FetchSettings:
    return FetchSettings(
        timeout_s=args.timeout,
        rest_turns=args.rest_turns,
        give_up_after_s=args.give_up_after,
    )


def _live_nodes(
    spark: SparkSession, args: argparse.Namespace
) -> tuple[DataFrame, LiveNodes]:
    """Return the configured jobs and their endpoints that pass the health checks."""
    jobs, endpoints = read_config(spark, args.config)
    known_counts = (
        spark.read.schema(SCHEMAS["known_counts"]).parquet(args.known)
        if args.known
        else None
    )
    settings = _build_fetch_settings(args)
    return jobs, LiveNodes(
        find_healthy_endpoints(jobs, endpoints, settings, known_counts), settings
    )


def _landed(spark: SparkSession, args: argparse.Namespace, name: str) -> DataFrame:
    return stream_table(spark, args.data, name, args.files_per_batch)


def _get_trigger_interval(args: argparse.Namespace) -> str | None:
    return args.every and f"{round(1000 * args.every)} milliseconds"


def _fail_if_stalled(report: DataFrame) -> DataFrame:
    stalled_jobs = report.filter("status NOT IN ('COMPLETE', 'WAITING')")
    if not stalled_jobs.isEmpty():
        stalled_jobs.show()
        raise SystemExit(f"{stalled_jobs.count()} jobs did not get to their end")
    return report


def _open_existing_table(spark: SparkSession, path: str) -> BlockTable:
    table = BlockTable(spark, path)
    if not table.exists():
        raise FileNotFoundError(f"no block table at {path}")
    return table


def _run_query(spark: SparkSession, args: argparse.Namespace) -> DataFrame | None:
    """Run a predefined query."""
    result = discover_queries()[args.name](spark, args.data)
    return result.write.parquet(args.out) if args.out else result


def _backfill(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Backfill the block table from the landed blocks of bounded jobs."""
    inputs = read_tables(spark, args.data, "ingest_jobs", "raw_blocks")
    log_reader = IndexedLogReader(
        _landed(spark, args, "raw_logs"), f"{args.folder}/backfill_logs"
    )
    return backfill(
        *inputs,
        log_reader,
        args.table,
        args.folder,
        args.start,
        args.stop,
        args.partition_size,
    )


def _ingest(spark: SparkSession, args: argparse.Namespace) -> DataFrame | None:
    """Stream raw or test network block files from the landing folder."""
    block_stream = _landed(
        spark, args, "raw_blocks" if args.schema == "evm" else "devnet_blocks"
    )
    if args.sink != "table":
        dry_run_job = dry_run.DryRun(spark, args.sink, f"{args.folder}/dry-run")
        dry_run_job.run(block_stream, args.every)
        return dry_run_job.summaries() if args.sink == "memory" else None

    block_format = DevnetBlockFormat()
    if args.schema == "evm":
        log_reader = IndexedLogReader(
            _landed(spark, args, "raw_logs"), f"{args.folder}/logs"
        )
        block_format = EvmBlockFormat(
            lambda: read_table(spark, args.data, "ingest_jobs"), log_reader
        )
    ingest = LiveIngest(
        spark, args.folder, block_format, args.partition_size, args.releases_per_batch
    )
    if args.adopt:
        ingest.adopt(*read_tables(spark, args.data, "resume_points", "ingest_jobs"))
    ingest.run(block_stream, args.every)
    if not (terminated_jobs := ingest.ended_jobs()).isEmpty():
        print(
            f"{terminated_jobs.count()} jobs have ended on a reorg deeper than their threshold:"
        )
        terminated_jobs.show()
    return ingest.batch_metrics().orderBy("batch_no", ascending=False)


def _publish_with_logs(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Stream landed blocks to the table once their logs are fetched, and republish them when logs arrive late."""
    job = CompleteBlockPublisher(spark, args.folder, args.partition_size)
    streams = [
        _landed(spark, args, name) for name in ("raw_blocks", "raw_logs", "rpc_calls")
    ]
    job.start(*streams, every=_get_trigger_interval(args)).awaitTermination()
    job.sweep()
    print("Blocks that still wait for their logs:")
    return job.waiting.read().drop("file")


def _watch_alerts(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Monitor the test networks for reorgs and stalls."""
    job = ChainAlerts(spark, args.folder)
    job.start(
        _landed(spark, args, "devnet_blocks"), _get_trigger_interval(args)
    ).awaitTermination()
    return job.alerts().orderBy("mined_seq", ascending=False)


def _download(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Download blocks and logs from live nodes, up to each job's stop block, chain head or first incomplete range."""
    jobs, nodes = _live_nodes(spark, args)
    return _fail_if_stalled(Downloader(spark, args.folder, nodes).run(jobs))


def _land(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Land blocks and logs from live nodes as a resumable stream, then retry failures and list any that remain."""
    landing = NodeLanding(spark, args.folder, _live_nodes(spark, args)[1])
    landing.run(lambda: read_config(spark, args.config)[0], args.every)
    landing.retry(read_config(spark, args.config)[0])
    return landing.set_aside()


def _scan_nodes(spark: SparkSession, args: argparse.Namespace) -> DataFrame | None:
    """Query live nodes as a table, pushing down the filter to fetch only the required block ranges."""
    blocks = NodeTable(*_live_nodes(spark, args)).read(args.light).filter(args.where)
    return blocks.write.parquet(args.out) if args.out else summarize_blocks(blocks)


def _locate_forks(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Probe live nodes to find where each job's published blocks fork from the canonical chain, at any depth."""
    jobs, nodes = _live_nodes(spark, args)
    heads = checkpoint_heads(Checkpoints(spark, f"{args.folder}/checkpoints").saved())
    job_heads = jobs.join(heads, "job_id").selectExpr(
        "job_id", "chain_id", "block_number AS head_block"
    )
    search = locate_forks(
        job_heads,
        make_published_hash_lookup(_open_existing_table(spark, args.table)),
        RpcChain(nodes).headers,
    )
    print(f"{search.requests} requests in {search.rounds} rounds")
    return search.forks


def _ingest_nodes(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Ingest from live nodes into the block table, up to each job's stop block or the chain head."""
    jobs, nodes = _live_nodes(spark, args)
    return _fail_if_stalled(
        NodeIngest(spark, args.folder, nodes, args.partition_size).run(jobs)
    )


def _replay_nodes(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run ingest-nodes against the responses recorded in the node_answers table."""
    jobs, responses = read_tables(spark, args.data, "ingest_jobs", "node_answers")
    if args.admitted:
        responses = responses.join(
            Table(spark, args.admitted).read(), ["job_id", "endpoint_id"], "left_semi"
        )
    return NodeIngest(
        spark, args.folder, RoundRobinReplay(responses), args.partition_size
    ).run(jobs)


def _admit(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Allowlist the endpoints whose recorded responses match the known counts."""
    return admit_endpoints(
        *read_tables(spark, args.data, "node_answers", "known_counts"), args.folder
    )


def _spot_check(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Check the block table against the known counts and list the mismatches."""
    known_counts = read_table(spark, args.data, "known_counts")
    return spot_check(
        _open_existing_table(spark, args.table).read(), known_counts
    ).filter("status <> 'MATCH'")


def _repair(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Rebuild and republish the block table's invalid payloads from landed blocks and logs."""
    raw_tables = read_tables(spark, args.data, "raw_blocks", "raw_logs")
    return repair_payloads(
        _open_existing_table(spark, args.table), *raw_tables, args.folder
    )


def _recover(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Rebuild job checkpoints from the block table, using the blocks below the fork point."""
    jobs, raw_blocks = read_tables(spark, args.data, "ingest_jobs", "raw_blocks")
    published = _open_existing_table(spark, args.table).read()
    return recover_checkpoints(
        Checkpoints(spark, f"{args.folder}/checkpoints"), jobs, published, raw_blocks
    )


def _snapshot(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export the block table as plain partitioned Parquet, or refresh an existing export."""
    export_snapshot(_open_existing_table(spark, args.table), args.folder)


def _ingest_replies(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest landed JSON replies into the block table."""
    table = BlockTable(spark, args.table, args.partition_size)
    ingest_replies(read_landed_replies(spark, args.replies), table, args.folder)


def _follow(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Follow chains on live nodes, handling reorgs and resuming after restarts."""
    chain = RpcChain(
        CallLoggingNodes(spark, f"{args.folder}/calls", _live_nodes(spark, args)[1])
    )
    follower = NodeFollower(
        spark,
        args.folder,
        lambda: read_config(spark, args.config)[0],
        chain,
        args.partition_size,
    )
    return follower.run(args.block_time)


def _import(spark: SparkSession, args: argparse.Namespace) -> None:
    """Import a single chain's Parquet block table that has no publishing order."""
    import_plain_tables(
        BlockTable(spark, args.table, args.partition_size),
        {args.source: args.chain_id},
        args.job_id,
    )


def _lookup(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Look up a block by hash and report whether it is still canonical."""
    return look_up_hashes(
        _open_existing_table(spark, args.table),
        create_hash_df(spark, args.chain_id, args.hash),
    )


def _catalog(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Register or refresh a snapshot of the block table in the configured catalog."""
    table = _open_existing_table(spark, args.table)
    CatalogBlockTable(spark, args.name, args.folder, table.partition_size).sync(table)
    return spark.sql(f"SHOW PARTITIONS {args.name}")


def _export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export the block table's canonical transactions and logs as flat tables."""
    published = _open_existing_table(spark, args.table).read()
    export_transactions(published, args.folder)
    export_logs(published, args.folder)


def _compact(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Compact the block table's small files into fewer, sorted files."""
    table = _open_existing_table(spark, args.table)
    maintenance.compact(table)
    return maintenance.file_statistics(table)


def _list_expired(spark: SparkSession, args: argparse.Namespace) -> DataFrame | None:
    """List the paths in the block table that are past their retention period."""
    expired = (
        maintenance.expire(_open_existing_table(spark, args.table))
        .filter("action = 'DUE'")
        .drop("action")
    )
    return expired.write.parquet(args.out) if args.out else expired


_NODE_OPTIONS = ["--config", "--timeout", "--rest-turns", "--give-up-after", "--known"]
_LANDED_OPTIONS = ["--data", "--folder", "--files-per-batch", "--partition-size"]
_COMMANDS = {
    "query": (_run_query, ["name", "--data", "--out"]),
    "backfill": (_backfill, [*_LANDED_OPTIONS, "--table", "--start", "--stop"]),
    "ingest": (
        _ingest,
        [
            *_LANDED_OPTIONS,
            "--schema",
            "--sink",
            "--every",
            "--adopt",
            "--releases-per-batch",
        ],
    ),
    "publish-with-logs": (_publish_with_logs, [*_LANDED_OPTIONS, "--every"]),
    "alerts": (_watch_alerts, ["--data", "--folder", "--files-per-batch", "--every"]),
    "download": (_download, [*_NODE_OPTIONS, "--folder"]),
    "land": (_land, [*_NODE_OPTIONS, "--folder", "--every"]),
    "scan-nodes": (_scan_nodes, [*_NODE_OPTIONS, "--where", "--light", "--out"]),
    "locate-forks": (_locate_forks, [*_NODE_OPTIONS, "--table", "--folder"]),
    "ingest-replies": (
        _ingest_replies,
        ["--replies", "--table", "--folder", "--partition-size"],
    ),
    "ingest-nodes": (_ingest_nodes, [*_NODE_OPTIONS, "--folder", "--partition-size"]),
    "replay-nodes": (
        _replay_nodes,
        ["--data", "--folder", "--admitted", "--partition-size"],
    ),
    "follow": (
        _follow,
        [*_NODE_OPTIONS, "--folder", "--block-time", "--partition-size"],
    ),
    "admit": (_admit, ["--data", "--folder"]),
    "spot-check": (_spot_check, ["--data", "--table"]),
    "repair": (_repair, ["--data", "--table", "--folder"]),
    "recover": (_recover, ["--data", "--table", "--folder"]),
    "import": (
        _import,
        ["--source", "--table", "--job-id", "--chain-id", "--partition-size"],
    ),
    "export": (_export, ["--table", "--folder"]),
    "snapshot": (_snapshot, ["--table", "--folder"]),
    "catalog": (_catalog, ["--table", "--folder", "--name"]),
    "lookup": (_lookup, ["--table", "--chain-id", "--hash"]),
    "compact": (_compact, ["--table"]),
    "expired": (_list_expired, ["--table", "--out"]),
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command and show the first rows of its result, if it has one."""
    parser = argparse.ArgumentParser(prog="blockweir")
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the ready-made queries.")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    args = parser.parse_args(argv)

    if args.command == "list":
        for name, query in discover_queries().items():
            print(f"{name}: {query.__doc__.splitlines()[0]}")
        return
    if args.command == "query" and args.name not in discover_queries():
        parser.error(
            f"unknown query {args.name!r}; the command `list` prints all names"
        )
    if args.command == "ingest" and args.schema == "devnet" and args.sink != "table":
        parser.error(
            "a dry run checks download rounds, which test networks do not have"
        )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("blockweir").setLevel(logging.INFO)
    result = _COMMANDS[args.command][0](spark or build_session(), args)
    if result is not None:
        result.show(truncate=70)
