import os

import pyarrow.parquet as pq
import pytest

from blockweir import cli
from blockweir.cli import main, read_config
from blockweir.sinks.block_table import BlockTable
from blockweir.sinks.landing import LandedTables
from blockweir.sources.nodes import LiveNodes
from tests.support import block_hash, make_raw_blocks, make_df, job, tuples
from tests.test_nodes import endpoints, make_fake_nodes


def test_lists_queries_and_rejects_unknown_query(capsys):
    main(["list"])
    assert "chain_heads: Each chain's published head" in capsys.readouterr().out
    with pytest.raises(SystemExit):
        main(["query", "no_such_query", "--data", "anywhere"])


def test_live_ingest_resumes_after_backfill(spark, tmp_path):
    data_dir = tmp_path / "data"
    output_dir = tmp_path / "out"
    tables = {
        "ingest_jobs": [job(stop_block=9)],
        "raw_blocks": make_raw_blocks(0, [0, 1, 2]),
        "raw_logs": [],
    }
    for name, rows in tables.items():
        make_df(spark, name, rows).write.parquet(str(data_dir / f"{name}.parquet"))
    main(
        [
            "backfill",
            "--data",
            str(data_dir),
            "--table",
            str(output_dir / "blocks"),
            "--folder",
            str(output_dir),
        ],
        spark,
    )

    live_dir = tmp_path / "live"
    for name, rows in (
        tables | {"raw_blocks": make_raw_blocks(1, [4]) + make_raw_blocks(2, [3, 4])}
    ).items():
        make_df(spark, name, rows).repartition(3).write.parquet(
            str(live_dir / f"{name}.parquet")
        )
    main(
        [
            "ingest",
            "--data",
            str(live_dir),
            "--folder",
            str(output_dir),
            "--files-per-batch",
            "1",
        ],
        spark,
    )
    rows = BlockTable(spark, str(output_dir / "blocks")).read()
    assert tuples(rows, "publish_seq", "block_number") == [
        (number + 1, number) for number in range(5)
    ]


def test_loads_validates_and_exports_table_from_single_file_inputs(
    spark, tmp_path, capsys
):
    data_args = ["--data", f"{os.environ['TEST_DATA_DIR']}/sf0.001"]
    table_args = ["--table", str(tmp_path / "blocks")]
    for command in ("backfill", "repair", "recover"):
        main([command, *data_args, *table_args, "--folder", str(tmp_path)], spark)
    main(["spot-check", *data_args, *table_args], spark)
    main(["expired", *table_args], spark)
    main(["snapshot", *table_args, "--folder", str(tmp_path / "plain")], spark)
    main(
        [
            "catalog",
            *table_args,
            "--folder",
            str(tmp_path / "plain"),
            "--name",
            "from_the_command_line",
        ],
        spark,
    )
    blocks_df = BlockTable(spark, table_args[1]).read()
    assert (
        len(pq.read_table(tmp_path / "plain"))
        == spark.table("from_the_command_line").count()
        == blocks_df.count()
        > 0
    )
    main(
        [
            "lookup",
            *table_args,
            "--chain-id",
            str(blocks_df.first().chain_id),
            "--hash",
            blocks_df.first().hash.upper(),
        ],
        spark,
    )
    assert "CANONICAL" in capsys.readouterr().out


def test_node_rpc_commands(spark, tmp_path, monkeypatch, capsys):
    config_path = tmp_path / "chains.toml"
    config_path.write_text(
        "endpoints = []\n[[jobs]]\njob_id = 1\nchain_id = 1\nstop_block = 1\n"
    )

    def run_command(command: str, *options: str, forks: tuple = ()) -> str:
        nodes = LiveNodes(
            endpoints(spark, "fine", "archive:fine"), make_fake_nodes(3, forks)
        )
        monkeypatch.setattr(
            cli,
            "_live_nodes",
            lambda *_: (read_config(spark, str(config_path))[0], nodes),
        )
        main([command, "--config", str(config_path), *options], spark)
        return capsys.readouterr().out

    assert "COMPLETE" in run_command("download", "--folder", f"{tmp_path}/download")
    run_command("land", "--folder", f"{tmp_path}/land")
    assert tuples(
        LandedTables(spark, f"{tmp_path}/land").blocks.read(), "block_number"
    ) == [(0,), (1,)]
    assert block_hash(1) in run_command(
        "scan-nodes", "--where", "block_number = 1", "--light"
    )
    assert "DONE" in run_command("follow", "--folder", str(tmp_path))
    output = run_command(
        "locate-forks",
        "--folder",
        str(tmp_path),
        "--table",
        f"{tmp_path}/blocks",
        forks=(1,),
    )
    assert "2 requests in 2 rounds" in output and block_hash(1, (1,)) in output


def test_config_applies_defaults_and_rejects_unknown_keys(spark, tmp_path):
    config_path = tmp_path / "chains.toml"
    config_text = '[[endpoints]]\nchain_id = 1\nurl = "https://node.example"\n[[jobs]]\njob_id = 7\nchain_id = 1\n'
    config_path.write_text(config_text)
    jobs, endpoints = map(tuples, read_config(spark, str(config_path)))
    assert (jobs, endpoints) == (
        [(7, 1, 0, None, 5, 30, 200)],
        [(1, 1, "https://node.example", 1)],
    )
    config_path.write_text(config_text + "stop = 5")
    with pytest.raises(ValueError, match="stop"):
        read_config(spark, str(config_path))
