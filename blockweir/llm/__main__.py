"""Command-line entry point: `python -m blockweir.llm QUERY --data DATA [--out PATH]`."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from blockweir.llm import queries
from blockweir.session import build_session


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one corpus query, and write its result or show its first rows."""
    queries_by_name = {
        name: function
        for name, function in inspect.getmembers(queries, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }
    parser = argparse.ArgumentParser(prog="blockweir.llm")
    parser.add_argument("query", choices=queries_by_name)
    parser.add_argument(
        "--data", required=True, help="folder of corpus tables, each as NAME.parquet"
    )
    parser.add_argument("--out", help="write the result to this new Parquet folder")
    args = parser.parse_args(argv)
    result = queries_by_name[args.query](spark or build_session(), args.data)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(truncate=70)


if __name__ == "__main__":
    main()
