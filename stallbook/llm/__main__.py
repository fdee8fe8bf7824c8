"""Run one of the training-text queries on a folder of tables, and write its result as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from stallbook.llm import queries
from stallbook.session import get_session
from stallbook.storage.scratch import scratch_scope

QUERIES = {
    name: function
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if list(inspect.signature(function).parameters) == ["spark", "data_dir"]
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the query specified on the command line."""
    parser = argparse.ArgumentParser(prog="stallbook.llm", description=__doc__)
    parser.add_argument("name", choices=QUERIES)
    parser.add_argument("--data", required=True, help="folder of the Parquet tables")
    parser.add_argument("--output", required=True, help="new folder for the result")
    parser.add_argument("--master", help="Spark master, if not given to spark-submit")
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or get_session(args.master)
    with scratch_scope(spark):
        QUERIES[args.name](spark, args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
