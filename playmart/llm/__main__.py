"""Run a corpus query from the command line: ``python -m playmart.llm NAME DATA_DIR OUTPUT``."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from playmart.llm import queries
from playmart.session import build_session

QUERIES = {
    name: function
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if function.__module__ == queries.__name__
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="playmart.llm", description="Run a corpus query and write its result."
    )
    parser.add_argument(
        "--master", help="such as local[8]; leave out under spark-submit"
    )
    parser.add_argument("name", choices=QUERIES, metavar="NAME", help="%(choices)s")
    parser.add_argument(
        "data_dir", metavar="DATA_DIR", help="folder of the corpus tables"
    )
    parser.add_argument(
        "output", metavar="OUTPUT", help="new folder for the result as Parquet"
    )
    args = parser.parse_args(argv)
    spark = spark or build_session(master=args.master)
    QUERIES[args.name](spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
