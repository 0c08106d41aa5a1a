"""Test the built-in corpus queries on empty tables and through the CLI."""

import duckdb
import pytest
from playmart.llm.__main__ import QUERIES, main
from tests.llm.support import write_corpus


@pytest.mark.parametrize("name", QUERIES)
def test_empty_tables_return_no_rows(spark, tmp_path, name):
    assert QUERIES[name](spark, write_corpus(tmp_path)).collect() == []


def test_cli_runs_query_and_writes_output(spark, tmp_path):
    main(
        [
            "url_verdicts",
            write_corpus(tmp_path, pages=[(1, "x://a.net/", "")]),
            f"{tmp_path}/out",
        ],
        spark,
    )
    assert spark.read.parquet(f"{tmp_path}/out").first().verdict == "block"
