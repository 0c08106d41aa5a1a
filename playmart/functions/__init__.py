"""Column expressions shared across jobs. They use only built-in Spark functions, with no Python UDFs.

Their ``str`` arguments are column names or SQL expressions, such as ``item.track.album.images``.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def named(**expressions: str) -> list[Column]:
    """Convert SQL expressions to aliased columns, e.g. ``agg(*named(play_count="count(*)"))``."""
    return [F.expr(f"{sql} AS {name}") for name, sql in expressions.items()]


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if ``body`` uses it inside a lambda."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def conform_to_schema(df: DataFrame, schema: str) -> DataFrame:
    """Select and cast the columns of ``schema`` in order, filling those missing from ``df`` with nulls."""
    input_cols = {name: F.col(name) for name in df.columns}
    fields = StructType.fromDDL(schema)
    return df.select(
        *(
            input_cols.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name)
            for f in fields
        )
    )


def get_unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name based on ``name`` that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name
