"""Read from and append to relational database tables over JDBC."""

import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

JDBC_CONF_PREFIX = "spark.playmart.jdbc"


class DatabaseNotConfigured(RuntimeError):
    """Raised when a job requires a database but no JDBC URL is configured."""


@dataclass(frozen=True)
class RelationalTable:
    """A JDBC table, read and written using at most ``connections`` concurrent connections."""

    url: str = field(repr=False)
    schema: str = "raw"
    name: str = "snapshots"
    connections: int = 8
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)

    def __post_init__(self) -> None:
        if not self.url:
            raise DatabaseNotConfigured(
                f"No database is configured: set {JDBC_CONF_PREFIX}.url to its JDBC URL."
            )

    @classmethod
    def from_session(cls, spark: SparkSession) -> "RelationalTable":
        """Return the table configured by ``spark.playmart.jdbc.{url,schema,table,user,password}``."""

        def get_conf(key: str, default: str | None = None) -> str | None:
            return spark.conf.get(f"{JDBC_CONF_PREFIX}.{key}", default)

        return cls(
            url=get_conf("url"),
            schema=get_conf("schema", cls.schema),
            name=get_conf("table", cls.name),
            properties={
                key: get_conf(key) for key in ("user", "password") if get_conf(key)
            },
        )

    @classmethod
    def in_process(cls, spark: SparkSession) -> "RelationalTable":
        """Return a table in a new in-memory Derby database, for local runs.

        The database is embedded, with no server or open port, so only the session's JVM can access it.
        """
        spark._jvm.System.setProperty(
            "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
        )
        return cls(f"jdbc:derby:memory:playmart-{uuid.uuid4().hex};create=true")

    @property
    def qualified_name(self) -> str:
        return f"{self.schema}.{self.name}"

    def append(self, df: DataFrame, key_col: str) -> None:
        """Append rows whose integer ``key_col`` is not yet in the table, creating the table if needed.

        Each task writes in a single transaction, so a partially failed job is safe to rerun.
        """
        self._insert(df.limit(0))
        new_df = df.join(
            self.read(df.sparkSession, key_col).select(key_col), key_col, "left_anti"
        )
        self._insert(new_df.repartition(self.connections, key_col))

    def read(self, spark: SparkSession, key_col: str) -> DataFrame:
        """Read the full table in parallel, range-partitioned on the integer column ``key_col``."""

        def load(**options: object) -> DataFrame:
            reader = spark.read.format("jdbc").options(
                url=self.url, preferTimestampNTZ=True
            )
            return reader.options(**self.properties, **options).load()

        bounds_query = f'SELECT min("{key_col}") AS lo, max("{key_col}") AS hi FROM {self.qualified_name}'
        lower_bound, upper_bound = load(query=bounds_query).first()
        return load(
            dbtable=self.qualified_name,
            partitionColumn=key_col,
            lowerBound=lower_bound or 0,
            upperBound=upper_bound or 0,
            numPartitions=self.connections,
        )

    def _insert(self, df: DataFrame) -> None:
        writer = df.write.format("jdbc").mode("append")
        writer.options(
            url=self.url, dbtable=self.qualified_name, **self.properties
        ).save()
