"""A relational source: tables from a JDBC database or from a folder of Parquet files.

Reports written against a relational schema (actors, films, renters, payments) read their
tables through this class, so the same job runs against the operational database or a
lake copy. JDBC reads can be split on a numeric column into parallel range queries;
connection and query errors propagate to the caller instead of being swallowed.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from carteira.sources.schemas import SCHEMAS


@dataclass(frozen=True)
class JdbcPartitioning:
    column: str
    lower_bound: int
    upper_bound: int
    num_partitions: int


@dataclass
class RelationalSource:
    url: str | None = None
    user: str | None = None
    password: str | None = None
    driver: str | None = None
    folder: str | None = None
    properties: dict[str, str] = field(default_factory=dict)
    partitioning: dict[str, JdbcPartitioning] = field(default_factory=dict)

    def __post_init__(self):
        if (self.url is None) == (self.folder is None):
            raise ValueError("give exactly one of a JDBC url or a Parquet folder")

    @classmethod
    def parquet_folder(cls, folder: str) -> "RelationalSource":
        return cls(folder=folder)

    def _jdbc_properties(self) -> dict[str, str]:
        props = dict(self.properties)
        if self.user is not None:
            props["user"] = self.user
        if self.password is not None:
            props["password"] = self.password
        if self.driver is not None:
            props["driver"] = self.driver
        return props

    def read(self, spark: SparkSession, table: str, columns: Sequence[str] | None = None) -> DataFrame:
        """Read one table; ``columns`` prunes the scan (pushed into the SQL for JDBC)."""
        if self.folder is not None:
            reader = spark.read
            if table in SCHEMAS:
                reader = reader.schema(SCHEMAS[table])
            df = reader.parquet(f"{self.folder.rstrip('/')}/{table}.parquet")
        else:
            part = self.partitioning.get(table)
            if part is not None:
                df = spark.read.jdbc(
                    self.url, table, column=part.column, lowerBound=part.lower_bound,
                    upperBound=part.upper_bound, numPartitions=part.num_partitions,
                    properties=self._jdbc_properties(),
                )
            else:
                df = spark.read.jdbc(self.url, table, properties=self._jdbc_properties())
            df = df.toDF(*[c.lower() for c in df.columns])
        return df.select(*columns) if columns else df

    def query(self, spark: SparkSession, sql: str) -> DataFrame:
        """Run a query on the database and return its result as a DataFrame (JDBC only)."""
        if self.url is None:
            raise ValueError("queries need a JDBC source")
        reader = spark.read.format("jdbc").option("url", self.url).option("query", sql)
        for k, v in self._jdbc_properties().items():
            reader = reader.option(k, v)
        df = reader.load()
        return df.toDF(*[c.lower() for c in df.columns])

    def write(self, df: DataFrame, table: str, mode: str = "overwrite") -> None:
        """Write a table to the database or folder."""
        if self.folder is not None:
            df.write.mode(mode).parquet(f"{self.folder.rstrip('/')}/{table}.parquet")
        else:
            df.write.mode(mode).jdbc(self.url, table, properties=self._jdbc_properties())
