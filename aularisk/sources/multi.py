"""Source databases as providers of DataFrames.

A source has a name and can read a table (or a query) as a DataFrame.  The
warehouse loads each source separately, so one failing source does not stop
the others, and tags every row with the source's name.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aularisk.sources.raw import normalize_types, table_path


class Source(Protocol):
    name: str

    def read(self, table: str) -> DataFrame:
        """The rows of ``table`` in this source (lazily)."""


@dataclass
class FolderSource:
    """One source's rows inside a folder of multi-source Parquet extracts.

    The extracts already carry ``source_db``; the source keeps its own rows,
    a filter Spark pushes into the Parquet scan.
    """

    spark: SparkSession
    folder: str
    name: str
    tables: dict[str, str] = field(default_factory=dict)
    lacks: frozenset[str] = frozenset()

    def read(self, table: str) -> DataFrame:
        if table in self.lacks:
            raise LookupError(f"{self.name} has no {table}")
        path = self.tables.get(table, table_path(self.folder, table))
        df = normalize_types(self.spark.read.parquet(path))
        return df.where(F.col("source_db") == F.lit(self.name))


def jdbc_scan(spark: SparkSession, url: str, table_or_query: str,
              properties: dict[str, str] | None = None,
              partition_column: str | None = None,
              lower_bound: int | None = None, upper_bound: int | None = None,
              num_partitions: int | None = None,
              fetch_size: int = 10000) -> DataFrame:
    """Read a table or a SELECT over JDBC.

    With a numeric ``partition_column`` and bounds, Spark issues
    ``num_partitions`` range queries in parallel instead of one stream.
    Filters placed on the result are pushed into the source query.
    """
    options = jdbc_options(url, table_or_query, properties, partition_column, lower_bound, upper_bound,
                           num_partitions, fetch_size)
    return normalize_types(spark.read.format("jdbc").options(**options).load())


def jdbc_options(url: str, table_or_query: str, properties: dict[str, str] | None = None,
                 partition_column: str | None = None, lower_bound: int | None = None,
                 upper_bound: int | None = None, num_partitions: int | None = None,
                 fetch_size: int = 10000) -> dict[str, str]:
    """The reader options of ``jdbc_scan``.

    A SELECT becomes a subquery in ``dbtable``, as Spark doesn't take its
    ``query`` option together with a partition column.
    """
    query = table_or_query.strip().rstrip(";")
    options = {"url": url, "fetchsize": str(fetch_size),
               "dbtable": f"({query}) q" if query.lower().startswith(("select", "with")) else query}
    if partition_column is not None:
        options |= {"partitionColumn": partition_column, "lowerBound": str(lower_bound),
                    "upperBound": str(upper_bound), "numPartitions": str(num_partitions or 8)}
    return options | (properties or {})


@dataclass
class JdbcSource:
    """A relational source database; tables map to table names or queries."""

    spark: SparkSession
    name: str
    url: str
    queries: dict[str, str] = field(default_factory=dict)
    properties: dict[str, str] = field(default_factory=dict)
    partitioning: dict[str, tuple[str, int, int, int]] = field(default_factory=dict)

    def read(self, table: str) -> DataFrame:
        part = self.partitioning.get(table)
        kwargs = {}
        if part:
            kwargs = dict(partition_column=part[0], lower_bound=part[1],
                          upper_bound=part[2], num_partitions=part[3])
        return jdbc_scan(self.spark, self.url, self.queries.get(table, table),
                         self.properties, **kwargs)


def discover_sources(spark: SparkSession, folder: str, *tables: str) -> list[FolderSource]:
    """Sources present in any of some multi-source extract tables.

    A source can't read a table that holds none of its rows.  Only the
    distinct source names reach the driver: one short list.
    """
    found = {t: {r[0] for r in spark.read.parquet(table_path(folder, t)).select("source_db").distinct().collect()
                 if r[0] is not None} for t in tables}
    return [FolderSource(spark, folder, n, lacks=frozenset(t for t in tables if n not in found[t]))
            for n in sorted(set().union(*found.values()))]


def multi_source_union(frames: dict[str, DataFrame],
                       source_col: str = "source_db") -> DataFrame:
    """Concatenate one extract over several sources, tagging each row.

    Duplicates are kept; columns a source lacks are filled with NULL.
    """
    tagged = [df.withColumn(source_col, F.lit(name)) for name, df in frames.items()]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tagged)
