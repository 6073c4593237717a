"""Bucketed Parquet storage for shuffle-free joins and aggregations.

Spark only tracks bucketing in its catalog, so each read and write temporarily registers the
directory as an external table. Dropping that table does not delete the files.
"""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


class BucketSpec(NamedTuple):
    """The bucketing columns and the number of buckets."""

    columns: Sequence[str]
    number: int
    # Sort columns within each file. Defaults to the bucketing columns.
    order: Sequence[str] = ()

    def deal(self, df: DataFrame) -> DataFrame:
        """Repartition so that each partition holds exactly one bucket."""
        return df.repartition(self.number, *self.columns)

    def write(
        self, df: DataFrame, path: str, options: Mapping[str, object] | None = None
    ) -> None:
        """Write a new directory. Each task writes a file per bucket, so repartition if needed."""
        writer = df.write.bucketBy(self.number, *self.columns).sortBy(
            *self.order or self.columns
        )
        with _temporary_table(df.sparkSession) as table_name:
            writer.saveAsTable(table_name, "parquet", path=path, **(options or {}))

    def read(self, spark: SparkSession, schema: StructType, path: str) -> DataFrame:
        """Read a bucketed directory so that Spark is aware of its bucketing."""
        schema_ddl = ", ".join(
            f"`{field.name}` {field.dataType.simpleString()}" for field in schema
        )
        bucket_columns = ", ".join(self.columns)
        with _temporary_table(spark) as table_name:
            spark.sql(
                f"""create table {table_name} ({schema_ddl}) using parquet
                    clustered by ({bucket_columns}) into {self.number} buckets location :folder""",
                {"folder": path},
            )
            # Columns still qualified with the table name would lose their bucketing in a union.
            return spark.table(table_name).toDF(*schema.names)


@contextmanager
def _temporary_table(spark: SparkSession) -> Iterator[str]:
    table_name = f"{spark.catalog.currentDatabase()}.buckets_{uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"drop table if exists {table_name}")
