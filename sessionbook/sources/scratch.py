"""Temporary storage in the cluster's shared checkpoint directory."""

import tempfile
from collections.abc import Sequence
from contextlib import ExitStack
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from sessionbook.errors import SessionbookError
from sessionbook.runtime import session_setting
from sessionbook.sources.buckets import BucketSpec
from sessionbook.sources.files import ManagedFolder
from sessionbook.sources.warehouse import Warehouse

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the shared checkpoint directory. Only local mode falls back to a temp directory."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise SessionbookError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="sessionbook-"))
    return sc.getCheckpointDir()


def get_output_warehouse(spark: SparkSession, output: str | None) -> Warehouse:
    """Return the warehouse at ``output``, defaulting to a new one in the checkpoint directory."""
    return Warehouse(
        spark, output or f"{get_shared_folder(spark)}/warehouse-{uuid4().hex}"
    )


class Scratch:
    """Materializes intermediate results to storage so that they survive executor loss.

    As a context manager, it deletes its directory on exit. Inside the block, Spark cleans up each
    query's shuffle files when the query finishes, since later steps read the materialized tables.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = ManagedFolder(spark, get_shared_folder(spark), "scratch")
        self._on_exit = ExitStack()

    def store(self, df: DataFrame, *partition_by: str) -> DataFrame:
        """Materialize the DataFrame and return it with its lineage truncated."""
        return _materialize_to_parquet(df, self._folder, partition_by)

    def store_in_buckets(self, df: DataFrame, bucket_spec: BucketSpec) -> DataFrame:
        """Like ``store``, but preserve the bucketing of a DataFrame partitioned by bucket."""
        path = self._folder.path(uuid4().hex)
        bucket_spec.write(df, path)
        return bucket_spec.read(self._spark, df.schema, path)

    def __enter__(self) -> "Scratch":
        self._on_exit.callback(self._folder.remove)
        self._on_exit.enter_context(
            session_setting(self._spark, _SHUFFLE_CLEANUP_CONF, "true")
        )
        return self

    def __exit__(self, *error: object) -> None:
        self._on_exit.close()


def materialize_for_session(df: DataFrame) -> DataFrame:
    """Like ``Scratch.store``, but keep the files until Spark exits, for use in returned results."""
    folder = ManagedFolder(
        df.sparkSession, get_shared_folder(df.sparkSession), "result"
    )
    folder.remove_on_exit()
    return _materialize_to_parquet(df, folder)


def _materialize_to_parquet(
    df: DataFrame, folder: ManagedFolder, partition_by: Sequence[str] = ()
) -> DataFrame:
    path = folder.path(uuid4().hex)
    df.write.parquet(path, partitionBy=list(partition_by))
    return df.sparkSession.read.schema(df.schema).parquet(path)
