"""Temporary storage for intermediate tables in the cluster's shared checkpoint directory."""

import tempfile
from contextlib import AbstractContextManager, ExitStack
from typing import TypeVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

Held = TypeVar("Held")


def get_shared_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It must be set unless run locally."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master != "local" and not sc.master.startswith("local["):
        raise ValueError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallyhouse-"))
    return sc.getCheckpointDir()


class Scratch:
    """A unique temporary directory under the shared checkpoint directory.

    It is deleted when the application ends, or on exit when used as a context manager.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._held = ExitStack()
        self.folder = f"{get_shared_dir(spark).rstrip('/')}/tallyhouse-{uuid4().hex}"
        self._own_folder = spark._jvm.org.apache.hadoop.fs.Path(self.folder)
        self._system = self._own_folder.getFileSystem(spark._jsc.hadoopConfiguration())
        self._system.mkdirs(self._own_folder)
        self._system.deleteOnExit(self._own_folder)

    def materialize(self, df: DataFrame) -> DataFrame:
        """Materialize a DataFrame by writing it to Parquet and reading it back.

        This truncates lineage, survives executor loss and gives the optimizer accurate size stats.
        """
        path = f"{self.folder}/{uuid4().hex}"
        df.write.parquet(path)
        return self._spark.read.schema(df.schema).parquet(path)

    def hold(self, resource: AbstractContextManager[Held]) -> Held:
        """Enter a context manager and keep it open until this scratch context exits."""
        return self._held.enter_context(resource)

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_) -> None:
        self._held.close()
        self._system.cancelDeleteOnExit(self._own_folder)
        self._system.delete(self._own_folder, True)


def materialize(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame in a scratch directory that is deleted when the application ends."""
    return Scratch(df.sparkSession).materialize(df)
