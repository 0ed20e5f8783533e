"""Tables that a computation stores for its own later steps, and drops once they are used."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tripflow.session import work_dir
from tripflow.sinks.writers import materialize

_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def brief_shuffles(spark: SparkSession) -> Iterator[None]:
    """Inside, each query's shuffle files go when it ends, not when the driver next collects its garbage."""
    before = spark.conf.get(_SETTING, "false")
    spark.conf.set(_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_SETTING, before)


class Scratch:
    """Stored tables by name. Only folders that this object made are ever removed."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark, self._made = spark, {}

    def store(self, df: DataFrame, name: str) -> DataFrame:
        path = work_dir(self._spark, name)
        with brief_shuffles(self._spark):
            stored = materialize(df, path)
        self._made[name] = path
        return stored

    def drop(self, *names: str) -> None:
        """Remove the tables, or all that are left; frames that read them are of no use afterwards."""
        for name in names or list(self._made):
            path = self._spark._jvm.org.apache.hadoop.fs.Path(self._made.pop(name))
            path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(path, True)
