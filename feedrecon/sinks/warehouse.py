"""Tables as parquet folders under one root: replace, append, stage, upsert.

Plain parquet has no MERGE, and Spark refuses to overwrite a path it is
reading. An upsert therefore:

1. reads the batch from its staging table (written once, so the batch is
   computed once and its lineage is cut),
2. merges it with only the target partitions (years) the batch touches,
3. writes the merged partitions to a fresh folder beside the target, and
4. publishes them with a dynamic partition overwrite, which replaces exactly
   those years and leaves every other year untouched.

The merge is idempotent: applying the same batch again gives the same table. A
job may also stop while it publishes, when a year is already removed and not yet
replaced. The merge folder is complete by then, and the next upsert publishes it
before anything else, so no stored row is lost.
"""

from __future__ import annotations

import logging
import os
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedrecon.operators.upsert import merge_keep, merge_overwrite

log = logging.getLogger(__name__)


class Warehouse:
    """Named parquet tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def path(self, name: str) -> str:
        return os.path.join(self.root, name)

    def _fs(self, path: str):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p, p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def exists(self, name: str) -> bool:
        p, fs = self._fs(self.path(name))
        return bool(fs.exists(p))

    def _remove_own(self, path: str) -> None:
        """Delete a folder this class created earlier in the same run."""
        p, fs = self._fs(path)
        fs.delete(p, True)

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        df = reader.parquet(self.path(name))
        return df.select(*schema.fieldNames()) if schema is not None else df

    def replace(self, name: str, df: DataFrame, partition_by: Sequence[str] = (),
                cluster_by: Sequence[str] = ()) -> None:
        """Write ``df`` as the whole table, replacing any previous content."""
        self._write(df, self.path(name), "static", partition_by, cluster_by)

    @staticmethod
    def _write(df: DataFrame, path: str, overwrite: str, partition_by: Sequence[str] = (),
               cluster_by: Sequence[str] = ()) -> None:
        """Write ``df``, a range of the partition and cluster columns per task.

        A partition so comes from few tasks, a large one is split, and rows lie in
        order, which lets later reads that filter on these columns skip row groups.
        """
        if cluster_by:
            order = [*partition_by, *(c for c in cluster_by if c not in partition_by)]
            df = df.repartitionByRange(*order).sortWithinPartitions(*order)
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", overwrite)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)

    def append(self, name: str, df: DataFrame) -> None:
        df.write.mode("append").parquet(self.path(name))

    def _publish(self, name: str, merged: str, keys: Sequence[str], partition_by: str, schema: StructType) -> None:
        """Replace the partitions of ``name`` that the folder ``merged`` holds, then mark it as done."""
        df = self.spark.read.schema(schema).parquet(merged).select(*schema.fieldNames())
        self._write(df, self.path(name), "dynamic", [partition_by], keys)
        mark, fs = self._fs(os.path.join(merged, "_PUBLISHED"))
        fs.create(mark, True).close()

    def _recover(self, name: str, keys: Sequence[str], partition_by: str, schema: StructType) -> None:
        """Publish a merge that an earlier run completed but may not have published."""
        folder, fs = self._fs(self.path(f"_merge/{name}"))
        if not fs.exists(folder):
            return
        for status in fs.listStatus(folder):
            merged = status.getPath().toString()
            has = lambda mark: fs.exists(self._fs(os.path.join(merged, mark))[0])
            if has("_SUCCESS") and not has("_PUBLISHED"):
                log.warning("publishing the unfinished merge %s", merged)
                self._publish(name, merged, keys, partition_by, schema)

    def upsert(self, name: str, batch: DataFrame, keys: Sequence[str], keep: Sequence[str] = (),
               partition_by: str = "year", schema: StructType | None = None,
               merge: Callable[[DataFrame, DataFrame], DataFrame] | None = None) -> str:
        """Merge ``batch`` into table ``name`` by ``keys``.

        Matched keys take the batch's columns except ``keep``, which stay as
        stored; new keys are inserted; nothing is deleted. ``merge`` may settle
        matched keys otherwise: it gets the stored rows and the batch. The first
        load creates the table. Returns 'created' or 'merged'.
        """
        schema = schema if schema is not None else batch.schema
        columns = schema.fieldNames()
        batch = batch.select(*columns)
        if not self.exists(name):
            self.replace(name, batch, [partition_by], keys)
            return "created"
        self._recover(name, keys, partition_by, schema)
        # The distinct partition values of one batch are few (years), so they
        # are pulled to the driver to prune the target scan statically.
        parts = [r[0] for r in batch.select(partition_by).distinct().collect()]
        if not parts:
            return "merged"
        target = self.read(name, schema).where(F.col(partition_by).isin(parts))
        if merge is not None:
            merged = merge(target, batch).select(*columns)
        elif keep:
            merged = merge_keep(target, batch, keys, keep)
        else:
            merged = merge_overwrite(target, batch, keys)
        scratch = self.path(f"_merge/{name}/{uuid.uuid4().hex}")
        # Plain files: the publish reads them whole and lays out the years.
        self._write(merged, scratch, "static")
        self._publish(name, scratch, keys, partition_by, schema)
        self._remove_own(scratch)
        return "merged"
