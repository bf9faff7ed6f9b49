"""Versioned Parquet tables under the cluster's shared checkpoint folder.

Jobs write every table as a new version directory and then append a small
commit record; readers take the newest committed version. Nothing is ever
deleted or overwritten in place, so a rerun "replaces" a table by committing
a newer version, a reader never sees a half-written table, and a job that
dies mid-write leaves only an uncommitted directory behind.

The root is read from the session: ``spark.checkpoint.dir`` (the shared
folder the cluster names), else the SparkContext checkpoint directory. Only
in local mode, where neither is set, a fresh temporary folder is taken.
"""

from __future__ import annotations

import hashlib
import tempfile
import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LAYOUT = "v2"

_COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("version", T.LongType()),
        T.StructField("path", T.StringType()),
        T.StructField("committed_ms", T.LongType()),
    ]
)


def storage_root(spark: SparkSession) -> str:
    """The shared folder jobs write tables and stream checkpoints to."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    elif not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder all executors share "
                "(for example an HDFS or object-store path)"
            )
        root = tempfile.mkdtemp(prefix="leadflow-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


# Session setting that separates the outputs and stream state of runs that
# share an input folder (default: one namespace per input folder).
NAMESPACE_CONF = "leadflow.namespace"


def dataset_key(data_dir: str) -> str:
    """Short stable name for an input folder, so outputs of inputs never mix."""
    return hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]


class TableStore:
    """A namespace of versioned tables, e.g. one per input dataset."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base.rstrip("/")

    @classmethod
    def for_input(cls, spark: SparkSession, data_dir: str, area: str = "tables") -> "TableStore":
        return cls.shared(spark, f"{dataset_key(data_dir)}/{area}")

    @classmethod
    def shared(cls, spark: SparkSession, area: str) -> "TableStore":
        """Tables that serve all input folders."""
        namespace = spark.conf.get(NAMESPACE_CONF, None) or "default"
        return cls(spark, f"{storage_root(spark)}/leadflow-{LAYOUT}/{namespace}/{area}")

    def location(self, name: str) -> str:
        return f"{self.base}/{name}"

    def _commits(self, name: str) -> DataFrame | None:
        try:
            return self.spark.read.schema(_COMMIT_SCHEMA).json(f"{self.location(name)}/_commits")
        except AnalysisException:
            return None

    def current_path(self, name: str) -> str | None:
        commits = self._commits(name)
        if commits is None:
            return None
        row = commits.orderBy(F.col("version").desc()).select("path").first()
        return None if row is None else row["path"]

    def read(self, name: str) -> DataFrame | None:
        path = self.current_path(name)
        return None if path is None else self.spark.read.parquet(path)

    def write(self, df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
        """Write ``df`` as a new version of table ``name`` and commit it.

        Returns the written table read back, so later steps start from the
        stored copy instead of recomputing the lineage.
        """
        version = time.time_ns()
        path = f"{self.location(name)}/v-{version}-{uuid.uuid4().hex[:8]}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        self.commit(name, version, path)
        return self.spark.read.parquet(path)

    def stage(self, df: DataFrame, name: str) -> DataFrame:
        """Write an intermediate result once, uncommitted, and read it back.

        Used to cut lineage where several later passes read the same rows:
        they then scan the stored columns instead of recomputing shuffles.
        """
        path = f"{self.location(name)}/s-{time.time_ns()}-{uuid.uuid4().hex[:8]}"
        df.write.mode("errorifexists").parquet(path)
        return self.spark.read.parquet(path)

    def commit(self, name: str, version: int, path: str) -> None:
        record = self.spark.createDataFrame(
            [(version, path, int(time.time() * 1000))], _COMMIT_SCHEMA
        )
        record.coalesce(1).write.mode("append").json(f"{self.location(name)}/_commits")


_PART_SCHEMA = T.StructType(
    [
        T.StructField("key", T.LongType()),
        T.StructField("path", T.StringType()),
        T.StructField("committed_ns", T.LongType()),
    ]
)


class PartLog:
    """An append-only table made of committed parts, each under an integer key.

    Writing a part puts its files in a new directory and then appends a
    commit record. A part written again under the same key (a replayed
    stream batch, a rerun after a stop) supersedes the earlier one, so every
    key counts once; an interrupted write leaves an uncommitted directory
    that readers never see. Nothing is deleted.
    """

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base.rstrip("/")

    def _records(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(_PART_SCHEMA).json(f"{self.base}/_parts")
        except AnalysisException:
            return None

    def parts(self) -> list[tuple[int, str | None]]:
        """(key, path) of the latest commit of every key, in key order.

        One small record per committed part (per stream batch or per ingest
        run) -- metadata, not data.
        """
        records = self._records()
        if records is None:
            return []
        latest = records.groupBy("key").agg(F.max_by("path", "committed_ns").alias("path"))
        return [(r["key"], r["path"]) for r in latest.orderBy("key").collect()]

    def last_key(self) -> int | None:
        records = self._records()
        if records is None:
            return None
        row = records.agg(F.max("key").alias("k")).first()
        return None if row is None else row["k"]

    def append(self, df: DataFrame, key: int) -> str:
        path = f"{self.base}/part-{key}-{time.time_ns()}-{uuid.uuid4().hex[:8]}"
        df.write.mode("errorifexists").parquet(path)
        record = self.spark.createDataFrame([(int(key), path, time.time_ns())], _PART_SCHEMA)
        record.coalesce(1).write.mode("append").json(f"{self.base}/_parts")
        return path

    def append_each(self, df: DataFrame, key: Column, keys: list[int]) -> None:
        """Write the rows of many parts in one pass, then commit a part for each of ``keys``.

        ``key`` tells the part of a row. A part without rows is committed too.
        """
        path = f"{self.base}/parts-{time.time_ns()}-{uuid.uuid4().hex[:8]}"
        # Balanced by size, so that a large part is written by several tasks.
        df.withColumn("_part", key).hint("rebalance", "_part").write.partitionBy("_part").mode("errorifexists").parquet(path)
        schema = T.StructType([*df.schema.fields, T.StructField("_part", T.LongType())])
        filled = {r[0] for r in self.spark.read.schema(schema).parquet(path).select("_part").distinct().collect()}
        now = time.time_ns()
        records = [(k, f"{path}/_part={k}" if k in filled else None, now) for k in keys]
        self.spark.createDataFrame(records, _PART_SCHEMA).coalesce(1).write.mode("append").json(f"{self.base}/_parts")

    def newest(self, schema: T.StructType, below: int | None = None) -> DataFrame:
        """The part with the greatest key (under ``below`` when given), for logs whose parts each hold everything."""
        paths = [p for k, p in self.parts() if p and (below is None or k < below)]
        return self.spark.read.schema(schema).parquet(paths[-1]) if paths else self.spark.createDataFrame([], schema)

    def read(self, schema: T.StructType, below: int | None = None) -> DataFrame:
        """Union of the committed parts (only keys under ``below`` when given)."""
        paths = [p for k, p in self.parts() if p and (below is None or k < below)]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)
