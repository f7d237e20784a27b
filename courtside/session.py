"""Spark session settings and the shared work folder."""

from __future__ import annotations

import json
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str | None = None, app: str = "courtside", shuffle_partitions: int | None = None,
                  extra: dict | None = None) -> SparkSession:
    """A session with adaptive execution on, the UI off and UTC time.

    On a cluster leave `master` unset so the launcher decides. Set
    `spark.checkpoint.dir` to a shared folder (HDFS, object store) through
    the launcher; jobs that cut lineage or store results read it from there.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.ui.enabled": "false",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    use_checkpoint_dir(spark)
    return spark


def use_checkpoint_dir(spark: SparkSession) -> str | None:
    """Point `checkpoint()` at `spark.checkpoint.dir` when that setting exists."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        spark.sparkContext.setCheckpointDir(root)
    return root


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for this run under the shared `spark.checkpoint.dir`.

    Stored tables, models and streaming checkpoints must live on storage
    that every executor and a restarted driver can reach, so a machine-local
    temporary folder is never used.
    """
    root = use_checkpoint_dir(spark)
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; set it to a shared folder")
    return f"{root.rstrip('/')}/courtside/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, name: str = "table") -> DataFrame:
    """Compute `df` once into a Parquet table under the shared work folder and read it back.

    This cuts the lineage like `checkpoint()`, so a lost executor never
    forces the upstream plan to be recomputed, but the re-read plan carries
    no record of the original one: `Dataset.checkpoint()` keeps the source
    plan's inferred constraints, which for the wide, self-joined matchup
    plans exhaust the driver's memory.
    """
    spark = df.sparkSession
    path = work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)


def packed(stored: DataFrame, rows_per_task: int = 20_000) -> DataFrame:
    """The stored table, read by one task for every `rows_per_task` rows.

    A few rows picked from large tables lie in as many files as those tables have parts. Jobs that
    pass over them often would otherwise start tasks, and merge their sums, for files with hardly a row.
    """
    return stored.coalesce(max(1, -(-stored.count() // rows_per_task)))


def materialize_all(parts: list[DataFrame], name: str = "table", parallelism: int = 16) -> DataFrame:
    """Store every table of `parts`, which have the same columns, by its own job; one table of all their rows."""
    spark = parts[0].sparkSession
    paths = [work_dir(spark, name) for _ in parts]
    with ThreadPoolExecutor(parallelism) as pool:
        list(pool.map(lambda part, path: part.write.parquet(path), parts, paths))
    return spark.read.parquet(*paths)


def active_session() -> SparkSession:
    """The active session, also from a worker thread."""
    return SparkSession.getActiveSession() or SparkSession.builder.getOrCreate()


def write_json(spark: SparkSession, obj: dict, path: str) -> None:
    """Write one JSON document through Spark, so it lands on the same storage as the models."""
    spark.createDataFrame([(json.dumps(obj),)], "value string").coalesce(1).write.mode("overwrite").text(path)


def read_json(spark: SparkSession, path: str) -> dict:
    return json.loads(spark.read.text(path).first()[0])
