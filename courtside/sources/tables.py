"""Reading, storing and previewing the raw tables.

Tables are read by column name with the declared types of
`courtside.schemas.RAW_TABLES`; any other columns are ignored. A missing
table or required column stops the job with an error instead of silently
producing an empty or shifted table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from courtside.schemas import RAW_TABLES


class MissingColumnsError(ValueError):
    """A raw table lacks one or more required columns."""


def table_path(data_dir: str, name: str, fmt: str = "parquet") -> str:
    return f"{data_dir.rstrip('/')}/{name}.{fmt}"


def conform(df: DataFrame, schema: T.StructType, table: str = "table") -> DataFrame:
    """Select the schema's columns by name and cast them; error if any is missing."""
    present = {c.lower() for c in df.columns}
    missing = [f.name for f in schema.fields if f.name.lower() not in present]
    if missing:
        raise MissingColumnsError(f"{table}: missing required column(s) {', '.join(missing)}")
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_table(spark: SparkSession, data_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read raw table `name` from `data_dir` by column name with its declared types.

    `fmt` is any Spark file format; CSV files are read with their header and
    every value is cast from text by column name, never by position.
    """
    schema = RAW_TABLES[name]
    path = table_path(data_dir, name, fmt)
    reader = spark.read
    if fmt == "csv":
        reader = reader.option("header", True).option("inferSchema", False)
    df = reader.format(fmt).load(path)
    return conform(df, schema, name)


class Tables:
    """Lazy accessor for the raw tables of one data folder.

    `Tables(spark, dir).detailed_results` returns the declared-schema
    DataFrame; nothing is read until an action runs.
    """

    def __init__(self, spark: SparkSession, data_dir: str, fmt: str = "parquet"):
        self.spark = spark
        self.data_dir = data_dir
        self.fmt = fmt

    def __getattr__(self, name: str) -> DataFrame:
        if name not in RAW_TABLES:
            raise AttributeError(name)
        return read_table(self.spark, self.data_dir, name, self.fmt)


def write_table(df: DataFrame, path: str, fmt: str = "csv") -> None:
    """Write a result table, replacing any previous copy.

    CSV output carries a header of column names and writes nulls as empty
    fields, which read back as nulls.
    """
    writer = df.write.mode("overwrite")
    if fmt == "csv":
        writer = writer.option("header", True)
    writer.format(fmt).save(path)


def read_written(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "csv") -> DataFrame:
    """Read back a table written by `write_table` with a known schema, by column name."""
    reader = spark.read
    if fmt == "csv":
        reader = reader.option("header", True)
    return conform(reader.format(fmt).load(path), schema)


def ingest_raw_tables(spark: SparkSession, data_dir: str, dest_dir: str, fmt: str = "parquet") -> DataFrame:
    """Store every raw table unchanged under `dest_dir` and report its row count.

    Each table is read by name with declared types (failing on a missing
    table or column) and written as Parquet to `dest_dir/<name>.parquet`,
    so `Tables(spark, dest_dir)` reads the stored copies. Tables with a
    `season` column are partitioned by it, so a job that needs some seasons
    reads only their files. Counts come from the stored copies, so they are
    the numbers of rows stored.
    """
    counts = []
    for name, schema in RAW_TABLES.items():
        df = read_table(spark, data_dir, name, fmt)
        out = table_path(dest_dir, name)
        writer = df.write.mode("overwrite")
        if "season" in schema.fieldNames():
            writer = writer.partitionBy("season")
        writer.parquet(out)
        counts.append(
            spark.read.parquet(out).agg(F.count(F.lit(1)).alias("row_count"))
            .select(F.lit(name).alias("table_name"), "row_count")
        )
    result = counts[0]
    for c in counts[1:]:
        result = result.unionByName(c)
    return result


def _is_complete(spark: SparkSession, path: str) -> bool:
    """True when `path` holds a finished Spark write (its commit marker exists)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    marker = jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/_SUCCESS")
    return bool(marker.getFileSystem(conf).exists(marker))


def load_once(spark: SparkSession, data_dir: str, name: str, dest: str, fmt: str = "parquet") -> DataFrame:
    """Return the stored copy of raw table `name` at `dest`, creating it on first use.

    The copy counts as present only when Spark's commit marker exists, which
    is written after every file of the job is in place; a write that stopped
    part-way is therefore redone (overwritten) on the next run.
    """
    schema = RAW_TABLES[name]
    if not _is_complete(spark, dest):
        read_table(spark, data_dir, name, fmt).write.mode("overwrite").parquet(dest)
    return conform(spark.read.parquet(dest), schema, name)


def table_preview(df: DataFrame, order_by: list[str], n: int = 5) -> DataFrame:
    """First `n` rows in `order_by` order, with the table's row and column counts.

    The total row count is a scalar subquery, so the whole table is counted
    with a distributed aggregate and only the `n` rows are ordered (top-k).
    """
    n_rows = df.select(F.count(F.lit(1))).scalar()
    top = df.orderBy(*[F.col(c).asc_nulls_first() for c in order_by]).limit(n)
    # The window sees only the n rows kept by the limit.
    ranked = top.withColumn(
        "position",
        F.row_number().over(Window.orderBy(*[F.col(c).asc_nulls_first() for c in order_by])).cast("int"),
    )
    return ranked.select(
        "position",
        n_rows.alias("n_rows"),
        F.lit(len(df.columns)).cast("int").alias("n_cols"),
        *df.columns,
    )
