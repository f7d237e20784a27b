"""Team-season box-score measures kept current while detailed results arrive.

New result files landing in a folder are read as a stream. The running
aggregate is the batch job's own (`team_season_stats_from_views`): counts,
sums and means per (season, team_id), held in Spark's state store, so a late
row for a game weeks earlier simply updates its own season's row, and exact
repeated rows count as separate games, as in the batch job.

Exactly-once output across restarts:
- the checkpoint folder records which files each micro-batch read and the
  aggregate state after it, so a restarted query resumes where it stopped;
- each micro-batch writes only the keys it changed, to its own folder
  `batch_id=<n>`, overwriting that folder if the batch is replayed after a
  failure, so a replay never duplicates rows;
- readers take, per key, the row from the highest batch id.

State holds one row per team-season, so it grows with the number of teams,
not with the number of games.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from courtside.operators.games import STAT_COLUMNS, box_score_views, team_season_stats_from_views
from courtside.schemas import RAW_TABLES
from courtside.sources.tables import conform

KEY = ["season", "team_id"]


def detailed_results_stream(spark: SparkSession, source: str, files_per_trigger: int | None = None,
                            fmt: str = "parquet") -> DataFrame:
    """Detailed results landing under `source` (a folder or glob) as a streaming DataFrame.

    Columns are matched by name with the declared types; files are taken in
    arrival (modification) order.
    """
    schema = RAW_TABLES["detailed_results"]
    reader = spark.readStream.schema(schema).format(fmt)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return conform(reader.load(source), schema, "detailed_results")


def running_team_stats(detailed: DataFrame) -> DataFrame:
    """The sixteen team-season measures over a (streaming or static) detailed-results table."""
    return team_season_stats_from_views(box_score_views(detailed))


def _write_changed(sink: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{sink.rstrip('/')}/batch_id={batch_id}")

    return write


def start_team_stats(spark: SparkSession, source: str, sink: str, checkpoint: str,
                     files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Start (or resume, from `checkpoint`) the streaming team-season aggregate.

    With `available_now` the query processes everything that has landed and
    stops; otherwise it runs until stopped. `checkpoint` and `sink` must be
    on shared storage.
    """
    stats = running_team_stats(detailed_results_stream(spark, source, files_per_trigger))
    writer = (
        stats.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_write_changed(sink))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def current_team_stats(spark: SparkSession, sink: str) -> DataFrame:
    """Latest measures per (season, team_id) from the batches written so far."""
    changed = spark.read.parquet(sink)
    values = list(STAT_COLUMNS)
    latest = changed.groupBy(*KEY).agg(F.max_by(F.struct(*values), "batch_id").alias("_v"))
    return latest.select(*KEY, *[F.col(f"_v.{c}").alias(c) for c in values])
