"""Streaming jobs over landed files.

Sources are folders that receive Parquet files over time (the feed, the
request log).  Every job:

* reads the folder as a file stream with a declared schema,
* keeps its progress in ``checkpoint_dir`` (restart = start again with it),
* writes each micro-batch idempotently (file sink with its commit log, or
  ``foreachBatch`` that overwrites exactly what the batch owns),

and can run continuously (``processing_time``) or drain what is there and
stop (``available_now=True``, also used in tests).
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchform.functions.columns import DEFAULT_CUTOFF, utc_hour, valid_match, week_start
from matchform.ml import scoring
from matchform.schemas import MATCH_RESULTS, SCORE_REQUESTS, SCORED_REQUESTS
from matchform.session import checkpoint_root
from matchform.sources import requests as rq
from matchform.streaming.stores import CurrentResults, FeatureStore, FormTable


def file_stream(spark: SparkSession, source_dir: str, schema, files_per_batch: int = 1) -> DataFrame:
    """A Parquet folder as a stream, oldest files first."""
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
            .parquet(source_dir))


def _run(writer, available_now: bool, processing_time: str | None):
    writer = writer.trigger(availableNow=True) if available_now else \
        writer.trigger(processingTime=processing_time or "1 minute")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


# --- scoring ----------------------------------------------------------------

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"


def _earliest_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The earliest row of each request_id in one partition of a micro-batch."""
    if pages := list(batches):
        rows = pa.Table.from_batches(pages).sort_by("received_at")
        places = rows.select(["request_id"]).append_column("place", pa.array(range(len(rows)), pa.int64()))
        yield from rows.take(places.group_by("request_id").aggregate([("place", "min")])["place_min"]).to_batches()


def first_arrivals(requests: DataFrame) -> DataFrame:
    """The requests of a stream that are not retries: the earliest row of each
    request_id in the micro-batch where the id is first seen, as (request_id, body).

    The ids seen are the stream's keyed state and are never dropped, so a retry is
    recognised however late it comes.  Rows without a request_id are one request.
    A micro-batch is first cut to one row for each id, whole partitions at a time.
    """
    rows = requests.select("request_id", "received_at", "body").repartition("request_id")
    return rows.mapInArrow(_earliest_rows, rows.schema).dropDuplicates(["request_id"]).select("request_id", "body")


def score_stream(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
                 model: PipelineModel | None = None, available_now: bool = True,
                 processing_time: str | None = None, files_per_batch: int = 1):
    """Score requests as they land.

    The model is loaded once, before the stream starts.  Each micro-batch keeps
    the requests never seen before (see :func:`first_arrivals`), scores their
    valid elements and writes scored rows and rejects under ``batch=<id>``
    folders, overwriting them when a batch is replayed after a restart.

    The ids seen live in RocksDB on the executors' disks, with a copy in
    ``checkpoint_dir``.  That setting is taken from the session when the stream
    starts, and the session gets its own back afterwards.
    """
    checkpoint_root(spark)
    model = model or scoring.pinned_model(spark)
    fresh = first_arrivals(file_stream(spark, source_dir, SCORE_REQUESTS, files_per_batch))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        parsed = rq.parse_requests(batch).checkpoint(eager=True)
        valid = parsed.where("valid").select("request_id", "pos", "HomeTeam", "AwayTeam",
                                             "homeLast5goals", "awayLast5goals",
                                             "homeLast5shots_on", "awayLast5shots_on")
        scored = scoring.probabilities(model, valid, valid.columns)
        scored.write.mode("overwrite").parquet(f"{out_dir}/scored/batch={batch_id}")
        parsed.where(~F.col("valid")).select("request_id", "pos", F.col("problem").alias("reason")) \
            .write.mode("overwrite").parquet(f"{out_dir}/rejects/batch={batch_id}")

    writer = fresh.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint_dir)
    before = spark.conf.get(_STATE_PROVIDER)
    spark.conf.set(_STATE_PROVIDER, ROCKSDB)
    try:
        return _run(writer, available_now, processing_time)
    finally:
        spark.conf.set(_STATE_PROVIDER, before)


def scored_output(spark: SparkSession, out_dir: str) -> DataFrame:
    """All rows the scoring stream has written."""
    return spark.read.schema(SCORED_REQUESTS).parquet(f"{out_dir}/scored") \
        .select(*SCORED_REQUESTS.fieldNames())


# --- request counts -----------------------------------------------------------

def request_counts_stream(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
                          lateness: str = "1 minute", available_now: bool = True,
                          processing_time: str | None = None, files_per_batch: int = 1):
    """Hourly rows and distinct requests per client, each hour emitted once,
    when the watermark has passed it (two chained windowed aggregations)."""
    stream = file_stream(spark, source_dir, SCORE_REQUESTS, files_per_batch).withWatermark("received_at", lateness)
    per_request = stream.groupBy(F.window("received_at", "1 hour").alias("w"), "client_key",
                                 "request_id").agg(F.count(F.lit(1)).alias("n"))
    per_hour = per_request.groupBy("w", "client_key").agg(
        F.sum("n").alias("rows"), F.count(F.lit(1)).alias("requests"))
    out = per_hour.select("client_key", F.col("w.start").alias("hour"), "rows", "requests")
    writer = (out.writeStream.format("parquet").option("path", out_dir)
              .option("checkpointLocation", checkpoint_dir).outputMode("append"))
    return _run(writer, available_now, processing_time)


def request_counts_table(spark: SparkSession, out_dir: str, source_dir: str, watermark_hour) -> DataFrame:
    """Closed hours from the stream, plus still-open hours (at or after the
    watermark's hour) computed from the landed files as provisional rows."""
    closed = spark.read.parquet(out_dir).select("client_key", "hour", "rows", "requests")
    src = spark.read.schema(SCORE_REQUESTS).parquet(source_dir)
    hour = utc_hour("received_at")
    open_rows = (src.where(hour >= F.lit(watermark_hour)).groupBy("client_key", hour.alias("hour"))
                 .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("request_id").alias("requests")))
    return closed.where(F.col("hour") < F.lit(watermark_hour)).unionByName(open_rows)


# --- current results, form and weekly counts -----------------------------------

def _each_batch(spark: SparkSession, source_dir: str, checkpoint_dir: str, apply, available_now: bool,
                processing_time: str | None, files_per_batch: int):
    writer = file_stream(spark, source_dir, MATCH_RESULTS, files_per_batch).writeStream \
        .foreachBatch(apply).option("checkpointLocation", checkpoint_dir)
    return _run(writer, available_now, processing_time)


def current_results_stream(spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str,
                           available_now: bool = True, processing_time: str | None = None, files_per_batch: int = 1):
    """Upsert the feed into a current-results table, one merge per micro-batch."""
    store = CurrentResults(spark, table_dir)
    return _each_batch(spark, source_dir, checkpoint_dir, lambda rows, batch: store.upsert(rows, batch) and None,
                       available_now, processing_time, files_per_batch)


def apply_form_increment(spark: SparkSession, rows: DataFrame, base_dir: str, batch: int) -> DataFrame:
    """Merge feed rows into the current results and bring form up to date; returns the changed match_ids."""
    current, form = CurrentResults(spark, f"{base_dir}/current"), FormTable(spark, f"{base_dir}/form")
    old, new = current.upsert(rows, batch)
    return form.refresh(old, new, batch).union(new.select("match_id"))


def match_form_stream(spark: SparkSession, source_dir: str, base_dir: str, checkpoint_dir: str,
                      available_now: bool = True, processing_time: str | None = None, files_per_batch: int = 1):
    """Keep every team's form up to date, revising rows that a late or corrected result changes."""
    return _each_batch(spark, source_dir, checkpoint_dir,
                       lambda rows, batch: apply_form_increment(spark, rows, base_dir, batch) and None,
                       available_now, processing_time, files_per_batch)


def match_form_table(spark: SparkSession, base_dir: str) -> DataFrame:
    return FormTable(spark, f"{base_dir}/form").team_form()


def apply_weekly_increment(spark: SparkSession, rows: DataFrame, out_dir: str, batch: int) -> None:
    """Take back what changed matches counted before, and count them anew."""
    old, new = CurrentResults(spark, f"{out_dir}/current").upsert(rows, batch)

    def counted(matches: DataFrame, sign: int) -> DataFrame:
        return matches.where(valid_match() & F.col("FTHG").isNotNull() & F.col("FTAG").isNotNull()).select(
            "Div", week_start(F.to_date("Date")).alias("week_start"), F.lit(sign).alias("matches"),
            F.when(F.col("FTHG") + F.col("FTAG") > 2.5, sign).otherwise(0).alias("overs"))

    (counted(old, -1).union(counted(new, 1)).groupBy("Div", "week_start")
     .agg(F.sum("matches").alias("d_matches"), F.sum("overs").alias("d_overs"))
     .write.mode("overwrite").parquet(f"{out_dir}/weeks/batch={batch}"))


def weekly_over_rate_stream(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
                            available_now: bool = True, processing_time: str | None = None, files_per_batch: int = 1):
    """Weekly matches and overs per league from the feed, late and corrected rows included."""
    return _each_batch(spark, source_dir, checkpoint_dir,
                       lambda rows, batch: apply_weekly_increment(spark, rows, out_dir, batch),
                       available_now, processing_time, files_per_batch)


def weekly_over_rate_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """Weekly counts: the sum of what all batches changed."""
    deltas = spark.read.schema("Div string, week_start date, d_matches long, d_overs long").parquet(f"{out_dir}/weeks")
    return (deltas.groupBy("Div", "week_start")
            .agg(F.sum("d_matches").alias("matches"), F.sum("d_overs").alias("overs"))
            .where(F.col("matches") > 0))


# --- incremental feature table ----------------------------------------------------

def apply_feature_increment(spark: SparkSession, rows: DataFrame, base_dir: str, batch: int,
                            cutoff: str = DEFAULT_CUTOFF) -> None:
    """Apply one increment of feed rows to the stored feature table.  May be repeated with the same ``batch``."""
    changed = apply_form_increment(spark, rows, base_dir, batch)
    FeatureStore(spark, f"{base_dir}/features", cutoff).refresh(
        changed, CurrentResults(spark, f"{base_dir}/current"), FormTable(spark, f"{base_dir}/form"), batch)


def features_incremental_stream(spark: SparkSession, source_dir: str, base_dir: str, checkpoint_dir: str,
                                cutoff: str = DEFAULT_CUTOFF, available_now: bool = True,
                                processing_time: str | None = None, files_per_batch: int = 1):
    """Keep the feature table equal to a full rebuild as feed increments land.

    The stream's checkpoint records which increments are applied, so a stopped
    run resumes where it left off and applies an unfinished increment again.
    """
    return _each_batch(spark, source_dir, checkpoint_dir,
                       lambda rows, batch: apply_feature_increment(spark, rows, base_dir, batch, cutoff),
                       available_now, processing_time, files_per_batch)


def incremental_features_table(spark: SparkSession, base_dir: str) -> DataFrame:
    return FeatureStore(spark, f"{base_dir}/features").table()
