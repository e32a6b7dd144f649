"""Incident records arriving as a stream: live zone-month counts and an
incremental, restartable merge into the clean incident table.

Both jobs are Structured Streaming queries over the incident files.  The
query checkpoint keeps the files already read and the aggregation state;
every micro-batch publishes its output as a write-once folder behind a
completion marker (:mod:`vigilmap.sources.published`).  A batch replayed
after a failure finds its marker and is skipped, or, if it had not finished,
is written again into a fresh folder - so a restart neither loses nor
repeats rows, and nothing is ever deleted.

* :func:`run_zone_counts` keeps a running count per (city, zone, year, month)
  with the latest publication time.  No watermark is set: a row published
  months late still counts in its own month.  The state holds one entry per
  zone-month, which grows with the zone set and the calendar, not with the
  number of incidents.  Each batch publishes only the zone-months it
  changed; the table is the latest published row of every zone-month.
* :func:`run_incident_merge` cleans each micro-batch and publishes only rows
  not already merged.  A row's identity is a SHA-256 of all its raw columns,
  so exact copies count once while rows differing anywhere (a null crime_id
  included) all stay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vigilmap.operators.cleaning import (CLEAN_INCIDENT_COLUMNS, shape_incidents,
                                         tag_incidents)
from vigilmap.sources.published import PublishedFolders
from vigilmap.sources.tables import RAW_COLUMNS

ZONE_MONTH = ["city", "zone_code", "year", "month_number"]

ZONE_COUNT_SCHEMA = ("city string, zone_code string, year int, month_number int, "
                     "crime_count long, last_ingested_at timestamp")

CLEAN_INCIDENT_SCHEMA = ("city string, month date, year int, month_number int, season string, "
                         "category string, latitude double, longitude double, zone_code string, "
                         "zone_name string, crime_id string, ingested_at timestamp")
MERGED_SCHEMA = f"{CLEAN_INCIDENT_SCHEMA}, row_hash string"


def incident_stream(spark: SparkSession, path: str,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """The raw incident files at ``path`` as a stream (schema read once from
    the files' footers)."""
    schema = spark.read.parquet(path).select(*RAW_COLUMNS["street_crimes"]).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(p).isDirectory():
        return reader.parquet(path)
    # A table stored as one file: watch its folder for that file name only.
    return reader.option("pathGlobFilter", p.getName()).parquet(p.getParent().toString())


def batch_name(batch_id: int) -> str:
    return f"batch-{batch_id:012d}"


def published_batches(spark: SparkSession, table_path: str, schema: str) -> DataFrame | None:
    """Union of every published batch folder, or None before the first batch.

    The schema is given, since a batch without new rows has no file to infer it from."""
    paths = sorted(PublishedFolders(spark, table_path).published().values())
    if not paths:
        return None
    # Each batch folder is its own (city-partitioned) table.
    frames = [spark.read.schema(schema).parquet(p) for p in paths]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def zone_counts(clean: DataFrame) -> DataFrame:
    """Rows and latest publication time per zone-month of clean incidents."""
    return clean.groupBy(*ZONE_MONTH).agg(F.count(F.lit(1)).alias("crime_count"),
                                          F.max("ingested_at").alias("last_ingested_at"))


def run_zone_counts(spark: SparkSession, crimes_path: str, cities: DataFrame,
                    table_path: str, checkpoint_path: str,
                    max_files_per_trigger: int | None = None,
                    wait: bool = True) -> StreamingQuery:
    """Maintains the zone-month counts of all rows read so far at ``table_path``.

    Runs until the files present at start are read; ``wait=False`` returns
    the running query."""
    stream = incident_stream(spark, crimes_path, max_files_per_trigger)
    kept = tag_incidents(stream, cities).filter(F.col("failed_rule").isNull())
    counts = zone_counts(shape_incidents(kept))
    folders = PublishedFolders(spark, table_path)

    def publish(batch: DataFrame, batch_id: int) -> None:
        name = batch_name(batch_id)
        if folders.lookup(name):
            return
        rows = batch.select(*ZONE_MONTH, F.col("crime_count").cast("long"), "last_ingested_at",
                            F.lit(batch_id).cast("long").alias("batch_id"))
        folders.publish(name, lambda path: rows.write.parquet(path))

    q = (counts.writeStream.outputMode("update").foreachBatch(publish)
         .option("checkpointLocation", checkpoint_path)
         .trigger(availableNow=True).start())
    if wait:
        q.awaitTermination()
    return q


def current_zone_counts(spark: SparkSession, table_path: str) -> DataFrame:
    """The latest published count of every zone-month."""
    rows = published_batches(spark, table_path, f"{ZONE_COUNT_SCHEMA}, batch_id long")
    if rows is None:
        return spark.createDataFrame([], ZONE_COUNT_SCHEMA)
    latest = rows.groupBy(*ZONE_MONTH).agg(
        F.max_by(F.struct("crime_count", "last_ingested_at"), F.col("batch_id")).alias("_r"))
    return latest.select(*ZONE_MONTH, F.col("_r.crime_count").alias("crime_count"),
                         F.col("_r.last_ingested_at").alias("last_ingested_at"))


def row_identity(columns: list[str]) -> F.Column:
    """Exact identity of a raw row: SHA-256 of all its columns as JSON, the
    publication time in whole microseconds (JSON text would cut it short)."""
    exact = [F.unix_micros(c).alias(c) if c == "ingested_at" else F.col(c) for c in columns]
    return F.sha2(F.to_json(F.struct(*exact)), 256)


def merge_batch(batch: DataFrame, batch_id: int, cities: DataFrame, table_path: str,
                quarantine_path: str) -> None:
    """Cleans one batch of raw rows and publishes the rows the table lacks.

    Rows are first reduced to distinct raw rows; kept rows already published
    by earlier batches are skipped (same city and identity)."""
    spark = batch.sparkSession
    clean_folders = PublishedFolders(spark, table_path)
    name = batch_name(batch_id)
    if clean_folders.lookup(name):
        return
    raw = batch.select(*RAW_COLUMNS["street_crimes"]).withColumn(
        "row_hash", row_identity(RAW_COLUMNS["street_crimes"])).dropDuplicates(["row_hash"])
    tagged = tag_incidents(raw, cities)
    clean = shape_incidents(tagged.filter(F.col("failed_rule").isNull()), extra=("row_hash",))
    known = published_batches(spark, table_path, MERGED_SCHEMA)
    if known is not None:
        # A republished row has the month of the row it repeats; files of other months are skipped.
        months = [r["month"] for r in clean.select("month").distinct().collect()]
        known = known.filter(F.col("month").isin(months)).select("city", "month", "row_hash")
        clean = clean.join(known, ["city", "month", "row_hash"], "left_anti")
    rejected = tagged.filter(F.col("failed_rule").isNotNull()).drop("row_hash")
    PublishedFolders(spark, quarantine_path).get_or_publish(
        name, lambda path: rejected.write.parquet(path))
    clean_folders.publish(name, lambda path: clean.write.partitionBy("city").parquet(path))


def run_incident_merge(spark: SparkSession, crimes_path: str, cities: DataFrame,
                       table_path: str, quarantine_path: str, checkpoint_path: str,
                       max_files_per_trigger: int | None = None,
                       wait: bool = True) -> StreamingQuery:
    """Merges every not yet merged incident file into the clean table."""
    stream = incident_stream(spark, crimes_path, max_files_per_trigger)
    q = (stream.writeStream
         .foreachBatch(lambda b, i: merge_batch(b, i, cities, table_path, quarantine_path))
         .option("checkpointLocation", checkpoint_path)
         .trigger(availableNow=True).start())
    if wait:
        q.awaitTermination()
    return q


def merged_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The clean incident table built by the merge, in clean-table columns."""
    rows = published_batches(spark, table_path, MERGED_SCHEMA)
    if rows is None:
        return spark.createDataFrame([], CLEAN_INCIDENT_SCHEMA)
    return rows.select(*CLEAN_INCIDENT_COLUMNS)
