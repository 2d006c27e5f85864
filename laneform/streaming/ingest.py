"""Streaming refresh: append races from report files as they land.

Each micro-batch holds some landed files (rows shaped like ``daily_reports``:
path, kind, file_date, length, content). The batch has the same effect as
running the batch refresh once per file, in file order ``(file_date, path)``:

* A file is parsed only if its date is on or after the day before the
  high-water mark *as it stands when that file's turn comes*: the stored
  maximum ``race_ts`` or the latest race of an earlier file of the batch,
  whichever is later. A file that is skipped could not have raised the mark,
  because all of its races lie before it, so the mark per file is a running
  maximum over the files before it.
* Per table, a race is appended from the first file (in file order) that
  holds it, and only if the table holds no row of that race yet. A race
  partly stored counts as done.
* Malformed lines and undecodable files among the parsed ones are listed in
  the rejects table, once however often a file is replayed.
* Form features of the appended result races are computed against the full
  stored history and appended to the form store.

All state lives in tables below ``store``. A batch first records the high-water
mark it starts from and then writes its rows into folders of its own, so a batch
that was stopped and is replayed leaves what one clean run leaves. A batch that
was finished is not run again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from laneform import tables
from laneform.operators import form
from laneform.plans import reports as RP
from laneform.session import configure, run_dir
from laneform.sources import reports as R

FORM_STORE = "form"
# Order of files inside a micro-batch.
FILE_ORDER = ["file_date", "path"]


def report_stream(spark: SparkSession, folder: str, file_name: str | None = None,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed report rows (``daily_reports`` layout) stored as Parquet under ``folder``.

    ``file_name`` narrows the stream to Parquet files of that name, for a
    folder that holds other tables too.
    """
    sample = f"{folder.rstrip('/')}/{file_name}" if file_name else folder
    reader = spark.readStream.schema(spark.read.parquet(sample).schema)
    if file_name:
        reader = reader.option("pathGlobFilter", file_name)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def raw_report_stream(spark: SparkSession, landing: str) -> DataFrame:
    """Raw daily report files (``kyyMMdd.TXT`` results, ``byyMMdd.TXT`` programmes) as report rows."""
    name = F.regexp_extract(F.col("path"), r"([kb])([0-9]{6})\.TXT$", 0)
    return (spark.readStream.format("binaryFile").option("pathGlobFilter", "*.TXT").load(landing)
            .select("path",
                    F.when(F.substring(name, 1, 1) == "k", "results").otherwise("programme").alias("kind"),
                    F.to_date(F.concat(F.lit("20"), F.substring(name, 2, 6)), "yyyyMMdd").alias("file_date"),
                    "length", "content"))


def _kept_files(reports: DataFrame, races: DataFrame, h0) -> DataFrame:
    """Files of the batch that pass the look-back, with their rank in file order.

    The window runs over one row per file of a micro-batch, never over
    entrant rows.
    """
    latest = (R.result_entrant_lines(races).where("ok")
              .groupBy("path").agg(F.max("race_ts").alias("file_max")))
    files = reports.select("path", "file_date").join(latest, "path", "left")
    earlier = Window.orderBy(*FILE_ORDER).rowsBetween(Window.unboundedPreceding, -1)
    mark = F.max("file_max").over(earlier)
    if h0 is not None:
        stored = F.lit(h0.isoformat(sep=" ")).cast("timestamp_ntz")
        mark = F.greatest(F.coalesce(mark, stored), stored)
    files = files.select("path", "file_date", mark.alias("mark"),
                         F.row_number().over(Window.orderBy(*FILE_ORDER)).alias("file_rank"))
    keep = F.col("mark").isNull() | (F.col("file_date") >= F.date_sub(F.to_date("mark"), 1))
    return files.where(keep).select("path", "file_rank")


def _first_file(race_paths: DataFrame, files: DataFrame) -> DataFrame:
    """(path, race_code) pairs where the path is the first kept file holding the race."""
    ranked = race_paths.select("path", "race_code").distinct().join(files, "path")
    return (ranked.groupBy("race_code").agg(F.min_by("path", "file_rank").alias("path"))
            .select("path", "race_code"))


def ingest_batch(spark: SparkSession, base_dir: str, store: str, reports: DataFrame, tag: str,
                 charset: str = "cp932") -> None:
    """Append the races of one batch of landed files to the tables and form store under ``store``."""
    configure(spark)
    reports = reports.persist()
    # A new checkpoint numbers its batches from 0 again, so the files are part of the name.
    files_key = reports.agg(F.coalesce(F.sum(F.xxhash64("path", "length").cast("decimal(38,0)")), F.lit(0))).first()[0]
    tag = f"{tag}-{int(files_key) % (1 << 64):016x}"
    if RP.batch_ended(spark, store, tag):
        reports.unpersist()
        return
    venues = tables.read(spark, base_dir, "venues")
    cs = RP.java_charset(charset)
    h0 = RP.begin_batch(spark, base_dir, store, reports, tag)
    races = R.result_races(reports, venues, cs)
    # One row per landed file of the batch; broadcast only below the checked bound.
    files = tables.broadcast_if_small(_kept_files(reports, races, h0))
    prog_races = R.programme_races(reports, venues, cs)

    res_races = races.join(_first_file(races, files), ["path", "race_code"], "left_semi")
    prg_races = prog_races.join(_first_file(prog_races, files), ["path", "race_code"], "left_semi")
    RP.append_rejects(spark, store, RP.rejected(*(x.join(files, "path", "left_semi") for x in (
        reports, races, R.programme_entrant_lines(prog_races))), cs))
    RP.write_batch(spark, base_dir, store, tag, RP.parsed_tables(res_races, R.programme_entrant_lines(prg_races)))
    _append_form(spark, base_dir, store, tag)
    RP.end_batch(spark, store, tag)
    reports.unpersist()


FORM_SCHEMA = ("race_code string, lane int, "
               + ", ".join(f"{c} double" for c in form.feature_names())
               + ", batch_id string, race_month string")


def _append_form(spark: SparkSession, base_dir: str, store: str, tag: str) -> None:
    """Form features of appended result races that the form store lacks, over full history."""
    added = tables.read_or_empty(spark, f"{store}/results", RP.APPEND_SCHEMAS["results"])
    all_results = tables.read(spark, base_dir, "race_results").select(*form.HISTORY_COLUMNS).unionByName(
        added.select(*form.HISTORY_COLUMNS))
    stored = tables.read_or_empty(spark, f"{store}/{FORM_STORE}", FORM_SCHEMA).select("race_code")
    targets = (form.history_rows(added.where(F.col("batch_id") == tag))
               .join(stored, "race_code", "left_anti").select(*form.TARGET_COLUMNS))
    (form.form_features(form.history_rows(all_results), targets)
     .withColumn("batch_id", F.lit(tag)).withColumn("race_month", tables.race_month())
     .write.mode("append").partitionBy("race_month").parquet(f"{store}/{FORM_STORE}"))


def start_ingest(spark: SparkSession, base_dir: str, stream: DataFrame, store: str,
                 checkpoint: str | None = None, charset: str = "cp932",
                 available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Start the refresh stream: each micro-batch runs :func:`ingest_batch`."""

    def run(batch: DataFrame, batch_id: int) -> None:
        ingest_batch(spark, base_dir, store, batch, f"stream-{batch_id}", charset)

    writer = (stream.writeStream.foreachBatch(run)
              .option("checkpointLocation", checkpoint or f"{store}/_checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time or "1 minute")
    return writer.start()


def stream_ingest_reports(spark: SparkSession, base_dir: str, store: str | None = None,
                          charset: str = "cp932") -> DataFrame:
    """Run the refresh stream over the landed reports until caught up; return the appended races.

    Reports are read as a stream of the ``daily_reports`` rows in ``base_dir``.
    With the same ``store`` a rerun resumes from its checkpoint and appends
    nothing twice.
    """
    configure(spark)
    path = store or run_dir(spark, "stream_tables")
    q = start_ingest(spark, base_dir, report_stream(spark, base_dir, "daily_reports.parquet"), path,
                     charset=charset)
    q.awaitTermination()
    return RP.appended_races(spark, path)
