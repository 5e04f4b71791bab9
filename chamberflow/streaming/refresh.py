"""Incremental refresh of the written series table with Structured Streaming.

Landed sample files arrive in a landing folder: new sessions, late parts of a session, or re-exports of
sessions already written. A re-export lies in a folder ``delivery=<number>`` with a higher number than
before; the files of one delivery add up. A file stream over the folder tells which sessions each
micro-batch touches, and a list beside the series table records which files hold which session. The
touched sessions are rebuilt from the files of their newest delivery, so it does not matter how these
are spread over batches, and replace their earlier copies. No other landed file is opened.

The stream's checkpoint records which files were consumed. A batch that was cut short is redone whole,
and its sessions are listed only once they are complete.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, functions as F

from chamberflow.functions.notes import KeywordRule
from chamberflow.plans.preprocess import PreprocessOptions, preprocess
from chamberflow.sinks.series import read_series, write_series


LANDED = "session_id bigint, file string, delivery bigint"
LIST_PARTITIONS = 8


def newest_delivery(spark: SparkSession, landed: DataFrame, sample_schema, sessions: DataFrame) -> DataFrame:
    """All samples of ``sessions``, each session from the files of its newest delivery. ``landed`` lists the files
    of each session and may list one twice.

    Most files hold nothing else and are read as they are. Only rows of the others are compared with the list.
    """
    newest = (landed.join(sessions, "session_id", "left_semi").groupBy("session_id").agg(F.max("delivery").alias("delivery"))
              .withColumn("wanted", F.lit(True)))
    marked = landed.join(newest, ["session_id", "delivery"], "left").withColumn("wanted", F.coalesce("wanted", F.lit(False)))
    # File names as the reader takes them: it reports them with escaped characters.
    plain = F.url_decode(F.replace("file", F.lit("+"), F.lit("%2B")))
    files = (marked.groupBy(plain.alias("path")).agg(F.bool_or("wanted").alias("wanted"), F.bool_and("wanted").alias("whole"))
             .where("wanted").collect())
    whole, mixed = ([f.path for f in files if f.whole is w] for w in (True, False))
    reader = spark.read.schema(sample_schema)
    samples = reader.parquet(*whole) if whole else spark.createDataFrame([], sample_schema)
    if mixed:
        some = reader.parquet(*mixed).withColumn("file", F.col("_metadata.file_path"))
        samples = samples.unionByName(some.join(marked.where("wanted"), ["session_id", "file"], "left_semi").drop("file"))
    return samples


def start_refresh(spark: SparkSession, landing_path: str, sample_schema, meta_path: str, notes_path: str,
                  rules: Sequence[KeywordRule], out_path: str, checkpoint_path: str, available_now: bool = True,
                  max_files_per_trigger: int | None = None, opts: PreprocessOptions = PreprocessOptions()):
    """Start the refresh stream; returns the ``StreamingQuery``.

    Headers and notes are read anew for every batch, so they may land while the stream runs.
    ``available_now`` processes everything landed so far and stops (a scheduled job);
    otherwise the stream keeps running and picks up new files as they land.
    """
    reader = spark.readStream.schema(sample_schema).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    stream = reader.parquet(landing_path).select("session_id", F.col("_metadata.file_path").alias("file"))
    number = F.regexp_extract("file", r"/delivery=([0-9]+)/", 1).try_cast("bigint")
    list_path = f"{out_path}/landed_files"

    def each(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        # One row for each session and file: few next to the samples, so a few partitions hold them.
        found = (batch.distinct().coalesce(LIST_PARTITIONS)
                 .withColumn("delivery", F.coalesce(number, F.lit(-1).cast("bigint"))).persist())
        found.write.mode("append").parquet(list_path)  # a batch that is redone lists its files again, which is harmless
        touched = found.select("session_id").distinct()
        samples = newest_delivery(session, session.read.schema(LANDED).parquet(list_path), sample_schema, touched)
        meta, notes = (session.read.parquet(p).join(touched, "session_id", "left_semi") for p in (meta_path, notes_path))
        write_series(preprocess(samples, meta, notes, rules, opts), out_path, sessions=touched)
        found.unpersist()

    writer = stream.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def refresh(spark: SparkSession, landing_path: str, sample_schema, meta_path: str, notes_path: str,
            rules: Sequence[KeywordRule], out_path: str, checkpoint_path: str, **options) -> DataFrame:
    """Run one catch-up refresh to completion and return the series table."""
    start_refresh(spark, landing_path, sample_schema, meta_path, notes_path, rules, out_path, checkpoint_path,
                  **options).awaitTermination()
    return read_series(spark, out_path)
