"""Continuous, restartable ingestion of arriving academic-history files.

Files landing in a folder are read as a stream; every micro-batch is
fingerprinted, de-duplicated within itself and against the rows already
stored, and written to its own folder of the raw history table, named after
the stream and the batch id.  Spark re-runs a batch with the same id after
a failure, so the folder is simply rewritten: progress lives in the
checkpoint, and a restart neither loses nor repeats rows.  A new checkpoint
counts its batches from 0 again; its own id keeps their folders apart.  There is no date
cursor: old, future and undated rows are all accepted.
"""

from __future__ import annotations

from concurrent.futures import Future

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from aularisk.functions.fingerprint import fingerprint
from aularisk.operators.windows import dedup_on_key
from aularisk.sources.raw import normalize_types
from aularisk.sources.resources import HISTORY_SCHEMA
from aularisk.sources.warehouse import Warehouse

RESOURCE = "historia_academica"
KEY = "dwh_pk"

# Columns of arriving history files (extra columns are not read).
HISTORY_STREAM_SCHEMA = HISTORY_SCHEMA


def _stored_candidates(wh: Warehouse, batch: DataFrame, exclude: str) -> DataFrame | None:
    """Stored fingerprints that could repeat a row of ``batch``.

    A fingerprint covers the source and the date, so only stored rows of
    the batch's dates can match; the date range of the batch (one small
    aggregate) becomes a filter Parquet statistics can skip on.
    """
    if not wh.exists("raw", RESOURCE, exclude_path=exclude):
        return None
    b = batch.agg(F.min("fecha").alias("lo"), F.max("fecha").alias("hi"),
                  F.max(F.col("fecha").isNull().cast("int")).alias("nulls")).first()
    stored = wh.read(RESOURCE, exclude_path=exclude)
    cond = F.lit(False)
    if b.lo is not None:
        cond = cond | F.col("fecha").between(F.lit(b.lo), F.lit(b.hi))
    if b.nulls:
        cond = cond | F.col("fecha").isNull()
    return stored.where(cond).select(KEY)


def process_batch(wh: Warehouse, stream_name: str, batch: DataFrame, batch_id: int) -> None:
    """Fingerprint, de-duplicate and store one micro-batch, then commit it."""
    path = f"{wh.root}/raw/{RESOURCE}/stream={stream_name}/batch={batch_id}"
    df = normalize_types(batch)
    stored = _stored_candidates(wh, df, path)  # from the rows as they came: this reads their dates alone
    df = dedup_on_key(df.withColumn(KEY, fingerprint(df)), KEY)
    if stored is not None:
        df = df.join(stored, KEY, "left_anti").select(*df.columns)
    columns = ",".join(df.columns)
    df.write.mode("overwrite").parquet(path)
    rows = wh.spark.read.parquet(path).count()
    if rows:
        wh.commit(layer="raw", resource=RESOURCE, source_db=None, mode="append",
                  run_id=f"{stream_name}-{batch_id}", path=path, columns=columns, rows=rows,
                  mark_date=None, mark_ts=None, query=f"stream:{stream_name}")


def start_history_ingest(spark: SparkSession, wh: Warehouse, landing: str,
                         stream_name: str = "history", available_now: bool = True,
                         max_files_per_trigger: int | None = None,
                         checkpoint: str | None = None) -> StreamingQuery:
    """Start ingesting history files arriving under ``landing``.

    ``landing`` may be a glob such as ``/landing/*`` when files arrive in
    sub-folders.  With ``available_now`` the query processes what has
    arrived and stops; otherwise it keeps running.
    """
    reader = spark.readStream.schema(HISTORY_STREAM_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    source = reader.parquet(landing)
    checkpoint_id: Future[str] = Future()  # the query's id, which Spark keeps in the checkpoint
    writer = (source.writeStream
              .foreachBatch(lambda df, bid: process_batch(wh, f"{stream_name}-{checkpoint_id.result()}", df, bid))
              .option("checkpointLocation",
                      checkpoint or f"{wh.root}/_checkpoints/stream-{stream_name}"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="30 seconds")
    query = writer.start()
    checkpoint_id.set_result(query.id)
    return query
