"""Continuous discovery and ingestion with Structured Streaming.

The raw folder is read as a stream of listed files (see
:mod:`lakeledger.sources.listing`), each file once per modification time. Each
micro-batch runs the batch jobs' steps through ``foreachBatch``:

* discovery appends the batch's files that the ledger lacks for the source;
* ingestion then converts and loads: on the stream's first micro-batch the
  whole existing backlog of the source, later only the files of that
  micro-batch.

Progress is checkpointed: the files seen and, once the existing backlog
has been handled, a marker in the checkpoint folder, so a restart neither
repeats nor skips work. Every step is idempotent against the ledgers (new
files are found by anti-join, outputs and warehouse partitions are
overwritten per file), so replaying a micro-batch after a failure appends no
duplicate discovery rows and puts no file's records in a table twice.
"""

from __future__ import annotations

import datetime as dt

import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakeledger.operators import backlog
from lakeledger.plans import jobs
from lakeledger.schemas import DISCOVERED_FILES
from lakeledger.session import materialize
from lakeledger.sources.ledgers import LedgerStore
from lakeledger.sources.listing import listing
from lakeledger.sources.storage import Storage, session_storage

BACKLOG_MARKER = "backlog_handled"


def listed_files(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The raw folder as a stream of ``(file_uri, length, modified_at)``. Which
    files were seen is state of the query, kept with its checkpoint, so files may
    arrive in any order of their times."""
    return listing(spark, spark.readStream).load(raw_dir).dropDuplicates(["file_uri", "modified_at"])


def record_new_files(batch: DataFrame, source: str, ledgers: LedgerStore,
                     discovery_date: F.Column | dt.date | None = None) -> DataFrame:
    """Append the batch's files that the ledger lacks for ``source``."""
    date = F.current_date() if discovery_date is None else (
        discovery_date if isinstance(discovery_date, F.Column) else F.lit(discovery_date))
    new = materialize(backlog.new_files(batch, ledgers.discovered_files, source).withColumn("discovery_date", date))
    ledgers.append(DISCOVERED_FILES, new)
    return new


def discovery_stream(spark: SparkSession, raw_dir: str, source: str, ledgers: LedgerStore,
                     checkpoint: str, processing_time: str | None = None) -> StreamingQuery:
    """Record files of ``raw_dir`` in the discovery ledger as they arrive."""
    ledgers.create()

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        record_new_files(batch, source, ledgers)

    writer = listed_files(spark, raw_dir).writeStream.foreachBatch(on_batch).option("checkpointLocation", checkpoint)
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def _marker_exists(uri: str, storage: Storage) -> bool:
    fs, path = storage.locate(uri)
    return fs.get_file_info(path).type != pafs.FileType.NotFound


def _write_marker(uri: str, storage: Storage) -> None:
    fs, path = storage.locate(uri)
    fs.create_dir(path.rsplit("/", 1)[0], recursive=True)
    with fs.open_output_stream(path) as f:
        f.write(b"done\n")


def ingest_stream(spark: SparkSession, raw_dir: str, curated_dir: str, source: str, ledgers: LedgerStore,
                  warehouse_dir: str, checkpoint: str, batch_size: int | None = None,
                  routes: DataFrame | None = None, run_date: dt.date | None = None,
                  processing_time: str | None = None) -> StreamingQuery:
    """Discover, convert and load files of ``raw_dir`` continuously."""
    ledgers.create()
    marker = checkpoint.rstrip("/") + "/" + BACKLOG_MARKER
    storage = session_storage(spark)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        date = run_date or dt.date.today()
        listed = materialize(batch.select("file_uri"))
        record_new_files(listed, source, ledgers, date)
        whole_backlog = not _marker_exists(marker, storage)
        conv_scope = None if whole_backlog else listed
        jobs.convert(spark, source, curated_dir, ledgers, batch_size, date, only=conv_scope)
        if whole_backlog:
            load_scope = None
        else:
            load_scope = (ledgers.curated_files
                          .where(F.col("success") & F.col("parquet_file_uri").isNotNull())
                          .join(listed.withColumnRenamed("file_uri", "source_file_uri"), "source_file_uri",
                                "left_semi")
                          .select("parquet_file_uri").distinct())
        jobs.load(spark, source, ledgers, warehouse_dir, routes, date, only=load_scope)
        if whole_backlog:
            _write_marker(marker, storage)

    writer = listed_files(spark, raw_dir).writeStream.foreachBatch(on_batch).option("checkpointLocation", checkpoint)
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()
