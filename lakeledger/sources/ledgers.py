"""Append-only ledger storage.

Each ledger is a Parquet dataset in ``<folder>/<ledger name>``. Rows are only
ever appended. An append checks the declared NOT NULL columns first, and
again inside the write job with ``raise_error``: a batch with a NULL in a
required column is refused whole (a failed job's files are discarded by the
output committer), and the ledger is left unchanged. Batches are small
staged tables, so the first check costs one short scan.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeledger.schemas import LEDGER_NAMES, LEDGER_SCHEMAS


# A ledger batch is small; writing it as a few files keeps later backlog
# scans from opening many tiny files.
MAX_FILES_PER_APPEND = 8


class LedgerRejected(ValueError):
    """A batch broke its ledger's declared schema and was not appended."""


def conform(rows: DataFrame, schema: T.StructType, name: str) -> DataFrame:
    """Rows in declared column order and types; a NULL in a required column
    raises when the rows are computed."""
    cols = []
    for f in schema.fields:
        c = F.col(f.name).cast(f.dataType)
        if not f.nullable:
            c = F.when(c.isNull(), F.raise_error(F.lit(f"REQUIRED_COLUMN_NULL: {name}.{f.name}"))).otherwise(c)
        cols.append(c.alias(f.name))
    return rows.select(*cols)


def null_required_rows(rows: DataFrame, schema: T.StructType) -> DataFrame:
    """Rows that have a NULL in a required column."""
    cond = F.lit(False)
    for f in schema.fields:
        if not f.nullable:
            cond = cond | F.col(f.name).isNull()
    return rows.where(cond)


class LedgerStore:
    """The three ledgers under one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def create(self) -> LedgerStore:
        """Create missing ledgers as empty datasets with their schema."""
        for name in LEDGER_NAMES:
            empty = self.spark.createDataFrame([], LEDGER_SCHEMAS[name])
            empty.write.mode("ignore").parquet(self.path(name))
        return self

    def read(self, name: str) -> DataFrame:
        """The whole ledger with its declared schema."""
        return self.spark.read.schema(LEDGER_SCHEMAS[name]).parquet(self.path(name))

    @property
    def discovered_files(self) -> DataFrame:
        return self.read("discovered_files")

    @property
    def curated_files(self) -> DataFrame:
        return self.read("curated_files")

    @property
    def warehouse_datasets(self) -> DataFrame:
        return self.read("warehouse_datasets")

    def append(self, name: str, rows: DataFrame) -> None:
        """Append ``rows``; refuse the whole batch if a required column is NULL."""
        append_ledger(rows, self.path(name), name)

    def _files(self, name: str) -> DataFrame:
        return self.read(name).select(F.col("_metadata.file_name").alias("file_name")).distinct()

    def run_start(self, name: str, run_key: str) -> DataFrame:
        """Names of the ledger's data files when the run ``run_key`` started.

        The first call records them under ``<folder>/_runs/<run_key>``; later
        calls with the same key (a resumed run) read that record back. Only
        file names are read, never rows.
        """
        path = f"{self.folder}/_runs/{run_key}/{name}"
        try:
            return self.spark.read.parquet(path)
        except AnalysisException:
            self._files(name).write.mode("overwrite").parquet(path)
            return self.spark.read.parquet(path)

    def appended_since(self, name: str, start_files: DataFrame) -> DataFrame:
        """Rows appended to a ledger after ``start_files`` were recorded."""
        rows = self.read(name).select("*", F.col("_metadata.file_name").alias("_file"))
        return rows.join(start_files.withColumnRenamed("file_name", "_file"), "_file", "left_anti").drop("_file")


def append_ledger(rows: DataFrame, path: str, name: str) -> None:
    """Append rows to the ledger dataset at ``path`` without touching earlier
    rows. A batch with a NULL in a required column is refused before any
    write starts; the same check also runs inside the write job, so a batch
    that changes in between still writes nothing."""
    schema = LEDGER_SCHEMAS[name]
    if null_required_rows(rows, schema).limit(1).count():
        raise LedgerRejected(f"batch for {name} has a NULL in a required column; nothing appended")
    if rows.rdd.getNumPartitions() > MAX_FILES_PER_APPEND:
        rows = rows.coalesce(MAX_FILES_PER_APPEND)
    try:
        conform(rows, schema, name).write.mode("append").parquet(path)
    except PySparkException as exc:
        if "REQUIRED_COLUMN_NULL" in str(exc):
            raise LedgerRejected(f"batch for {name} has a NULL in a required column; nothing appended") from exc
        raise


def ledger_check(stored: DataFrame, name: str) -> DataFrame:
    """One row ``(ledger, rows, valid)`` for a stored ledger read with its own
    schema: valid when every declared column exists with its declared type
    and no required column holds a NULL."""
    declared = LEDGER_SCHEMAS[name]
    actual = {f.name: f.dataType for f in stored.schema.fields}
    types_ok = all(actual.get(f.name) == f.dataType for f in declared.fields)
    if not types_ok:
        return stored.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("ledger"), "rows", F.lit(False).alias("valid"))
    bad = F.lit(False)
    for f in declared.fields:
        if not f.nullable:
            bad = bad | F.col(f.name).isNull()
    return stored.agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.when(bad, 1).otherwise(0)).alias("_bad"),
    ).select(F.lit(name).alias("ledger"), "rows",
             (F.coalesce(F.col("_bad"), F.lit(0)) == 0).alias("valid"))


def compact_ledger(stored: DataFrame, path: str, name: str) -> DataFrame:
    """Write a copy of a ledger keeping one row per distinct row (NULLs
    compare equal) and return ``(ledger, rows_in, rows_out)``.

    Backlog answers do not change: they depend only on which rows exist,
    never on how often.
    """
    spark = stored.sparkSession
    conform(stored, LEDGER_SCHEMAS[name], name).distinct().write.mode("overwrite").parquet(path)
    copy = spark.read.schema(LEDGER_SCHEMAS[name]).parquet(path)
    rows_in = stored.select(F.lit(1).alias("i"), F.lit(0).alias("o"))
    rows_out = copy.select(F.lit(0).alias("i"), F.lit(1).alias("o"))
    return rows_in.unionByName(rows_out).agg(
        F.coalesce(F.sum("i"), F.lit(0)).cast("long").alias("rows_in"),
        F.coalesce(F.sum("o"), F.lit(0)).cast("long").alias("rows_out"),
    ).select(F.lit(name).alias("ledger"), "rows_in", "rows_out")
