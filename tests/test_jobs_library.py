"""Jobs on a raw folder built by the test, with awkward files."""

import datetime as dt
import os
import uuid
from contextlib import contextmanager

import dbfwriter as w
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeledger.plans import jobs
from lakeledger.schemas import PA_LAYOUT
from lakeledger.sources.files import parquet_footers, read_outputs
from lakeledger.sources.ledgers import LedgerStore

DAY = dt.date(2024, 1, 31)
PA = [(f.name, f.type, f.width, f.decimals) for f in PA_LAYOUT.fields]


def pa_rows(n, seed):
    return [["%07d" % (seed * 1000 + i), "110010", "202307", "0101014062", "K291", str(i % 90), "M",
             "1", "1", "%.2f" % (i * 1.5), "20230722", "T"] for i in range(n)]


class Folder:
    def __init__(self, root):
        self.root = root
        self.raw = os.path.join(root, "raw")
        os.makedirs(os.path.join(self.raw, "sub"), exist_ok=True)

    def put(self, name, content):
        with open(os.path.join(self.raw, name), "wb") as f:
            f.write(content)


@pytest.fixture()
def zone(spark, scratch_dir):
    # Every file here, including the junk, cut and mislabelled ones, is made
    # up for the test.
    z = Folder(scratch_dir)
    good = w.dbf(PA, pa_rows(40, 1), deleted={3})
    z.put("PA01.dbf", good)
    z.put("PA02.dbc", w.dbc(w.dbf(PA, pa_rows(25, 2))))
    z.put("PA copy.dbf", w.dbf(PA, pa_rows(5, 3)))
    z.put("PAnone.dbf", w.dbf(PA, []))
    z.put("PAjunk.dbf", b"this is not a dbf file, it is made up for the test" * 3)
    z.put("PAshort.dbf", good[:-100])
    z.put("PAcut.dbc", w.dbc(good)[:-5])
    z.put("notes.txt", b"made-up notes\n")
    z.put("XX01.dbf", w.dbf(PA, pa_rows(3, 4)))
    z.put("pa01.dbf", w.dbf(PA, pa_rows(3, 5)))
    z.put("PAwide.dbf", w.dbf(PA + [("EXTRA", "C", 3, 0)], [r + ["abc"] for r in pa_rows(4, 6)]))
    z.put("_SUCCESS", b"")
    z.put(".hidden.dbf", w.dbf(PA, pa_rows(2, 7)))
    z.put("sub/PA09.dbf", w.dbf(PA, pa_rows(2, 8)))
    return z


def run(spark, z, ledgers, **kw):
    return jobs.ingest(spark, "file:" + z.raw + "/", "file:" + z.root + "/curated", "SIA", ledgers,
                       "file:" + z.root + "/warehouse", 3, run_date=DAY, **kw)


def test_resumed_convert_records_each_file_once(spark, zone):
    ledgers = LedgerStore(spark, "file:" + zone.root + "/ledgers").create()
    jobs.discover(spark, "file:" + zone.raw + "/", "SIA", ledgers, DAY)
    pending = ledgers.discovered_files.count()
    curated = "file:" + zone.root + "/curated"

    class Crash(Exception):
        pass

    def crash(batch):
        if batch == 3:
            raise Crash()

    with pytest.raises(Crash):
        jobs.convert(spark, "SIA", curated, ledgers, 2, DAY, stop_after_batch=crash, run_id="r1",
                     append_each_batch=True)
    assert ledgers.curated_files.count() == 4
    jobs.convert(spark, "SIA", curated, ledgers, 2, DAY, run_id="r1", append_each_batch=True)
    rows = ledgers.curated_files.collect()
    assert len(rows) == pending
    assert len({r.source_file_uri for r in rows}) == pending


def test_many_small_files_are_converted_together(spark, scratch_dir, monkeypatch):
    """The files' contents are made up for the test."""
    z = Folder(scratch_dir)
    for i in range(300):
        z.put(f"PA{i:03}.dbf", b"made-up bytes")
    ledgers = LedgerStore(spark, "file:" + z.root + "/ledgers").create()
    jobs.discover(spark, "file:" + z.raw + "/", "SIA", ledgers, DAY)
    waves, convert_files = [], jobs.convert_files

    def count(spark, files, *args, **kw):
        waves.append(files.count())
        return convert_files(spark, files, *args, **kw)

    monkeypatch.setattr(jobs, "convert_files", count)
    assert jobs.convert(spark, "SIA", "file:" + z.root + "/curated", ledgers, 3, DAY).count() == 300
    assert waves == [300]


@pytest.mark.parametrize("ranges, waves", [(10_000, [(1, 2), (3, 3), (4, 4), (5, 7)]), (4, [(1, 2), (3, 4), (5, 7)])])
def test_waves_are_cut_by_stored_bytes(spark, monkeypatch, ranges, waves):
    monkeypatch.setattr(jobs, "BATCH_RANGES", ranges)
    plan = spark.createDataFrame([(i + 1, n) for i, n in enumerate([40, 60, 30, 500, 0, 10, 90])], "batch long, length long")
    assert jobs._waves(plan, 7, 100) == waves
    assert jobs._waves(plan.where("false"), 0, 100) == []


@contextmanager
def listed_by_few_tasks(spark):
    context, group = spark.sparkContext, uuid.uuid4().hex
    context.setJobGroup(group, "list files")
    yield
    context.setLocalProperty("spark.jobGroup.id", None)
    tracker = context.statusTracker()
    stages = [s for job in tracker.getJobIdsForGroup(group) for s in tracker.getJobInfo(job).stageIds]
    assert stages and max(tracker.getStageInfo(s).numTasks for s in stages) <= 2 * context.defaultParallelism


def test_many_outputs_are_listed_by_few_tasks(spark, scratch_dir):
    for i in range(300):
        pq.write_table(pa.table({"A": [i]}), f"{scratch_dir}/{i}.parquet")
    with listed_by_few_tasks(spark):
        rows = read_outputs(spark, [f"file:{scratch_dir}/{i}.parquet" for i in range(300)], T.StructType([T.StructField("A", T.LongType())]))
    assert rows.count() == 300


def test_many_footers_are_read_by_few_tasks(spark, scratch_dir):
    pq.write_table(pa.table({"a": [1, 2, 3]}), f"{scratch_dir}/a.parquet")
    names = spark.range(3000).select(F.when(F.col("id") == 7, F.lit(f"file:{scratch_dir}/a.parquet"))
                                     .otherwise(F.concat(F.lit(f"file:{scratch_dir}/missing"), "id")).alias("parquet_file_uri"))
    footers = parquet_footers(names, 3000)
    assert footers.rdd.getNumPartitions() <= 2 * spark.sparkContext.defaultParallelism
    assert footers.count() == 3000
    assert [r.num_rows for r in footers.where("footer_error IS NULL").collect()] == [3]
