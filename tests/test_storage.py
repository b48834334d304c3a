"""Jobs in a store that only the session's settings can reach, and tables with names."""

import os
import uuid

import dbfwriter as w
import pytest
from test_jobs_library import DAY, PA, pa_rows

from lakeledger.plans import jobs
from lakeledger.sources.ledgers import LedgerStore
from lakeledger.sources.listing import list_folder
from lakeledger.sources.storage import Storage, UnknownStore, session_storage

TABLE = "informacoes_ambulatoriais.producao_ambulatorial"


def put(folder, name, content):
    os.makedirs(os.path.join(folder, "raw"), exist_ok=True)
    with open(os.path.join(folder, "raw", name), "wb") as f:
        f.write(content)


@pytest.fixture()
def mounted(spark, scratch_dir):
    """A store name that a mount table leads to the scratch folder."""
    name = f"lake{uuid.uuid4().hex[:8]}"
    spark.sparkContext._jsc.hadoopConfiguration().set(f"fs.viewfs.mounttable.{name}.link./store", f"file:{scratch_dir}")
    return f"viewfs://{name}/store"


def test_ingest_through_a_mount_table(spark, scratch_dir, mounted):
    put(scratch_dir, "PA01.dbf", w.dbf(PA, pa_rows(30, 1)))
    put(scratch_dir, "PA [1] 50%.dbf", w.dbf(PA, pa_rows(4, 2)))
    put(scratch_dir, "_SUCCESS", b"")
    ledgers = LedgerStore(spark, f"{mounted}/ledgers").create()
    loads = jobs.ingest(spark, f"{mounted}/raw/", f"{mounted}/curated", "SIA", ledgers, f"{mounted}/warehouse", run_date=DAY)
    assert {(r.parquet_file_uri, r.entries_count) for r in loads.collect()} == {
        (f"{mounted}/curated/PA01.dbf.parquet", 30), (f"{mounted}/curated/PA%20%5B1%5D%2050%25.dbf.parquet", 4)}
    assert os.path.exists(os.path.join(scratch_dir, "curated", "PA [1] 50%.dbf.parquet"))
    assert os.path.isdir(os.path.join(scratch_dir, "warehouse", *TABLE.split(".")))


def test_an_unknown_store_fails(spark):
    with pytest.raises(Exception, match="no mount entry"):
        list_folder(spark, "viewfs://nowhere/raw/").collect()
    with pytest.raises(UnknownStore):
        Storage(mounts={"lake.link./raw": "file:/x"}).locate("viewfs://lake/rawer/a")


def test_addresses_follow_the_settings(spark, scratch_dir, mounted):
    assert session_storage(spark).locate(f"{mounted}/a%20b/c%25")[1] == f"{scratch_dir}/a b/c%"
    storage = Storage("viewfs://default/", {"default.link./a": "file:/far", "default.link./a/b": "file:/near", "x.linkMergeSlash": "file:/x"})
    assert [storage.locate(u)[1] for u in ("/a/c", "/a/b/c d", "/a/b", "viewfs://x/y", "file:///z%20z")] == [
        "/far/c", "/near/c d", "/near", "/x/y", "/z z"]
    assert Storage.from_json(storage.to_json()) == storage


def test_tables_have_names_and_loads_add_to_them(spark, scratch_dir):
    def run():
        return jobs.ingest(spark, f"file:{scratch_dir}/raw/", f"file:{scratch_dir}/curated", "SIA", ledgers,
                           f"file:{scratch_dir}/warehouse", run_date=DAY, named_tables=True)

    spark.sql(f"DROP TABLE IF EXISTS {TABLE}")
    put(scratch_dir, "PA01.dbf", w.dbf(PA, pa_rows(30, 1)))
    put(scratch_dir, "PA'2\\.dbf", w.dbf(PA, pa_rows(5, 2)))
    put(scratch_dir, "PAnone.dbf", w.dbf(PA, []))
    ledgers = LedgerStore(spark, f"file:{scratch_dir}/ledgers").create()
    run()
    assert spark.table(TABLE).count() == 35
    put(scratch_dir, "PA03.dbf", w.dbf(PA, pa_rows(7, 3)))
    run()
    run()
    assert {(r.ingest_file, r["count"]) for r in spark.sql(f"SELECT ingest_file, count(*) AS count FROM {TABLE} GROUP BY 1").collect()} == {
        ("PA01.dbf.parquet", 30), ("PA'2\\.dbf.parquet", 5), ("PA03.dbf.parquet", 7)}
    spark.sql(f"DROP TABLE {TABLE}")  # as in a new session with an in-memory catalog
    put(scratch_dir, "PA04.dbf", w.dbf(PA, pa_rows(1, 4)))
    run()
    assert spark.table(TABLE).count() == 43
    with pytest.raises(ValueError, match="another table"):
        put(scratch_dir, "PA05.dbf", w.dbf(PA, pa_rows(1, 5)))
        jobs.ingest(spark, f"file:{scratch_dir}/raw/", f"file:{scratch_dir}/curated", "SIA", ledgers,
                    f"file:{scratch_dir}/elsewhere", run_date=DAY, named_tables=True)
    spark.sql(f"DROP TABLE {TABLE}")
