import datetime as dt
import os

from lakeledger.schemas import DISCOVERED_FILES_SCHEMA
from lakeledger.sources.ledgers import LedgerStore
from lakeledger.sources.listing import list_folder
from lakeledger.streaming import ingest_stream

# File names and contents are made up for the tests.
NAMES = ["PA01.dbf", "_SUCCESS", ".hidden.dbf", "PA copy.dbf", "PA+1%.dbc", "empty.dbf"]


def make(folder, names, start=1_700_000_000):
    os.makedirs(os.path.join(folder, "sub"), exist_ok=True)
    with open(os.path.join(folder, "sub", "PA09.dbf"), "wb") as f:
        f.write(b"x")
    for i, name in enumerate(names):
        path = os.path.join(folder, name)
        with open(path, "wb") as f:
            f.write(b"" if name.startswith("empty") or name == "_SUCCESS" else b"data %d" % i)
        os.utime(path, (start + i, start + i))


def test_listing_keeps_hidden_and_empty_and_encodes_names(spark, scratch_dir):
    raw = os.path.join(scratch_dir, "raw")
    make(raw, NAMES)
    rows = {r.file_uri: r for r in list_folder(spark, "file:" + raw + "/").collect()}
    base = "file:" + raw + "/"
    assert set(rows) == {base + n for n in ["PA01.dbf", "_SUCCESS", ".hidden.dbf", "PA%20copy.dbf",
                                            "PA+1%25.dbc", "empty.dbf"]}
    assert rows[base + "empty.dbf"].length == 0
    assert rows[base + "PA01.dbf"].modified_at.timestamp() == 1_700_000_000


def test_discovery_stream_restarts_without_loss_or_repeat(spark, scratch_dir):
    raw = os.path.join(scratch_dir, "raw")
    ledgers = LedgerStore(spark, "file:" + scratch_dir + "/ledgers").create()
    known = spark.createDataFrame([("file:" + raw + "/PA01.dbf", "SIA", dt.date(2024, 1, 1))],
                                  DISCOVERED_FILES_SCHEMA)
    ledgers.append("discovered_files", known)
    checkpoint = "file:" + scratch_dir + "/checkpoint"
    make(raw, NAMES[:3])
    q = ingest_stream.discovery_stream(spark, "file:" + raw + "/", "SIA", ledgers, checkpoint)
    q.processAllAvailable()
    q.stop()
    make(raw, NAMES[3:], start=1_800_000_000)
    with open(os.path.join(raw, "PA01.dbf"), "ab") as f:
        f.write(b"rewritten")
    os.utime(os.path.join(raw, "PA01.dbf"), (1_900_000_000, 1_900_000_000))
    q = ingest_stream.discovery_stream(spark, "file:" + raw + "/", "SIA", ledgers, checkpoint)
    q.processAllAvailable()
    q.stop()
    uris = [r.file_uri for r in ledgers.discovered_files.collect()]
    assert len(uris) == len(set(uris)) == len(NAMES)


def test_discovery_stream_records_files_that_arrive_late_with_old_times(spark, scratch_dir):
    raw = os.path.join(scratch_dir, "raw")
    ledgers = LedgerStore(spark, "file:" + scratch_dir + "/ledgers").create()

    def arrive(name, time):
        make(raw, [name], start=time)

    def start():
        return ingest_stream.discovery_stream(spark, "file:" + raw + "/", "SIA", ledgers,
                                              "file:" + scratch_dir + "/checkpoint")

    arrive("PA05.dbf", 1_700_000_000)
    q = start()
    q.processAllAvailable()
    arrive("PA01.dbf", 1_700_000_000)
    q.processAllAvailable()
    q.stop()
    arrive("PA09.dbf", 1_600_000_000)
    q = start()
    q.processAllAvailable()
    q.stop()
    names = sorted(r.file_uri.rsplit("/", 1)[1] for r in ledgers.discovered_files.collect())
    assert names == ["PA01.dbf", "PA05.dbf", "PA09.dbf"]
