"""A data source that lists the files directly inside folders.

Spark's file sources skip names starting with ``_`` or ``.`` and zero-byte
files, but a raw zone must record those too, and listing must never read
file contents. This Python data source lists folders inside tasks (one task
per folder) and returns ``(file_uri, length, modified_at)``, with URIs spelled
as Hadoop renders paths: the folder URI as given plus the percent-encoded name.

As a stream source it lists the whole folder in every micro-batch, so a file
counts however old its modification time is. A micro-batch starts when the
folder itself has changed, and at least every ``relist_seconds`` (60), as object
stores keep no time for folders. Consumers drop the rows they have seen; see
:func:`lakeledger.streaming.ingest_stream.listed_files`.

Use :func:`list_folder`, or :func:`listing` with ``spark.readStream``: both pass on the
session's storage settings, which the tasks need to reach the folder.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Iterator

import pyarrow.fs as pafs
from pyspark.sql import SparkSession
from pyspark.sql.datasource import (
    DataSource, DataSourceReader, DataSourceStreamReader, InputPartition,
)

from lakeledger.sources.storage import Storage, encode_name, session_storage

FORMAT = "folder_listing"
SCHEMA = "file_uri string, length bigint, modified_at timestamp"
RELIST_SECONDS = 60


def _list_folder(folder_uri: str, storage: Storage) -> list[tuple[int, str, int]]:
    """(mtime_ns, uri, size) of the files directly inside ``folder_uri``."""
    base = folder_uri if folder_uri.endswith("/") else folder_uri + "/"
    fs, path = storage.locate(base)
    try:
        infos = fs.get_file_info(pafs.FileSelector(path.rstrip("/") or "/", recursive=False))
    except FileNotFoundError:
        return []
    out = []
    for info in infos:
        if info.type != pafs.FileType.File:
            continue
        out.append((info.mtime_ns or 0, base + encode_name(info.base_name), info.size or 0))
    out.sort()
    return out


def _changed_ns(folder_uri: str, storage: Storage) -> int:
    """When an entry of the folder was last added or removed; 0 where unknown."""
    fs, path = storage.locate(folder_uri)
    return fs.get_file_info(path.rstrip("/") or "/").mtime_ns or 0


def _row(entry: tuple[int, str, int]) -> tuple[str, int, dt.datetime]:
    mtime_ns, uri, size = entry
    ts = dt.datetime.fromtimestamp(mtime_ns // 1_000_000_000, tz=dt.timezone.utc).replace(
        microsecond=(mtime_ns // 1000) % 1_000_000)
    return uri, size, ts


class _FolderPartition(InputPartition):
    def __init__(self, folder: str):
        super().__init__(folder)
        self.folder = folder


def _folders(options: dict) -> list[str]:
    paths = options.get("paths") or options.get("path")
    if paths is None:
        raise ValueError("folder_listing needs a folder URI")
    if isinstance(paths, str) and paths.startswith("["):
        import json
        return json.loads(paths)
    return [paths]


class FolderListingReader(DataSourceReader):
    def __init__(self, options: dict):
        self.folders = _folders(options)
        self.storage = Storage.from_json(options.get("storage"))

    def partitions(self):
        return [_FolderPartition(f) for f in self.folders]

    def read(self, partition: _FolderPartition) -> Iterator[tuple]:
        for entry in _list_folder(partition.folder, self.storage):
            yield _row(entry)


class FolderListingStreamReader(DataSourceStreamReader):
    """Micro-batches that each list the folder; the offset says when to list again."""

    def __init__(self, options: dict):
        folders = _folders(options)
        if len(folders) != 1:
            raise ValueError("a folder_listing stream reads one folder")
        self.folder = folders[0]
        self.storage = Storage.from_json(options.get("storage"))
        self.relist_seconds = float(options.get("relist_seconds") or RELIST_SECONDS)

    def initialOffset(self) -> dict:
        return {"changed_ns": -1, "period": -1}

    def latestOffset(self) -> dict:
        return {"changed_ns": _changed_ns(self.folder, self.storage), "period": int(time.time() // self.relist_seconds)}

    def partitions(self, start: dict, end: dict):
        return [_FolderPartition(self.folder)]

    def read(self, partition: _FolderPartition) -> Iterator[tuple]:
        for entry in _list_folder(partition.folder, self.storage):
            yield _row(entry)

    def commit(self, end: dict) -> None:
        pass


class FolderListing(DataSource):
    @classmethod
    def name(cls) -> str:
        return FORMAT

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return FolderListingReader(self.options)

    def streamReader(self, schema) -> DataSourceStreamReader:
        return FolderListingStreamReader(self.options)


def register(spark: SparkSession) -> None:
    spark.dataSource.register(FolderListing)


def listing(spark: SparkSession, reader):
    """A batch or stream reader set up to list folders of the session's store."""
    register(spark)
    return reader.format(FORMAT).option("storage", session_storage(spark).to_json())


def list_folder(spark: SparkSession, folder_uri: str):
    """Files directly inside ``folder_uri``: ``(file_uri, length, modified_at)``.

    Includes empty files and names starting with '_' or '.'; subfolders and
    their contents are left out; no file content is read.
    """
    return listing(spark, spark.read).load(folder_uri)
