"""Open files inside tasks where the session's storage settings say they lie.

Spark's readers and writers follow the session's Hadoop settings on every worker.
Steps that open single named files in Python must reach the same store, so the
settings they need are read once in the session and travel with the step:

* ``viewfs:`` addresses are resolved through the session's mount table. Without a
  matching entry the access fails; it never falls back to another place.
* ``s3a:`` uses the session's keys, endpoint and region.
* ``file:``, ``hdfs:``, ``gs:`` and other schemes that pyarrow knows are opened by it. A path
  without a scheme belongs to ``fs.defaultFS``.
"""

from __future__ import annotations

import json
import re
import urllib.parse
from dataclasses import dataclass, field

import pyarrow.fs as pafs
from pyspark.sql import SparkSession

MOUNTS = "fs.viewfs.mounttable."
S3_SETTINGS = ("access.key", "secret.key", "session.token", "endpoint", "endpoint.region", "connection.ssl.enabled")
# Characters a Hadoop path URI keeps unescaped besides letters, digits and "-._~".
_URI_SAFE = "!$&'()*+,;=:@"


class UnknownStore(OSError):
    """The session's storage settings do not say where an address lies."""


def encode_name(name: str) -> str:
    """Percent-encode one path segment the way Hadoop renders a path URI."""
    return urllib.parse.quote(name, safe=_URI_SAFE)


@dataclass(frozen=True)
class Storage:
    default: str = "file:///"
    mounts: dict[str, str] = field(default_factory=dict)  # "<table>.link.<path>": target
    s3: dict[str, str] = field(default_factory=dict)

    def locate(self, uri: str) -> tuple[pafs.FileSystem, str]:
        """File system and decoded path of a percent-encoded URI."""
        if not re.match(r"[a-zA-Z][a-zA-Z0-9+.-]*:", uri):
            store = re.match(r"[^:]+:(//[^/]*)?", self.default)[0]
            uri = store + "/".join(map(encode_name, uri.split("/")))
        scheme, _, rest = uri.partition(":")
        if scheme == "file":
            return pafs.LocalFileSystem(), "/" + urllib.parse.unquote(rest).lstrip("/")
        if scheme == "viewfs":
            return self.locate(self._mounted(rest))
        if scheme == "s3a":
            return self._s3(), urllib.parse.unquote(rest.lstrip("/"))
        fs, path = pafs.FileSystem.from_uri(uri)
        return fs, urllib.parse.unquote(path)

    def _mounted(self, rest: str) -> str:
        table, _, path = rest.removeprefix("//").partition("/")
        table, path = (table or "default", f"/{path}") if rest.startswith("//") else ("default", rest)
        links = {key.removeprefix(f"{table}.link.").rstrip("/"): target for key, target in self.mounts.items()
                 if key.startswith(f"{table}.link.")}
        for link in sorted(links, key=len, reverse=True):
            if urllib.parse.unquote(path).startswith(f"{link}/") or urllib.parse.unquote(path) == link:
                below = path.split("/")[link.count("/") + 1:]
                return "/".join([links[link].rstrip("/"), *below])
        whole = self.mounts.get(f"{table}.linkMergeSlash") or self.mounts.get(f"{table}.linkFallback")
        if whole is None:
            raise UnknownStore(f"no mount entry for viewfs:{rest}")
        return whole.rstrip("/") + path

    def _s3(self) -> pafs.FileSystem:
        options = {"access_key": self.s3.get("access.key"), "secret_key": self.s3.get("secret.key"),
                   "session_token": self.s3.get("session.token"), "endpoint_override": self.s3.get("endpoint"),
                   "region": self.s3.get("endpoint.region")}
        scheme = "http" if self.s3.get("connection.ssl.enabled") == "false" else "https"
        return pafs.S3FileSystem(scheme=scheme, **{k: v for k, v in options.items() if v})

    def to_json(self) -> str:
        return json.dumps([self.default, self.mounts, self.s3])

    @staticmethod
    def from_json(text: str | None) -> Storage:
        return Storage(*json.loads(text)) if text else Storage()


def session_storage(spark: SparkSession) -> Storage:
    """The storage settings that Spark's own readers and writers would use now."""
    conf = spark._jsparkSession.sessionState().newHadoopConf()
    s3 = {name: conf.get(f"fs.s3a.{name}") for name in S3_SETTINGS}
    return Storage(conf.get("fs.defaultFS") or "file:///", dict(conf.getPropsWithPrefix(MOUNTS)),
                   {name: value for name, value in s3.items() if value})
