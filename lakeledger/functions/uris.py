"""Column expressions over file URIs.

Ledgers key files by URI string, spelled as Hadoop renders a path
(``file:/dir/PA%20copy.dbf``): percent-encoded, case kept. These helpers stay
JVM-side so they run inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def base_name(uri: Column | str) -> Column:
    """Text after the last '/' of a URI, as spelled (escapes kept)."""
    return F.substring_index(_col(uri), "/", -1)


def percent_decode(text: Column | str) -> Column:
    """Decode %XX escapes as UTF-8; '+' stays '+' (it is not a space in a path).

    A string with a malformed escape is returned unchanged.
    """
    text = _col(text)
    protected = F.replace(text, F.lit("+"), F.lit("%2B"))
    return F.coalesce(F.try_url_decode(protected), text)


def decoded_base_name(uri: Column | str) -> Column:
    """File name of a URI: its last segment, percent-decoded."""
    return percent_decode(base_name(uri))


def file_type_prefix(uri: Column | str) -> Column:
    """The two characters that decide a file's route: the start of its last
    URI segment as spelled, case kept (fewer when the segment is shorter)."""
    return F.substring(base_name(uri), 1, 2)


def curated_file_name(uri: Column | str) -> Column:
    """Name of a raw file's curated output: decoded base name + '.parquet'.

    The old extension stays, so ``X.dbc`` becomes ``X.dbc.parquet``.
    """
    return F.concat(decoded_base_name(uri), F.lit(".parquet"))


def curated_file_uri(curated_dir: Column | str, uri: Column | str) -> Column:
    """URI of a raw file's curated output: ``<curated_dir>/<last segment>.parquet``.

    The last segment keeps its escapes, so the result is a valid URI.
    """
    return F.concat(_col(curated_dir), F.lit("/"), base_name(uri), F.lit(".parquet"))


def canonical_file_uri(uri: Column | str) -> Column:
    """The one spelling that keys the ledgers: ``file:`` followed by any number
    of slashes becomes ``file:/``. Idempotent; escapes and case are kept."""
    return F.regexp_replace(_col(uri), r"^file:/+", "file:/")


def relative_to(uri: Column | str, folder: Column | str) -> Column:
    """Part of ``uri`` after ``folder``, or NULL when ``uri`` is not under it."""
    uri, folder = _col(uri), _col(folder)
    return F.when(uri.startswith(folder), uri.substr(F.length(folder) + 1, F.lit(1 << 30)))


def is_direct_child(uri: Column | str, folder: Column | str) -> Column:
    """True when ``uri`` lies directly in ``folder`` (no further '/')."""
    rest = relative_to(uri, folder)
    return rest.isNotNull() & (F.length(rest) > 0) & ~rest.contains("/")


def has_dbf_extension(uri: Column | str) -> Column:
    """Name ends in .dbf or .dbc, any case."""
    return F.lower(base_name(uri)).rlike(r"\.(dbf|dbc)$")


def is_dbc_name(uri: Column | str) -> Column:
    return F.lower(base_name(uri)).endswith(".dbc")


def is_dbf_name(uri: Column | str) -> Column:
    return F.lower(base_name(uri)).endswith(".dbf")
