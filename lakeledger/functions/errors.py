"""Ledger error messages: ``<message> -- <trace>``.

A failure row carries the message, then ``" -- "``, then a trace whose first
line is ``<exception class>: <message>`` and whose frames are lines starting
with a tab and ``at``. A missing message prints as ``null``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SEPARATOR = " -- "


def format_error(message: str | None, exception: str, frames: tuple[str, ...]) -> str:
    """Python-side form, for errors raised inside tasks."""
    msg = "null" if message is None else message
    trace = f"{exception}: {msg}" + "".join(f"\n\tat {f}" for f in frames)
    return f"{msg}{SEPARATOR}{trace}"


def format_error_message(message: Column, exception: str, frames: tuple[str, ...]) -> Column:
    """Column form of :func:`format_error` for checks done in the JVM."""
    msg = F.coalesce(message, F.lit("null"))
    trace = F.concat(F.lit(exception + ": "), msg, F.lit("".join(f"\n\tat {f}" for f in frames)))
    return F.concat_ws(SEPARATOR, msg, trace)


def error_parts(error_message: Column) -> tuple[Column, Column, Column]:
    """Split an error text into (message, exception class, number of frames).

    message is the text before the first ``" -- "`` (NULL when it is exactly
    ``null``); the exception is the first trace line up to its first ``": "``;
    frames are trace lines that start with a tab followed by ``at ``.
    """
    head = F.substring_index(error_message, SEPARATOR, 1)
    has_sep = F.locate(SEPARATOR, error_message) > 0
    trace = F.when(has_sep, error_message.substr(F.length(head) + F.lit(len(SEPARATOR) + 1), F.lit(1 << 30)))
    message = F.when(head != "null", head)
    first_line = F.substring_index(trace, "\n", 1)
    exception = F.substring_index(first_line, ": ", 1)
    lines = F.split(trace, "\n")
    frames = F.size(F.filter(lines, lambda line: line.startswith("\tat "))).cast("long")
    return message, exception, F.when(trace.isNotNull(), frames).otherwise(F.lit(0).cast("long"))
