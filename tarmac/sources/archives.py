"""Zipped monthly exports as landed: one row per archive with its bytes.

A ZIP cannot be split, so parallelism is one archive per task. Archives are
opened with Python's ``zipfile`` inside ``mapInPandas``; the member is
streamed line by line and emitted in bounded batches, so an archive is never
expanded in memory and never passes through the driver. A damaged archive
becomes an outcome row ('corrupt'), never a failed job.

Arrow batches sent to the workers are capped in bytes
(``spark.sql.execution.arrow.maxBytesPerBatch``, 64 MB by default), so a
batch holds a few archives, or one when an archive is larger than the cap.

The worker functions are built by factories so that they are shipped to the
executors by value and need nothing but the standard library and pandas.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac import presets

CONTENT_SCHEMA = ("archive_name string, line_no int, line string, status string, member_name string, "
                  "data_lines bigint")


def _make_reader(mark: str, suffix: str, batch_rows: int):
    def rows_of(name, content):
        import io
        import zipfile

        try:
            zf = zipfile.ZipFile(io.BytesIO(content))
            chosen = next((m for m in zf.namelist() if mark in m and m.endswith(suffix)), None)
            if chosen is None:
                yield name, None, None, "no_member", None, None
                return
            count = 0
            with zf.open(chosen) as fh:
                for i, raw in enumerate(fh, start=1):
                    line = raw.decode("utf-8", errors="replace").rstrip("\n")
                    count += i > 1 and line not in ("", "\r")
                    yield name, i, line, None, None, None
        except Exception:
            yield name, None, None, "corrupt", None, None
            return
        yield name, None, None, "landed", chosen, count

    def read(batches):
        from itertools import islice

        import pandas as pd

        columns = ["archive_name", "line_no", "line", "status", "member_name", "data_lines"]
        for pdf in batches:
            for name, content in zip(pdf["archive_name"], pdf["content"]):
                rows = rows_of(name, b"" if content is None else bytes(content))
                while part := list(islice(rows, batch_rows)):
                    yield pd.DataFrame(part, columns=columns).astype({"line_no": "Int32", "data_lines": "Int64"})

    return read


def archive_contents(archives: DataFrame, mark: str = presets.ARCHIVE_MEMBER_MARK,
                     suffix: str = presets.ARCHIVE_MEMBER_SUFFIX, batch_rows: int = 10_000) -> DataFrame:
    """Lines and outcome of each archive, which is opened once.

    The member read is the first one, in archive directory order, whose name
    contains ``mark`` and ends with ``suffix``. Its physical lines come first
    (``line_no``, ``line``), then one row with the outcome: ``status``
    'landed', 'no_member' or 'corrupt', the member's name, and ``data_lines``,
    the lines after the header that are not empty once a trailing carriage
    return is removed. An archive found damaged half-way has lines too; take
    them through :func:`landed_lines`. Store the rows before using them twice.
    """
    return (archives.select("archive_name", "content")
            .mapInPandas(_make_reader(mark, suffix, batch_rows), CONTENT_SCHEMA))


def outcomes(contents: DataFrame) -> DataFrame:
    """(archive_name, status, member_name, data_lines) for each archive row."""
    return contents.where(F.col("status").isNotNull()).select("archive_name", "status", "member_name", "data_lines")


def landed_lines(contents: DataFrame) -> DataFrame:
    """(file_name, line_no, line) of the archives read to their end; ``file_name`` is the archive name."""
    landed = outcomes(contents).where(F.col("status") == "landed").select("archive_name")
    return (contents.where(F.col("line_no").isNotNull()).join(landed, "archive_name", "left_semi")
            .select(F.col("archive_name").alias("file_name"), "line_no", "line"))
