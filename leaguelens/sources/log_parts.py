"""Which folders hold the snapshot log's rows, and merging the small ones.

Every append leaves one folder per UTC capture date.  Merging writes the rows
of dates with several such folders to a new place below the log and then, as
its last step, a commit file that names the folders replaced.  Readers see the
old folders until that file exists and the merged ones from then on, so an
interrupted merge changes nothing.  Replaced folders are never touched; the
storage's own expiry rules may remove them later.

Merging and appending must not run at the same time: both belong to the
scheduled jobs.  A merge refuses to commit if its folders have changed meanwhile.
"""

from __future__ import annotations

import json
from collections import defaultdict
from datetime import date
from typing import NamedTuple

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leaguelens import schemas
from leaguelens.functions import utc_day

#: Readers of the log's folder skip names that start with an underscore.
MERGED = "_merged"
COMMIT = "commit.json"
_NO_DATE = "__HIVE_DEFAULT_PARTITION__"


class Part(NamedTuple):
    """The rows of one capture date that one append or merge wrote."""

    day: str
    writer: str
    path: str

    @property
    def key(self) -> str:
        return f"{self.day}/{self.writer}"


class Merge(NamedTuple):
    """A committed merge: the dates it wrote, and the keys of the parts it replaced."""

    number: str
    days: list[str]
    replaced: list[str]

    def parts(self, log_path: str) -> list[Part]:
        return [Part(day, f"{MERGED}-{self.number}", f"{log_path}/{MERGED}/{self.number}/update_date={day}") for day in self.days]


class ChangedLog(RuntimeError):
    """An append wrote to the log while its folders were being merged."""


def _folder(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), target


def _children(spark: SparkSession, path: str) -> list[JavaObject]:
    files, target = _folder(spark, path)
    return sorted(files.listStatus(target), key=lambda s: s.getPath().getName()) if files.exists(target) else []


def _values(spark: SparkSession, path: str, column: str) -> list[str]:
    names = [s.getPath().getName() for s in _children(spark, path) if s.isDirectory()]
    return [n.split("=", 1)[1] for n in names if n.startswith(f"{column}=")]


def _writers(spark: SparkSession, log_path: str, days: list[str]) -> list[tuple[str, str]]:
    """(date, append) of every folder below the given dates, from one listing: a log has hundreds of dates."""
    files, root = _folder(spark, log_path)
    new_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    folders = spark.sparkContext._gateway.new_array(new_path, len(days))
    for i, day in enumerate(days):
        folders[i] = new_path(root, f"update_date={day}")
    found = [s.getPath().toString().rsplit("/", 2)[1:] for s in files.listStatus(folders) if s.isDirectory()]
    return sorted((day.split("=", 1)[1], name.split("=", 1)[1]) for day, name in found if name.startswith("ingest="))


def read_text(spark: SparkSession, path: str) -> str | None:
    """A small file's text; None if there is no such file."""
    files, target = _folder(spark, path)
    if not files.exists(target):
        return None
    stream = files.open(target)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file that appears whole or not at all: under another name first, then renamed."""
    files, target = _folder(spark, path)
    _, draft = _folder(spark, f"{path}.draft")
    stream = files.create(draft, True)
    stream.write(bytearray(text, "utf-8"))
    stream.close()
    if not files.rename(draft, target):
        raise OSError(f"could not create {path}")


def merges(spark: SparkSession, log_path: str) -> list[Merge]:
    """The committed merges of a log, oldest first."""
    numbers = [s.getPath().getName() for s in _children(spark, f"{log_path}/{MERGED}")]
    texts = {n: read_text(spark, f"{log_path}/{MERGED}/{n}/{COMMIT}") for n in numbers}
    return [Merge(n, **json.loads(text)) for n, text in texts.items() if text is not None]


def log_parts(spark: SparkSession, log_path: str, done: list[Merge], days: set[str] | None = None) -> list[Part]:
    """The parts that together hold every row of the log once, of all dates or of the given ones."""
    listed = [d for d in _values(spark, log_path, "update_date") if days is None or d in days]
    parts = {f"{d}/{w}": Part(d, w, f"{log_path}/update_date={d}/ingest={w}") for d, w in _writers(spark, log_path, listed)}
    for merge in done:
        for key in merge.replaced:
            parts.pop(key, None)
        parts |= {p.key: p for p in merge.parts(log_path) if days is None or p.day in days}
    return list(parts.values())


def read_parts(spark: SparkSession, parts: list[Part]) -> DataFrame:
    """The rows of the given parts; no other folder is opened."""
    if not parts:
        return spark.createDataFrame([], schemas.SNAPSHOT)
    return spark.read.schema(schemas.SNAPSHOT).parquet(*(p.path for p in parts))


def uncovered_parts(spark: SparkSession, log_path: str, covered: set[str]) -> tuple[list[Part], set[str]]:
    """Parts with rows that no covered part holds, and the keys of all parts there are now.

    A merged part is covered if everything it replaced is.
    """
    done = merges(spark, log_path)
    known = set(covered)
    for merge in done:
        new_days = {key.split("/", 1)[0] for key in merge.replaced if key not in known}
        known |= {p.key for p in merge.parts(log_path) if p.day not in new_days}
    parts = log_parts(spark, log_path, done)
    return [p for p in parts if p.key not in known], {p.key for p in parts} | known


def merged_days(spark: SparkSession, log_path: str, writer: str) -> list[date]:
    """The dates for which an append's rows have already been merged."""
    keys = [key.split("/", 1) for merge in merges(spark, log_path) for key in merge.replaced]
    return [date.fromisoformat(day) for day, name in keys if name == writer]


def _contents(spark: SparkSession, parts: list[Part]) -> list[tuple[str, int]]:
    return [(f.getPath().toString(), f.getLen()) for p in parts for f in _children(spark, p.path)]


def merge_log(spark: SparkSession, log_path: str, min_parts: int = 2) -> int:
    """Merge the parts of every date that has at least ``min_parts`` of them; return how many were replaced.

    Only those dates are rewritten, each into few well-sized files, so the
    cost follows what was appended since the last merge, not the log's size.
    Rows stay as they are, repeated ones too.  With nothing to merge, nothing is written.
    """
    done = merges(spark, log_path)
    by_day = defaultdict(list)
    for part in log_parts(spark, log_path, done):
        by_day[part.day].append(part)
    small = [p for day, parts in by_day.items() if len(parts) >= min_parts and day != _NO_DATE for p in parts]
    if not small:
        return 0
    replace_parts(spark, log_path, small, read_parts(spark, small))
    return len(small)


def replace_parts(spark: SparkSession, log_path: str, parts: list[Part], rows: DataFrame) -> None:
    """Let ``rows`` take the place of the given parts, in one step once they are written in full."""
    # A number is used once, also if its merge was interrupted.
    used = [int(s.getPath().getName()) for s in _children(spark, f"{log_path}/{MERGED}")]
    folder = f"{log_path}/{MERGED}/{max(used, default=0) + 1:06d}"
    before = _contents(spark, parts)
    dated = rows.withColumn("update_date", utc_day(F.col("update")))
    dated.hint("rebalance", "update_date").write.partitionBy("update_date").parquet(folder)
    if _contents(spark, parts) != before:
        raise ChangedLog(f"{log_path} was written to while its parts were being merged")
    commit = {"days": _values(spark, folder, "update_date"), "replaced": [p.key for p in parts]}
    write_text(spark, f"{folder}/{COMMIT}", json.dumps(commit))
