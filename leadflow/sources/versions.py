"""Live tables: several stored tables that change together.

A live folder holds numbered version files.  Each lists, per table, the
Parquet datasets ("parts") the table consists of.  Jobs write their rows to a
run folder first, which no reader sees; ``commit`` then adds the next version
file, and every table it changes switches at once.  A run that stops before
its commit leaves nothing to undo and can simply be repeated.  Stored parts
are never rewritten, so a live folder may start from tables it does not own.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import SparkSession

Parts = dict[str, dict[str, str]]


class VersionConflict(RuntimeError):
    """Another run committed since this one read the tables."""


def hadoop_path(spark: SparkSession, path: str):
    """The path object and the file system it lies on."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found, found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Names of the files and folders in ``folder``; none when it does not exist."""
    path, fs = hadoop_path(spark, folder)
    return sorted(s.getPath().getName() for s in fs.listStatus(path)) if fs.exists(path) else []


def _versions(live_dir: str) -> str:
    return f"{live_dir.rstrip('/')}/_versions"


def latest_version(spark: SparkSession, live_dir: str) -> tuple[int, Parts]:
    """The newest version's number and parts; (0, {}) when the folder has no versions."""
    names = [n for n in list_folder(spark, _versions(live_dir)) if n.endswith(".json") and n[0].isdigit()]
    if not names:
        return 0, {}
    path, fs = hadoop_path(spark, f"{_versions(live_dir)}/{names[-1]}")
    stream = fs.open(path)
    try:
        text = spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
    return int(names[-1].removesuffix(".json")), json.loads(text)


def commit(spark: SparkSession, live_dir: str, based_on: int, add: Parts | None = None, replace: Parts | None = None,
           drop: dict[str, list[str]] | None = None) -> int:
    """Publish changes to any number of tables as one new version; returns its number.

    ``add`` puts parts beside a table's present ones (a part of the same name
    takes the old one's place), ``replace`` gives a table's whole new list and
    ``drop`` takes named parts out.  ``based_on`` is the version the changes
    were computed from.
    """
    number, parts = latest_version(spark, live_dir)
    if number != based_on:
        raise VersionConflict(f"{live_dir} is at version {number}, these changes were computed from {based_on}")
    parts = {**parts, **(replace or {})}
    for table, new in (add or {}).items():
        parts[table] = {**parts.get(table, {}), **new}
    for table, names in (drop or {}).items():
        parts[table] = {n: p for n, p in parts[table].items() if n not in names}
    jvm = spark.sparkContext._jvm
    draft, fs = hadoop_path(spark, f"{_versions(live_dir)}/.draft-{uuid.uuid4().hex}")
    stream = fs.create(draft)
    stream.write(bytearray(json.dumps(parts, indent=1, sort_keys=True), "utf-8"))
    stream.close()
    final, _ = hadoop_path(spark, f"{_versions(live_dir)}/{number + 1:012d}.json")
    # A rename that refuses to overwrite: of two runs that commit at the same time, one fails.
    no_overwrite = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 0)
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
    try:
        context.rename(draft, final, no_overwrite)
    except Exception as error:
        fs.delete(draft, False)
        if fs.exists(final):
            raise VersionConflict(f"{live_dir}: version {number + 1} was committed by another run") from error
        raise
    return number + 1


def open_live_tables(spark: SparkSession, live_dir: str, tables_dir: str, tables: list[str]) -> int:
    """Start ``live_dir`` from the tables of a folder, without copying them; returns its version.

    A folder that already has a version stays as it is.
    """
    number, _ = latest_version(spark, live_dir)
    if number:
        return number
    _, parts = latest_version(spark, tables_dir)
    base = {t: parts.get(t) or {"stored": f"{tables_dir.rstrip('/')}/{t}.parquet"} for t in tables}
    return commit(spark, live_dir, 0, replace=base)
