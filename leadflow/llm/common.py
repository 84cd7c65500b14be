"""What several corpus operators share: reading tables and storing results between jobs."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.session import run_folder

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
PASSING: ContextVar[list[str] | None] = ContextVar("passing", default=None)


def read(spark: SparkSession, location: str, table: str) -> DataFrame:
    """The stored table ``table`` of a table folder."""
    return spark.read.parquet(f"{location.rstrip('/')}/{table}.parquet")


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Within, Spark removes the shuffle files of each query as soon as it has ended."""
    before = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)


@contextmanager
def passing_results(spark: SparkSession) -> Iterator[None]:
    """At its end, what ``stored`` has written within is removed, except for results that last."""
    made: list[str] = []
    token = PASSING.set(made)
    try:
        yield
    finally:
        PASSING.reset(token)
        for path in made:
            folder = spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def stored(df: DataFrame, name: str, lasts: bool = False) -> DataFrame:
    """Write ``df`` as Parquet in the shared checkpoint folder and return it read back.

    The files survive a lost executor, later jobs read only the columns they
    need, and Spark knows the size of what it reads when it plans a join.
    Nothing reads the shuffle files again, so they do not stay on disk.
    Within ``passing_results``, the result is removed at the end unless it ``lasts``.
    """
    path = run_folder(df.sparkSession, name)
    if not lasts and (made := PASSING.get()) is not None:
        made.append(path)
    with short_lived_shuffles(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with as many underscores after it as it takes to differ from all columns of ``df``."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def text_or_empty(column: str):
    """A text column in which null counts as the empty text."""
    return F.coalesce(F.col(column), F.lit(""))
