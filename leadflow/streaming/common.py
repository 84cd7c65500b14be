"""Stream sources, epoch-keyed sinks and run helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.schemas import TABLES
from leadflow.sources.versions import hadoop_path


def _is_dir(spark: SparkSession, path: str) -> bool:
    jpath, fs = hadoop_path(spark, path)
    return fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory()


def stream_table(spark: SparkSession, location: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming read of table ``name`` in ``location``.

    A table stored as a folder of Parquet files streams that folder; a
    table stored as one file streams its parent folder filtered to the file.
    """
    path = f"{location.rstrip('/')}/{name}.parquet"
    reader = spark.readStream.schema(TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(location)


def write_epoch(df: DataFrame, folder: str, epoch_id: int, by: str | None = None) -> None:
    """Write one micro-batch's rows to ``folder/epoch=<id>`` (replay-safe), in one folder per value of ``by``."""
    writer = df.write.mode("overwrite")
    (writer.partitionBy(by) if by else writer).parquet(f"{folder}/epoch={epoch_id}")


def read_epochs(spark: SparkSession, folder: str, schema: str | None = None, before: int | None = None) -> DataFrame | None:
    """All epoch outputs written so far (optionally only those before ``before``)."""
    if not _is_dir(spark, folder):
        return None
    df = spark.read.option("basePath", folder).parquet(folder)
    if before is not None:
        df = df.where(F.col("epoch") < before)
    return df


def latest_per_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """For update-mode outputs: the value from the latest epoch per key."""
    rest = [c for c in df.columns if c not in keys and c != "epoch"]
    agg = df.groupBy(*keys).agg(F.max(F.struct("epoch", *rest)).alias("_l"))
    return agg.select(*keys, *[F.col(f"_l.{c}").alias(c) for c in rest])


def run_until_done(query) -> None:
    """Wait for an available-now query and surface its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def start_with(writer, trigger: str | None):
    """Start a query: to the end of the available input without a ``trigger``, else for ever at that interval."""
    if trigger in (None, "availableNow"):
        return writer.trigger(availableNow=True).start()
    return writer.trigger(processingTime=trigger).start()
