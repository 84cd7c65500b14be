"""JSON backups of scraped leads, in both forms the scrapers save them in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from leadflow.functions.text import ustrip
from leadflow.schemas import STAGED_LEAD_FIELDS, STAGED_LEAD_JSON
from leadflow.session import store_table


def write_lead_json(leads: DataFrame, path: str) -> str:
    """Back up staged leads as JSON Lines, writing a folder even for no rows."""
    (leads.write.mode("errorifexists").option("ignoreNullFields", "false").json(path))
    return path


def _numbered_lines(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """The lines that hold text, and per slice of a file what numbering them takes.

    Spark may cut a file into slices that different tasks read.  Each task
    numbers its lines; a slice's first number and the lines of the slices
    before it turn that into a place in the file, so no text is shuffled.
    """
    text = spark.read.text(path)
    folders = [c for c in text.columns if c != "value"]
    lines = text.select(*folders, F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("slice"),
                        "value").where(ustrip(F.col("value")) != "")
    lines = store_table(lines.withColumn("line", F.monotonically_increasing_id()), "backup-lines")
    slices = lines.groupBy("file", "slice").agg(
        F.min("line").alias("first"), F.count(F.lit(1)).alias("lines"),
        F.min_by(ustrip(F.col("value")).startswith("["), "line").alias("bracket"))
    within = Window.partitionBy("file").orderBy("slice")
    return lines, slices.select(
        "file", "slice", "first", F.first("bracket").over(within).alias("array"),
        F.coalesce(F.sum("lines").over(within.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"))


def read_backups(spark: SparkSession, path: str) -> DataFrame:
    """Every lead of the backups in ``path`` (a file or a folder) with its file and its place there.

    A file holds either one object per line or one JSON array over any number
    of lines; the first character tells.  Lines are split over tasks; an array
    is a single JSON value and is parsed by one task, so large backups should
    be saved as lines.  ``pos`` counts a file's leads from 1, blank lines left
    out.  Absent fields are null, and an empty file or array gives no rows.
    What is not valid JSON comes back in ``malformed``, with all fields null.
    Folders named ``name=value`` add their columns.
    """
    lines, slices = _numbered_lines(spark, path)
    folders = [c for c in lines.columns if c not in ("file", "slice", "value", "line")]
    placed = lines.join(slices, ["file", "slice"])
    one = StructType([*STAGED_LEAD_JSON.fields, StructField("malformed", StringType())])
    options = {"columnNameOfCorruptRecord": "malformed"}
    by_line = placed.where(~F.col("array")).select(
        *folders, "file", (F.col("before") + F.col("line") - F.col("first") + 1).cast("int").alias("pos"),
        F.from_json("value", one, options).alias("lead"))
    whole = placed.where("array").groupBy(*folders, "file").agg(F.array_sort(F.collect_list(F.struct("slice", "line", "value"))).alias("all"))
    text = F.array_join(F.col("all.value"), "\n")
    nothing = F.array(F.struct(*[F.lit(None).cast("string").alias(f) for f in STAGED_LEAD_FIELDS], text.alias("malformed")))
    by_array = whole.select(*folders, "file", F.posexplode(F.coalesce(F.from_json(text, ArrayType(one)), nothing)).alias("pos", "lead")) \
        .withColumn("pos", F.col("pos") + 1)
    return by_line.unionByName(by_array).select(*folders, "file", "pos", *[F.col(f"lead.{f}") for f in [*STAGED_LEAD_FIELDS, "malformed"]])


def read_lead_json(spark: SparkSession, path: str) -> DataFrame:
    """The valid leads of the backups in ``path``, without their places."""
    return read_backups(spark, path).where("malformed is null").select(*STAGED_LEAD_FIELDS)
