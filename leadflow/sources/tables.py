"""Reading and writing tables.

Every stored table is one Parquet dataset named after the table inside a
table folder, or the parts that the newest version of a live folder lists
(see ``versions``).  Scans apply the table's declared schema, so a job sees the
same types whatever wrote the files, and Catalyst can prune columns and push
filters into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.schemas import CURATED_SHEET_COLUMNS, TABLES
from leadflow.sources.versions import Parts, latest_version


def table_path(location: str, name: str) -> str:
    return f"{location.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, location: str, name: str, parts: Parts | None = None) -> DataFrame:
    """Typed scan of one stored table in ``location``.

    ``parts`` are those of a version the caller already holds; without them
    the newest version counts.
    """
    parts = latest_version(spark, location)[1] if parts is None else parts
    schema = TABLES.get(name)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(*(parts[name].values() if name in parts else [table_path(location, name)]))


def write_table(df: DataFrame, location: str, name: str, mode: str = "errorifexists") -> str:
    """Persist ``df`` as table ``name`` in ``location`` and return its path."""
    path = table_path(location, name)
    df.write.mode(mode).parquet(path)
    return path


def valid_text(col: Column) -> Column:
    """Text with invalid UTF-8 bytes dropped, as a lenient decoder would."""
    return F.regexp_replace(F.make_valid_utf8(col), "�", "")


def read_pages(spark: SparkSession, location: str) -> DataFrame:
    """Captured pages with their HTML as valid UTF-8 text."""
    pages = read_table(spark, location, "page_captures")
    return pages.withColumn("html", valid_text(F.col("html")))


def write_curated_sheet(sheet: DataFrame, path: str) -> str:
    """Write a lead sheet as CSV with a header row, quoting as needed."""
    (sheet.select(*CURATED_SHEET_COLUMNS).write.mode("errorifexists")
     .option("header", "true").option("escape", '"').option("ignoreLeadingWhiteSpace", "false")
     .option("ignoreTrailingWhiteSpace", "false").csv(path))
    return path


def read_curated_sheet(spark: SparkSession, path: str) -> DataFrame:
    """Read a lead sheet with an explicit all-string schema.

    Quoted fields may hold commas and line breaks, so rows are parsed as
    multi-line records.
    """
    schema = ", ".join(f"`{c}` string" for c in CURATED_SHEET_COLUMNS)
    return (spark.read.schema(schema).option("header", "true").option("multiLine", "true")
            .option("escape", '"').option("ignoreLeadingWhiteSpace", "false")
            .option("ignoreTrailingWhiteSpace", "false").csv(path))
