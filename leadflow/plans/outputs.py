"""Where runnable jobs write what they produce.

Each run writes into its own new folder (by default under the session's
checkpoint root).  ``new_rows`` holds rows to add to stored tables, ``next``
whole next versions of tables whose rows change; beside them lie rows set
aside with reasons, backups and summaries.  Results are read back from the
written files, which also cuts the lineage of long jobs.

Stored tables stay as they are until ``commit_run`` publishes a run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadflow.session import run_folder
from leadflow.sources.backups import write_lead_json
from leadflow.sources.versions import commit, list_folder


class RunOutputs:
    def __init__(self, spark: SparkSession, job: str, out_dir: str | None = None):
        self.spark = spark
        self.root = (out_dir or run_folder(spark, job)).rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def write(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` as Parquet dataset ``name`` and return it read back."""
        df.write.mode("errorifexists").parquet(self.path(name))
        return self.spark.read.parquet(self.path(name))

    def new_rows(self, df: DataFrame, table: str) -> DataFrame:
        """Rows, in the stored table's full shape, that the run adds to ``table``."""
        return self.write(df, f"new_rows/{table}.parquet")

    def next_table(self, df: DataFrame, table: str) -> DataFrame:
        """The whole of ``table`` as it is after the run."""
        return self.write(df, f"next/{table}.parquet")

    def backup_json(self, df: DataFrame, name: str) -> str:
        return write_lead_json(df, self.path(name))


def commit_run(spark: SparkSession, live_dir: str, run_dir: str, based_on: int) -> int:
    """Publish all tables that the finished run in ``run_dir`` adds to or replaces, in one step.

    ``based_on`` is the version of the live folder the run read.
    """
    run = run_dir.rstrip("/")

    def parts(kind: str) -> dict:
        return {n.removesuffix(".parquet"): {run.rsplit("/", 1)[-1] + f"-{kind}": f"{run}/{kind}/{n}"}
                for n in list_folder(spark, f"{run}/{kind}") if n.endswith(".parquet")}

    return commit(spark, live_dir, based_on, add=parts("new_rows"), replace=parts("next"))
