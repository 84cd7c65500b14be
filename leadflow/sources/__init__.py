"""Typed scans and writes of the stored tables and of the jobs' inputs."""

from leadflow.sources.backups import read_backups, read_lead_json, write_lead_json
from leadflow.sources.tables import (
    read_curated_sheet,
    read_pages,
    read_table,
    write_curated_sheet,
    write_table,
)

__all__ = [
    "read_backups", "read_curated_sheet", "read_lead_json", "read_pages", "read_table",
    "write_curated_sheet", "write_lead_json", "write_table",
]
