"""Table sinks that jobs write to.

Sinks never delete or overwrite files. File-based writes go to a hidden staging directory and are
committed by renaming, so readers never see partial files or the output of a failed job.
"""

from wattloom.sinks.append import AppendTable, Destination, no_rows
from wattloom.sinks.catalog import CatalogTable
from wattloom.sinks.commits import SchemaMismatch, new_commit_id
from wattloom.sinks.day_log import DayLog
from wattloom.sinks.latest import LatestTable
from wattloom.sinks.paths import ConnectorTable, FileTable, path_table
from wattloom.sinks.versioned import DailyTable

__all__ = [
    "AppendTable",
    "CatalogTable",
    "ConnectorTable",
    "DailyTable",
    "DayLog",
    "Destination",
    "FileTable",
    "LatestTable",
    "SchemaMismatch",
    "new_commit_id",
    "no_rows",
    "path_table",
]
