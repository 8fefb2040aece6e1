"""Reading extracts and loading them into the warehouse's raw layer."""

from aularisk.sources.raw import RAW_TABLES, RawTables, read_raw_table
from aularisk.sources.resources import RESOURCES, Resource, resource
from aularisk.sources.multi import (
    FolderSource, JdbcSource, Source, discover_sources, jdbc_scan,
    multi_source_union)
from aularisk.sources.extracts import EXTRACTS, ExtractSource
from aularisk.sources.warehouse import LoadStatus, Warehouse

__all__ = [
    "RAW_TABLES", "RawTables", "read_raw_table", "RESOURCES", "Resource",
    "resource", "FolderSource", "JdbcSource", "Source", "discover_sources",
    "jdbc_scan", "multi_source_union", "EXTRACTS", "ExtractSource", "LoadStatus",
    "Warehouse",
]
