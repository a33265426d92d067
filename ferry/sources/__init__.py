"""Where rows and catalog views come from: JDBC databases, exported estates and file tables."""

from ferry.sources.export import ExportedEstate
from ferry.sources.files import FileTables, tables_in_folder
from ferry.sources.jdbc import JdbcSource, extract_table, scan_jdbc
from ferry.sources.listing import list_destination

__all__ = [
    "ExportedEstate",
    "FileTables",
    "JdbcSource",
    "extract_table",
    "list_destination",
    "scan_jdbc",
    "tables_in_folder",
]
