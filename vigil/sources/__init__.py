"""Typed table loading and versioned snapshots."""

from vigil.sources.schemas import RAW, TABLES, TYPED
from vigil.sources.snapshots import change_of, commit_change, committed, latest_version, read_version, write_snapshot, written
from vigil.sources.tables import SchemaMismatch, TableSet, load_table

__all__ = ["RAW", "TABLES", "TYPED", "SchemaMismatch", "TableSet", "load_table", "write_snapshot",
           "read_version", "latest_version", "commit_change", "change_of", "committed", "written"]
