"""Reading the circulation tables with their declared schema."""

from circulation.sources.tables import Db, load_db, scan_table, stream_table

__all__ = ["Db", "load_db", "scan_table", "stream_table"]
