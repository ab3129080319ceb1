"""Table readers with declared schemas, and the placement-mapping CSV loader."""

from adscope.sources.schemas import TABLES
from adscope.sources.tables import Sources, read_table, table_location

__all__ = ["TABLES", "Sources", "read_table", "table_location"]
