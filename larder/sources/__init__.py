"""Landing readers and layer-table readers and writers."""

from larder.sources.landing import LINEAGE, landed_lines, read_landing_files
from larder.sources.tables import read_source, read_table, table_exists, write_table

__all__ = ["LINEAGE", "landed_lines", "read_landing_files", "read_source", "read_table", "table_exists", "write_table"]
