"""Writers: partitioned tables, text lines, HTTP inserts and JDBC inserts."""

from tidepool.sinks.table import read_stored, write_lines, write_table

__all__ = ["read_stored", "write_lines", "write_table"]
