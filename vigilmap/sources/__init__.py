"""Readers and writers.  Raw inputs are selected by column name (never by
position) and given declared types; outputs are partitioned by city."""

from vigilmap.sources.tables import RawTables, read_table
from vigilmap.sources.sinks import write_partitioned, write_geojson_lines

__all__ = ["RawTables", "read_table", "write_partitioned", "write_geojson_lines"]
