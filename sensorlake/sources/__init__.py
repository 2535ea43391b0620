"""Readers: given landing tables, JSON folders, catalog tables and raw JSON lines."""

from sensorlake.sources.catalog import create_external_json_table, read_catalog_table
from sensorlake.sources.json_files import read_json
from sensorlake.sources.landing import Landing
from sensorlake.sources.lines import parse_lines

__all__ = [
    "Landing",
    "create_external_json_table",
    "parse_lines",
    "read_catalog_table",
    "read_json",
]
