"""Sources and sinks: Parquet tables, storage zones, JSON summaries, CSV
exports, zipped monthly archives and saved models."""

from tarmac.sources.tables import read_table, write_table
from tarmac.sources.zones import Zones, zones_for

__all__ = ["Zones", "read_table", "write_table", "zones_for"]
