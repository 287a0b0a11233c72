"""Table readers and the landing-directory reader (batch or stream)."""

from geotally.sources.landing import PREFIX_SCHEMA, read_landing_lines, read_positional_csv
from geotally.sources.tables import (read_feed_files, read_table, read_trip_lines, read_trips,
                                     read_zones, table_path)

__all__ = [
    "PREFIX_SCHEMA", "read_landing_lines", "read_positional_csv", "read_feed_files", "read_table",
    "read_trip_lines", "read_trips", "read_zones", "table_path",
]
