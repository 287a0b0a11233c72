"""DataFrame -> DataFrame operators shared by batch queries and streams."""

from geotally.operators.feeds import filter_taxi_types, union_feeds
from geotally.operators.geofence import (OFFICE_ZONES, inside_any, join_zones, matched_zone_names,
                                         named_zones, with_zone_flags, zone_index)
from geotally.operators.layouts import (dropoff_points, normalize_layouts, prefix_dropoff_points,
                                        prefix_scan)
from geotally.operators.windows import (count_by_window, count_flags_by_window, first_windows,
                                        windows_with_zeros)

__all__ = [
    "filter_taxi_types", "union_feeds", "OFFICE_ZONES", "inside_any", "join_zones",
    "matched_zone_names", "named_zones", "with_zone_flags", "zone_index", "dropoff_points",
    "normalize_layouts", "prefix_dropoff_points", "prefix_scan",
     "count_by_window",
    "count_flags_by_window", "first_windows", "windows_with_zeros",
]
