"""Fact table copies laid out so common filters scan less data, and the queries that use them.

The ``build_*`` jobs overwrite their copy in ``target``. The other jobs use the existing copy,
building it first if it is missing. Without a target, the cluster's scratch directory is used.
"""

from flightmart.layouts.bucketed import build_flight_buckets, look_up_flights
from flightmart.layouts.builds import (
    build_clustered_tables,
    build_composite_copy,
    build_flagged_copy,
    build_list_copy,
    build_range_copy,
    refresh_composite_copy,
)
from flightmart.layouts.keyed import (
    find_on_keyed_copy,
    look_up_by_keys,
    search_keyed_copy,
)
from flightmart.layouts.scans import (
    count_on_composite_copy,
    count_on_list_copy,
    count_on_range_copy,
    profile_partitions,
    refunds_on_range_copy,
)

__all__ = [
    "build_clustered_tables",
    "build_composite_copy",
    "build_flagged_copy",
    "build_flight_buckets",
    "build_list_copy",
    "build_range_copy",
    "count_on_composite_copy",
    "count_on_list_copy",
    "count_on_range_copy",
    "find_on_keyed_copy",
    "look_up_by_keys",
    "look_up_flights",
    "profile_partitions",
    "refresh_composite_copy",
    "refunds_on_range_copy",
    "search_keyed_copy",
]
