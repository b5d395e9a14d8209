"""Reports on refunds, revenue, passengers, clients and routes.

For reports on the star schema, ``source`` is either a loaded warehouse or a folder of source
tables from which the same facts are derived. Reports that need data outside the star schema, such
as booking ids, rejected bookings or travelers, read the source tables and are documented as such.
"""

from flightmart.reports.bookings import (
    booking_lead_times,
    carrier_period_count,
    distance_extremes,
    find_bookings,
)
from flightmart.reports.cancellations import (
    cancelled_count,
    refunds,
    travelers_on_cancelled_flights,
)
from flightmart.reports.clients import (
    client_cumulative,
    client_running_totals,
    client_top_city,
    cohort_retention,
)
from flightmart.reports.estimates import (
    estimate_amount_quantiles,
    estimate_destination_clients,
    estimate_fact_profile,
    estimate_frequent_clients,
)
from flightmart.reports.identities import identity_groups
from flightmart.reports.passengers import (
    pax_delta,
    pax_history,
    route_load_factor,
    unbooked_flights,
)
from flightmart.reports.revenue import (
    daily_moving_revenue,
    moving_revenue,
    payment_share,
    route_carrier_share,
    top_city,
)
from flightmart.reports.subtotals import revenue_subtotals

__all__ = [
    "booking_lead_times",
    "cancelled_count",
    "carrier_period_count",
    "client_cumulative",
    "client_running_totals",
    "client_top_city",
    "cohort_retention",
    "daily_moving_revenue",
    "distance_extremes",
    "estimate_amount_quantiles",
    "estimate_destination_clients",
    "estimate_fact_profile",
    "estimate_frequent_clients",
    "find_bookings",
    "identity_groups",
    "moving_revenue",
    "pax_delta",
    "pax_history",
    "payment_share",
    "refunds",
    "revenue_subtotals",
    "route_carrier_share",
    "route_load_factor",
    "top_city",
    "travelers_on_cancelled_flights",
    "unbooked_flights",
]
