"""Flight network and schedule analyses, all computed from the source tables.

Flights with a null cancelled flag are treated as flown.
"""

from flightmart.network.disruption import next_flights, rebook_parties
from flightmart.network.operations import (
    airborne_per_minute,
    aircraft_turnarounds,
    hub_connections,
)
from flightmart.network.reach import airport_rank, earliest_arrivals, fewest_legs

__all__ = [
    "airborne_per_minute",
    "aircraft_turnarounds",
    "airport_rank",
    "earliest_arrivals",
    "fewest_legs",
    "hub_connections",
    "next_flights",
    "rebook_parties",
]
