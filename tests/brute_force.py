"""Brute-force reference implementations of algorithms that are hard to express in SQL."""

from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta

import numpy as np

from tests.tables import Row


def pagerank(nodes: Sequence, weights: Mapping[tuple, int], damping: float) -> dict:
    """Compute PageRank by solving its linear system directly."""
    n = len(nodes)
    index = {node: i for i, node in enumerate(nodes)}
    adjacency = np.zeros((n, n))
    for (src, dst), weight in weights.items():
        adjacency[index[dst], index[src]] = weight
    adjacency[:, adjacency.sum(axis=0) == 0] = 1
    system = np.eye(n) - damping * adjacency / adjacency.sum(axis=0)
    return dict(
        zip(nodes, np.linalg.solve(system, np.full(n, 1 - damping) / n), strict=True)
    )


def first_fit(
    demands: Sequence[Row], supplies: Sequence[Row], max_delay: timedelta
) -> dict[int, int]:
    """Allocate demands sequentially, each to the first eligible supply in its ``lane``."""
    supplies_by_lane, allocations = {}, {}
    for supply in sorted(supplies, key=lambda row: (row["time"], row["id"])):
        supplies_by_lane.setdefault(supply["lane"], []).append(dict(supply))
    for demand in sorted(
        demands, key=lambda row: (row["time"], row["priority"], row["id"])
    ):
        for supply in supplies_by_lane.get(demand["lane"], []):
            in_window = demand["time"] < supply["time"] <= demand["time"] + max_delay
            if in_window and supply["quantity"] >= demand["quantity"]:
                supply["quantity"] -= demand["quantity"]
                allocations[demand["id"]] = supply["id"]
                break
    return allocations


def earliest_arrivals(
    flights: Sequence[Row], start: datetime, min_layover: timedelta
) -> set[tuple]:
    """Compute the earliest arrivals from each origin by scanning flights in departure order."""
    legs = sorted(
        (row["departure_ts"], row["arrival_ts"], row["origin_id"], row["dest_id"])
        for row in flights
        if row["cancelled"] != 1
        and None not in (row["origin_id"], row["dest_id"])
        and start <= row["departure_ts"] < row["arrival_ts"]
    )
    journeys = set()
    for source in {origin for _, _, origin, _ in legs}:
        earliest, direct = {}, {}
        for departure_ts, arrival_ts, origin, dest in legs:
            if origin == source:
                direct[dest] = min(arrival_ts, direct.get(dest, arrival_ts))
            if origin == source or (
                origin in earliest and earliest[origin] + min_layover <= departure_ts
            ):
                earliest[dest] = min(arrival_ts, earliest.get(dest, arrival_ts))
        journeys |= {
            (source, dest, earliest[dest], direct.get(dest))
            for dest in earliest
            if dest != source
        }
    return journeys
