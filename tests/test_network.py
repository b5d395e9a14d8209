"""Compare network jobs that have no reference SQL with brute-force implementations."""

from collections import Counter
from datetime import timedelta

import pytest

from flightmart import network
from tests import brute_force
from tests.compare import collect_row_counts
from tests.tables import parse_ts, make_booking, make_flight, read_rows, write_source


@pytest.fixture(params=["tiny_sample", "awkward", "empty"])
def source(request) -> str:
    return request.getfixturevalue(request.param)


def test_earliest_arrivals(spark, source):
    expected = brute_force.earliest_arrivals(
        read_rows(source, "flights"), parse_ts("2015-02-01"), timedelta(minutes=45)
    )
    assert collect_row_counts(network.earliest_arrivals(spark, source)) == Counter(
        expected
    )


def test_airport_rank(spark, source):
    airports = [row["airport_id"] for row in read_rows(source, "airports")]
    routes = {
        row["flight_id"]: (row["origin_id"], row["dest_id"])
        for row in read_rows(source, "flights")
        if row["cancelled"] != 1
        and len({row["origin_id"], row["dest_id"]} & set(airports)) == 2
    }
    weights = Counter()
    pax_out = Counter()
    pax_in = Counter()
    for row in read_rows(source, "bookings"):
        if row["pax"] > 0 and (route := routes.get(row["flight_id"])):
            weights[route] += row["pax"]
            pax_out[route[0]] += row["pax"]
            pax_in[route[1]] += row["pax"]
    scores = brute_force.pagerank(airports, weights, 0.85)

    assert sorted(map(tuple, network.airport_rank(spark, source).collect())) == [
        (code, pax_out[code], pax_in[code], pytest.approx(scores[code], rel=1e-5))
        for code in sorted(airports)
    ]


def test_rebooking(spark, source):
    flights = {row["flight_id"]: row for row in read_rows(source, "flights")}
    legs = {
        flight_id: {
            "lane": (row["origin_id"], row["dest_id"]),
            "time": row["departure_ts"],
        }
        for flight_id, row in flights.items()
    }
    available_seats = {
        flight_id: legs[flight_id] | {"id": flight_id, "quantity": row["seats"]}
        for flight_id, row in flights.items()
        if row["cancelled"] != 1
    }
    parties = []
    for row in read_rows(source, "bookings"):
        if row["flight_id"] in available_seats:
            available_seats[row["flight_id"]]["quantity"] -= row["pax"]
        elif row["flight_id"] in flights:
            party = {
                "id": row["booking_id"],
                "quantity": row["pax"],
                "priority": row["booking_ts"],
            }
            parties.append(row | legs[row["flight_id"]] | party)
    eligible_parties = [
        party
        for party in parties
        if party["quantity"] > 0 and None not in party["lane"]
    ]
    allocations = brute_force.first_fit(
        eligible_parties, list(available_seats.values()), timedelta(hours=48)
    )

    assert collect_row_counts(network.rebook_parties(spark, source)) == Counter(
        (party["id"], party["flight_id"], allocations.get(party["id"]))
        for party in parties
    )


def test_rebooking_keeps_parties_together_and_gives_remaining_seats_to_smaller_party(
    spark, tmp_path
):
    noon = parse_ts("2015-02-01 12:00")
    source = write_source(
        tmp_path,
        flights=[
            make_flight(1, departure_ts=noon, cancelled=1),
            make_flight(2, departure_ts=noon),
            make_flight(3, departure_ts=noon + timedelta(hours=1), seats=5),
            make_flight(4, departure_ts=noon + timedelta(hours=48), seats=4),
            make_flight(5, departure_ts=noon + timedelta(hours=48, microseconds=1)),
        ],
        bookings=[
            make_booking(1, pax=4),
            make_booking(2, pax=3),
            make_booking(3, pax=1),
            make_booking(4, flight_id=3),
        ],
    )
    rebookings_df = network.rebook_parties(spark, source).select(
        "booking_id", "new_flight_id"
    )
    assert dict(rebookings_df.collect()) == {1: 4, 2: 3, 3: None}
