"""Airport connections of made-up route networks against a search from every airport."""

import random

import pytest

from compare import rows
from contrail.plans.connections import airport_connections


def searched(routes):
    for start in {o for o, _, _ in routes}:
        ways, flights, seen = {start: 0}, 0, {start}
        while ways:
            flights += 1
            onward = {}
            for o, d, km in routes:
                if o in ways and d not in seen:
                    onward[d] = min(onward.get(d, 10**9), ways[o] + km)
            seen |= set(onward)
            yield from ((start, d, flights, km) for d, km in onward.items())
            ways = onward


@pytest.mark.parametrize("airports, legs", [(12, 18), (12, 60), (2, 1), (1, 0)])
def test_fewest_flights_then_shortest(spark, airports, legs):
    rnd = random.Random(legs)
    pairs = [(f"A{i}", f"A{j}") for i in range(airports) for j in range(airports) if i != j]
    routes = [(*p, rnd.randint(100, 30000)) for p in rnd.sample(pairs, legs)]
    df = spark.createDataFrame(routes, "origin_airport string, destination_airport string, distance_km smallint")
    assert rows(airport_connections(df).collect()) == rows(searched(routes))


def test_a_chain_of_any_length(spark):
    routes = [(f"A{i:02}", f"A{i + 1:02}", 10) for i in range(12)]
    df = spark.createDataFrame(routes, "origin_airport string, destination_airport string, distance_km smallint")
    found = {(r.origin_airport, r.destination_airport): (r.flights, r.distance_km) for r in airport_connections(df).collect()}
    assert len(found) == 78 and found["A00", "A12"] == (12, 120)
