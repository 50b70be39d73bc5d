"""Reports over a few made-up rows with known answers: a cancelled ticket and missing parents included."""

from decimal import Decimal

from contrail.plans import source_reports, warehouse_reports


def test_passenger_spend(spark):
    passenger = spark.createDataFrame(
        [("P1", "Ann", "Lee", "FR"), ("P2", "Bo", "Ek", "SE"), ("P3", "Cy", "Roe", "US")],
        "passport_number string, first_name string, last_name string, nationality string",
    )
    booking = spark.createDataFrame(
        [("B1", "P1"), ("B2", "P1"), ("B3", "P2"), ("B4", "unknown")], "booking_ref string, passenger_passport string"
    )
    ticket = spark.createDataFrame(
        [
            ("T1", "B1", Decimal("10.50"), "ISSUED"),
            ("T2", "B1", Decimal("20.00"), "USED"),
            ("T3", "B2", Decimal("5.25"), "BOARDED"),
            ("T4", "B2", Decimal("99.00"), "CANCELLED"),
            ("T5", "B3", Decimal("7.00"), "CANCELLED"),
            ("T6", "B4", Decimal("8.00"), "ISSUED"),
        ],
        "ticket_number string, booking_ref string, price decimal(10,2), ticket_status string",
    )
    found = source_reports.passenger_spend(passenger, booking, ticket).collect()
    assert [tuple(r) for r in found] == [("P1", "Ann", "Lee", "FR", 3, Decimal("35.75"))]


def test_delayed_flights(spark):
    flight = spark.createDataFrame(
        [
            ("F1", "R1", "AA", 15, "CANCELLED"),
            ("F2", "R1", "AA", 90, "ARRIVED"),
            ("F3", "R1", "AA", 0, "ARRIVED"),
            ("F4", "unknown", "AA", 30, "ARRIVED"),
            ("F5", "R1", "??", 30, "ARRIVED"),
        ],
        "flight_number string, route_code string, airline_code string, delay_minutes int, status string",
    ).selectExpr("*", "date'2025-05-01' AS scheduled_date")
    route = spark.createDataFrame([("R1",)], "route_code string")
    airline = spark.createDataFrame([("AA", "Air A")], "iata_code string, airline_name string")
    found = source_reports.delayed_flights(flight, route, airline).collect()
    assert [(r.flight_number, r.airline_name, r.delay_minutes, r.status) for r in found] == [
        ("F2", "Air A", 90, "ARRIVED"),
        ("F1", "Air A", 15, "CANCELLED"),
    ]


def test_route_cabin_revenue(spark):
    sales = spark.createDataFrame(
        [
            (1, "ECONOMY", Decimal("10.00"), "USED"),
            (1, "ECONOMY", Decimal("12.00"), "ISSUED"),
            (1, "FIRST", Decimal("90.00"), "ISSUED"),
            (1, "BUSINESS", Decimal("50.00"), "CANCELLED"),
            (2, "ECONOMY", Decimal("1.00"), "ISSUED"),
        ],
        "route_key bigint, cabin_class string, price decimal(10,2), ticket_status string",
    )
    route = spark.createDataFrame(
        [(1, "OSL-CDG", 11, 12), (2, "CDG-OSL", 12, 11)],
        "route_key bigint, route_code string, origin_airport_key bigint, destination_airport_key bigint",
    )
    airport = spark.createDataFrame([(11, 21), (12, 22)], "airport_key bigint, city_key bigint")
    city = spark.createDataFrame([(21, "Oslo"), (22, "Paris")], "city_key bigint, city_name string")
    found = warehouse_reports.route_cabin_revenue(sales, route, airport, city).collect()
    assert [tuple(r) for r in found] == [
        ("CDG-OSL", "Paris", "Oslo", "ECONOMY", 1, Decimal("1.00")),
        ("OSL-CDG", "Oslo", "Paris", "ECONOMY", 2, Decimal("22.00")),
        ("OSL-CDG", "Oslo", "Paris", "FIRST", 1, Decimal("90.00")),
    ]
