"""Refreshes that stop at a failed check, over a few made-up extract rows with known answers."""

import datetime as dt
from decimal import Decimal

from builders import batch, passenger, write_raw
from replay import Replay, read_raw

from compare import rows
from contrail import jobs
from contrail.plans.history import ticket_sales_entries
from contrail.sources.extracts import read_extracts

DAY = dt.date(2025, 5, 2)


def reference_rows(at):
    return {
        "country": [{"country_code": "XX", "country_name": "Testland", "extracted_at": at}],
        "city": [{"city_code": c, "city_name": c, "country_code": "XX", "extracted_at": at} for c in ("AAA", "BBB")],
        "airport": [
            {"iata_code": a, "airport_name": a, "city_code": c, "timezone": "UTC", "extracted_at": at}
            for a, c in (("AAX", "AAA"), ("BBX", "BBB"))
        ],
        "airline": [
            {"iata_code": "ZZ", "airline_name": "Zed", "country_code": "XX", "is_active": True, "extracted_at": at}
        ],
        "aircraft": [
            {"tail_number": "T-1", "model": "M", "total_seats": 9, "economy_seats": 8, "business_seats": 1,
             "airline_code": "ZZ", "extracted_at": at}
        ],
        "route": [
            {"route_code": "R1", "origin_airport": "AAX", "destination_airport": "BBX", "distance_km": 5,
             "extracted_at": at}
        ],
        "service": [
            {"service_code": "BAG", "service_name": "Bag", "category": "BAGGAGE", "base_price": Decimal("1.00"),
             "extracted_at": at}
        ],
        "passenger": [passenger("P1", "a@x", at)],
    }


def flight(number, at):
    departure = dt.datetime(2025, 5, 2, 10, tzinfo=dt.timezone.utc)
    return {
        "flight_number": number, "scheduled_date": DAY, "airline_code": "ZZ", "route_code": "R1",
        "tail_number": "T-1", "departure_time": departure, "arrival_time": departure + dt.timedelta(hours=1),
        "status": "SCHEDULED", "delay_minutes": 0, "extracted_at": at,
    }


def booking(ref, number, at):
    return {
        "booking_ref": ref, "passenger_passport": "P1", "flight_number": number, "scheduled_date": DAY,
        "booked_at": at, "total_amount": Decimal("1.00"), "currency": "EUR", "payment_status": "PAID",
        "payment_method": "CARD", "extracted_at": at,
    }


def ticket(number, ref, price, at, status="ISSUED"):
    return {
        "ticket_number": number, "booking_ref": ref, "seat_number": "1A", "cabin_class": "ECONOMY",
        "fare_basis": None, "price": Decimal(price), "baggage_kg": 0, "ticket_status": status, "extracted_at": at,
    }


def line(number, at):
    return {
        "ticket_number": number, "service_code": "BAG", "quantity": 1, "price_paid": Decimal("1.00"),
        "extracted_at": at,
    }


def test_failed_checks_stop_a_refresh_until_the_rows_fit(spark, tmp_path):
    b = [batch(k) for k in range(6)]
    folder = write_raw(
        str(tmp_path),
        reference_rows(b[0])
        | {
            # F1 earns too much for its column until one of its tickets is cancelled.
            "flight": [flight("F1", b[0]), flight("F2", b[1])],
            "booking": [booking("B00001", "F1", b[0]), booking("B00002", "F2", b[4])],
            "ticket": [
                ticket("T1", "B00001", "99999999.99", b[0]),
                ticket("T2", "B00001", "1.00", b[0]),
                ticket("T2", "B00001", "1.00", b[2], "CANCELLED"),
                ticket("T9", "B00002", "5.00", b[4]),
                ticket("T1", "B00001", "7.00", b[5]),
            ],
            # T9 is sold a batch after its line arrives; the line of T2 waits with it.
            "ticket_service": [line("T1", b[0]), line("T2", b[3]), line("T9", b[3])],
        },
    )
    replay = Replay(read_raw(folder)).run()
    assert all(replay.verdicts.values())

    growth = jobs.daily_warehouse_refresh(spark, folder).collect()
    assert rows(growth) == rows(replay.growth)
    added = {}
    for r in sorted(growth, key=lambda r: r.extracted_at):
        added.setdefault(r.table_name, []).append(r.rows_added)
    assert len(added) == 13
    assert added["fact_ticket_sales"] == [2, 0, 0, 0, 1, 0]
    assert added["fact_flight_performance"] == [0, 0, 2, 0, 0, 0]
    assert added["bridge_ticket_service"] == [0, 0, 1, 0, 2, 0]
    assert added["fact_ticket_service"] == [0, 0, 1, 0, 2, 0]

    flights = jobs.fact_flight_performance_daily(spark, folder).collect()
    assert {(r.flight_number, r.tickets_sold, r.total_revenue) for r in flights} == {
        ("F1", 1, Decimal("99999999.99")),
        ("F2", 0, Decimal("0.00")),
    }


def test_times_of_ticket_sales_read_no_other_values(spark, tmp_path):
    extracts = read_extracts(spark, write_raw(str(tmp_path), {}))

    def plan(**asked):
        return ticket_sales_entries(extracts, **asked)._jdf.queryExecution().executedPlan().toString()

    for column in ("cabin_class", "price", "payment_method"):
        assert column in plan()
        assert column not in plan(values=())
