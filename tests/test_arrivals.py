"""Delays, passenger versions and double-booked seats over a few made-up rows with known answers."""

import datetime as dt

from builders import batch, passenger

from contrail.plans import arrivals, source_reports


def verdicts(spark, accepted, rejected=()):
    rows = [(b, True) for b in accepted] + [(b, False) for b in rejected]
    return spark.createDataFrame(rows, "extracted_at timestamp, accepted boolean")


def as_text(df):
    """Rows as text, so that the time zone of this process does not shift their instants."""
    return [tuple(r) for r in df.selectExpr(*(f"CAST({c} AS STRING) AS {c}" for c in df.columns)).collect()]


def test_passenger_history(spark):
    rows = [
        passenger("P1", "a@x", batch(0)),
        passenger("P1", "a@x", batch(1)),
        passenger("P1", "b@x", batch(2)),
        passenger("P1", "z@x", batch(3)),  # its batch is rejected
        passenger("P1", "a@x", batch(4)),
        passenger("P2", "c@x", batch(1)),
        passenger("P2", "c@x", batch(2), phone="1"),
    ]
    raw = spark.createDataFrame(
        rows,
        "passport_number string, first_name string, last_name string, date_of_birth date, nationality string,"
        " email string, phone string, extracted_at timestamp",
    )
    known = verdicts(spark, [batch(d) for d in (0, 1, 2, 4)], [batch(3)])
    found = arrivals.passenger_history({"passenger": raw}, known)
    periods = [(r[0], r[5], r[6], r[7][:10], r[8] and r[8][:10], r[9]) for r in as_text(found)]
    assert sorted(periods, key=str) == [
        ("P1", "a@x", None, "2025-01-01", "2025-01-03", "false"),
        ("P1", "a@x", None, "2025-01-05", None, "true"),
        ("P1", "b@x", None, "2025-01-03", "2025-01-05", "false"),
        ("P2", "c@x", "1", "2025-01-03", None, "true"),
        ("P2", "c@x", None, "2025-01-02", "2025-01-03", "false"),
    ]


def test_extract_latency(spark):
    hour = dt.timedelta(hours=1)
    # Forty bookings, each half an hour earlier than the last; the first extract comes too early for one.
    booked = [(f"B{k:02}", batch(9) - k * hour / 2) for k in range(40)] + [("B99", batch(9) + hour)]
    raw_booking = [(ref, b) for ref, _ in booked for b in (batch(9), batch(10))]
    raw = {
        "booking": spark.createDataFrame(raw_booking, "booking_ref string, extracted_at timestamp"),
        "ticket": spark.createDataFrame([("T1", batch(10))], "ticket_number string, extracted_at timestamp"),
        "ticket_service": spark.createDataFrame(
            [("T1", "BAG", batch(10)), ("T1", "MEAL", batch(11)), ("T2", "BAG", batch(10))],
            "ticket_number string, service_code string, extracted_at timestamp",
        ),
        "flight": spark.createDataFrame(
            [("F1", dt.date(2025, 1, 10), batch(9))],
            "flight_number string, scheduled_date date, extracted_at timestamp",
        ),
    }
    stored = {
        "booking": spark.createDataFrame(booked, "booking_ref string, booked_at timestamp"),
        "ticket": spark.createDataFrame([("T1", "B00"), ("T2", "none")], "ticket_number string, booking_ref string"),
        "flight": spark.createDataFrame(
            [("F1", dt.date(2025, 1, 10), batch(9) + hour)],
            "flight_number string, scheduled_date date, departure_time timestamp",
        ),
    }
    found = arrivals.extract_latency(raw, verdicts(spark, [batch(d) for d in (9, 10, 11)]), stored).collect()
    got = {r.table_name: tuple(r)[1:] for r in found}
    delays = sorted([k / 2 for k in range(40)] + [23.0])
    assert set(got) == {"booking", "ticket", "ticket_service"} and len(found) == 3
    assert got["booking"][:3] == (2025, 1, 41)
    assert abs(got["booking"][3] - sum(delays) / 41) < 1e-9
    assert got["booking"][4:] == (delays[38], 23.0)  # 39 of 41 are the first to reach 95 %
    assert got["ticket"] == (2025, 1, 1, 24.0, 24.0, 24.0)
    assert got["ticket_service"] == (2025, 1, 2, 36.0, 48.0, 48.0)


def test_double_booked_seats(spark):
    day = dt.date(2025, 5, 1)
    flight = spark.createDataFrame([("F1", day)], "flight_number string, scheduled_date date")
    booking = spark.createDataFrame(
        [("B1", "F1", day), ("B2", "F1", day), ("B3", "gone", day)],
        "booking_ref string, flight_number string, scheduled_date date",
    )
    ticket = spark.createDataFrame(
        [
            ("T3", "B1", "1A", "ISSUED"),
            ("T1", "B2", "1A", "USED"),
            ("T2", "B2", "1A", "CANCELLED"),
            ("T4", "B1", "1B", "ISSUED"),
            ("T5", "B2", "1b", "ISSUED"),
            ("T6", "B3", "2A", "ISSUED"),
            ("T7", "B3", "2A", "ISSUED"),
        ],
        "ticket_number string, booking_ref string, seat_number string, ticket_status string",
    )
    found = source_reports.double_booked_seats(ticket, booking, flight).collect()
    assert [tuple(r) for r in found] == [("F1", day, "1A", 2, "T1,T3")]
