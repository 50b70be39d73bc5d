"""Warehouse semantics on small made-up stored tables.

All names, passports and emails below are invented for the tests.
"""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from contrail.functions.calendar import calendar_columns
from contrail.operators.keys import assign_surrogate_keys
from contrail.plans import source_load as sl
from contrail.plans import warehouse_reports as wr
from contrail.plans.warehouse import LOADS, LoadRejected, WarehouseStore, current_passenger_keys
from contrail.specs import SPECS, TABLE_NAMES

T0 = dt.datetime(2025, 3, 1, 2, 0)


def stored(spark, table, rows):
    spec = SPECS[table]
    cols = spec.stored_names + [sl.LOADED_AT]
    full = []
    for r in rows:
        r = dict(r)
        r.setdefault("first_seats", 0)
        r.setdefault("created_at", T0)
        r.setdefault(sl.LOADED_AT, T0)
        full.append(tuple(r.get(c) for c in cols))
    return spark.createDataFrame(full, sl.stored_schema(spec))


def base_source(spark, tickets=(), bookings=(), flights=(), passengers=(), lines=()):
    d = dt.date(2025, 5, 2)
    dep = dt.datetime(2025, 5, 2, 10, 0)
    src = {
        "country": [{"country_code": "XA", "country_name": "Testland"}],
        "city": [{"city_code": "AAA", "city_name": "Alpha", "country_code": "XA"},
                 {"city_code": "BBB", "city_name": "Beta", "country_code": "XA"}],
        "airport": [{"iata_code": "AAX", "airport_name": "Alpha Field", "city_code": "AAA", "timezone": "UTC"},
                    {"iata_code": "BBX", "airport_name": "Beta Field", "city_code": "BBB", "timezone": "UTC"}],
        "airline": [{"iata_code": "ZZ", "airline_name": "Zed Air", "country_code": "XA", "is_active": True}],
        "aircraft": [{"tail_number": "T-1", "model": "M1", "total_seats": 100, "economy_seats": 90,
                      "business_seats": 10, "airline_code": "ZZ"}],
        "route": [{"route_code": "AAX-BBX", "origin_airport": "AAX", "destination_airport": "BBX",
                   "distance_km": 500}],
        "service": [{"service_code": "BAG", "service_name": "Bag", "category": "BAGGAGE",
                     "base_price": Decimal("10.00")}],
        "flight": [{"flight_number": f, "scheduled_date": d, "airline_code": "ZZ", "route_code": "AAX-BBX",
                    "tail_number": "T-1", "departure_time": dep, "arrival_time": dep + dt.timedelta(hours=2),
                    "status": "ARRIVED", "delay_minutes": 0} for f in flights],
        "passenger": [{"passport_number": p, "first_name": "Ann", "last_name": "Example",
                       "date_of_birth": dt.date(1990, 1, 1), "nationality": "XA", "email": e, "phone": None}
                      for p, e in passengers],
        "booking": [{"booking_ref": b, "passenger_passport": p, "flight_number": f, "scheduled_date": d,
                     "booked_at": dep - dt.timedelta(days=3), "total_amount": Decimal("0.00"),
                     "currency": "EUR", "payment_status": "PAID", "payment_method": "CARD"}
                    for b, p, f in bookings],
        "ticket": [{"ticket_number": t, "booking_ref": b, "seat_number": "1A", "cabin_class": "ECONOMY",
                    "fare_basis": None, "price": Decimal(price), "baggage_kg": 0, "ticket_status": status}
                   for t, b, price, status in tickets],
        "ticket_service": [{"ticket_number": t, "service_code": "BAG", "quantity": 1,
                            "price_paid": Decimal("10.00")} for t in lines],
    }
    return {t: stored(spark, t, src[t]) for t in TABLE_NAMES}


def test_calendar_friday_to_monday(spark):
    days = [dt.date(2026, 5, 1) + dt.timedelta(days=i) for i in range(4)]
    df = spark.createDataFrame([(d,) for d in days], "d date").select(*calendar_columns(F.col("d")))
    rows = sorted(df.collect(), key=lambda r: r.full_date)
    assert [r.day_of_week for r in rows] == [5, 6, 0, 1]
    assert [r.is_weekend for r in rows] == [False, True, True, False]
    assert [r.day_name for r in rows] == ["Friday   ", "Saturday ", "Sunday   ", "Monday   "]
    assert all(len(r.month_name) == 9 for r in rows) and rows[0].month_name == "May      "
    assert rows[0].time_id == 20260501 and rows[0].quarter == 2 and rows[0].year == 2026


@pytest.mark.parametrize("parts", [1, 3, 7])
def test_surrogate_keys_do_not_depend_on_partitioning(spark, parts):
    codes = [f"K{i:03d}" for i in range(50)]
    df = spark.createDataFrame([(c,) for c in reversed(codes)], "code string").repartition(parts)
    keyed = assign_surrogate_keys(df, "k", ["code"], base=100).collect()
    assert {r.code: r.k for r in keyed} == {c: 101 + i for i, c in enumerate(codes)}


def test_flight_totals_empty_and_cancelled_flights(spark, tmp_path):
    src = base_source(
        spark,
        flights=["F1", "F2", "F3"],
        passengers=[("P1", "p1@example.test")],
        bookings=[("B00001", "P1", "F2"), ("B00002", "P1", "F3")],
        tickets=[("T1", "B00001", "100.00", "CANCELLED"), ("T2", "B00002", "50.50", "USED"),
                 ("T3", "B00002", "49.50", "ISSUED")],
    )
    wh = WarehouseStore(spark, str(tmp_path))
    wh.refresh(src, "2025-05-03")
    perf = {r.flight_number: (r.tickets_sold, r.total_revenue) for r in wh.table("fact_flight_performance").collect()}
    assert perf == {"F1": (0, Decimal("0.00")), "F2": (0, Decimal("0.00")), "F3": (2, Decimal("100.00"))}
    # The cancelled ticket is in the sales fact but not in live revenue.
    sales = wh.table("fact_ticket_sales")
    assert sales.count() == 3
    monthly = wr.monthly_revenue(sales, wh.table("dim_time")).collect()
    assert [(r.tickets_sold, r.total_revenue) for r in monthly] == [(2, Decimal("100.00"))]


def test_flight_total_overflow_is_rejected(spark, tmp_path):
    src = base_source(
        spark,
        flights=["F1"],
        passengers=[("P1", "p1@example.test")],
        bookings=[("B00001", "P1", "F1")],
        tickets=[("T1", "B00001", "60000000.00", "USED"), ("T2", "B00001", "60000000.00", "USED")],
    )
    wh = WarehouseStore(spark, str(tmp_path))
    with pytest.raises(LoadRejected):
        wh.refresh(src, "2025-05-03")
    assert wh.table("fact_flight_performance").count() == 0
    assert wh.table("bridge_ticket_service").count() == 0


def test_bridge_fails_when_a_ticket_is_missing_from_the_fact(spark, tmp_path):
    src = base_source(
        spark,
        flights=["F1"],
        passengers=[("P1", "p1@example.test")],
        bookings=[("B00001", "P1", "F1")],
        tickets=[("T1", "B00001", "10.00", "USED"), ("T9", "NOSUCH", "10.00", "USED")],
        lines=["T1", "T9"],
    )
    wh = WarehouseStore(spark, str(tmp_path))
    with pytest.raises(LoadRejected, match="bridge_ticket_service"):
        wh.refresh(src, "2025-05-03")
    assert wh.table("fact_ticket_sales").count() == 1
    assert wh.table("bridge_ticket_service").count() == 0
    assert wh.table("fact_ticket_service").count() == 0


def test_second_passenger_version_and_frozen_rows(spark, tmp_path):
    common = dict(flights=["F1"], bookings=[("B00001", "P1", "F1")])
    first = base_source(spark, passengers=[("P1", "old@example.test")],
                        tickets=[("T1", "B00001", "10.00", "ISSUED")], lines=["T1"], **common)
    wh = WarehouseStore(spark, str(tmp_path))
    wh.refresh(first, "2025-05-01")
    second = base_source(spark, passengers=[("P1", "new@example.test")],
                         tickets=[("T1", "B00001", "10.00", "CANCELLED"), ("T2", "B00001", "20.00", "ISSUED")],
                         lines=["T1", "T2"], **common)
    wh.refresh(second, "2025-05-02")
    wh.refresh(second, "2025-05-02")  # a rerun adds nothing
    dims = sorted((r.passenger_key, r.email, str(r.valid_from)) for r in wh.table("dim_passenger").collect())
    assert dims == [(1, "old@example.test", "2025-05-01"), (2, "new@example.test", "2025-05-02")]
    sales = {r.ticket_number: (r.passenger_key, r.ticket_status) for r in wh.table("fact_ticket_sales").collect()}
    assert sales == {"T1": (1, "ISSUED"), "T2": (2, "ISSUED")}
    lines = {r.ticket_number: r.passenger_key for r in wh.table("fact_ticket_service").collect()}
    assert lines == {"T1": 1, "T2": 2}
    assert wh.table("fact_ticket_sales").count() == 2


def test_reset_empties_tables_and_keys_restart(spark, tmp_path):
    src = base_source(spark, flights=["F1"], passengers=[("P1", "p1@example.test")],
                      bookings=[("B00001", "P1", "F1")], tickets=[("T1", "B00001", "10.00", "USED")])
    wh = WarehouseStore(spark, str(tmp_path))
    wh.refresh(src, "2025-05-03")
    assert wh.table("fact_ticket_sales").count() == 1
    wh.reset()
    assert all(wh.table(t).count() == 0 for t in ("dim_country", "fact_ticket_sales", "bridge_ticket_service"))
    assert wh.table("dim_country").schema == wh.tables()["dim_country"].schema
    wh.refresh(src, "2025-05-03")
    assert [r.country_key for r in wh.table("dim_country").collect()] == [1]


def test_late_parents_bring_their_rows_in(spark, tmp_path):
    """A ticket waits for its booking, a booking's ticket for its flight, a line for its service's ticket."""
    early = dict(flights=["F1"], passengers=[("P1", "p1@example.test")])
    tickets = [("T1", "B00001", "10.00", "ISSUED"), ("T2", "B00002", "20.00", "ISSUED")]
    first = base_source(spark, bookings=[("B00001", "P1", "F2")], tickets=tickets, **early)
    wh = WarehouseStore(spark, str(tmp_path))
    added = wh.refresh(first, "2025-05-01")
    assert added["fact_ticket_sales"] == 0 and added["fact_flight_performance"] == 1

    bookings = [("B00001", "P1", "F2"), ("B00002", "P1", "F1")]
    later = base_source(spark, bookings=bookings, passengers=early["passengers"], flights=["F1", "F2"])
    # The source need not send the tickets again.
    assert wh.refresh(later, "2025-05-02")["fact_ticket_sales"] == 2
    assert sorted(r.ticket_number for r in wh.table("fact_ticket_sales").collect()) == ["T1", "T2"]


def test_a_refresh_without_news_reads_no_tickets(spark, tmp_path):
    src = base_source(spark, flights=["F1"], passengers=[("P1", "p1@example.test")],
                      bookings=[("B00001", "P1", "F1")], tickets=[("T1", "B00001", "10.00", "USED")], lines=["T1"])
    wh = WarehouseStore(spark, str(tmp_path))
    wh.refresh(src, "2025-05-03")
    fail = F.when(F.col(sl.LOADED_AT) == F.lit(T0), F.raise_error(F.lit("read"))).otherwise(F.col("booking_ref"))
    unread = src | {"ticket": src["ticket"].withColumn("booking_ref", fail.cast("string"))}
    for name in ("fact_flight_performance", "fact_ticket_service"):
        load = next(x for x in LOADS if x.name == name)
        assert wh.load_table(load, unread, "2025-05-04") == 0


def test_bookings_of_a_very_frequent_passenger_are_split(spark):
    """Made-up bookings, nearly all of one passenger: the join deals them out to several tasks."""
    small = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    }
    before = {k: spark.conf.get(k, None) for k in small}
    for k, v in small.items():
        spark.conf.set(k, v)
    try:
        passport = F.when(F.col("id") % 10 < 9, "P0").otherwise(F.concat(F.lit("P"), F.col("id")))
        bookings = spark.range(0, 60_000, 1, 8).select(passport.alias("passport_number"), F.sha2(F.col("id").cast("string"), 256))
        keys = spark.range(60_000).selectExpr("concat('P', id) passport_number", "id passenger_key", "true is_current")
        joined = bookings.join(current_passenger_keys(keys), "passport_number")
        joined.collect()
        assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
