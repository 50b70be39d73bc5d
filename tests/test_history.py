"""Jobs over the batch history against a batch-after-batch replay."""

import pytest

from contrail import jobs
from compare import rows
from replay import Replay, key_text, read_raw


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


@pytest.fixture(scope="module")
def replay(folder):
    return Replay(read_raw(folder)).run()


def test_batch_verdicts(spark, folder, replay):
    got = rows(jobs.load_source_batch(spark, folder).collect())
    assert got == rows(replay.verdicts.items())


def test_stored_passengers_keep_first_load_time(spark, folder, replay):
    got = rows(jobs.load_passenger(spark, folder).collect())
    want = rows(
        tuple(r[c] for c in ("passport_number", "first_name", "last_name", "date_of_birth",
                             "nationality", "email", "phone")) + (replay.created_at[k],)
        for k, r in replay.state["passenger"].items()
    )
    assert got == want


def test_stored_tickets(spark, folder, replay):
    got = rows(jobs.load_ticket(spark, folder).collect())
    want = rows(
        tuple(r[c] for c in ("ticket_number", "booking_ref", "seat_number", "cabin_class",
                             "fare_basis", "price", "baggage_kg", "ticket_status"))
        for r in replay.state["ticket"].values()
    )
    assert got == want


def test_source_load_audit(spark, folder, replay):
    got = rows(jobs.source_load_audit(spark, folder).collect())
    assert got == rows(replay.audit)


def test_rejected_batch_rows(spark, folder, replay):
    got = rows(jobs.rejected_batch_rows(spark, folder).collect())
    assert got == rows(replay.quarantine)


def test_passenger_versions_daily(spark, folder, replay):
    got = rows(jobs.passenger_versions_daily(spark, folder).collect())
    want = rows(
        (p, e, f, l, n, ph, vf, None, True)
        for (p, e), (f, l, n, ph, vf) in replay.passenger_pairs.items()
    )
    assert got == want


def test_incremental_ticket_sales(spark, folder, replay):
    got = rows(jobs.incremental_ticket_sales(spark, folder).collect())
    assert got == rows((k,) + v for k, v in replay.frozen.items())


def test_frozen_status_drift(spark, folder, replay):
    got = rows(jobs.frozen_status_drift(spark, folder).collect())
    current = {k[0]: r["ticket_status"] for k, r in replay.state["ticket"].items()}
    want = rows(
        (k, v[6], current[k], v[9]) for k, v in replay.frozen.items() if v[6] != current[k]
    )
    assert got == want


def test_key_text_writes_null_as_empty():
    assert key_text(["A", None, 3]) == "A||3"


def test_daily_warehouse_refresh_growth(spark, folder, replay):
    got = rows(jobs.daily_warehouse_refresh(spark, folder).collect())
    assert got == rows(replay.growth)


def test_flight_performance_daily(spark, folder, replay):
    got = rows(jobs.fact_flight_performance_daily(spark, folder).collect())
    assert got == rows((k[0], int(k[1].strftime("%Y%m%d"))) + v for k, v in replay.flights.items())
