"""Jobs: each takes a Spark session and the folder of raw extract tables.

A job returns its result as a DataFrame.  Loading the source tables and
refreshing the warehouse happen once per session and folder (see
``contrail.plans.pipeline``); reports read the stored tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from contrail.operators import checks
from contrail.plans import arrivals, connections, corrections, history, refresh_history, restatements
from contrail.plans import source_reports as sr
from contrail.plans import warehouse_drift as drift
from contrail.plans import warehouse_reports as wr
from contrail.plans.pipeline import pipeline
from contrail.plans.warehouse import LOADS, SCHEMAS, LoadRejected, WarehouseStore
from contrail.session import new_work_path
from contrail.sources.extracts import BATCH
from contrail.specs import SOURCE_TABLES, SPECS


# -- source load ------------------------------------------------------------------

def load_source_batch(spark: SparkSession, extracts: str, report: bool = True) -> DataFrame:
    """Validate and upsert every extract batch; one row per batch with its verdict.

    With ``report``, prints the row count of each stored table (from the
    commit records) and the number of stored rows whose reference has no
    parent, which the load lets through.
    """
    p = pipeline(spark, extracts)
    if report:
        for t in SPECS:
            print(f"{t}: {p.source.row_count(t)} rows")
        orphans = checks.orphans(_stored(spark, extracts), SPECS)
        for r in orphans.groupBy("child_table", "reference").count().collect():
            print(f"{r.child_table}.{r.reference}: {r['count']} rows without a parent")
    return p.verdicts().select(BATCH, "accepted")


def stored_table(spark: SparkSession, extracts: str, table: str) -> DataFrame:
    """A stored source table after every accepted batch is applied."""
    return pipeline(spark, extracts).stored(table)


def load_country(spark, extracts):
    return stored_table(spark, extracts, "country")


def load_city(spark, extracts):
    return stored_table(spark, extracts, "city")


def load_airport(spark, extracts):
    return stored_table(spark, extracts, "airport")


def load_airline(spark, extracts):
    return stored_table(spark, extracts, "airline")


def load_aircraft(spark, extracts):
    return stored_table(spark, extracts, "aircraft")


def load_route(spark, extracts):
    return stored_table(spark, extracts, "route")


def load_flight(spark, extracts):
    return stored_table(spark, extracts, "flight")


def load_passenger(spark, extracts):
    return stored_table(spark, extracts, "passenger")


def load_booking(spark, extracts):
    return stored_table(spark, extracts, "booking")


def load_ticket(spark, extracts):
    return stored_table(spark, extracts, "ticket")


def load_service(spark, extracts):
    return stored_table(spark, extracts, "service")


def load_ticket_service(spark, extracts):
    return stored_table(spark, extracts, "ticket_service")


def _stored(spark, extracts) -> dict[str, DataFrame]:
    p = pipeline(spark, extracts)
    return {s.name: p.stored(s.name) for s in SOURCE_TABLES}


def table_row_counts(spark, extracts):
    return sr.table_row_counts(_stored(spark, extracts))


# -- reports on the source tables --------------------------------------------------

def route_revenue(spark, extracts):
    s = _stored(spark, extracts)
    return sr.route_revenue(s["ticket"], s["booking"], s["flight"], s["route"], s["airport"])


def passenger_spend(spark, extracts):
    s = _stored(spark, extracts)
    return sr.passenger_spend(s["passenger"], s["booking"], s["ticket"])


def delayed_flights(spark, extracts):
    s = _stored(spark, extracts)
    return sr.delayed_flights(s["flight"], s["route"], s["airline"])


def booking_total_mismatch(spark, extracts):
    s = _stored(spark, extracts)
    return sr.booking_total_mismatch(s["booking"], s["ticket"])


def double_booked_seats(spark, extracts):
    s = _stored(spark, extracts)
    return sr.double_booked_seats(s["ticket"], s["booking"], s["flight"])


def service_attach_rate(spark, extracts):
    s = _stored(spark, extracts)
    return sr.service_attach_rate(s["ticket"], s["ticket_service"])


def aircraft_utilisation(spark, extracts):
    s = _stored(spark, extracts)
    return sr.aircraft_utilisation(s["flight"], s["route"])


def booking_lead_time(spark, extracts):
    s = _stored(spark, extracts)
    return sr.booking_lead_time(s["booking"], s["flight"])


def airport_connections(spark, extracts):
    """For every pair of connected airports, the fewest flights and the shortest such way."""
    return connections.airport_connections(pipeline(spark, extracts).stored("route"))


# -- warehouse -----------------------------------------------------------------------

def _wh(spark, extracts) -> dict[str, DataFrame]:
    return pipeline(spark, extracts).warehouse.tables()


def refresh_warehouse(spark, extracts):
    """Build the warehouse once over the loaded state; rows per warehouse table."""
    return pipeline(spark, extracts).warehouse.row_counts()


def warehouse_table(spark, extracts, name: str) -> DataFrame:
    return _wh(spark, extracts)[name].select(*SCHEMAS[name].names)


def dim_country(spark, extracts):
    return warehouse_table(spark, extracts, "dim_country")


def dim_city(spark, extracts):
    return warehouse_table(spark, extracts, "dim_city")


def dim_airport(spark, extracts):
    return warehouse_table(spark, extracts, "dim_airport")


def dim_route(spark, extracts):
    return warehouse_table(spark, extracts, "dim_route")


def dim_airline(spark, extracts):
    return warehouse_table(spark, extracts, "dim_airline")


def dim_aircraft(spark, extracts):
    return warehouse_table(spark, extracts, "dim_aircraft")


def dim_time(spark, extracts):
    return warehouse_table(spark, extracts, "dim_time")


def dim_passenger(spark, extracts):
    return warehouse_table(spark, extracts, "dim_passenger")


def dim_service(spark, extracts):
    return warehouse_table(spark, extracts, "dim_service")


def fact_ticket_sales(spark, extracts):
    return warehouse_table(spark, extracts, "fact_ticket_sales")


def fact_flight_performance(spark, extracts):
    return warehouse_table(spark, extracts, "fact_flight_performance")


def bridge_ticket_service(spark, extracts):
    return warehouse_table(spark, extracts, "bridge_ticket_service")


def fact_ticket_service(spark, extracts):
    return warehouse_table(spark, extracts, "fact_ticket_service")


# -- reports on the warehouse -------------------------------------------------------

def monthly_revenue(spark, extracts):
    w = _wh(spark, extracts)
    return wr.monthly_revenue(w["fact_ticket_sales"], w["dim_time"])


def airline_revenue(spark, extracts):
    w = _wh(spark, extracts)
    return wr.airline_revenue(w["fact_ticket_sales"], w["dim_airline"], w["dim_country"])


def route_cabin_revenue(spark, extracts):
    w = _wh(spark, extracts)
    return wr.route_cabin_revenue(w["fact_ticket_sales"], w["dim_route"], w["dim_airport"], w["dim_city"])


def service_revenue_by_category(spark, extracts):
    w = _wh(spark, extracts)
    return wr.service_revenue_by_category(w["fact_ticket_service"], w["dim_service"], w["dim_time"])


def flight_load_factor(spark, extracts):
    w = _wh(spark, extracts)
    return wr.flight_load_factor(w["fact_flight_performance"], w["dim_aircraft"])


def airline_punctuality(spark, extracts):
    w = _wh(spark, extracts)
    return wr.airline_punctuality(w["fact_flight_performance"], w["dim_airline"], w["dim_time"])


def payment_revenue(spark, extracts):
    return wr.payment_revenue(_wh(spark, extracts)["fact_ticket_sales"])


def nationality_revenue(spark, extracts):
    w = _wh(spark, extracts)
    return wr.nationality_revenue(w["fact_ticket_sales"], w["dim_passenger"], w["dim_country"])


def weekday_revenue(spark, extracts):
    w = _wh(spark, extracts)
    return wr.weekday_revenue(w["fact_ticket_sales"], w["dim_time"])


def revenue_totals_reconciliation(spark, extracts):
    """Ticket and revenue totals of the six revenue outputs side by side."""
    return wr.revenue_totals(
        {
            "route_revenue": (route_revenue(spark, extracts), "tickets_sold", "total_revenue"),
            "passenger_spend": (passenger_spend(spark, extracts), "total_flights", "total_spent"),
            "monthly_revenue": (monthly_revenue(spark, extracts), "tickets_sold", "total_revenue"),
            "airline_revenue": (airline_revenue(spark, extracts), "tickets_sold", "total_revenue"),
            "route_cabin_revenue": (route_cabin_revenue(spark, extracts), "tickets_sold", "total_revenue"),
            "fact_flight_performance": (
                fact_flight_performance(spark, extracts),
                "tickets_sold",
                "total_revenue",
            ),
        }
    )


# -- checks on the raw extracts ----------------------------------------------------

def _raw(spark, extracts) -> dict[str, DataFrame]:
    return pipeline(spark, extracts).raw


def _per_batch_check(spark, extracts, rule_fn, label="column_name") -> DataFrame:
    raw = _raw(spark, extracts)
    return checks.union_all(
        [checks.count_per_batch(raw[s.name], s.name, rule_fn(s), label, BATCH) for s in SOURCE_TABLES]
    )


def check_not_null(spark, extracts):
    return _per_batch_check(spark, extracts, checks.not_null_violations)


def check_range(spark, extracts):
    return _per_batch_check(spark, extracts, checks.range_violations)


def check_type_limits(spark, extracts):
    return _per_batch_check(spark, extracts, checks.type_limit_violations)


def check_cross_column(spark, extracts):
    return _per_batch_check(spark, extracts, checks.cross_violations, label="rule")


def check_enum(spark, extracts):
    raw = _raw(spark, extracts)
    return checks.union_all([checks.enum_value_counts(raw[s.name], s) for s in SOURCE_TABLES])


def check_unique(spark, extracts):
    raw = _raw(spark, extracts)
    return checks.union_all([checks.duplicate_keys(raw[s.name], s, BATCH) for s in SOURCE_TABLES])


def check_foreign_key(spark, extracts):
    s = _stored(spark, extracts)
    return checks.orphans(s, SPECS)


# -- batch history -------------------------------------------------------------------

def _history_inputs(spark, extracts):
    p = pipeline(spark, extracts)
    return p.raw, p.verdicts()


def source_load_audit(spark, extracts):
    """Per accepted batch and table: rows that inserted, changed or repeated a key."""
    return history.load_audit(*_history_inputs(spark, extracts))


def rejected_batch_rows(spark, extracts):
    """Quarantine list: the rows that made each rejected batch fail, and their rules."""
    return history.quarantine(*_history_inputs(spark, extracts))


def passenger_versions_daily(spark, extracts):
    """Passenger dimension versions as a refresh after every accepted batch adds them."""
    return history.passenger_versions(*_history_inputs(spark, extracts))


def passenger_history(spark, extracts):
    """Every version of every passenger with its validity period, for look-ups at any past moment."""
    return arrivals.passenger_history(*_history_inputs(spark, extracts))


def extract_latency(spark, extracts):
    """Per table and month of the event, how long rows take to arrive in an accepted batch."""
    return arrivals.extract_latency(*_history_inputs(spark, extracts), _stored(spark, extracts))


def incremental_ticket_sales(spark, extracts):
    """Ticket sales fact as a refresh after every accepted batch appends and freezes it."""
    return history.frozen_ticket_sales(*_history_inputs(spark, extracts))


def fact_flight_performance_daily(spark, extracts):
    """Flight performance fact as a refresh after every accepted batch appends and freezes it."""
    return refresh_history.frozen_flight_performance(*_history_inputs(spark, extracts))


def reverted_statuses(spark, extracts):
    """Flights, bookings and tickets whose status fell back to one they had already left."""
    return restatements.reverted_statuses(*_history_inputs(spark, extracts))


def revenue_as_known(spark, extracts):
    """Revenue per flight month as it was known at the end of each month."""
    return restatements.revenue_as_known(*_history_inputs(spark, extracts))


def frozen_status_drift(spark, extracts):
    """Tickets whose frozen warehouse status differs from their stored status now."""
    frozen = incremental_ticket_sales(spark, extracts)
    return history.status_drift(frozen, pipeline(spark, extracts).stored("ticket"))


def resume_warehouse_refresh(spark, extracts, stop_after: int = 7):
    """A refresh stopped part-way, then run again, equals an uninterrupted one.

    The refresh stops after ``stop_after`` table loads, the next load writes
    its part but dies before committing it, and a second refresh resumes.
    Returns rows per warehouse table; keys written before the stop keep
    their values because loads only append keys not yet present.
    """
    p = pipeline(spark, extracts)
    source, date = p.source.tables(), p.source.refresh_date()
    wh = WarehouseStore(spark, new_work_path(spark, "contrail-resume"))
    wh.refresh(source, date, stop_after=stop_after)
    if stop_after < len(LOADS):
        wh.load_table(LOADS[stop_after], source, date, commit=False)
    wh.refresh(source, date)
    return wh.row_counts()


def warehouse_drift(spark, extracts):
    """Per warehouse column, rows in which a daily refreshed warehouse differs from one built now."""
    daily = refresh_history.frozen_warehouse(*_history_inputs(spark, extracts))
    return drift.warehouse_drift(daily, drift.by_natural_keys(pipeline(spark, extracts).warehouse.tables()))


def correct_warehouse(spark, extracts, stale_since: str = "2026-01-01"):
    """Correct a warehouse last refreshed before a day (UTC); rows per table and what became of them.

    In either version, a load that fails its checks leaves its own table and
    those after it empty.
    """
    p = pipeline(spark, extracts)
    cut = f"{stale_since} 00:00:00"
    stale = WarehouseStore(spark, new_work_path(spark, "contrail-correction"))
    try:
        stale.refresh(p.stored_before(cut), p.source.refresh_date(cut))
    except LoadRejected as failed:
        print(f"stale warehouse: {failed}")
    try:
        target = p.warehouse
    except LoadRejected as failed:
        print(f"warehouse: {failed}")
        target = WarehouseStore(spark, p.warehouse_root)
    return corrections.correct_warehouse(spark, stale, target.tables(), p.source.refresh_date())


def daily_warehouse_refresh(spark, extracts):
    """Rows each warehouse table gains per accepted batch when refreshed after every batch."""
    return refresh_history.daily_growth(*_history_inputs(spark, extracts))


def batch_rejection_summary(spark, extracts):
    """Per month of extract: batches accepted and rejected, and rows quarantined."""
    raw, verdicts = _history_inputs(spark, extracts)
    return history.rejection_summary(verdicts, history.quarantine(raw, verdicts))
