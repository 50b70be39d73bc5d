"""The warehouse as it grows when it is refreshed after every accepted batch.

A refresh loads thirteen tables in order and stops at the first whose new rows
fail their checks; that table and those after it then gain nothing until a later
refresh.  Two loads can fail: flight totals may not fit their columns, and
service lines may lack their ticket.  Which refreshes get past a load is kept
as a calendar with one row per accepted batch, so no batch is replayed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.functions.calendar import calendar_columns, date_key
from contrail.plans import source_load as sl
from contrail.plans.history import (
    FROM,
    TO,
    accepted_rows,
    available_flights,
    available_from,
    dimension_availability,
    first_seen,
    overlap,
    passenger_versions,
    ticket_sales_entries,
    versions,
)
from contrail.plans.source_reports import FLIGHT_KEY
from contrail.sources.extracts import BATCH
from contrail.specs import CANCELLED, MONEY_LIMIT

MOST_TICKETS = 32767
LINE_KEY = ["ticket_number", "service_code"]


def _never() -> Column:
    return F.to_timestamp(F.lit(sl.FAR_FUTURE))


def _calendar(batches: DataFrame, stopped: Column) -> DataFrame:
    """(``at``, ``opens``): for every batch, the first from it on whose refresh is not stopped."""
    onwards = Window.orderBy("at").rowsBetween(0, Window.unboundedFollowing)
    return batches.select("at", F.first(F.when(~stopped, F.col("at")), ignorenulls=True).over(onwards).alias("opens"))


def _entered(states: DataFrame, key: list[str], calendar: DataFrame) -> DataFrame:
    """The state in which each key enters: its first that an open refresh meets."""
    values = [c for c in states.columns if c not in key]
    return (
        states.join(F.broadcast(calendar), F.col("lo") == F.col("at"))
        .where(F.col("opens") < F.col("hi"))
        .groupBy(*key)
        .agg(F.min(F.struct(F.col("opens").alias("first_loaded_at"), *values)).alias("v"))
        .select(*key, "v.*")
    )


def _live_totals(acc: dict[str, DataFrame]) -> DataFrame:
    """Live tickets and revenue of every flight over ``[s_lo, s_hi)``, from zero on.

    Changes are summed per flight and batch first, so a window holds at most
    one row per batch however many tickets a flight sells.
    """
    ticket = versions(acc["ticket"], ["ticket_number"]).where(F.col("ticket_status") != CANCELLED)
    booking = versions(acc["booking"], ["booking_ref"]).select(
        "booking_ref", *FLIGHT_KEY, F.col(FROM).alias("b_lo"), F.col(TO).alias("b_hi")
    )
    ticket = ticket.select("booking_ref", "price", F.col(FROM).alias("lo"), F.col(TO).alias("hi"))
    sold = overlap(ticket.join(booking, "booking_ref"), "lo", "hi", "b_lo", "b_hi")

    def change(at: str, sign: int) -> Column:
        revenue = (F.col("price") * sign).cast("decimal(24,2)")
        return F.struct(F.col(at).alias("at"), F.lit(sign).alias("tickets"), revenue.alias("revenue"))

    changes = sold.select(*FLIGHT_KEY, F.explode(F.array(change("lo", 1), change("hi", -1))).alias("c"))
    stored = acc["flight"].select(
        *FLIGHT_KEY, F.col(BATCH).alias("at"), F.lit(0).alias("tickets"), F.lit(0).cast("decimal(24,2)").alias("revenue")
    )
    per_batch = (
        changes.select(*FLIGHT_KEY, "c.*")
        .unionByName(stored)
        .groupBy(*FLIGHT_KEY, "at")
        .agg(F.sum("tickets").alias("tickets"), F.sum("revenue").alias("revenue"))
    )
    w = Window.partitionBy(*FLIGHT_KEY).orderBy("at")
    return per_batch.select(
        *FLIGHT_KEY,
        F.col("at").alias("s_lo"),
        F.coalesce(F.lead("at").over(w), _never()).alias("s_hi"),
        F.sum("tickets").over(w).alias("tickets"),
        F.sum("revenue").over(w).alias("revenue"),
    )


def _flight_loads(acc: dict[str, DataFrame], verdicts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Flights as they enter, and the calendar of refreshes whose flight totals fit.

    A flight that is about to enter with totals too large stops the load for as
    long as they stay so.  Every step finds the earliest such flight left and
    looks only at flights that are ever too large; usually there is none.
    """
    states = overlap(available_flights(acc).join(_live_totals(acc), FLIGHT_KEY), "lo", "hi", "s_lo", "s_hi")
    states = states.checkpoint(eager=True)
    too_large = (F.col("tickets") > MOST_TICKETS) | (F.col("revenue") > F.lit(MONEY_LIMIT).cast("decimal(10,2)"))
    suspects = states.join(states.where(too_large).select(*FLIGHT_KEY).distinct(), FLIGHT_KEY, "left_semi")
    suspects = suspects.checkpoint(eager=True)
    batches = verdicts.where("accepted").select(F.col(BATCH).alias("at"))
    stopped = F.lit(False)
    while True:
        calendar = _calendar(batches, stopped)
        failing = _entered(suspects, FLIGHT_KEY, calendar).where(too_large)
        first = (
            failing.groupBy("first_loaded_at")
            .agg(F.max("hi").alias("until"))
            .orderBy("first_loaded_at")
            .select(sl.ts_text(F.col("first_loaded_at")), sl.ts_text(F.col("until")))
            .first()
        )
        if first is None:
            return _entered(states, FLIGHT_KEY, calendar), calendar
        stopped = stopped | ((F.col("at") >= sl.ts_lit(first[0])) & (F.col("at") < sl.ts_lit(first[1])))


def frozen_flight_performance(raw: dict[str, DataFrame], verdicts: DataFrame) -> DataFrame:
    """Flight performance rows as a refresh after every accepted batch appends and freezes them."""
    flights, _ = _flight_loads(accepted_rows(raw, verdicts), verdicts)
    return flights.select(
        "flight_number",
        date_key(F.col("scheduled_date")).alias("time_id"),
        "route_code",
        "airline_code",
        "tail_number",
        "status",
        F.col("delay_minutes").cast("smallint").alias("delay_minutes"),
        F.col("tickets").cast("smallint").alias("tickets_sold"),
        F.col("revenue").cast("decimal(10,2)").alias("total_revenue"),
        "first_loaded_at",
    )


def _service_line_loads(
    acc: dict[str, DataFrame], sales: DataFrame, flight_calendar: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """When each service line enters the bridge, and when the service fact.

    The bridge load fails while any line of a known service waits for its
    ticket's sales row, whichever line that is.
    """
    known = first_seen(acc["service"], "service_code", "service_first")
    lines = (
        acc["ticket_service"].groupBy(*LINE_KEY).agg(F.min(BATCH).alias("line_first"))
        .join(known, "service_code")
        .select(*LINE_KEY, F.greatest("line_first", "service_first").alias("ready"))
        .checkpoint(eager=True)  # read several times
    )
    sold = sales.select("ticket_number", F.col("first_loaded_at").alias("sold"))
    waits = (
        lines.join(sold, "ticket_number", "left")
        .groupBy(F.col("ready").alias("at"))
        .agg(F.max(F.coalesce("sold", _never())).alias("until"))
    )
    so_far = Window.orderBy("at")
    batches = flight_calendar.join(waits, "at", "left").withColumn("until", F.max("until").over(so_far))
    stopped = ~F.col("opens").eqNullSafe(F.col("at")) | F.coalesce(F.col("until") > F.col("at"), F.lit(False))
    calendar = _calendar(batches.select("at", stopped.alias("stopped")), F.col("stopped")).checkpoint(eager=True)

    bridge = _entered(
        lines.select(*LINE_KEY, F.col("ready").alias("lo"), _never().alias("hi")), LINE_KEY, calendar
    ).select(*LINE_KEY, "first_loaded_at")

    ticket = versions(acc["ticket"], ["ticket_number"]).select(
        "ticket_number", "booking_ref", F.col(FROM).alias("lo"), F.col(TO).alias("hi")
    )
    booking = versions(acc["booking"], ["booking_ref"]).select(
        "booking_ref", "passenger_passport", *FLIGHT_KEY, F.col(FROM).alias("b_lo"), F.col(TO).alias("b_hi")
    )
    flight = acc["flight"].groupBy(*FLIGHT_KEY).agg(F.min(BATCH).alias("f_first"))
    passenger = first_seen(acc["passenger"], "passport_number", "p_first")
    # Only tickets with a line in the bridge are followed up to flight and passenger.
    ticket = ticket.join(bridge.select("ticket_number"), "ticket_number", "left_semi")
    resolved = overlap(ticket.join(booking, "booking_ref"), "lo", "hi", "b_lo", "b_hi")
    resolved = resolved.join(flight, FLIGHT_KEY).withColumn("lo", F.greatest("lo", "f_first"))
    resolved = available_from(
        resolved, "lo", "hi", passenger.withColumnRenamed("passport_number", "passenger_passport"),
        "passenger_passport", "p_first",
    )
    booked = ["scheduled_date", "passenger_passport"]
    states = bridge.join(resolved.select("ticket_number", *booked, "lo", "hi"), "ticket_number").select(
        *LINE_KEY, F.greatest("lo", "first_loaded_at").alias("lo"), "hi", *booked
    )
    return bridge, _entered(states, LINE_KEY, calendar)


def daily_growth(raw: dict[str, DataFrame], verdicts: DataFrame) -> DataFrame:
    """Rows each of the thirteen warehouse tables gains per accepted batch, zeros included."""
    acc = accepted_rows(raw, verdicts)
    dims = dimension_availability(acc)
    sales = ticket_sales_entries(acc, values=()).select("ticket_number", F.col("v.lo").alias("first_loaded_at"))
    sales = sales.checkpoint(eager=True)
    flights, flight_calendar = _flight_loads(acc, verdicts)
    bridge, service_sales = _service_line_loads(acc, sales, flight_calendar)
    entries = {
        "dim_country": (dims["country"], "country_first"),
        "dim_city": (dims["city"], "city_first"),
        "dim_airport": (dims["airport"], "airport_first"),
        "dim_route": (dims["route"], "route_first"),
        "dim_airline": (dims["airline"], "airline_first"),
        "dim_aircraft": (dims["aircraft"], "aircraft_first"),
        "dim_time": (first_seen(acc["flight"], "scheduled_date", "date_first"), "date_first"),
        "dim_passenger": (acc["passenger"].groupBy("passport_number", "email").agg(F.min(BATCH).alias("at")), "at"),
        "dim_service": (first_seen(acc["service"], "service_code", "service_first"), "service_first"),
        "fact_ticket_sales": (sales, "first_loaded_at"),
        "fact_flight_performance": (flights, "first_loaded_at"),
        "bridge_ticket_service": (bridge, "first_loaded_at"),
        "fact_ticket_service": (service_sales, "first_loaded_at"),
    }
    added = reduce(
        DataFrame.unionByName,
        (
            df.groupBy(F.col(at).alias(BATCH)).agg(F.count(F.lit(1)).alias("added")).withColumn("table_name", F.lit(name))
            for name, (df, at) in entries.items()
        ),
    )
    refreshes = verdicts.where("accepted").select(BATCH, F.explode(F.array(*map(F.lit, entries))).alias("table_name"))
    return refreshes.join(added, [BATCH, "table_name"], "left").select(
        BATCH, "table_name", F.coalesce("added", F.lit(0)).alias("rows_added")
    )


def frozen_warehouse(raw: dict[str, DataFrame], verdicts: DataFrame) -> dict[str, DataFrame]:
    """All warehouse rows as refreshes after every accepted batch leave them.

    Surrogate keys are replaced by the natural keys they stand for, see ``warehouse_drift``.
    """
    acc = accepted_rows(raw, verdicts)
    first = dimension_availability(acc) | {"service": first_seen(acc["service"], "service_code", "service_first")}

    def entered(table: str, **columns: str) -> DataFrame:
        """Rows of a reference table as they are when they enter, under the names of the warehouse."""
        key, at = first[table].columns
        state = versions(acc[table], [key]).join(first[table], key)
        state = state.where((F.col(FROM) <= F.col(at)) & (F.col(at) < F.col(TO)))
        return state.select(*(F.col(source).alias(name) for name, source in columns.items()))

    def same(*names: str) -> dict[str, str]:
        return {n: n for n in names}

    entries = ticket_sales_entries(acc).checkpoint(eager=True)
    flights, flight_calendar = _flight_loads(acc, verdicts)
    sales = entries.select("ticket_number", F.col("v.lo").alias("first_loaded_at"))
    bridge, service_sales = _service_line_loads(acc, sales, flight_calendar)
    lines = versions(acc["ticket_service"], LINE_KEY).join(bridge, LINE_KEY)
    lines = lines.where((F.col(FROM) <= F.col("first_loaded_at")) & (F.col("first_loaded_at") < F.col(TO)))
    lines = lines.select(*LINE_KEY, "quantity", "price_paid").checkpoint(eager=True)
    dimensions = {"route_key": "route_code", "airline_key": "airline_code", "aircraft_key": "tail_number"}
    time_id = date_key(F.col("scheduled_date")).alias("time_id")
    return {
        "dim_country": entered("country", **same("country_code", "country_name")),
        "dim_city": entered("city", **same("city_code", "city_name"), country_key="country_code"),
        "dim_airport": entered("airport", **same("iata_code", "airport_name"), city_key="city_code"),
        "dim_route": entered(
            "route",
            **same("route_code", "distance_km"),
            origin_airport_key="origin_airport",
            destination_airport_key="destination_airport",
        ),
        "dim_airline": entered("airline", **same("iata_code", "airline_name"), country_key="country_code"),
        "dim_aircraft": entered(
            "aircraft", **same("tail_number", "model", "total_seats", "economy_seats", "business_seats")
        ).withColumn("first_seats", F.lit(0)),
        "dim_time": acc["flight"].select("scheduled_date").distinct().select(*calendar_columns(F.col("scheduled_date"))),
        "dim_passenger": passenger_versions(raw, verdicts),
        "dim_service": entered("service", **same("service_code", "service_name", "category", "base_price")),
        "fact_ticket_sales": entries.select("ticket_number", "v.*").select(
            "*", time_id, F.col("passenger_passport").alias("passenger_key"),
            *(F.col(code).alias(name) for name, code in dimensions.items()),
        ),
        "fact_flight_performance": flights.select(
            "*", time_id, F.col("tickets").alias("tickets_sold"), F.col("revenue").alias("total_revenue"),
            *(F.col(code).alias(name) for name, code in dimensions.items()),
        ),
        "bridge_ticket_service": lines.withColumnRenamed("service_code", "service_key"),
        "fact_ticket_service": lines.join(service_sales, LINE_KEY).select(
            "ticket_number", F.col("service_code").alias("service_key"), "quantity", "price_paid", time_id,
            F.col("passenger_passport").alias("passenger_key"),
        ),
    }
