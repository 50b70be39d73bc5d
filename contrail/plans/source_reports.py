"""Reports on the stored source tables.

Each function takes stored tables as DataFrames and returns the report.
Revenue counts live tickets (status other than CANCELLED) whatever the
payment or flight status.  Tickets are pre-aggregated per booking, and
bookings per flight, before each join, so every shuffle carries partial sums
rather than ticket rows, and a hot flight or passenger becomes one row per
task before it is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.specs import CANCELLED, TABLE_NAMES

FLIGHT_KEY = ["flight_number", "scheduled_date"]


def live(tickets: DataFrame) -> DataFrame:
    return tickets.where(F.col("ticket_status") != F.lit(CANCELLED))


def live_per_booking(ticket: DataFrame) -> DataFrame:
    """(booking_ref, tickets, revenue) over live tickets."""
    return live(ticket).groupBy("booking_ref").agg(
        F.count(F.lit(1)).alias("tickets"), F.sum("price").alias("revenue")
    )


def live_per_flight(ticket: DataFrame, booking: DataFrame) -> DataFrame:
    """(flight_number, scheduled_date, tickets, revenue) over live tickets with a booking."""
    return (
        live_per_booking(ticket)
        .join(booking.select("booking_ref", *FLIGHT_KEY), "booking_ref")
        .groupBy(*FLIGHT_KEY)
        .agg(F.sum("tickets").alias("tickets"), F.sum("revenue").alias("revenue"))
    )


def route_revenue(ticket, booking, flight, route, airport) -> DataFrame:
    per_route = (
        live_per_flight(ticket, booking)
        .join(flight.select(*FLIGHT_KEY, "route_code"), FLIGHT_KEY)
        .groupBy("route_code")
        .agg(F.sum("tickets").alias("tickets"), F.sum("revenue").alias("revenue"))
    )
    ap = airport.select("iata_code", "airport_name")
    rt = route.select("route_code", "origin_airport", "destination_airport")
    o, d = ap.alias("o"), ap.alias("d")
    return (
        per_route.join(rt, "route_code")
        .join(o, F.col("origin_airport") == F.col("o.iata_code"))
        .join(d, F.col("destination_airport") == F.col("d.iata_code"))
        .select(
            "route_code",
            F.col("o.airport_name").alias("origin"),
            F.col("d.airport_name").alias("destination"),
            F.col("tickets").cast("bigint").alias("tickets_sold"),
            F.col("revenue").cast("decimal(20,2)").alias("total_revenue"),
        )
        .orderBy(F.desc("total_revenue"), "route_code")
    )


def passenger_spend(passenger, booking, ticket) -> DataFrame:
    per_passport = (
        live_per_booking(ticket)
        .join(booking.select("booking_ref", "passenger_passport"), "booking_ref")
        .groupBy("passenger_passport")
        .agg(F.sum("tickets").alias("tickets"), F.sum("revenue").alias("revenue"))
    )
    return (
        per_passport.join(
            passenger.select("passport_number", "first_name", "last_name", "nationality"),
            F.col("passenger_passport") == F.col("passport_number"),
        )
        .select(
            "passport_number",
            "first_name",
            "last_name",
            "nationality",
            F.col("tickets").cast("bigint").alias("total_flights"),
            F.col("revenue").cast("decimal(20,2)").alias("total_spent"),
        )
        .orderBy(F.desc("total_flights"), "passport_number")
    )


def delayed_flights(flight, route, airline) -> DataFrame:
    return (
        flight.where(F.col("delay_minutes") > 0)
        .join(route.select("route_code"), "route_code", "left_semi")
        .join(
            airline.select(F.col("iata_code").alias("airline_code"), "airline_name"),
            "airline_code",
        )
        .select(
            "flight_number", "scheduled_date", "route_code", "airline_name", "delay_minutes", "status"
        )
        .orderBy(F.desc("delay_minutes"), "flight_number", "scheduled_date")
    )


def booking_total_mismatch(booking, ticket) -> DataFrame:
    totals = ticket.groupBy("booking_ref").agg(F.sum("price").alias("ticket_total"))
    return (
        booking.select("booking_ref", "total_amount")
        .join(totals, "booking_ref")
        .where(F.col("total_amount") != F.col("ticket_total"))
        .select(
            "booking_ref",
            "total_amount",
            F.col("ticket_total").cast("decimal(20,2)").alias("ticket_total"),
            (F.col("total_amount") - F.col("ticket_total")).cast("decimal(21,2)").alias("difference"),
        )
    )


def double_booked_seats(ticket, booking, flight) -> DataFrame:
    """Seats on a flight that more than one live ticket holds, with those tickets."""
    on_flights = booking.select("booking_ref", *FLIGHT_KEY).join(flight.select(*FLIGHT_KEY), FLIGHT_KEY, "left_semi")
    return (
        live(ticket)
        .select("ticket_number", "booking_ref", "seat_number")
        .join(on_flights, "booking_ref")
        .groupBy(*FLIGHT_KEY, "seat_number")
        .agg(
            F.count(F.lit(1)).alias("tickets"),
            F.array_join(F.sort_array(F.collect_list("ticket_number")), ",").alias("ticket_numbers"),
        )
        .where(F.col("tickets") > 1)
    )


def service_attach_rate(ticket, ticket_service) -> DataFrame:
    with_lines = ticket_service.select("ticket_number").distinct().withColumn("has", F.lit(1))
    return (
        live(ticket)
        .select("ticket_number", "cabin_class")
        .join(with_lines, "ticket_number", "left")
        .groupBy("cabin_class")
        .agg(
            F.count(F.lit(1)).alias("live_tickets"),
            F.count("has").alias("with_services"),
        )
        .select(
            "cabin_class",
            "live_tickets",
            "with_services",
            (F.col("with_services") / F.col("live_tickets")).cast("double").alias("attach_rate"),
        )
    )


def aircraft_utilisation(flight, route) -> DataFrame:
    return (
        flight.where(F.col("status") != F.lit(CANCELLED))
        .join(route.select("route_code", "distance_km"), "route_code")
        .groupBy(
            "tail_number",
            F.year("scheduled_date").alias("year"),
            F.month("scheduled_date").alias("month_num"),
        )
        .agg(
            F.count(F.lit(1)).alias("flights"),
            F.sum(F.col("distance_km").cast("bigint")).alias("distance_km"),
        )
    )


def booking_lead_time(booking, flight) -> DataFrame:
    micros_per_day = 86_400_000_000.0
    lead = (F.unix_micros("departure_time") - F.unix_micros("booked_at")) / F.lit(micros_per_day)
    return (
        booking.select(*FLIGHT_KEY, "booked_at")
        .join(flight.select(*FLIGHT_KEY, "departure_time"), FLIGHT_KEY)
        .groupBy(
            F.year("scheduled_date").alias("year"), F.month("scheduled_date").alias("month_num")
        )
        .agg(F.count(F.lit(1)).alias("bookings"), F.avg(lead).cast("double").alias("avg_lead_days"))
    )


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count of each stored source table, all twelve, empty ones included."""
    parts = [
        tables[t].agg(F.count(F.lit(1)).alias("count")).select(F.lit(t).alias("tbl"), "count")
        for t in TABLE_NAMES
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.orderBy("tbl")
