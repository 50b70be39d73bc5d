"""Reports on the warehouse.

Facts are aggregated on their dimension keys first (partial aggregation, one
shuffle of small partial rows), and only the aggregated rows meet the
dimensions, which are reference-sized and broadcast behind a bounded count.
``dim_passenger`` grows with the data and is joined by shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.functions.money import exact_mean
from contrail.specs import CANCELLED


def live_sales(fact: DataFrame) -> DataFrame:
    return fact.where(F.col("ticket_status") != F.lit(CANCELLED))


def _tickets_revenue(df: DataFrame, *keys) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("tickets"), F.sum("price").alias("revenue")
    )


def _resum(df: DataFrame, *keys) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.sum("tickets").cast("bigint").alias("tickets_sold"),
        F.sum("revenue").cast("decimal(20,2)").alias("total_revenue"),
    )


def monthly_revenue(fact: DataFrame, dim_time: DataFrame) -> DataFrame:
    per_day = _tickets_revenue(live_sales(fact), "time_id")
    t = dim_time.select("time_id", "year", "month_num", "month_name")
    return _resum(per_day.join(t, "time_id"), "year", "month_num", "month_name").orderBy(
        "year", "month_num"
    )


def airline_revenue(fact: DataFrame, dim_airline: DataFrame, dim_country: DataFrame) -> DataFrame:
    per_airline = _tickets_revenue(live_sales(fact), "airline_key")
    al = dim_airline.select("airline_key", "airline_name", "country_key")
    co = dim_country.select("country_key", "country_name")
    summed = _resum(per_airline.join(al, "airline_key").join(co, "country_key"), "airline_name", "country_name")
    return summed.select(
        "airline_name",
        "country_name",
        "tickets_sold",
        "total_revenue",
        exact_mean(F.col("total_revenue"), F.col("tickets_sold")).alias("avg_ticket_price"),
    ).orderBy(F.desc("total_revenue"), "airline_name", "country_name")


def route_cabin_revenue(
    fact: DataFrame, dim_route: DataFrame, dim_airport: DataFrame, dim_city: DataFrame
) -> DataFrame:
    per_route = _tickets_revenue(live_sales(fact), "route_key", "cabin_class")
    city = dim_city.select("city_key", "city_name")
    airport_city = (
        dim_airport.select("airport_key", "city_key").join(city, "city_key").select("airport_key", "city_name")
    )
    o = airport_city.select(F.col("airport_key").alias("origin_airport_key"), F.col("city_name").alias("origin_city"))
    d = airport_city.select(
        F.col("airport_key").alias("destination_airport_key"), F.col("city_name").alias("destination_city")
    )
    routes = (
        dim_route.select("route_key", "route_code", "origin_airport_key", "destination_airport_key")
    )
    joined = per_route.join(routes, "route_key").join(o, "origin_airport_key").join(d, "destination_airport_key")
    return _resum(joined, "route_code", "origin_city", "destination_city", "cabin_class").select(
        "route_code", "origin_city", "destination_city", "cabin_class", "tickets_sold", "total_revenue"
    ).orderBy("route_code", F.desc("tickets_sold"), "cabin_class")


def service_revenue_by_category(
    fact_ticket_service: DataFrame, dim_service: DataFrame, dim_time: DataFrame
) -> DataFrame:
    per_key = fact_ticket_service.groupBy("time_id", "service_key").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.col("quantity").cast("bigint")).alias("quantity"),
        F.sum("price_paid").alias("revenue"),
    )
    svc = dim_service.select("service_key", "category")
    t = dim_time.select("time_id", "year", "month_num")
    return (
        per_key.join(svc, "service_key")
        .join(t, "time_id")
        .groupBy("year", "month_num", "category")
        .agg(
            F.sum("lines").cast("bigint").alias("lines"),
            F.sum("quantity").cast("bigint").alias("quantity"),
            F.sum("revenue").cast("decimal(20,2)").alias("revenue"),
        )
    )


def flight_load_factor(ffp: DataFrame, dim_aircraft: DataFrame) -> DataFrame:
    ac = dim_aircraft.select("aircraft_key", "total_seats")
    return ffp.join(ac, "aircraft_key").select(
        "flight_number",
        "time_id",
        "status",
        "tickets_sold",
        "total_seats",
        (F.col("tickets_sold").cast("double") / F.col("total_seats").cast("double")).alias("load_factor"),
    )


def airline_punctuality(ffp: DataFrame, dim_airline: DataFrame, dim_time: DataFrame) -> DataFrame:
    flown = F.col("status") != F.lit(CANCELLED)
    per_key = ffp.groupBy("airline_key", "time_id").agg(
        F.count(F.lit(1)).alias("flights"),
        F.sum(F.when(~flown, 1).otherwise(0)).alias("cancelled"),
        F.sum(F.when(F.col("delay_minutes") > 0, 1).otherwise(0)).alias("delayed"),
        F.sum(F.when(flown, F.col("delay_minutes").cast("bigint"))).alias("delay_sum"),
        F.sum(F.when(flown, 1).otherwise(0)).alias("flown"),
    )
    al = (
        dim_airline.select("airline_key", F.col("iata_code").alias("airline_code"), "airline_name")
    )
    t = dim_time.select("time_id", "year", "month_num")
    return (
        per_key.join(al, "airline_key")
        .join(t, "time_id")
        .groupBy("airline_code", "airline_name", "year", "month_num")
        .agg(
            F.sum("flights").cast("bigint").alias("flights"),
            F.sum("cancelled").cast("bigint").alias("cancelled"),
            F.sum("delayed").cast("bigint").alias("delayed"),
            F.sum("delay_sum").alias("delay_sum"),
            F.sum("flown").alias("flown"),
        )
        .select(
            "airline_code",
            "airline_name",
            "year",
            "month_num",
            "flights",
            "cancelled",
            "delayed",
            F.when(F.col("flown") > 0, F.col("delay_sum").cast("double") / F.col("flown")).alias(
                "avg_delay_minutes"
            ),
        )
    )


def payment_revenue(fact: DataFrame) -> DataFrame:
    return _resum(
        _tickets_revenue(live_sales(fact), "payment_status", "payment_method"),
        "payment_status",
        "payment_method",
    )


def nationality_revenue(fact: DataFrame, dim_passenger: DataFrame, dim_country: DataFrame) -> DataFrame:
    per_key = _tickets_revenue(live_sales(fact), "passenger_key")
    per_passport = (
        per_key.join(dim_passenger.select("passenger_key", "passport_number", "nationality"), "passenger_key")
        .groupBy("nationality", "passport_number")
        .agg(F.sum("tickets").alias("tickets"), F.sum("revenue").alias("revenue"))
    )
    per_nat = per_passport.groupBy("nationality").agg(
        F.count(F.lit(1)).alias("passengers"),
        F.sum("tickets").cast("bigint").alias("tickets_sold"),
        F.sum("revenue").cast("decimal(20,2)").alias("total_revenue"),
    )
    co = (
        dim_country.select(F.col("country_code").alias("nationality"), "country_name")
    )
    return per_nat.join(co, "nationality", "left").select(
        "nationality", "country_name", "passengers", "tickets_sold", "total_revenue"
    )


def weekday_revenue(fact: DataFrame, dim_time: DataFrame) -> DataFrame:
    per_day = _tickets_revenue(live_sales(fact), "time_id")
    t = dim_time.select("time_id", "day_of_week", "day_name", "is_weekend")
    return _resum(per_day.join(t, "time_id"), "day_of_week", "day_name", "is_weekend").orderBy(
        "day_of_week"
    )


def revenue_totals(outputs: dict[str, tuple[DataFrame, str, str]]) -> DataFrame:
    """One row per output: (output_name, tickets, revenue) summed from its columns."""
    parts = [
        df.agg(
            F.coalesce(F.sum(tcol), F.lit(0)).cast("bigint").alias("tickets"),
            F.coalesce(F.sum(rcol), F.lit(0)).cast("decimal(30,2)").alias("revenue"),
        ).select(F.lit(name).alias("output_name"), "tickets", "revenue")
        for name, (df, tcol, rcol) in outputs.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
