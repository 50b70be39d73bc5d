"""Jobs over the history of extract batches.

They answer "what happened batch by batch" without replaying ~700 batches
one after another.  Every accepted row version is valid from its batch until
the next accepted batch that holds its key; joining such intervals on keys
(and keeping overlaps) states the warehouse as a daily refresh would have
seen it.  Windows are partitioned by key only, and a key holds at most one
row per accepted batch, so every window group is bounded by the number of
batches, not by data volume.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contrail.operators import checks
from contrail.plans import source_load as sl
from contrail.plans.source_reports import FLIGHT_KEY
from contrail.functions.calendar import date_key
from contrail.sources.extracts import BATCH
from contrail.specs import SOURCE_TABLES, TableSpec

FROM, TO = "_from", "_to"


def accepted_rows(raw: dict[str, DataFrame], verdicts: DataFrame) -> dict[str, DataFrame]:
    """Raw rows of accepted batches.  Verdicts have one row per batch: broadcast."""
    acc = F.broadcast(verdicts.where("accepted").select(BATCH))
    return {t: df.join(acc, BATCH, "left_semi") for t, df in raw.items()}


def rejected_rows(raw: dict[str, DataFrame], verdicts: DataFrame) -> dict[str, DataFrame]:
    rej = F.broadcast(verdicts.where(~F.col("accepted")).select(BATCH))
    return {t: df.join(rej, BATCH, "left_semi") for t, df in raw.items()}


def versions(rows: DataFrame, key: list[str]) -> DataFrame:
    """Accepted row versions with their validity ``[_from, _to)`` in batches."""
    w = Window.partitionBy(*key).orderBy(BATCH)
    return rows.withColumn(FROM, F.col(BATCH)).withColumn(
        TO, F.coalesce(F.lead(BATCH).over(w), F.to_timestamp(F.lit(sl.FAR_FUTURE)))
    ).drop(BATCH)


def first_seen(rows: DataFrame, key: str, alias: str) -> DataFrame:
    """(key, first accepted batch holding it)."""
    return rows.groupBy(key).agg(F.min(BATCH).alias(alias))


# -- source_load_audit ------------------------------------------------------------

def load_audit(raw: dict[str, DataFrame], verdicts: DataFrame) -> DataFrame:
    """Per accepted batch and table: rows inserting, changing or repeating a key."""
    acc = accepted_rows(raw, verdicts)
    parts = []
    for spec in SOURCE_TABLES:
        values = spec.value_cols
        w = Window.partitionBy(*spec.key).orderBy(BATCH)
        prev = F.lag(F.struct(*[F.col(c) for c in values])).over(w)
        df = acc[spec.name].withColumn("_prev", prev)
        same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_prev.{c}")) for c in values])
        is_new = F.col("_prev").isNull()
        parts.append(
            df.groupBy(BATCH).agg(
                F.count(F.lit(1)).alias("rows"),
                F.sum(F.when(is_new, 1).otherwise(0)).cast("bigint").alias("inserted"),
                F.sum(F.when(~is_new & ~same, 1).otherwise(0)).cast("bigint").alias("changed"),
                F.sum(F.when(~is_new & same, 1).otherwise(0)).cast("bigint").alias("unchanged"),
            ).select(BATCH, F.lit(spec.name).alias("table_name"), "rows", "inserted", "changed", "unchanged")
        )
    return checks.union_all(parts)


# -- rejected_batch_rows ------------------------------------------------------------

def sent_values(rows: dict[str, DataFrame]) -> DataFrame:
    """(cid, pk, value, batch) of every row under a unique constraint; the value is null where it is not whole."""
    parts = [
        rows[spec.name].select(
            F.lit(constraint_id(spec, columns)).alias("cid"),
            checks.key_string(list(spec.key)).alias("pk"),
            F.when(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in columns]), checks.key_string(columns)).alias(
                "value"
            ),
            BATCH,
        )
        for spec, columns in sl.unique_constraints()
    ]
    return checks.union_all(parts)


def constraint_id(spec: TableSpec, columns: list[str]) -> str:
    return f"{spec.name}:{','.join(columns)}"


def shared_values(rejected: dict[str, DataFrame], accepted: dict[str, DataFrame]) -> DataFrame:
    """(cid, pk, value, batch) of rejected rows whose unique value another key holds too once the batch is merged.

    The batch meets the accepted runs of the value that are open at its time.
    A key that the batch sends gives up its stored value, also for none at all.
    """
    sent = sent_values(rejected).distinct().checkpoint()  # rows of rejected batches are few
    valued = sent.where("value is not null")
    in_batch = (
        valued.groupBy("cid", BATCH, "value").agg(F.count(F.lit(1)).alias("keys")).where("keys > 1").drop("keys")
    )
    # Keep the whole history of the accepted keys that ever hold a value sent here.
    versions = sl.unique_value_versions(accepted)
    asked = valued.select("cid", "value").distinct()
    holders = versions.join(asked, ["cid", "value"], "left_semi").select("cid", "pk").distinct()
    runs = sl.value_runs(versions.join(holders, ["cid", "pk"], "left_semi")).withColumnRenamed("pk", "other")
    stored = (
        valued.join(runs, ["cid", "value"])
        .where((F.col("other") != F.col("pk")) & (F.col("start") < F.col(BATCH)) & (F.col("end") > F.col(BATCH)))
        .join(sent.select("cid", BATCH, F.col("pk").alias("other")), ["cid", BATCH, "other"], "left_anti")
    )
    columns = ["cid", "pk", "value", BATCH]
    within = valued.join(in_batch, ["cid", BATCH, "value"], "left_semi")
    return within.select(columns).unionByName(stored.select(columns)).distinct()


def quarantine(raw: dict[str, DataFrame], verdicts: DataFrame) -> DataFrame:
    """Rows of rejected batches that break a rule, with the sorted rules they break."""
    rejected = rejected_rows(raw, verdicts)
    shared = shared_values(rejected, accepted_rows(raw, verdicts)).checkpoint()
    parts = []
    for spec in SOURCE_TABLES:
        key = list(spec.key)
        rows = rejected[spec.name].withColumn("_pk", checks.key_string(key))
        same_key = F.count(F.lit(1)).over(Window.partitionBy(BATCH, *key))
        known = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in key])
        broken = [F.when((same_key > 1) & known, F.lit(checks.REPEATED_KEY))]
        for i, columns in enumerate(c for s, c in sl.unique_constraints() if s is spec):
            flags = shared.where(F.col("cid") == constraint_id(spec, columns)).select(
                BATCH, F.col("pk").alias("_pk"), F.col("value").alias("_value"), F.lit(True).alias(f"_shared{i}")
            )
            rows = rows.withColumn("_value", checks.key_string(columns)).join(flags, [BATCH, "_pk", "_value"], "left")
            rows = rows.drop("_value")
            broken.append(F.when(F.col(f"_shared{i}"), F.lit(checks.SHARED_UNIQUE)))
        rules = F.array_distinct(F.concat(checks.row_rules(spec), F.array_compact(F.array(*broken))))
        parts.append(
            rows.select(F.lit(spec.name).alias("table_name"), F.col("_pk").alias("row_key"), BATCH, rules.alias("rules"))
            .where(F.size("rules") > 0)
            .withColumn("rules", F.array_join(F.array_sort("rules"), ","))
        )
    return checks.union_all(parts)


# -- passenger_versions_daily ---------------------------------------------------------

def passenger_versions(raw: dict[str, DataFrame], verdicts: DataFrame) -> DataFrame:
    """Passenger dimension rows as a refresh after every accepted batch adds them.

    A (passport, email) pair gets its row at the first accepted batch whose
    row for the passport carries that email, with that row's values.
    """
    p = accepted_rows(raw, verdicts)["passenger"]
    first = p.groupBy("passport_number", "email").agg(
        F.min(F.struct(F.col(BATCH), "first_name", "last_name", "nationality", "phone")).alias("v")
    )
    return first.select(
        "passport_number",
        "email",
        F.col("v.first_name").alias("first_name"),
        F.col("v.last_name").alias("last_name"),
        F.rtrim(F.col("v.nationality")).alias("nationality"),
        F.col("v.phone").alias("phone"),
        F.to_date(F.col(f"v.{BATCH}")).alias("valid_from"),
        F.lit(None).cast("date").alias("valid_to"),
        F.lit(True).alias("is_current"),
    )


# -- incremental_ticket_sales ----------------------------------------------------------

def overlap(df: DataFrame, lo: str, hi: str, other_lo: str, other_hi: str) -> DataFrame:
    """Narrow ``[lo, hi)`` to its overlap with ``[other_lo, other_hi)``; drop empty ones."""
    return (
        df.withColumn(lo, F.greatest(lo, other_lo))
        .withColumn(hi, F.least(hi, other_hi))
        .where(F.col(lo) < F.col(hi))
        .drop(other_lo, other_hi)
    )


def available_from(pieces: DataFrame, lo: str, hi: str, first: DataFrame, on: str, first_col: str) -> DataFrame:
    """Keep the part of each piece after ``first_col`` (when a parent row appears)."""
    return (
        pieces.join(first, on)
        .withColumn(lo, F.greatest(lo, first_col))
        .where(F.col(lo) < F.col(hi))
        .drop(first_col)
    )


def dimension_availability(acc: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """First accepted batch after which each route, airline and aircraft has a dimension row.

    A dimension row appears at the first refresh where the row is stored and
    its parents (city, country, airports) already have dimension rows.
    Reference tables are small, but the joins are written the general way.
    """
    country = first_seen(acc["country"], "country_code", "country_first")

    def resolve(table: str, key: str, parents: list[tuple[str, DataFrame, str]], out: str) -> DataFrame:
        v = versions(acc[table], [key]).select(key, *[c for c, _, _ in parents], FROM, TO)
        for col, first, first_col in parents:
            v = available_from(v, FROM, TO, first.withColumnRenamed(first.columns[0], col), col, first_col)
        return v.groupBy(key).agg(F.min(FROM).alias(out))

    city = resolve("city", "city_code", [("country_code", country, "country_first")], "city_first")
    airport = resolve("airport", "iata_code", [("city_code", city, "city_first")], "airport_first")
    origin = airport.select(F.col("iata_code").alias("origin_airport"), F.col("airport_first").alias("o_first"))
    dest = airport.select(
        F.col("iata_code").alias("destination_airport"), F.col("airport_first").alias("d_first")
    )
    route = resolve(
        "route",
        "route_code",
        [("origin_airport", origin, "o_first"), ("destination_airport", dest, "d_first")],
        "route_first",
    )
    airline = resolve("airline", "iata_code", [("country_code", country, "country_first")], "airline_first")
    aircraft = first_seen(acc["aircraft"], "tail_number", "aircraft_first")
    return {
        "country": country,
        "city": city,
        "airport": airport,
        "route": route,
        "airline": airline,
        "aircraft": aircraft,
    }


def available_flights(acc: dict[str, DataFrame]) -> DataFrame:
    """Flight versions over the part ``[lo, hi)`` in which all their dimension rows exist."""
    dims = dimension_availability(acc)
    f = versions(acc["flight"], FLIGHT_KEY).select(
        *FLIGHT_KEY, "route_code", "airline_code", "tail_number", "status", "delay_minutes",
        F.col(FROM).alias("lo"), F.col(TO).alias("hi"),
    )
    f = available_from(f, "lo", "hi", dims["route"], "route_code", "route_first")
    f = available_from(
        f, "lo", "hi", dims["airline"].withColumnRenamed("iata_code", "airline_code"),
        "airline_code", "airline_first",
    )
    return available_from(f, "lo", "hi", dims["aircraft"], "tail_number", "aircraft_first")


FLIGHT_DIMENSIONS = ("route_code", "airline_code", "tail_number")
SALES_VALUES = (
    "scheduled_date", "flight_number", "booking_ref", "cabin_class", "price", "baggage_kg", "ticket_status",
    "payment_method", "payment_status", "passenger_passport", *FLIGHT_DIMENSIONS,
)


def ticket_sales_entries(acc: dict[str, DataFrame], values: tuple[str, ...] = SALES_VALUES) -> DataFrame:
    """(``ticket_number``, ``v``): each ticket, booking and flight as they are when the ticket's sales row enters.

    ``v`` has the time ``lo`` and ``values``; columns that are not asked for are not shuffled.
    """
    t = versions(acc["ticket"], ["ticket_number"]).select(
        "ticket_number", "booking_ref", "cabin_class", "price", "baggage_kg", "ticket_status",
        F.col(FROM).alias("lo"), F.col(TO).alias("hi"),
    )
    b = versions(acc["booking"], ["booking_ref"]).select(
        "booking_ref", "passenger_passport", *FLIGHT_KEY, "payment_method", "payment_status",
        F.col(FROM).alias("b_lo"), F.col(TO).alias("b_hi"),
    )
    f = available_flights(acc).select(*FLIGHT_KEY, *FLIGHT_DIMENSIONS, F.col("lo").alias("f_lo"), F.col("hi").alias("f_hi"))
    pieces = overlap(t.join(b, "booking_ref"), "lo", "hi", "b_lo", "b_hi")
    pieces = overlap(pieces.join(f, FLIGHT_KEY), "lo", "hi", "f_lo", "f_hi")
    passenger = first_seen(acc["passenger"], "passport_number", "p_first").withColumnRenamed(
        "passport_number", "passenger_passport"
    )
    pieces = available_from(pieces, "lo", "hi", passenger, "passenger_passport", "p_first")
    return pieces.groupBy("ticket_number").agg(F.min(F.struct("lo", *values)).alias("v"))


def frozen_ticket_sales(raw: dict[str, DataFrame], verdicts: DataFrame) -> DataFrame:
    """Ticket sales rows as a refresh after every accepted batch appends and freezes them."""
    return ticket_sales_entries(accepted_rows(raw, verdicts)).select(
        "ticket_number",
        date_key(F.col("v.scheduled_date")).alias("time_id"),
        F.col("v.flight_number").alias("flight_number"),
        F.col("v.booking_ref").alias("booking_ref"),
        F.col("v.cabin_class").alias("cabin_class"),
        F.col("v.price").cast("decimal(10,2)").alias("price"),
        F.col("v.baggage_kg").cast("smallint").alias("baggage_kg"),
        F.col("v.ticket_status").alias("ticket_status"),
        F.col("v.payment_method").alias("payment_method"),
        F.col("v.payment_status").alias("payment_status"),
        F.col("v.lo").alias("first_loaded_at"),
    )


def status_drift(frozen: DataFrame, ticket: DataFrame) -> DataFrame:
    """Tickets whose frozen status differs from the stored ticket's status now."""
    return (
        frozen.select("ticket_number", F.col("ticket_status").alias("frozen_status"), "first_loaded_at")
        .join(ticket.select("ticket_number", F.col("ticket_status").alias("current_status")), "ticket_number")
        .where(~F.col("frozen_status").eqNullSafe(F.col("current_status")))
        .select("ticket_number", "frozen_status", "current_status", "first_loaded_at")
    )


__all__ = [
    "load_audit",
    "quarantine",
    "passenger_versions",
    "frozen_ticket_sales",
    "status_drift",
]


# -- batch_rejection_summary -----------------------------------------------------------------

def rejection_summary(verdicts: DataFrame, quarantined: DataFrame) -> DataFrame:
    """Per month of extract: batches decided, accepted and rejected, and rows quarantined.

    Both inputs are aggregated to one row per month before they meet.
    """
    month = [F.year(BATCH).alias("year"), F.month(BATCH).alias("month_num")]
    per_month = verdicts.groupBy(*month).agg(
        F.count(F.lit(1)).alias("batches"),
        F.sum(F.when(F.col("accepted"), 1).otherwise(0)).cast("bigint").alias("accepted_batches"),
        F.sum(F.when(F.col("accepted"), 0).otherwise(1)).cast("bigint").alias("rejected_batches"),
    )
    rows = quarantined.groupBy(*month).agg(F.count(F.lit(1)).alias("quarantined_rows"))
    return per_month.join(rows, ["year", "month_num"], "left").select(
        "year",
        "month_num",
        "batches",
        "accepted_batches",
        "rejected_batches",
        F.coalesce(F.col("quarantined_rows"), F.lit(0)).alias("quarantined_rows"),
    )
