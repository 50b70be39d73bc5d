"""How data arrives: the delay of rows after their event, and the versions of passengers.

Both read the rows of accepted batches.  A key holds at most one row per batch,
so a window over one key is bounded by the number of batches.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contrail.operators import checks
from contrail.plans.history import accepted_rows
from contrail.sources.extracts import BATCH
from contrail.specs import SPECS

MICROS_PER_HOUR = 3_600_000_000
MONTH = ["table_name", "year", "month_num"]


def passenger_history(raw: dict[str, DataFrame], verdicts: DataFrame) -> DataFrame:
    """Every version of every passenger, with the period in which it was the stored one.

    A version starts with the accepted batch that changes any value, and ends
    where the next one starts; the last stays open.
    """
    key, values = SPECS["passenger"].key, SPECS["passenger"].value_cols
    rows = accepted_rows({"passenger": raw["passenger"]}, verdicts)["passenger"]
    by_time = Window.partitionBy(*key).orderBy(BATCH)
    before = rows.withColumn("_before", F.lag(F.struct(*values)).over(by_time))
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_before.{c}")) for c in values])
    return (
        before.where(F.col("_before").isNull() | ~same)
        .withColumn("valid_to", F.lead(BATCH).over(by_time))
        .select(*key, *values, F.col(BATCH).alias("valid_from"), "valid_to", F.col("valid_to").isNull().alias("is_current"))
    )


def extract_latency(raw: dict[str, DataFrame], verdicts: DataFrame, stored: dict[str, DataFrame]) -> DataFrame:
    """Hours from an event to the first accepted batch that reports it, per table and month.

    A flight happens when it departs; a booking, its tickets and their services
    when it is booked.  Batches extracted before the event don't report it.
    """
    booked = stored["booking"].select("booking_ref", F.col("booked_at").alias("event"))
    ticketed = stored["ticket"].select("ticket_number", "booking_ref").join(booked, "booking_ref").drop("booking_ref")
    events = {
        "flight": stored["flight"].select(*SPECS["flight"].key, F.col("departure_time").alias("event")),
        "booking": booked,
        "ticket": ticketed,
        "ticket_service": ticketed,
    }
    accepted = accepted_rows({t: raw[t] for t in events}, verdicts)
    return checks.union_all([_latency(t, accepted[t], event) for t, event in events.items()])


def _latency(table: str, rows: DataFrame, events: DataFrame) -> DataFrame:
    key = list(SPECS[table].key)
    shared = [c for c in events.columns if c != "event"]
    delays = (
        rows.select(*key, BATCH)
        .join(events, shared)
        .where(F.col(BATCH) >= F.col("event"))
        .groupBy(*key, "event")
        .agg(F.min(BATCH).alias("arrived"))
        .select(
            F.lit(table).alias("table_name"),
            F.year("event").alias("year"),
            F.month("event").alias("month_num"),
            (F.unix_micros("arrived") - F.unix_micros("event")).alias("delay"),
        )
    )
    # Whole seconds are counted first, so that only one second of a month is ever ranked row by row.
    second = F.floor(F.col("delay") / 1_000_000).alias("second")
    seconds = delays.groupBy(*MONTH, second).agg(F.count(F.lit(1)).alias("n"))
    month = Window.partitionBy(*MONTH)
    upto = F.sum("n").over(month.orderBy("second").rowsBetween(Window.unboundedPreceding, 0))
    wanted = F.ceil(F.sum("n").over(month) * 95 / 100)
    decisive = (
        seconds.select(*MONTH, "second", "n", upto.alias("upto"), wanted.alias("wanted"))
        .where((F.col("upto") >= F.col("wanted")) & (F.col("upto") - F.col("n") < F.col("wanted")))
        .select(*MONTH, "second", (F.col("wanted") - F.col("upto") + F.col("n")).alias("place"))
    )
    ranked = (
        delays.withColumn("second", second)
        .join(decisive, [*MONTH, "second"])
        .withColumn("rank", F.row_number().over(month.orderBy("delay")))
        .where(F.col("rank") == F.col("place"))
        .select(*MONTH, (F.col("delay") / MICROS_PER_HOUR).alias("p95_hours"))
    )
    totals = delays.groupBy(*MONTH).agg(
        F.count(F.lit(1)).alias("rows"),
        (F.avg("delay") / MICROS_PER_HOUR).alias("avg_hours"),
        (F.max("delay") / MICROS_PER_HOUR).alias("max_hours"),
    )
    return totals.join(ranked, MONTH).select(*MONTH, "rows", "avg_hours", "p95_hours", "max_hours")
