"""How stored values were restated by later extract batches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.operators import checks
from contrail.plans.history import accepted_rows
from contrail.plans.source_reports import FLIGHT_KEY
from contrail.sources.extracts import BATCH
from contrail.specs import SPECS

STATUS_COLUMNS = {"flight": "status", "booking": "payment_status", "ticket": "ticket_status"}


def reverted_statuses(raw: dict[str, DataFrame], verdicts: DataFrame) -> DataFrame:
    """Changes of a status back to one that the flight, booking or ticket had already left.

    Both windows are partitioned by key, so one shuffle per table serves them.
    """
    accepted = accepted_rows(raw, verdicts)
    parts = []
    for table, status in STATUS_COLUMNS.items():
        key = list(SPECS[table].key)
        by_key = Window.partitionBy(*key).orderBy(BATCH)
        changes = (
            accepted[table]
            .select(*key, BATCH, F.col(status).alias("new_status"))
            .withColumn("old_status", F.lag("new_status").over(by_key))
            .where("old_status is null or old_status != new_status")
        )
        times_held = F.row_number().over(Window.partitionBy(*key, "new_status").orderBy(BATCH))
        parts.append(
            changes.withColumn("still_stored", F.lead(BATCH).over(by_key).isNull())
            .withColumn("times_held", times_held)
            .where("times_held > 1")
            .select(
                F.lit(table).alias("table_name"),
                checks.key_string(key).alias("row_key"),
                BATCH,
                "old_status",
                "new_status",
                "still_stored",
            )
        )
    return checks.union_all(parts)


def month_of(moment: str | Column) -> Column:
    return F.trunc(moment, "month")


def month_end_versions(rows: DataFrame, key: list[str], values: list[str]) -> DataFrame:
    """What each key held at the end of the months ``[since, until)``; ``until`` is null for what it holds now."""
    last = rows.groupBy(*key, month_of(BATCH).alias("since")).agg(F.max_by(F.struct(*values), BATCH).alias("held"))
    next_month = F.lead("since").over(Window.partitionBy(*key).orderBy("since"))
    return last.select(*key, "since", next_month.alias("until"), "held.*")


def narrowed(df: DataFrame, *others: str) -> DataFrame:
    """Months in which the row and all ``others`` (prefixes of their columns) hold."""
    since = F.greatest("since", *(f"{o}_since" for o in others))
    untils = [f"{o}_until" for o in others if f"{o}_until" in df.columns]
    until = F.least("until", *untils) if untils else F.col("until")
    return df.withColumns({"since": since, "until": until}).where("until is null or since < until")


def revenue_as_known(raw: dict[str, DataFrame], verdicts: DataFrame) -> DataFrame:
    """Live tickets and revenue per flight month, as stored after the last accepted batch of each month.

    Only a key's last version in a month can be seen at a month's end, so
    versions are thinned out before any join.  Tickets are then summed per
    flight, and months are listed out only once the sums are per flight month.
    """
    accepted = accepted_rows(raw, verdicts)
    ticket = month_end_versions(accepted["ticket"], ["ticket_number"], ["booking_ref", "price", "ticket_status"])
    booking = month_end_versions(accepted["booking"], ["booking_ref"], FLIGHT_KEY)
    booking = booking.withColumnsRenamed({"since": "b_since", "until": "b_until"})
    flight = accepted["flight"].groupBy(*FLIGHT_KEY).agg(F.min(month_of(BATCH)).alias("f_since"))

    sold = narrowed(ticket.where("ticket_status != 'CANCELLED'").join(booking, "booking_ref"), "b")
    per_flight = sold.groupBy(*FLIGHT_KEY, "since", "until").agg(
        F.count(F.lit(1)).alias("tickets"), F.sum("price").alias("revenue")
    )
    flight_month = [F.year("scheduled_date").alias("year"), F.month("scheduled_date").alias("month_num")]
    per_month = (
        narrowed(per_flight.join(flight, FLIGHT_KEY), "f")
        .groupBy(*flight_month, "since", "until")
        .agg(F.sum("tickets").alias("tickets"), F.sum("revenue").alias("revenue"))
    )

    closings = verdicts.where("accepted").groupBy(month_of(BATCH).alias("closed")).agg(F.max(BATCH).alias("closed_at"))
    latest = F.lit(closings.agg(F.max("closed")).first()[0]).cast("date")
    last = F.coalesce(F.add_months("until", -1), latest)
    closed = F.explode(F.sequence("since", last, F.expr("interval 1 month"))).alias("closed")
    return (
        per_month.select("year", "month_num", "tickets", "revenue", closed)
        .join(closings, "closed")
        .groupBy("closed_at", "year", "month_num")
        .agg(
            F.sum("tickets").alias("tickets_sold"),
            F.sum("revenue").cast("decimal(20,2)").alias("total_revenue"),
        )
    )
