"""The snowflake warehouse: nine dimensions, three facts and a bridge.

Loads are insert-only.  Each load computes the rows whose natural key is not
yet in its table (an anti join), gives them surrogate keys above the current
maximum, writes them to a fresh part, checks the written part against the
table's keys, references and rules, and only then commits it.  A refresh
that stops part-way is resumed by running it again: committed tables yield
no new rows, and an uncommitted part is never read.

Growing tables consider only the rows of their source that changed since their
last load, and the rows still waiting for a parent, such as a ticket whose
booking has not come yet.  Those are kept in a table of their own.

Join strategy: all tables are files, so Spark knows their size in bytes and
broadcasts a dimension only if it is small; larger sides are joined by shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.functions.calendar import calendar_columns, date_key
from contrail.operators.keys import REPEATED, assign_surrogate_keys, max_key
from contrail.plans.source_reports import FLIGHT_KEY, live_per_flight
from contrail.plans.source_load import LOADED_AT, ts_lit, ts_text
from contrail.sources.store import APPEND, EMPTY, SNAPSHOT, TableStore
from contrail.session import written
from contrail.specs import (
    CABIN_CLASS,
    FLIGHT_STATUS,
    MONEY_LIMIT,
    PAYMENT_METHOD,
    PAYMENT_STATUS,
    SMALLINT_MAX,
    SPECS,
    TICKET_STATUS,
    struct,
)


class LoadRejected(RuntimeError):
    """A warehouse load broke a key, reference or rule; nothing was written."""


def _schema(columns: str) -> T.StructType:
    return struct(columns)


# Stored columns of each warehouse table, parents before children.
SCHEMAS: dict[str, T.StructType] = {
    "dim_country": _schema("country_key bigint, country_code string, country_name string"),
    "dim_city": _schema("city_key bigint, city_code string, city_name string, country_key bigint"),
    "dim_airport": _schema(
        "airport_key bigint, iata_code string, airport_name string, city_key bigint"
    ),
    "dim_route": _schema(
        "route_key bigint, route_code string, origin_airport_key bigint, "
        "destination_airport_key bigint, distance_km smallint"
    ),
    "dim_airline": _schema(
        "airline_key bigint, iata_code string, airline_name string, country_key bigint"
    ),
    "dim_aircraft": _schema(
        "aircraft_key bigint, tail_number string, model string, total_seats smallint, "
        "economy_seats smallint, business_seats smallint, first_seats smallint"
    ),
    "dim_time": _schema(
        "time_id int, full_date date, day_of_week smallint, day_name string, month_num smallint, "
        "month_name string, quarter smallint, year smallint, is_weekend boolean"
    ),
    "dim_passenger": _schema(
        "passenger_key bigint, passport_number string, first_name string, last_name string, "
        "nationality string, email string, phone string, valid_from date, valid_to date, "
        "is_current boolean"
    ),
    "dim_service": _schema(
        "service_key bigint, service_code string, service_name string, category string, "
        "base_price decimal(10,2)"
    ),
    "fact_ticket_sales": _schema(
        "ticket_sales_id bigint, time_id int, passenger_key bigint, route_key bigint, "
        "airline_key bigint, aircraft_key bigint, flight_number string, booking_ref string, "
        "ticket_number string, cabin_class string, price decimal(10,2), baggage_kg smallint, "
        "ticket_status string, payment_method string, payment_status string"
    ),
    "fact_flight_performance": _schema(
        "flight_perf_id bigint, time_id int, route_key bigint, airline_key bigint, "
        "aircraft_key bigint, flight_number string, status string, delay_minutes smallint, "
        "tickets_sold smallint, total_revenue decimal(10,2)"
    ),
    "bridge_ticket_service": _schema(
        "ticket_number string, service_key bigint, quantity smallint, price_paid decimal(10,2)"
    ),
    "fact_ticket_service": _schema(
        "ticket_service_id bigint, time_id int, passenger_key bigint, service_key bigint, "
        "ticket_number string, quantity smallint, price_paid decimal(10,2)"
    ),
}
WAREHOUSE_TABLES: tuple[str, ...] = tuple(SCHEMAS)


@dataclass(frozen=True)
class TableLoad:
    name: str
    natural_key: tuple[str, ...]
    surrogate: str | None  # key column assigned on insert, if any
    build: Callable[[dict[str, DataFrame], dict[str, DataFrame], object], DataFrame]
    # Reference checks: column -> (parent table, parent column)
    references: dict[str, tuple[str, str]]
    # Rule checks: name -> SQL predicate true on a broken row
    rules: dict[str, str]
    # Columns that may be null; all others are required
    nullable: tuple[str, ...] = ()
    # Reference data of fixed size is keyed in one window, growing tables per range partition
    fixed_size: bool = False
    # Growing tables: the table whose rows become theirs, and how to add the natural key to those
    rows_of: str | None = None
    keyed: Callable[[DataFrame, dict[str, DataFrame]], DataFrame] = lambda rows, wh: rows
    # SQL predicate true on keyed rows that wait for a parent, if the row alone tells
    waits: str | None = None
    # Whether ``build`` leaves rows in ranges of the natural key's first column
    in_ranges: bool = False

    @property
    def waiting(self) -> str:
        """The stored table of source rows that wait for a parent."""
        return f"_waiting_{self.name}"


def _in(col: str, values: tuple[str, ...], nullable: bool = False) -> str:
    listed = ", ".join(f"'{v}'" for v in values)
    pred = f"{col} NOT IN ({listed})"
    return f"({col} IS NOT NULL AND {pred})" if nullable else f"({col} IS NULL OR {pred})"


# -- dimension builders: (source, warehouse, refresh_date) -> candidate rows ----

def build_dim_country(src, wh, _):
    return src["country"].select("country_code", "country_name")


def build_dim_city(src, wh, _):
    return src["city"].join(
        wh["dim_country"].select("country_code", "country_key"), "country_code"
    ).select("city_code", "city_name", "country_key")


def build_dim_airport(src, wh, _):
    return src["airport"].join(
        wh["dim_city"].select("city_code", "city_key"), "city_code"
    ).select("iata_code", "airport_name", "city_key")


def build_dim_route(src, wh, _):
    ap = wh["dim_airport"].select("iata_code", "airport_key")
    o = ap.select(F.col("iata_code").alias("origin_airport"), F.col("airport_key").alias("origin_airport_key"))
    d = ap.select(
        F.col("iata_code").alias("destination_airport"),
        F.col("airport_key").alias("destination_airport_key"),
    )
    return (
        src["route"]
        .join(o, "origin_airport")
        .join(d, "destination_airport")
        .select("route_code", "origin_airport_key", "destination_airport_key", "distance_km")
    )


def build_dim_airline(src, wh, _):
    return src["airline"].join(
        wh["dim_country"].select("country_code", "country_key"), "country_code"
    ).select("iata_code", "airline_name", "country_key")


def build_dim_aircraft(src, wh, _):
    return src["aircraft"].select(
        "tail_number",
        "model",
        "total_seats",
        "economy_seats",
        "business_seats",
        F.lit(0).cast("smallint").alias("first_seats"),
    )


def build_dim_time(src, wh, _):
    d = src["flight"].select("scheduled_date").distinct()
    return d.select(*calendar_columns(F.col("scheduled_date")))


def build_dim_passenger(src, wh, refresh_date):
    return src["passenger"].select(
        "passport_number",
        "first_name",
        "last_name",
        F.rtrim("nationality").alias("nationality"),
        "email",
        "phone",
        F.lit(refresh_date).cast("date").alias("valid_from"),
        F.lit(None).cast("date").alias("valid_to"),
        F.lit(True).alias("is_current"),
    )


def build_dim_service(src, wh, _):
    return src["service"].select("service_code", "service_name", "category", "base_price")


# -- fact builders -------------------------------------------------------------

# Ticket sales, if all of them come from the running refresh: they hold what the source says now.
NEW_SALES = "_new_sales"


def current_passenger_keys(dim_passenger: DataFrame) -> DataFrame:
    """(passport_number, passenger_key): the highest current key per passport.

    The keys are written before they are joined: Spark can then spread the
    bookings of a very frequent passenger over several tasks, which it cannot
    while the other side of the join is still being grouped.
    """
    return (
        dim_passenger.where("is_current")
        .groupBy("passport_number")
        .agg(F.max("passenger_key").alias("passenger_key"))
        .checkpoint()
    )


def flight_dimension_keys(flight: DataFrame, wh: dict[str, DataFrame]) -> DataFrame:
    """Flights with route, airline and aircraft keys; flights missing one are dropped."""
    return (
        flight.join(wh["dim_route"].select("route_code", "route_key"), "route_code")
        .join(
            wh["dim_airline"].select(F.col("iata_code").alias("airline_code"), "airline_key"),
            "airline_code",
        )
        .join(wh["dim_aircraft"].select("tail_number", "aircraft_key"), "tail_number")
    )


def build_fact_ticket_sales(src, wh, _):
    flights = flight_dimension_keys(
        src["flight"].select(*FLIGHT_KEY, "route_code", "airline_code", "tail_number"), wh
    ).select(*FLIGHT_KEY, "route_key", "airline_key", "aircraft_key")
    bookings = src["booking"].select(
        "booking_ref", "passenger_passport", *FLIGHT_KEY, "payment_method", "payment_status"
    )
    if not wh["fact_ticket_sales"].isEmpty():
        # A later load brings few tickets and needs few of the bookings.
        bookings = bookings.join(src["ticket"].select("booking_ref"), "booking_ref", "left_semi")
    # Bookings are fewer than tickets, so they meet flights and passengers first.
    booked = (
        bookings.join(flights, FLIGHT_KEY)
        .join(
            current_passenger_keys(wh["dim_passenger"]),
            F.col("passenger_passport") == F.col("passport_number"),
        )
        .select(
            "booking_ref",
            date_key(F.col("scheduled_date")).alias("time_id"),
            "passenger_key",
            "route_key",
            "airline_key",
            "aircraft_key",
            "flight_number",
            "payment_method",
            "payment_status",
        )
    )
    return (
        src["ticket"].join(booked, "booking_ref")
        .select(
            "time_id",
            "passenger_key",
            "route_key",
            "airline_key",
            "aircraft_key",
            "flight_number",
            "booking_ref",
            "ticket_number",
            "cabin_class",
            "price",
            "baggage_kg",
            "ticket_status",
            "payment_method",
            "payment_status",
        )
    )


def flights_with_time(flights: DataFrame, wh: dict[str, DataFrame]) -> DataFrame:
    return flights.withColumn("time_id", date_key(F.col("scheduled_date")))


def build_fact_flight_performance(src, wh, _):
    flights = flights_with_time(src["flight"], wh)
    # Only bookings of these flights, and with them their tickets, are summed.
    sold = live_per_flight(src["ticket"], src["booking"].join(flights.select(*FLIGHT_KEY), FLIGHT_KEY, "left_semi"))
    return (
        flight_dimension_keys(flights, wh)
        .join(sold, FLIGHT_KEY, "left")
        .select(
            "time_id",
            "route_key",
            "airline_key",
            "aircraft_key",
            "flight_number",
            "status",
            "delay_minutes",
            F.coalesce(F.col("tickets"), F.lit(0)).alias("tickets_sold"),
            F.coalesce(F.col("revenue"), F.lit(0)).alias("total_revenue"),
        )
    )


def lines_with_service(lines: DataFrame, wh: dict[str, DataFrame]) -> DataFrame:
    """Service lines with the key of their service, null if it is unknown."""
    return lines.join(wh["dim_service"].select("service_code", "service_key"), "service_code", "left")


def build_bridge_ticket_service(src, wh, _):
    lines = lines_with_service(src["ticket_service"], wh).where("service_key is not null")
    return lines.select("ticket_number", "service_key", "quantity", "price_paid")


def booked_tickets(src: dict[str, DataFrame], wh: dict[str, DataFrame], lines: DataFrame) -> DataFrame:
    """(ticket_number, time_id, passenger_key) of the tickets that have service lines."""
    return (
        src["ticket"]
        .select("ticket_number", "booking_ref")
        .join(lines.select("ticket_number").distinct(), "ticket_number", "left_semi")
        .join(src["booking"].select("booking_ref", "passenger_passport", *FLIGHT_KEY), "booking_ref")
        .join(src["flight"].select(*FLIGHT_KEY), FLIGHT_KEY, "left_semi")
        .join(
            current_passenger_keys(wh["dim_passenger"]),
            F.col("passenger_passport") == F.col("passport_number"),
        )
        .select(
            "ticket_number", date_key(F.col("scheduled_date")).alias("time_id"), "passenger_key"
        )
    )


def build_fact_ticket_service(src, wh, _):
    """Service lines with their ticket's flight date and passenger, in ranges of ticket numbers.

    A join would shuffle the lines by ticket and the numbering once more by
    range.  Here tickets and lines go to the same range and meet in a window,
    which holds one ticket and its few lines.
    """
    lines = wh["bridge_ticket_service"]
    tickets = src[NEW_SALES] if NEW_SALES in src else booked_tickets(src, wh, lines)
    booked = F.struct("time_id", "passenger_key").alias("booked")
    both = lines.select("ticket_number", F.struct("service_key", "quantity", "price_paid").alias("line")).unionByName(
        tickets.select("ticket_number", booked), allowMissingColumns=True
    )
    ticket = Window.partitionBy("ticket_number")
    return (
        both.repartitionByRange("ticket_number")
        .withColumn("booked", F.max("booked").over(ticket))
        .where(F.col("line").isNotNull() & F.col("booked").isNotNull())
        .select("booked.*", "line.service_key", "ticket_number", "line.quantity", "line.price_paid")
    )


LOADS: tuple[TableLoad, ...] = (
    TableLoad(
        "dim_country", ("country_code",), "country_key", build_dim_country,
        references={}, rules={}, fixed_size=True,
    ),
    TableLoad(
        "dim_city", ("city_code",), "city_key", build_dim_city,
        references={"country_key": ("dim_country", "country_key")}, rules={}, fixed_size=True,
    ),
    TableLoad(
        "dim_airport", ("iata_code",), "airport_key", build_dim_airport,
        references={"city_key": ("dim_city", "city_key")}, rules={}, fixed_size=True,
    ),
    TableLoad(
        "dim_route", ("route_code",), "route_key", build_dim_route,
        references={
            "origin_airport_key": ("dim_airport", "airport_key"),
            "destination_airport_key": ("dim_airport", "airport_key"),
        },
        rules={"airports": "origin_airport_key = destination_airport_key", "distance": "distance_km <= 0"},
        fixed_size=True,
    ),
    TableLoad(
        "dim_airline", ("iata_code",), "airline_key", build_dim_airline,
        references={"country_key": ("dim_country", "country_key")}, rules={}, fixed_size=True,
    ),
    TableLoad(
        "dim_aircraft", ("tail_number",), "aircraft_key", build_dim_aircraft,
        references={},
        rules={
            "seats": "CAST(economy_seats AS INT) + business_seats + first_seats > total_seats",
            "seat_range": "total_seats <= 0 OR economy_seats < 0 OR business_seats < 0 OR first_seats < 0",
        },
        fixed_size=True,
    ),
    TableLoad(
        "dim_time", ("time_id",), None, build_dim_time, references={}, rules={}, fixed_size=True,
    ),
    TableLoad(
        "dim_passenger", ("passport_number", "email"), "passenger_key", build_dim_passenger,
        references={}, rules={}, nullable=("phone", "valid_to"), rows_of="passenger",
    ),
    TableLoad(
        "dim_service", ("service_code",), "service_key", build_dim_service,
        references={}, rules={}, fixed_size=True,
    ),
    TableLoad(
        "fact_ticket_sales", ("ticket_number",), "ticket_sales_id", build_fact_ticket_sales,
        references={
            "time_id": ("dim_time", "time_id"),
            "passenger_key": ("dim_passenger", "passenger_key"),
            "route_key": ("dim_route", "route_key"),
            "airline_key": ("dim_airline", "airline_key"),
            "aircraft_key": ("dim_aircraft", "aircraft_key"),
        },
        rules={
            "cabin_class": _in("cabin_class", CABIN_CLASS),
            "ticket_status": _in("ticket_status", TICKET_STATUS),
            "payment_method": _in("payment_method", PAYMENT_METHOD, nullable=True),
            "payment_status": _in("payment_status", PAYMENT_STATUS),
            "price": "price < 0",
            "baggage_kg": "baggage_kg < 0",
        },
        nullable=("payment_method",),
        rows_of="ticket",
    ),
    TableLoad(
        "fact_flight_performance", ("flight_number", "time_id"), "flight_perf_id",
        build_fact_flight_performance,
        references={
            "time_id": ("dim_time", "time_id"),
            "route_key": ("dim_route", "route_key"),
            "airline_key": ("dim_airline", "airline_key"),
            "aircraft_key": ("dim_aircraft", "aircraft_key"),
        },
        rules={
            "status": _in("status", FLIGHT_STATUS),
            "measures": "delay_minutes < 0 OR tickets_sold < 0 OR total_revenue < 0",
        },
        rows_of="flight",
        keyed=flights_with_time,
    ),
    TableLoad(
        "bridge_ticket_service", ("ticket_number", "service_key"), None,
        build_bridge_ticket_service,
        references={
            "ticket_number": ("fact_ticket_sales", "ticket_number"),
            "service_key": ("dim_service", "service_key"),
        },
        rules={"quantity": "quantity <= 0", "price_paid": "price_paid < 0"},
        rows_of="ticket_service",
        keyed=lines_with_service,
        waits="service_key IS NULL",
    ),
    TableLoad(
        "fact_ticket_service", ("ticket_number", "service_key"), "ticket_service_id",
        build_fact_ticket_service,
        references={
            "time_id": ("dim_time", "time_id"),
            "passenger_key": ("dim_passenger", "passenger_key"),
            "service_key": ("dim_service", "service_key"),
            "ticket_number": ("fact_ticket_sales", "ticket_number"),
        },
        rules={"quantity": "quantity <= 0", "price_paid": "price_paid < 0"},
        rows_of="bridge_ticket_service",
        in_ranges=True,
    ),
)


OVERFLOW = "flight total overflows its column"


def guard_measures(df: DataFrame) -> DataFrame:
    """Fail the writing job when a flight total does not fit its stored type.

    The check runs inside the job that writes the part, so the totals are
    computed once; a failed job leaves an uncommitted part that is never read.
    """
    too_big = (F.col("tickets_sold") > SMALLINT_MAX) | (
        F.col("total_revenue") > F.lit(MONEY_LIMIT).cast("decimal(10,2)")
    )
    fail = F.raise_error(F.concat(F.lit(OVERFLOW + ": "), F.col("flight_number")))
    return df.withColumn(
        "tickets_sold", F.when(too_big, fail.cast("bigint")).otherwise(F.col("tickets_sold"))
    )


@contextmanager
def rejecting_failures(name: str) -> Iterator[None]:
    """Turn the checks that fail a running job into a rejected load."""
    try:
        yield
    except Exception as err:
        for problem in (OVERFLOW, REPEATED):
            if problem in str(err):
                raise LoadRejected(f"{name}: {problem}") from err
        raise


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def _numbers(column: str) -> Column:
    """The numbers of a group as a bitmap, one bit for each that occurs; nulls are left out."""
    return F.bitmap_construct_agg(F.bitmap_bit_position(column))


def repeated_numbers(df: DataFrame, column: str) -> DataFrame:
    """A row for every range of numbers in which one occurs twice; only bitmaps are shuffled."""
    ranges = df.groupBy(F.bitmap_bucket_number(column)).agg(F.count(column).alias("n"), _numbers(column).alias("bits"))
    return ranges.where(F.col("n") > F.bitmap_count("bits"))


def unlisted_numbers(df: DataFrame, parent: DataFrame, column: str) -> DataFrame:
    """A row for every range of numbers in which one occurs in ``df`` but not in ``parent``."""
    listed = parent.select(column, F.col(column).alias("listed"))
    both = df.select(column, F.lit(None).cast("bigint").alias("listed")).unionByName(listed).where(F.col(column).isNotNull())
    ranges = both.groupBy(F.bitmap_bucket_number(column)).agg(_numbers(column).alias("all"), _numbers("listed").alias("listed"))
    return ranges.where(F.bitmap_count("all") > F.bitmap_count("listed"))


def repeated_keys(part: DataFrame, key: list[str]) -> DataFrame:
    """A row for every value of the key's first column under which a whole key occurs twice.

    Rows that share the first column mostly lie side by side, so few of them are shuffled.
    """
    first, *rest = key
    rows = F.count(F.lit(1)).alias("n")
    if not rest:
        return part.groupBy(first).agg(rows).where("n > 1")
    return part.groupBy(first).agg(rows, F.collect_set(F.struct(*rest)).alias("others")).where(F.col("n") > F.size("others"))


def structural_problems(
    name: str, part: DataFrame, load: TableLoad, wh: dict[str, DataFrame], existing: DataFrame, distinct: bool
) -> DataFrame:
    """One row per kind of broken key or reference found in a written part.

    Every check is limited to its first offending row and the checks are
    unioned, so they run as one job however many there are.
    """
    nk = list(load.natural_key)
    checks = [
        part.select(*nk).join(existing.select(*nk), nk, "left_semi").select(
            F.lit(f"natural key {nk} already present").alias("p")
        ),
    ]
    if not distinct:
        checks.append(repeated_keys(part, nk).select(F.lit(f"natural key {nk} repeated").alias("p")))
    if load.surrogate:
        sk = load.surrogate
        checks.append(repeated_numbers(part, sk).select(F.lit(f"{sk} repeated").alias("p")))
        checks.append(
            part.select(sk).join(existing.select(sk), sk, "left_semi").select(F.lit(f"{sk} already used").alias("p"))
        )
    growing = {other.name: other.surrogate for other in LOADS if other.rows_of}
    for col, (parent, pcol) in load.references.items():
        parent_df = (wh[parent] if parent != name else part).select(F.col(pcol).alias(col))
        if growing.get(parent) == pcol:
            missing = unlisted_numbers(part, parent_df, col)
        else:
            child = part.where(F.col(col).isNotNull()).select(col)
            # Values that come in runs are shuffled once a task.
            missing = (child.distinct() if parent in growing else child).join(parent_df, col, "left_anti")
        checks.append(missing.select(F.lit(f"{col} without a {parent} row").alias("p")))
    limited = [c.limit(1) for c in checks]
    out = limited[0]
    for c in limited[1:]:
        out = out.unionByName(c)
    return out


def check_part(
    name: str,
    part: DataFrame,
    load: TableLoad,
    wh: dict[str, DataFrame],
    existing: DataFrame,
    distinct: bool = False,
) -> tuple[int, list[str]]:
    """Row count and every missing value, broken key, reference and rule of a written part, in one job.

    With ``distinct``, the numbering has already made sure that no natural key repeats.
    """
    required = [c for c in SCHEMAS[name].names if c not in load.nullable]
    rules = load.rules | {f"{c} required": f"{c} IS NULL" for c in required}
    aggs = [F.count(F.lit(1)).cast("bigint").alias("_rows")] + [
        F.sum(F.when(F.expr(p), 1).otherwise(0)).cast("bigint").alias(r) for r, p in rules.items()
    ]
    names = ["_rows", *rules]
    per_rule = part.agg(*aggs).select(
        F.explode(F.array(*[F.struct(F.lit(n).alias("p"), F.col(n).alias("n")) for n in names])).alias("x")
    ).select("x.p", "x.n")
    structural = structural_problems(name, part, load, wh, existing, distinct).select("p", F.lit(1).cast("bigint").alias("n"))
    found = {r.p: r.n for r in per_rule.unionByName(structural).collect()}
    n = found.pop("_rows")
    problems = [f"rule {r} broken by {found[r]} rows" if r in rules else r for r in found if found[r]]
    return n, problems


@dataclass(frozen=True)
class Pending:
    """Source rows to load, their number, and up to which change of the source they go."""

    rows: DataFrame
    count: int
    upto: str


class WarehouseStore:
    """Warehouse tables stored as committed Parquet parts, appended per load."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.store = TableStore(spark, root)

    def reset(self) -> None:
        """Replace the thirteen warehouse tables with empty typed ones (nothing is deleted)."""
        self.store.create_empty("reset::", SCHEMAS | {load.waiting: SCHEMAS[load.name] for load in LOADS if load.rows_of})

    def table(self, name: str) -> DataFrame:
        return self.store.read(name, SCHEMAS[name])

    def tables(self) -> dict[str, DataFrame]:
        return {n: self.table(n) for n in WAREHOUSE_TABLES}

    def load_table(
        self,
        load: TableLoad,
        source: dict[str, DataFrame],
        refresh_date,
        commit: bool = True,
    ) -> int:
        """Append the new rows of one table, all or nothing; returns rows added.

        With ``commit=False`` the part is written and checked but never made
        visible, as when a job dies between writing and committing.
        """
        wh = self.tables()
        existing = wh[load.name]
        nk = list(load.natural_key)
        pending = self._pending_rows(load, source, wh) if load.rows_of else None
        if pending:
            if not pending.count:
                return 0
            source = source | {load.rows_of: pending.rows}
        new = load.build(source, wh | source if load.rows_of in SCHEMAS else wh, refresh_date)
        if load.name == "fact_flight_performance":
            new = guard_measures(new)
        if not pending:
            new = new.join(existing.select(*nk), nk, "left_anti")
        with rejecting_failures(load.name):
            if load.surrogate is not None:
                base = 0 if self.store.row_count(load.name) == 0 else max_key(existing, load.surrogate)
                new = assign_surrogate_keys(new, load.surrogate, nk, base, load.fixed_size, load.in_ranges)
            path = self.store.write_part(load.name, conform(new, SCHEMAS[load.name]))
        part = self.spark.read.schema(SCHEMAS[load.name]).parquet(path)
        distinct = load.surrogate is not None and not load.fixed_size
        n, problems = check_part(load.name, part, load, wh, existing, distinct)
        if n and problems:
            raise LoadRejected(f"{load.name}: " + "; ".join(problems))
        parts: dict[str, tuple] = {load.name: (APPEND, path, n)} if n else {}
        if pending and n == pending.count:
            parts[load.waiting] = (EMPTY, pending.rows.schema.json(), 0)
        elif pending:
            keyed = load.keyed(pending.rows, wh)
            if load.waits:
                without_parent = keyed.where(load.waits)
            else:
                # Few keys wait, so the keys meet first and whole rows need not be shuffled.
                missing = written(keyed.select(*nk).join(part.select(*nk), nk, "left_anti"))
                without_parent = keyed.join(missing, nk, "left_semi")
            waiting = self.store.counted_part(load.waiting, without_parent.select(pending.rows.columns), SNAPSHOT)
            parts[load.waiting] = waiting if waiting[2] else (EMPTY, pending.rows.schema.json(), 0)
        if commit and parts:
            self.store.commit(f"load:{load.name}:{pending.upto if pending else ''}", parts)
        return n

    def _pending_rows(self, load: TableLoad, source: dict[str, DataFrame], wh: dict[str, DataFrame]) -> Pending:
        """Rows that changed since the table's last load or wait for a parent, and are not in it yet."""
        marks = [c["label"].split(":", 2)[2] for c in self.store.commits() if c["table_name"] == load.waiting]
        since = marks[-1] if marks else ""
        if load.rows_of in SCHEMAS:  # appended part by part
            parts = self.store.parts(load.rows_of)
            upto = str(len(parts))
            rows = wh[load.rows_of]
            if since:
                unseen = parts[int(since) :]
                reader = self.spark.read.schema(SCHEMAS[load.rows_of])
                rows = reader.parquet(*unseen) if unseen else rows.limit(0)
        else:
            rows, upto = source[load.rows_of], None
            if since:
                # Rows of the last batch come again; those already loaded drop out below.
                rows = rows.where(F.col(LOADED_AT) >= ts_lit(since))
        nk = list(load.natural_key)
        if since:
            waiting = self.store.read(load.waiting, rows.schema)
            key = nk if load.rows_of in SCHEMAS else list(SPECS[load.rows_of].key)
            rows = rows.unionByName(waiting.join(rows.select(*key), key, "left_anti"))
        if since or self.store.row_count(load.name):
            new = load.keyed(rows, wh).join(wh[load.name].select(*nk), nk, "left_anti").select(rows.columns)
            rows = self.spark.read.schema(rows.schema).parquet(self.store.write_part(f"_pending_{load.name}", new))
        last = F.lit(None).cast("string") if upto else ts_text(F.max(LOADED_AT))
        count, latest = rows.agg(F.count(F.lit(1)), last).first()
        return Pending(rows, count, upto or max(latest or "", since))

    def refresh(
        self,
        source: dict[str, DataFrame],
        as_of,
        stop_after: int | None = None,
    ) -> dict[str, int]:
        """Run the thirteen loads in order; stop at the first that fails its checks.

        ``as_of`` is the UTC date (yyyy-MM-dd) of the latest accepted extract
        batch; it stamps new passenger versions.  ``stop_after`` ends the refresh after that many
        loads (used to show that a stopped refresh resumes cleanly).
        """
        refresh_date = as_of
        first_sales = self.store.row_count("fact_ticket_sales") == 0
        added = {}
        for i, load in enumerate(LOADS):
            if stop_after is not None and i >= stop_after:
                break
            if first_sales and load.name == "fact_ticket_service":
                source = source | {NEW_SALES: self.table("fact_ticket_sales")}
            added[load.name] = self.load_table(load, source, refresh_date)
        return added

    def row_counts(self) -> DataFrame:
        parts = [
            self.table(n).agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(n).alias("table_name"), "row_count"
            )
            for n in WAREHOUSE_TABLES
        ]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

