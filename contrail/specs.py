"""Declarative specs of the twelve source tables of the booking system.

One spec per table drives reading, trimming, rule checks, merging and the
stored schema.  Nothing here touches Spark state; the specs are plain data.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import types as T

_SIMPLE_TYPES = {
    "string": T.StringType(),
    "smallint": T.ShortType(),
    "int": T.IntegerType(),
    "bigint": T.LongType(),
    "double": T.DoubleType(),
    "boolean": T.BooleanType(),
    "date": T.DateType(),
    "timestamp": T.TimestampType(),
}


def spark_type(name: str) -> T.DataType:
    """The Spark type of a simple type name such as ``smallint`` or ``decimal(10,2)``."""
    m = re.fullmatch(r"decimal\((\d+),(\d+)\)", name)
    if m:
        return T.DecimalType(int(m.group(1)), int(m.group(2)))
    return _SIMPLE_TYPES[name]


def struct(columns: str) -> T.StructType:
    """A schema from ``"name type, name type"`` (types as in :func:`spark_type`)."""
    fields = []
    for item in columns.split(", "):
        name, dtype = item.split(" ")
        fields.append(T.StructField(name, spark_type(dtype), True))
    return T.StructType(fields)


@dataclass(frozen=True)
class Column:
    """A source column with its stored Spark type and declared limits."""

    name: str
    dtype: str
    length: int | None = None  # declared maximum length of text, in characters
    fixed: bool = False  # fixed-width code: trailing blanks do not count
    nullable: bool = False


@dataclass(frozen=True)
class Reference:
    """A foreign key from ``cols`` of the child to ``parent_cols`` of ``parent``."""

    cols: tuple[str, ...]
    parent: str
    parent_cols: tuple[str, ...]


@dataclass(frozen=True)
class CrossRule:
    """A rule across columns; ``violation`` is a SQL predicate true on a broken row.

    A null operand makes the predicate null, so such a row passes.
    """

    name: str
    violation: str


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[Column, ...]
    key: tuple[str, ...]
    unique: tuple[tuple[str, ...], ...] = ()
    enums: dict[str, tuple[str, ...]] = field(default_factory=dict)
    positive: tuple[str, ...] = ()  # must be > 0
    non_negative: tuple[str, ...] = ()  # must be >= 0
    cross: tuple[CrossRule, ...] = ()
    references: tuple[Reference, ...] = ()
    # Columns the extract omits that the stored table fills on insert:
    # name -> (type, "zero" | "load_time").
    filled_on_insert: dict[str, tuple[str, str]] = field(default_factory=dict)
    filled_before: str | None = None  # stored column they come before; none: they come last

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def stored_names(self) -> list[str]:
        place = self.names.index(self.filled_before) if self.filled_before else len(self.names)
        return [*self.names[:place], *self.filled_on_insert, *self.names[place:]]

    @property
    def value_cols(self) -> list[str]:
        return [c for c in self.names if c not in self.key]

    @property
    def required(self) -> list[str]:
        return [c.name for c in self.columns if not c.nullable]

    @property
    def fixed(self) -> list[str]:
        return [c.name for c in self.columns if c.fixed]

    @property
    def small_ints(self) -> list[str]:
        return [c.name for c in self.columns if c.dtype == "smallint"]

    @property
    def money(self) -> list[str]:
        return [c.name for c in self.columns if c.dtype.startswith("decimal")]

    @property
    def texts(self) -> list[Column]:
        return [c for c in self.columns if c.length is not None]

    def column(self, name: str) -> Column:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(name)


MONEY = "decimal(10,2)"
# Largest absolute amount a money column (10 digits, 2 after the point) holds.
MONEY_LIMIT = "99999999.99"
SMALLINT_MIN, SMALLINT_MAX = -32768, 32767


def _s(name, length, fixed=False, nullable=False):
    return Column(name, "string", length, fixed, nullable)


# Allowed values of the enumerated source columns.
FLIGHT_STATUS = ("SCHEDULED", "BOARDING", "DEPARTED", "ARRIVED", "CANCELLED", "DELAYED")
PAYMENT_STATUS = ("PENDING", "PAID", "REFUNDED", "FAILED")
PAYMENT_METHOD = ("CARD", "BANK_TRANSFER", "CASH")
CABIN_CLASS = ("ECONOMY", "BUSINESS", "FIRST")
TICKET_STATUS = ("ISSUED", "CHECKED_IN", "BOARDED", "USED", "CANCELLED")
SERVICE_CATEGORY = ("BAGGAGE", "MEAL", "SEAT", "INSURANCE", "PRIORITY", "OTHER")

CANCELLED = "CANCELLED"


COUNTRY = TableSpec(
    "country",
    (_s("country_code", 2, fixed=True), _s("country_name", 100)),
    key=("country_code",),
    unique=(("country_name",),),
)

CITY = TableSpec(
    "city",
    (_s("city_code", 3, fixed=True), _s("city_name", 100), _s("country_code", 2, fixed=True)),
    key=("city_code",),
    references=(Reference(("country_code",), "country", ("country_code",)),),
)

AIRPORT = TableSpec(
    "airport",
    (
        _s("iata_code", 3, fixed=True),
        _s("airport_name", 150),
        _s("city_code", 3, fixed=True),
        _s("timezone", 50),
    ),
    key=("iata_code",),
    references=(Reference(("city_code",), "city", ("city_code",)),),
)

AIRLINE = TableSpec(
    "airline",
    (
        _s("iata_code", 2, fixed=True),
        _s("airline_name", 150),
        _s("country_code", 2, fixed=True),
        Column("is_active", "boolean"),
    ),
    key=("iata_code",),
    unique=(("airline_name",),),
    references=(Reference(("country_code",), "country", ("country_code",)),),
)

AIRCRAFT = TableSpec(
    "aircraft",
    (
        _s("tail_number", 10),
        _s("model", 50),
        Column("total_seats", "smallint"),
        Column("economy_seats", "smallint"),
        Column("business_seats", "smallint"),
        _s("airline_code", 2, fixed=True),
    ),
    key=("tail_number",),
    positive=("total_seats",),
    non_negative=("economy_seats", "business_seats"),
    cross=(
        CrossRule(
            "seats",
            "CAST(economy_seats AS BIGINT) + CAST(business_seats AS BIGINT) > CAST(total_seats AS BIGINT)",
        ),
    ),
    references=(Reference(("airline_code",), "airline", ("iata_code",)),),
    filled_on_insert={"first_seats": ("smallint", "zero")},
    filled_before="airline_code",
)

ROUTE = TableSpec(
    "route",
    (
        _s("route_code", 10),
        _s("origin_airport", 3, fixed=True),
        _s("destination_airport", 3, fixed=True),
        Column("distance_km", "smallint"),
    ),
    key=("route_code",),
    unique=(("origin_airport", "destination_airport"),),
    positive=("distance_km",),
    cross=(CrossRule("airports", "origin_airport = destination_airport"),),
    references=(
        Reference(("origin_airport",), "airport", ("iata_code",)),
        Reference(("destination_airport",), "airport", ("iata_code",)),
    ),
)

SERVICE = TableSpec(
    "service",
    (
        _s("service_code", 10),
        _s("service_name", 100),
        _s("category", 30),
        Column("base_price", MONEY),
    ),
    key=("service_code",),
    unique=(("service_name",),),
    enums={"category": SERVICE_CATEGORY},
    non_negative=("base_price",),
)

FLIGHT = TableSpec(
    "flight",
    (
        _s("flight_number", 8),
        Column("scheduled_date", "date"),
        _s("airline_code", 2, fixed=True),
        _s("route_code", 10),
        _s("tail_number", 10),
        Column("departure_time", "timestamp"),
        Column("arrival_time", "timestamp"),
        _s("status", 20),
        Column("delay_minutes", "smallint"),
    ),
    key=("flight_number", "scheduled_date"),
    enums={"status": FLIGHT_STATUS},
    non_negative=("delay_minutes",),
    cross=(CrossRule("times", "arrival_time <= departure_time"),),
    references=(
        Reference(("airline_code",), "airline", ("iata_code",)),
        Reference(("route_code",), "route", ("route_code",)),
        Reference(("tail_number",), "aircraft", ("tail_number",)),
    ),
)

PASSENGER = TableSpec(
    "passenger",
    (
        _s("passport_number", 20),
        _s("first_name", 80),
        _s("last_name", 80),
        Column("date_of_birth", "date"),
        _s("nationality", 2, fixed=True),
        _s("email", 150),
        _s("phone", 20, nullable=True),
    ),
    key=("passport_number",),
    unique=(("email",),),
    references=(Reference(("nationality",), "country", ("country_code",)),),
    filled_on_insert={"created_at": ("timestamp", "load_time")},
)

BOOKING = TableSpec(
    "booking",
    (
        _s("booking_ref", 6, fixed=True),
        _s("passenger_passport", 20),
        _s("flight_number", 8),
        Column("scheduled_date", "date"),
        Column("booked_at", "timestamp"),
        Column("total_amount", MONEY),
        _s("currency", 3, fixed=True),
        _s("payment_status", 20),
        _s("payment_method", 20, nullable=True),
    ),
    key=("booking_ref",),
    enums={"payment_status": PAYMENT_STATUS, "payment_method": PAYMENT_METHOD},
    non_negative=("total_amount",),
    references=(
        Reference(("passenger_passport",), "passenger", ("passport_number",)),
        Reference(("flight_number", "scheduled_date"), "flight", ("flight_number", "scheduled_date")),
    ),
)

TICKET = TableSpec(
    "ticket",
    (
        _s("ticket_number", 14),
        _s("booking_ref", 6, fixed=True),
        _s("seat_number", 4),
        _s("cabin_class", 10),
        _s("fare_basis", 10, nullable=True),
        Column("price", MONEY),
        Column("baggage_kg", "smallint"),
        _s("ticket_status", 20),
    ),
    key=("ticket_number",),
    enums={"cabin_class": CABIN_CLASS, "ticket_status": TICKET_STATUS},
    non_negative=("price", "baggage_kg"),
    references=(Reference(("booking_ref",), "booking", ("booking_ref",)),),
)

TICKET_SERVICE = TableSpec(
    "ticket_service",
    (
        _s("ticket_number", 14),
        _s("service_code", 10),
        Column("quantity", "smallint"),
        Column("price_paid", MONEY),
    ),
    key=("ticket_number", "service_code"),
    positive=("quantity",),
    non_negative=("price_paid",),
    references=(
        Reference(("ticket_number",), "ticket", ("ticket_number",)),
        Reference(("service_code",), "service", ("service_code",)),
    ),
)

# Parents come before children, the order a person would load them in.
SOURCE_TABLES: tuple[TableSpec, ...] = (
    COUNTRY,
    CITY,
    AIRPORT,
    AIRLINE,
    AIRCRAFT,
    ROUTE,
    SERVICE,
    FLIGHT,
    PASSENGER,
    BOOKING,
    TICKET,
    TICKET_SERVICE,
)
SPECS: dict[str, TableSpec] = {s.name: s for s in SOURCE_TABLES}
TABLE_NAMES: tuple[str, ...] = tuple(SPECS)
# Tables that grow with the business; the others are reference data of about fixed size.
GROWING_TABLES = ("flight", "passenger", "booking", "ticket", "ticket_service")
