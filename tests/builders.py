"""Write small raw extract tables for scenario tests."""

from __future__ import annotations

import datetime as dt

import pyarrow as pa
import pyarrow.parquet as pq

from contrail.specs import SPECS, TABLE_NAMES

_RAW_TYPES = {
    "string": pa.string(),
    "smallint": pa.int32(),
    "decimal(10,2)": pa.decimal128(12, 2),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", tz="UTC"),
    "boolean": pa.bool_(),
}


def raw_schema(table: str) -> pa.Schema:
    spec = SPECS[table]
    fields = [pa.field(c.name, _RAW_TYPES[c.dtype]) for c in spec.columns]
    fields.append(pa.field("extracted_at", pa.timestamp("us", tz="UTC")))
    return pa.schema(fields)


def write_raw(folder: str, tables: dict[str, list[dict]]) -> str:
    """Write every source table (missing ones empty) as ``<folder>/<table>.parquet``."""
    for t in TABLE_NAMES:
        schema = raw_schema(t)
        rows = tables.get(t, [])
        cols = {f.name: [r.get(f.name) for r in rows] for f in schema}
        pq.write_table(pa.table(cols, schema=schema), f"{folder}/{t}.parquet")
    return folder


def batch(day: int, hour: int = 2) -> dt.datetime:
    """The extract batch stamped ``day`` days after 2025-01-01, at ``hour`` UTC."""
    return dt.datetime(2025, 1, 1, hour, tzinfo=dt.timezone.utc) + dt.timedelta(days=day)


def passenger(passport: str, email: str, at: dt.datetime, first: str = "Ana", phone=None) -> dict:
    return {
        "passport_number": passport, "first_name": first, "last_name": "Made-Up",
        "date_of_birth": dt.date(1990, 1, 1), "nationality": "XX", "email": email,
        "phone": phone, "extracted_at": at,
    }
