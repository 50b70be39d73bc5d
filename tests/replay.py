"""A brute-force, batch-after-batch replay of the source load and a daily refresh.

Plain Python over small inputs: it applies every extract batch in time
order, checking each row, merging into the state and checking unique values
on the merged state, exactly as the rules read.  After each accepted batch it
runs a warehouse refresh that only appends.  Tests compare the Spark jobs,
which never replay batches one by one, with this replay.
"""

from __future__ import annotations

import collections
import datetime as dt
from decimal import Decimal

import pyarrow.parquet as pq

from contrail.specs import MONEY_LIMIT, SOURCE_TABLES, SPECS, TABLE_NAMES, TableSpec

LIMIT = Decimal(MONEY_LIMIT)
CANCELLED = "CANCELLED"


def read_raw(folder: str) -> dict[str, list[dict]]:
    out = {}
    for t in TABLE_NAMES:
        spec = SPECS[t]
        rows = pq.read_table(f"{folder}/{t}.parquet").to_pylist()
        for r in rows:
            for c in spec.fixed:
                if r[c] is not None:
                    r[c] = r[c].rstrip(" ")
        out[t] = rows
    return out


def key_of(spec: TableSpec, r: dict) -> tuple:
    return tuple(r[c] for c in spec.key)


def key_text(values) -> str:
    return "|".join("" if v is None else str(v) for v in values)


def row_rules(spec: TableSpec, r: dict) -> set[str]:
    broken = set()
    if any(r[c] is None for c in spec.required):
        broken.add("not_null")
    for c, vals in spec.enums.items():
        if r[c] is not None and r[c] not in vals:
            broken.add("enum")
    for c in spec.positive:
        if r[c] is not None and r[c] <= 0:
            broken.add("range")
    for c in spec.non_negative:
        if r[c] is not None and r[c] < 0:
            broken.add("range")
    for col in spec.texts:
        if r[col.name] is not None and len(r[col.name]) > col.length:
            broken.add("length")
    for c in spec.small_ints:
        if r[c] is not None and not -32768 <= r[c] <= 32767:
            broken.add("integer_limit")
    for c in spec.money:
        if r[c] is not None and abs(r[c]) > LIMIT:
            broken.add("money_limit")
    if spec.name == "aircraft":
        e, b, t = r["economy_seats"], r["business_seats"], r["total_seats"]
        if None not in (e, b, t) and e + b > t:
            broken.add("seats")
    if spec.name == "route":
        o, d = r["origin_airport"], r["destination_airport"]
        if o is not None and d is not None and o == d:
            broken.add("airports")
    if spec.name == "flight":
        a, d = r["arrival_time"], r["departure_time"]
        if a is not None and d is not None and a <= d:
            broken.add("times")
    return broken


UNIQUE = [(s, [c for c in s.names if c in u]) for s in SOURCE_TABLES for u in s.unique]


def unique_value(r: dict, cols: list[str]):
    vals = tuple(r[c] for c in cols)
    return None if any(v is None for v in vals) else vals


class Replay:
    def __init__(self, raw: dict[str, list[dict]]):
        self.raw = raw
        by_batch = collections.defaultdict(lambda: collections.defaultdict(list))
        for t, rows in raw.items():
            for r in rows:
                by_batch[r["extracted_at"]][t].append(r)
        self.by_batch = by_batch
        self.state: dict[str, dict[tuple, dict]] = {t: {} for t in TABLE_NAMES}
        self.created_at: dict[tuple, dt.datetime] = {}
        self.verdicts: dict[dt.datetime, bool] = {}
        self.audit: list[tuple] = []
        self.quarantine: list[tuple] = []
        # daily warehouse
        self.dims: dict[str, set] = {n: set() for n in ("country", "city", "airport", "route", "airline", "aircraft")}
        self.passenger_pairs: dict[tuple, tuple] = {}
        self.frozen: dict[str, tuple] = {}
        self.dates: set[dt.date] = set()
        self.services: set[str] = set()
        self.flights: dict[tuple, tuple] = {}
        self.bridge: set[tuple] = set()
        self.service_sales: set[tuple] = set()
        self.growth: list[tuple] = []

    def run(self) -> "Replay":
        for b in sorted(self.by_batch):
            self.apply(b, self.by_batch[b])
        return self

    def apply(self, b, tables) -> None:
        rules: dict[tuple[str, int], set[str]] = {}
        for t, rows in tables.items():
            spec = SPECS[t]
            counts = collections.Counter(key_of(spec, r) for r in rows if None not in key_of(spec, r))
            for i, r in enumerate(rows):
                br = row_rules(spec, r)
                k = key_of(spec, r)
                if None not in k and counts[k] > 1:
                    br.add("repeated_key")
                rules[(t, i)] = br
        merged = {t: dict(self.state[t]) for t in TABLE_NAMES}
        for t, rows in tables.items():
            spec = SPECS[t]
            for r in rows:
                merged[t][key_of(spec, r)] = r
        for spec, cols in UNIQUE:
            rows = tables.get(spec.name, [])
            in_batch = {key_of(spec, r) for r in rows}
            holders = collections.defaultdict(set)
            for k, r in self.state[spec.name].items():
                v = unique_value(r, cols)
                if v is not None and k not in in_batch:
                    holders[v].add(k)
            for r in rows:
                v = unique_value(r, cols)
                if v is not None:
                    holders[v].add(key_of(spec, r))
            for i, r in enumerate(rows):
                v = unique_value(r, cols)
                if v is not None and len(holders[v] - {key_of(spec, r)}) > 0:
                    rules[(spec.name, i)].add("shared_unique")
        ok = not any(rules.values())
        self.verdicts[b] = ok
        if not ok:
            for (t, i), br in rules.items():
                if br:
                    r = tables[t][i]
                    self.quarantine.append((t, key_text(key_of(SPECS[t], r)), b, ",".join(sorted(br))))
            return
        for t, rows in tables.items():
            spec = SPECS[t]
            ins = chg = same = 0
            for r in rows:
                k = key_of(spec, r)
                old = self.state[t].get(k)
                if old is None:
                    ins += 1
                elif all(old[c] == r[c] for c in spec.value_cols):
                    same += 1
                else:
                    chg += 1
                if t == "passenger" and k not in self.created_at:
                    self.created_at[k] = b
            self.audit.append((b, t, len(rows), ins, chg, same))
        self.state = merged
        before = self.warehouse_sizes()
        self.refresh(b)
        self.growth += [(b, t, n - before[t]) for t, n in self.warehouse_sizes().items()]

    def warehouse_sizes(self) -> dict[str, int]:
        return {f"dim_{t}": len(rows) for t, rows in self.dims.items()} | {
            "dim_time": len(self.dates),
            "dim_passenger": len(self.passenger_pairs),
            "dim_service": len(self.services),
            "fact_ticket_sales": len(self.frozen),
            "fact_flight_performance": len(self.flights),
            "bridge_ticket_service": len(self.bridge),
            "fact_ticket_service": len(self.service_sales),
        }

    def refresh(self, b) -> None:
        s, d = self.state, self.dims
        d["country"] |= {k[0] for k in s["country"]}
        d["city"] |= {k[0] for k, r in s["city"].items() if r["country_code"] in d["country"]}
        d["airport"] |= {k[0] for k, r in s["airport"].items() if r["city_code"] in d["city"]}
        d["route"] |= {
            k[0]
            for k, r in s["route"].items()
            if r["origin_airport"] in d["airport"] and r["destination_airport"] in d["airport"]
        }
        d["airline"] |= {k[0] for k, r in s["airline"].items() if r["country_code"] in d["country"]}
        d["aircraft"] |= {k[0] for k in s["aircraft"]}
        passports = set()
        for k, r in s["passenger"].items():
            pair = (r["passport_number"], r["email"])
            passports.add(r["passport_number"])
            if pair not in self.passenger_pairs:
                self.passenger_pairs[pair] = (
                    r["first_name"], r["last_name"], r["nationality"], r["phone"], b.date()
                )
        for k, t in s["ticket"].items():
            if k[0] in self.frozen:
                continue
            bk = s["booking"].get((t["booking_ref"],))
            if bk is None:
                continue
            fl = s["flight"].get((bk["flight_number"], bk["scheduled_date"]))
            if fl is None or bk["passenger_passport"] not in passports:
                continue
            if fl["route_code"] not in d["route"] or fl["airline_code"] not in d["airline"]:
                continue
            if fl["tail_number"] not in d["aircraft"]:
                continue
            sd = bk["scheduled_date"]
            self.frozen[k[0]] = (
                sd.year * 10000 + sd.month * 100 + sd.day, bk["flight_number"], t["booking_ref"],
                t["cabin_class"], t["price"], t["baggage_kg"], t["ticket_status"],
                bk["payment_method"], bk["payment_status"], b,
            )
        self.dates |= {k[1] for k in s["flight"]}
        self.services |= {k[0] for k in s["service"]}
        # A load that fails stops the refresh.
        if self.load_flights(b) and self.load_bridge():
            self.load_service_sales(passports)

    def load_flights(self, b) -> bool:
        s, d = self.state, self.dims
        sold = collections.defaultdict(list)
        for t in s["ticket"].values():
            bk = s["booking"].get((t["booking_ref"],))
            if bk is not None and t["ticket_status"] != CANCELLED:
                sold[bk["flight_number"], bk["scheduled_date"]].append(t["price"])
        new = {}
        for k, f in s["flight"].items():
            known = f["route_code"] in d["route"] and f["airline_code"] in d["airline"] and f["tail_number"] in d["aircraft"]
            if known and k not in self.flights:
                prices = sold[k]
                if len(prices) > 32767 or sum(prices) > LIMIT:
                    return False
                new[k] = (
                    f["route_code"], f["airline_code"], f["tail_number"], f["status"], f["delay_minutes"],
                    len(prices), sum(prices, Decimal("0.00")), b,
                )
        self.flights |= new
        return True

    def load_bridge(self) -> bool:
        pending = {k for k in self.state["ticket_service"] if k[1] in self.services} - self.bridge
        if any(ticket not in self.frozen for ticket, _ in pending):
            return False
        self.bridge |= pending
        return True

    def load_service_sales(self, passports: set[str]) -> None:
        s = self.state
        for line in self.bridge - self.service_sales:
            bk = s["booking"].get((s["ticket"][line[:1]]["booking_ref"],))
            if bk and (bk["flight_number"], bk["scheduled_date"]) in s["flight"] and bk["passenger_passport"] in passports:
                self.service_sales.add(line)
