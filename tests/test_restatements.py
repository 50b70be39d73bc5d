"""Restated statuses and revenue against a replay that keeps the state after every accepted batch."""

import collections
from decimal import Decimal

import pytest

from builders import batch, write_raw
from compare import rows
from contrail import jobs
from contrail.specs import SPECS
from replay import Replay, key_text, read_raw
from test_refresh_history import booking, flight, reference_rows, ticket

STATUS = {"flight": "status", "booking": "payment_status", "ticket": "ticket_status"}


class WatchedReplay(Replay):
    """Notes every status a key takes, and the state at each month's end."""

    def __init__(self, raw):
        super().__init__(raw)
        self.taken = collections.defaultdict(list)
        self.month_ends = {}

    def apply(self, b, tables):
        super().apply(b, tables)
        if not self.verdicts[b]:
            return
        self.month_ends[b.year, b.month] = b, self.state
        for t, column in STATUS.items():
            for r in tables.get(t, []):
                taken = self.taken[t, key_text(r[c] for c in SPECS[t].key)]
                if not taken or taken[-1][1] != r[column]:
                    taken.append((b, r[column]))

    def reverted(self):
        for (t, key), taken in self.taken.items():
            for i, (b, status) in enumerate(taken):
                if status in [s for _, s in taken[:i]]:
                    yield t, key, b, taken[i - 1][1], status, i == len(taken) - 1

    def revenue(self):
        for b, state in self.month_ends.values():
            sums = collections.defaultdict(lambda: [0, Decimal(0)])
            for t in state["ticket"].values():
                bk = state["booking"].get((t["booking_ref"],))
                if t["ticket_status"] == "CANCELLED" or bk is None:
                    continue
                if (bk["flight_number"], bk["scheduled_date"]) in state["flight"]:
                    total = sums[bk["scheduled_date"].year, bk["scheduled_date"].month]
                    total[0] += 1
                    total[1] += t["price"]
            for month, total in sums.items():
                yield b, *month, *total


def check(spark, folder):
    replay = WatchedReplay(read_raw(folder)).run()
    reverted, revenue = (f(spark, folder).collect() for f in (jobs.reverted_statuses, jobs.revenue_as_known))
    assert rows(reverted) == rows(replay.reverted())
    assert rows(revenue) == rows(replay.revenue())
    return reverted, revenue


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_given_extracts(spark, data_dir, name):
    check(spark, f"{data_dir}/{name}")


def test_statuses_and_prices_that_change_within_and_after_a_month(spark, tmp_path):
    at = [batch(d) for d in (0, 3, 40, 45, 100)]
    tables = reference_rows(at[0]) | {
        "flight": [flight("F1", at[0]), flight("F2", at[2])],
        "booking": [booking("B1", "F1", at[0]), booking("B2", "F2", at[0])]
        + [booking("B1", "F1", at[i]) | {"payment_status": s} for i, s in ((1, "PENDING"), (2, "PAID"), (4, "PENDING"))],
        "ticket": [
            ticket("T1", "B1", "5.00", at[0]),
            ticket("T1", "B1", "7.00", at[1]),
            ticket("T1", "B1", "7.00", at[3], status="CANCELLED"),
            ticket("T1", "B1", "8.00", at[4]),
            ticket("T2", "B2", "1.00", at[0]),
        ],
    }
    reverted, revenue = check(spark, write_raw(str(tmp_path), tables))
    assert [r.new_status for r in reverted if r.table_name == "booking"] == ["PAID", "PENDING"]
    assert sorted(r.total_revenue for r in revenue) == [Decimal("1.00"), Decimal("7.00"), Decimal("9.00")]
