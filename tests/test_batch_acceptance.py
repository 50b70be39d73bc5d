"""Batch acceptance on made-up passenger batches, against the replay.

Emails here are invented for the test.  Emails are drawn from a small pool
so that batches often clash with the stored state, and a rejected batch
changes what later batches meet.
"""

import random

import pytest

from contrail import jobs
from compare import rows
from builders import batch, passenger, write_raw
from replay import Replay, read_raw


def scenario(seed: int) -> dict[str, list[dict]]:
    rnd = random.Random(seed)
    passports = [f"P{i}" for i in range(5)]
    emails = [f"user{i}@example.test" for i in range(6)]
    out = []
    for day in range(25):
        at = batch(day)
        for p in rnd.sample(passports, rnd.randint(1, 3)):
            first = None if rnd.random() < 0.05 else "Ana"
            out.append(passenger(p, rnd.choice(emails), at, first=first))
    return {"passenger": out}


@pytest.mark.parametrize("seed", [1, 2, 3, 4, 5, 6])
def test_clash_fixpoint_matches_replay(spark, tmp_path, seed):
    folder = write_raw(str(tmp_path), scenario(seed))
    replay = Replay(read_raw(folder)).run()
    got = rows(jobs.load_source_batch(spark, folder).collect())
    assert got == rows(replay.verdicts.items())
    stored = rows(r[:7] for r in jobs.load_passenger(spark, folder).collect())
    want = rows(
        tuple(r[c] for c in ("passport_number", "first_name", "last_name", "date_of_birth",
                             "nationality", "email", "phone"))
        for r in replay.state["passenger"].values()
    )
    assert stored == want
    assert rows(jobs.rejected_batch_rows(spark, folder).collect()) == rows(replay.quarantine)


def test_a_key_that_gives_up_its_email_no_longer_holds_it(spark, tmp_path):
    # The second batch is rejected for P1's missing (made-up) email only: P2 may take the one P1 had.
    rows_in = [
        passenger("P1", "a@example.test", batch(0)),
        passenger("P1", None, batch(1)),
        passenger("P2", "a@example.test", batch(1)),
    ]
    folder = write_raw(str(tmp_path), {"passenger": rows_in})
    broken = [(r.row_key, r.rules) for r in jobs.rejected_batch_rows(spark, folder).collect()]
    assert broken == [("P1", "not_null")]


def test_email_swap_in_one_batch_is_accepted(spark, tmp_path):
    # Two passengers exchange their (made-up) emails in one batch: after the
    # merge every email has one holder, so the batch is accepted.
    rows_in = [
        passenger("P1", "a@example.test", batch(0)),
        passenger("P2", "b@example.test", batch(0)),
        passenger("P1", "b@example.test", batch(1)),
        passenger("P2", "a@example.test", batch(1)),
    ]
    folder = write_raw(str(tmp_path), {"passenger": rows_in})
    verdicts = {r.extracted_at.day: r.accepted for r in jobs.load_source_batch(spark, folder).collect()}
    assert verdicts == {1: True, 2: True}


def test_clash_rejection_changes_later_batches(spark, tmp_path):
    # Batch 2 gives P2 the email P1 holds: rejected.  Batch 3 moves P1 away
    # and batch 4 gives P2 that email again: accepted only because batch 2
    # never applied.
    rows_in = [
        passenger("P1", "a@example.test", batch(0)),
        passenger("P2", "b@example.test", batch(0)),
        passenger("P2", "a@example.test", batch(1)),
        passenger("P1", "c@example.test", batch(2)),
        passenger("P2", "a@example.test", batch(3)),
    ]
    folder = write_raw(str(tmp_path), {"passenger": rows_in})
    verdicts = {r.extracted_at.day: r.accepted for r in jobs.load_source_batch(spark, folder).collect()}
    assert verdicts == {1: True, 2: False, 3: True, 4: True}
    emails = {r.passport_number: r.email for r in jobs.load_passenger(spark, folder).collect()}
    assert emails == {"P1": "c@example.test", "P2": "a@example.test"}
