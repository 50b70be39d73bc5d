"""Applying batches in steps gives the same stored tables as one load."""

import pytest
from pyspark.sql import functions as F

from contrail.plans import source_load as sl
from contrail.plans.pipeline import UNIQUE_VALUES, LateBatches, SourceStore
from contrail.sources.extracts import BATCH, read_extracts
from contrail.specs import SPECS, TABLE_NAMES
from builders import batch, passenger, write_raw
from compare import rows


@pytest.mark.parametrize("split", ["2025-03-01 00:00:00", "2026-01-15 12:00:00"])
def test_two_steps_equal_one_load(spark, data_dir, tmp_path, split):
    folder = f"{data_dir}/sf0.001"
    raw = read_extracts(spark, folder)
    cut = sl.ts_lit(split + ".000000")
    first = {t: df.where(F.col(BATCH) <= cut) for t, df in raw.items()}

    stepped = SourceStore(spark, str(tmp_path / "stepped"))
    stepped.apply(first)
    stepped.apply(raw)
    stepped.apply(raw)  # a rerun on the same input changes nothing

    whole = SourceStore(spark, str(tmp_path / "whole"))
    whole.apply(raw)

    for t in TABLE_NAMES:
        cols = SPECS[t].stored_names
        assert rows(stepped.table(t).select(*cols).collect()) == rows(whole.table(t).select(*cols).collect()), t
    assert rows(stepped.table("_batches").collect()) == rows(whole.table("_batches").collect())
    index = [s.store.read(UNIQUE_VALUES).select("cid", "pk", "value").collect() for s in (stepped, whole)]
    assert rows(index[0]) == rows(index[1])


def test_a_load_rewrites_only_the_buckets_of_its_rows(spark, tmp_path):
    """Made-up passengers: one new, one who takes over an email that became free, and one who clashes."""
    first = [passenger(f"P{k}", f"p{k}@example.org", batch(0)) for k in range(40)]
    later = [
        [passenger("P1", "new@example.org", batch(1)), passenger("N1", "n1@example.org", batch(1))],
        [passenger("P2", "p1@example.org", batch(2))],
        [passenger("P3", "p4@example.org", batch(3))],
        [passenger("P3", "p2@example.org", batch(4)), passenger("P4", "p3@example.org", batch(4), first="Eve")],
    ]
    store = SourceStore(spark, str(tmp_path / "store"), buckets=64)
    raw, earlier = first, set()
    for k, new in enumerate([[], *later]):
        raw = raw + new
        (tmp_path / str(k)).mkdir()
        verdicts = store.apply(read_extracts(spark, write_raw(str(tmp_path / str(k)), {"passenger": raw})))
        parts = set(store.store.parts("passenger"))
        assert not new or len(parts - earlier) <= len(new)
        earlier = parts
        assert verdicts.clash_rejected == ([] if k != 3 else [batch(3).strftime("%Y-%m-%d %H:%M:%S.%f")])
    emails = dict(store.table("passenger").select("passport_number", "email").collect())
    changed = {"P1": "new", "P2": "p1", "P3": "p2", "P4": "p3", "N1": "n1"}
    assert emails == {r["passport_number"]: r["email"] for r in first} | {p: f"{e}@example.org" for p, e in changed.items()}


def test_batch_older_than_the_last_decided_is_refused(spark, data_dir, tmp_path):
    raw = read_extracts(spark, f"{data_dir}/sf0.001")
    batches = [r[0] for r in raw["ticket"].select(BATCH).distinct().orderBy(BATCH).limit(3).collect()]
    store = SourceStore(spark, str(tmp_path / "late"))
    store.apply({t: df.where(F.col(BATCH) == batches[2]) for t, df in raw.items()})
    with pytest.raises(LateBatches, match=batches[1].strftime("%Y-%m-%d")):
        store.apply({t: df.where(F.col(BATCH).isin(*batches[1:])) for t, df in raw.items()})
