"""Batches that break a row rule or repeat a key."""

from contrail.plans.source_load import batch_flags
from contrail.sources.extracts import read_extracts
from builders import batch, passenger, write_raw


def test_keys_of_a_batch_are_counted_after_they_are_dealt_out(spark, tmp_path):
    """Made-up passengers, one of them twice in the second batch."""
    rows = [passenger("P1", "a@x", batch(0)), passenger("P1", "a@x", batch(1)), passenger("P1", "b@x", batch(1))]
    flags = batch_flags(read_extracts(spark, write_raw(str(tmp_path), {"passenger": rows})))
    assert sorted(r.broken for r in flags.collect()) == [False, True]
    plan = flags._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("RepartitionByExpression [extracted_at") == 12
