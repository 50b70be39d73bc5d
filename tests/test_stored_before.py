"""The source tables as earlier batches left them equal a load of those batches alone."""

from pyspark.sql import functions as F

from contrail.plans.pipeline import Pipeline, SourceStore
from contrail.sources.extracts import BATCH
from builders import batch, passenger, write_raw
from compare import rows


def test_earlier_state_equals_a_load_of_the_earlier_batches(spark, tmp_path):
    made_up = [
        passenger("P1", "a@example.org", batch(1)),
        passenger("P2", "a@example.org", batch(2)),  # rejected: the address is taken
        passenger("P1", "b@example.org", batch(3)),
        passenger("P3", "a@example.org", batch(4)),
        passenger("P1", "c@example.org", batch(5)),
    ]
    p = Pipeline(spark, write_raw(str(tmp_path), {"passenger": made_up}))
    moment = "2025-01-05 00:00:00"
    earlier = SourceStore(spark, str(tmp_path / "earlier"))
    earlier.apply({t: df.where(F.col(BATCH) < F.lit(moment).cast("timestamp")) for t, df in p.raw.items()})
    found = p.stored_before(moment)["passenger"]
    assert [(r.passport_number, r.email) for r in found.collect()] == [("P1", "b@example.org")]
    assert rows(found.collect()) == rows(earlier.table("passenger").select(found.columns).collect())
    assert p.source.refresh_date(moment) == earlier.refresh_date() == "2025-01-04"
