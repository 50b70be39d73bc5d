"""The change-feed stream loader: restart half-way, same stored tables as the batch load."""

from functools import reduce

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from contrail.plans.pipeline import SourceStore
from contrail.sources.extracts import BATCH, read_extracts, table_path
from contrail.specs import SPECS, TABLE_NAMES
from contrail.streaming.extract_stream import run_available, to_envelope
from builders import batch, passenger, write_raw
from compare import rows


def test_restarted_stream_equals_batch_load(spark, data_dir, tmp_path):
    folder = f"{data_dir}/sf0.001"
    feed = reduce(
        lambda a, b: a.unionByName(b),
        [to_envelope(spark.read.parquet(table_path(folder, t)), t) for t in TABLE_NAMES],
    )
    cut = F.to_timestamp(F.lit("2025-09-01 00:00:00"))
    landing = tmp_path / "landing"
    feed.where(F.col(BATCH) < cut).coalesce(1).write.parquet(str(landing / "a"))
    root, ckpt = str(tmp_path / "store"), str(tmp_path / "ckpt")
    run_available(spark, f"{landing}/*", root, ckpt)
    feed.where(F.col(BATCH) >= cut).coalesce(1).write.parquet(str(landing / "b"))
    loader = run_available(spark, f"{landing}/*", root, ckpt)
    loader.apply_complete(final=True)
    loader.apply_complete(final=True)  # nothing left: no change

    batch = SourceStore(spark, str(tmp_path / "batch"))
    batch.apply(read_extracts(spark, folder))
    for t in TABLE_NAMES:
        cols = SPECS[t].stored_names
        assert rows(loader.tables()[t].select(*cols).collect()) == rows(batch.table(t).select(*cols).collect()), t
    assert rows(loader.source.table("_batches").collect()) == rows(batch.table("_batches").collect())


@pytest.fixture
def feed(spark, tmp_path):
    """A change feed of made-up passengers, one per batch, and how to land parts of it."""
    (tmp_path / "raw").mkdir()
    write_raw(str(tmp_path / "raw"), {"passenger": [passenger(f"P{d}", f"p{d}@example.org", batch(d)) for d in range(1, 6)]})
    rows = to_envelope(spark.read.parquet(table_path(str(tmp_path / "raw"), "passenger")), "passenger")

    def land(name, *days):
        rows.where(F.col(BATCH).isin(*map(batch, days))).write.parquet(str(tmp_path / "landing" / name))

    return land


@pytest.mark.parametrize("day", [1, 2], ids=["of a decided batch", "of a batch never seen"])
def test_late_rows_stop_the_stream(spark, tmp_path, feed, day):
    args = f"{tmp_path}/landing/*", str(tmp_path / "store"), str(tmp_path / "ckpt")
    feed("a", 1, 3, 4)
    loader = run_available(spark, *args)
    assert loader.tables()["passenger"].count() == 2  # the last batch may still grow
    feed("b", day)
    with pytest.raises(StreamingQueryException, match="arrived after"):
        run_available(spark, *args)


def test_new_stream_into_an_old_store(spark, tmp_path, feed):
    feed("a", 1, 2)
    run_available(spark, f"{tmp_path}/landing/a", str(tmp_path / "store"), str(tmp_path / "ckpt1"))
    feed("b", 3, 4, 5)
    loader = run_available(spark, f"{tmp_path}/landing/b", str(tmp_path / "store"), str(tmp_path / "ckpt2"))
    assert loader.tables()["passenger"].count() == 4
    # Only the batch that may still grow is read again.
    assert loader.staging.read("envelope").count() == 1
    loader.apply_complete(final=True)
    assert loader.tables()["passenger"].count() == 5


def test_rows_are_parsed_when_they_are_staged(spark, tmp_path, feed):
    feed("a", 1, 2)
    loader = run_available(spark, f"{tmp_path}/landing/*", str(tmp_path / "store"), str(tmp_path / "ckpt"))
    staged = loader.staging.read("envelope").select("table_name", "passenger.passport_number", "ticket").collect()
    assert rows(staged) == rows([("passenger", "P2", None)])  # the batch that may still grow
