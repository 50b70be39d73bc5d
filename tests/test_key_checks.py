"""Checks on the keys of warehouse rows, and what they cost."""

import pytest
from pyspark.sql import functions as F

from contrail.operators.keys import REPEATED, assign_surrogate_keys
from contrail.sources.store import TableStore
from contrail.plans.source_load import key_bucket
from contrail.plans.warehouse import repeated_keys, repeated_numbers, unlisted_numbers
from contrail.specs import SPECS


def numbers(spark, *values):
    return spark.createDataFrame([(v,) for v in values], "k bigint")


def test_repeated_numbers(spark):
    keys = spark.range(1, 100_001).select(F.col("id").alias("k"))
    assert repeated_numbers(keys, "k").isEmpty()
    for again in (1, 32_768, 32_769, 100_000):
        assert repeated_numbers(keys.unionByName(numbers(spark, again)), "k").count() == 1


def test_unlisted_numbers(spark):
    parent = numbers(spark, 1, 2, 32_768, 32_769, 70_000)
    assert unlisted_numbers(numbers(spark, 1, 1, 32_769, 70_000, None), parent, "k").isEmpty()
    for missing in (3, 32_767, 70_001, 500_000):
        assert unlisted_numbers(numbers(spark, 1, missing), parent, "k").count() == 1


def test_numbering_fails_on_a_repeated_natural_key(spark):
    rows = spark.range(1000).select(F.col("id").alias("k"), F.lit(None).cast("string").alias("v"))
    assert assign_surrogate_keys(rows, "sk", ["k", "v"]).count() == 1000
    with pytest.raises(Exception, match=REPEATED):
        assign_surrogate_keys(rows.unionByName(rows.where("k = 7")), "sk", ["k", "v"]).count()


def test_rows_are_not_shuffled_to_meet_an_empty_table(spark, tmp_path):
    rows = spark.range(1000).select(F.col("id").alias("k"))
    store = TableStore(spark, str(tmp_path))
    store.create_empty("create", {"t": rows.schema})
    for how, left in (("left_semi", 0), ("left_anti", 1000)):
        joined = rows.join(store.read("t", rows.schema).hint("merge"), "k", how)
        assert "Exchange" not in joined._jdf.queryExecution().executedPlan().toString()
        assert joined.count() == left


def test_repeated_keys_of_one_and_of_several_columns(spark):
    lines = spark.createDataFrame([("a", 1), ("a", 2), ("b", 1), ("c", None)], "t string, s bigint")
    assert repeated_keys(lines, ["t", "s"]).isEmpty()
    assert [r.t for r in repeated_keys(lines, ["t"]).collect()] == ["a"]
    for again in (("a", 2), ("c", None)):
        more = lines.unionByName(spark.createDataFrame([again], lines.schema))
        assert [r.t for r in repeated_keys(more, ["t", "s"]).collect()] == [again[0]]


def test_service_lines_of_a_ticket_share_a_bucket(spark):
    lines = spark.range(50).select(F.lit("t1").alias("ticket_number"), F.col("id").cast("string").alias("service_code"))
    assert lines.select(key_bucket(SPECS["ticket_service"], 32)).distinct().count() == 1
