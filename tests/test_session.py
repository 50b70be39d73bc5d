"""Settings that jobs put on a session."""

from contrail.session import PARTITION_SIZES, apply_job_conf


def test_partition_sizes_are_limited_unless_the_session_sets_them(spark):
    name = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(name)
    spark.conf.unset(name)
    apply_job_conf(spark)
    assert spark.conf.get(name) == PARTITION_SIZES[name]
    spark.conf.set(name, "5m")
    apply_job_conf(spark)
    assert spark.conf.get(name) == "5m"
    spark.conf.set(name, before)
