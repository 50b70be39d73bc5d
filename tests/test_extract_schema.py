"""Extract files are read under their declared types."""

from decimal import Decimal

import pytest

from contrail.sources.extracts import declared_schema, read_extract
from contrail.specs import SPECS


def test_wrong_type_fails_the_read(spark, data_dir, tmp_path):
    good = read_extract(spark, f"{data_dir}/sf0.001", "service")
    assert good.schema.simpleString() == declared_schema("service").simpleString()
    finer = good.limit(5).withColumn("base_price", good.base_price.cast("decimal(14,4)") + Decimal("0.0001"))
    finer.write.parquet(str(tmp_path / "service.parquet"))
    with pytest.raises(Exception, match="base_price"):
        read_extract(spark, str(tmp_path), "service").collect()


def test_stored_aircraft_columns():
    assert SPECS["aircraft"].stored_names == [
        "tail_number", "model", "total_seats", "economy_seats", "business_seats", "first_seats", "airline_code",
    ]
