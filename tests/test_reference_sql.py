"""Every job against its reference SQL, on the smallest scale and on odd rows."""

import pytest

from contrail import jobs
from compare import duck


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


@pytest.fixture(scope="module")
def con(folder):
    return duck(folder)


def test_sorted_reports_are_ordered(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    rr = jobs.route_revenue(spark, folder).collect()
    assert [(-r.total_revenue, r.route_code) for r in rr] == sorted(
        (-r.total_revenue, r.route_code) for r in rr
    )
    ps = jobs.passenger_spend(spark, folder).collect()
    assert [(-r.total_flights, r.passport_number) for r in ps] == sorted(
        (-r.total_flights, r.passport_number) for r in ps
    )
    mr = jobs.monthly_revenue(spark, folder).collect()
    assert [(r.year, r.month_num) for r in mr] == sorted((r.year, r.month_num) for r in mr)
    assert all(len(r.month_name) == 9 for r in mr)


def test_revenue_totals_add_up_the_reports(spark, folder):
    got = {r.output_name: (r.tickets, r.revenue) for r in jobs.revenue_totals_reconciliation(spark, folder).collect()}
    assert len(got) == 6
    for name in ("route_revenue", "monthly_revenue", "airline_revenue", "route_cabin_revenue", "fact_flight_performance"):
        report = getattr(jobs, name)(spark, folder).collect()
        assert got[name] == (sum(r.tickets_sold for r in report), sum(r.total_revenue for r in report))
    spend = jobs.passenger_spend(spark, folder).collect()
    assert got["passenger_spend"] == (sum(r.total_flights for r in spend), sum(r.total_spent for r in spend))
