"""The command line lists and runs jobs."""

from contrail.__main__ import job_names, main
from contrail.plans.pipeline import SourceStore
from contrail.specs import SPECS, TABLE_NAMES


def test_lists_every_job(capsys):
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out.split()
    assert {"load_source_batch", "route_revenue", "refresh_warehouse", "check_unique"} <= set(listed)
    assert listed == sorted([*job_names(), "load_export"])


def test_runs_a_job_into_parquet(spark, data_dir, tmp_path):
    out = str(tmp_path / "delayed")
    assert main([f"{data_dir}/sf0.001", "delayed_flights", "--output", out]) == 0
    assert spark.read.parquet(out).count() > 0


def test_loads_an_export_with_a_line_break_inside_quotes(spark, tmp_path):
    """Made-up countries."""
    folder, store, out = (str(tmp_path / x) for x in ("export", "store", "out"))
    (tmp_path / "export").mkdir()
    for t in TABLE_NAMES:
        rows = 'XA,"Test\nland"\nXB,Beta\n' if t == "country" else ""
        (tmp_path / "export" / f"{t}.csv").write_text(",".join(SPECS[t].names) + "\n" + rows)
    assert main([folder, "load_export", "--store", store, "--output", out]) == 0
    assert spark.read.parquet(out).where("accepted AND inserted = 2").count() == 1
    stored = SourceStore(spark, store).table("country").collect()
    assert sorted(r.country_name for r in stored) == ["Beta", "Test\nland"]
