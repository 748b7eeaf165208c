"""The command line runs a report into an output folder once."""

from eventide.__main__ import main
from eventide.reports import REPORTS


def test_list_names_every_report(capsys):
    assert main(["--list"]) == 0
    assert capsys.readouterr().out.split() == sorted(REPORTS)


def test_runs_a_report(spark, sf001, scratch_dir, capsys):
    out = f"{scratch_dir}/totals"
    assert main(["sum_by_key", sf001, out]) == 0
    assert "written to" in capsys.readouterr().out
    assert spark.read.parquet(out).count() > 0
    assert main(["sum_by_key", sf001, out]) == 0
    assert "already committed" in capsys.readouterr().out
