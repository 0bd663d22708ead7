"""The command line lists analyses and writes one to a folder."""

from beatwise.__main__ import analyses, main


def test_list_names_every_analysis(capsys):
    assert main(["list"]) == 0
    printed = capsys.readouterr().out
    assert all(name in printed for name in analyses())
    assert "victims_by_age_band" in printed


def test_run_writes_result(spark, sf_small, scratch):
    out = f"{scratch}/victims"
    assert main(["run", "victims_by_age_band", sf_small, "--out", out]) == 0
    assert spark.read.parquet(out).count() == 4


def test_unknown_analysis_is_refused(sf_small):
    assert main(["run", "no_such_analysis", sf_small]) == 2
