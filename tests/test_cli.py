"""The command-line runner writes a job's result where asked."""

import pytest

from storepulse.__main__ import _job_names, main
from tests.compare import data_dir


def test_cli_lists_every_job_and_writes_a_result(spark, tmp_path):
    names = _job_names()
    assert "daily_report_run" in names and "area_manager_scorecard" in names
    out = str(tmp_path / "cards")
    assert main(["store_card_keys", "--root", data_dir("sf0.001"), "--date", "2026-12-15",
                 "--write", out]) == 0
    assert spark.read.parquet(out).count() > 0


def test_options_that_a_job_does_not_take_are_refused(spark):
    with pytest.raises(SystemExit):
        main(["store_scorecard_backfill", "--root", "unused", "--date", "2026-12-15"])
