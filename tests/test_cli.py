"""The command line, run in-process on the test session."""

from __future__ import annotations

import json

from seasonlake.__main__ import main
from seasonlake.operators.ledger import run_state


def test_reports_on_a_lake(spark, data_dir, tmp_path):
    root = str(tmp_path / "bronze")
    assert main(["load", "--tables", data_dir, "--root", root, "--dataset", "rosters", "--seasons", "2019,2020"]) == 0
    out = str(tmp_path / "plan")
    assert main(["report", "purge-plan", "--root", root, "--current-season", "2020", "--out", out]) == 0
    plan = [(r.dataset, r.season) for r in spark.read.parquet(out).collect()]
    assert plan == [("rosters", 2019)]
    assert main(["report", "inventory", "--root", root]) == 0
