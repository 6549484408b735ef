"""The command line lists queries and writes a query's result."""

from __future__ import annotations

import os
import tempfile

import pytest

from carepulse.__main__ import main
from carepulse.plans.registry import QUERIES
from conftest import data_dir


def test_list_prints_every_query(capsys):
    main(["--list"])
    assert capsys.readouterr().out.split() == sorted(QUERIES)


def test_run_writes_the_result(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="carepulse-cli-"), "yearly")
    main(["yearly_performance", data_dir("sf0.001"), "--out", out])
    got = spark.read.parquet(out)
    assert got.columns == ["year", "total_encounters", "total_revenue", "avg_revenue_per_encounter"]
    assert got.count() == QUERIES["yearly_performance"](spark, data_dir("sf0.001")).count()


def test_options_reach_the_query(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="carepulse-cli-"), "top")
    main(["top_patients", data_dir("sf0.001"), "--k", "3", "--out", out])
    assert spark.read.parquet(out).count() == 3
    with pytest.raises(SystemExit):
        main(["top_patients", data_dir("sf0.001"), "--year", "2022"])
