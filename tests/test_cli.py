"""The command line runs the whole job and writes the CSV outputs."""

import os
import tempfile

import pytest

from sharelens import cli
from sharelens.sources.csv_io import output_path


def test_cli_writes_feature_table(spark, sf001):
    out = tempfile.mkdtemp(prefix="sharelens-cli-")
    assert cli.main(["--input", sf001, "--output", out, "--event-weights", "0.5,0.5", "--write-stages"]) == 0
    assert sorted(os.listdir(os.path.dirname(output_path(spark, out, "feature_table")))) == ["crm_features", "feature_table", "market_share", "monthly_totals", "sales"]


def test_cli_rejects_bad_parameters():
    with pytest.raises(SystemExit):
        cli.parse_args(["--input", "x", "--output", "y", "--share-window", "0"])
