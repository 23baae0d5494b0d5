import csv
import json
import re
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from riskpanel import cli
from riskpanel.checks import DataCheckError
from riskpanel.models import stored
from riskpanel.operators.screening import MODEL_FEATURES
from riskpanel.sources.folder import Folder
from tests.builders import INF, day, make_df, model, make_stump

PANEL_SCHEMA = (
    "date date, symbol string, yf_ticker string, company_name string, close double,"
    " model_ready_v1 int, is_limited_history int, x double"
)


FORESTS = [
    model("outperform_forest", make_stump(1, 0.0, 0.5), make_stump(2, 0.25, 1.0)),
    model("downside_forest", [{"probability": 0.45}]),
]


def make_panel_row(ticker, x, number=1, ready=1):
    return (day(number), ticker, ticker, f"{ticker} Ltd", 10.0, ready, 1 - ready, x)


STOCKS = [
    make_panel_row("LOW", 1.0),
    make_panel_row("LOW", 9.0, number=0),
    make_panel_row("TOP", 3.0),
    make_panel_row("GAP", INF),
    make_panel_row("NEW", 9.0, ready=0),
    make_panel_row("OLD", 9.0, number=0),
]


def read_published_rows(folder):
    files = sorted(folder.glob("*.csv"))
    return [
        row for file in files for row in csv.DictReader(file.read_text().splitlines())
    ]


def fail_writes_to(patch, pattern):
    def inject_failure(write):
        def write_or_fail(folder, name, *args, **kwargs):
            if re.search(pattern, folder.path_of(name)):
                raise OSError("failed on purpose")
            write(folder, name, *args, **kwargs)

        return write_or_fail

    for method in ("write", "write_text"):
        patch.setattr(Folder, method, inject_failure(getattr(Folder, method)))


FINAL_WRITE_PATTERNS = (r"snapshot\.parquet", r"snapshot\.csv", "metadata/", "commits/")


@pytest.mark.parametrize(
    ("row", "kind", "problem"),
    [
        (model("m"), stored.Forest, "no trees"),
        (model("m", make_stump(1, 0.0, 1.5)), stored.Forest, "not a probability"),
        (
            model("m", make_stump(1, 0.0, 1.0, right_node=3)),
            stored.Forest,
            "out of range",
        ),
        (model("m", make_stump(1, 0.0, 1.0, feature=1)), stored.Forest, "out of range"),
        (model("m", make_stump(1, 0.0, 1.0, left_node=0)), stored.Forest, "cycle"),
        (
            model("m", make_stump(1, 0.0, 1.0), fill_values=[]),
            stored.Forest,
            "one value per feature",
        ),
        (model("m", make_stump(1, 0.0, 1.0)), stored.Network, "not a network"),
        (
            model("m", layers=[[{"bias": 0.0, "weights": [1.0, 2.0]}]]),
            stored.Network,
            "do not fit",
        ),
    ],
)
def test_malformed_models_are_rejected(spark, row, kind, problem):
    with pytest.raises(DataCheckError, match=f"malformed.*{problem}"):
        stored.load_models(make_df(spark, "stored_models", [row]), ["m"], kind)


def test_every_job_has_command_line_help(capsys):
    for argv in (["--help"], ["eligibility_funnel", "--help"]):
        with pytest.raises(SystemExit, match="0"):
            cli.main(argv)
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in cli.JOBS)
    assert "--explain-date" in help_text
