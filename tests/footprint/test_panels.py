import re

import pyarrow.parquet as pq

from riskpanel.operators.panel import feature_panel
from riskpanel.plans.inputs import load_panel_inputs
from riskpanel.session import TASK_ROWS_SETTING
from riskpanel.sources.folder import Folder
from riskpanel.sources.panels import write_panel
from tests.builders import write_data_folder, make_df, make_price_history


def test_panel_partition_count_scales_with_bar_count(
    spark, tmp_path, settings, plan_of
):
    inputs = load_panel_inputs(
        spark,
        write_data_folder(tmp_path, stock_bars=make_price_history("A.NS", [1.0] * 500)),
    )
    settings(TASK_ROWS_SETTING, 4)
    plan = plan_of(feature_panel(inputs, ["return_20d"]))
    assert re.search(r"hashpartitioning\(yf_ticker#\d+, 500\)", plan)


def test_write_panel_uses_dictionary_encoding_and_zstd(spark, tmp_path):
    bars = make_df(spark, "stock_bars", make_price_history("A.NS", [1.0] * 50)).select(
        "close", "date"
    )
    assert (
        write_panel(Folder(spark, str(tmp_path)), "panel", bars.coalesce(1)).count()
        == 50
    )
    (parquet_file,) = tmp_path.rglob("*.parquet")
    close_metadata = pq.read_metadata(parquet_file).row_group(0).column(0)
    assert close_metadata.has_dictionary_page and close_metadata.compression == "ZSTD"
