import json

import pyarrow as pa
import pyarrow.parquet as pq

from riskpanel.operators.screening import LABELLED_FLAG, MODEL_FEATURES
from riskpanel.operators.targets import LABELS
from riskpanel.plans import datasets
from tests.builders import INF, NAN, day


def test_audit_tracks_missing_and_infinite_features_without_storing_finite_values(
    spark, tmp_path, monkeypatch
):
    rsi_values = [1.5, 2.5, None, NAN, INF, -INF]
    panel = {
        "yf_ticker": ["A.NS"] * 6,
        "date": [day(offset) for offset in range(6)],
        **dict.fromkeys([*LABELS.values(), LABELLED_FLAG], [1] * 6),
        **dict.fromkeys(MODEL_FEATURES, [7.0] * 6),
    }
    pq.write_table(pa.table(panel | {"rsi_14": rsi_values}), tmp_path / "panel")
    original_split_rows = datasets.split_rows
    captured_dfs = []
    monkeypatch.setattr(
        datasets,
        "split_rows",
        lambda df: captured_dfs.append(df) or original_split_rows(df),
    )
    datasets.model_data_audit(
        spark, "unused", f"{tmp_path}/out", panel_path=f"{tmp_path}/panel"
    )
    assert captured_dfs[0].filter("rsi_14 IN (1.5, 2.5)").isEmpty()
    findings = json.loads((tmp_path / "out/data_contract.json").read_text())["findings"]
    assert findings["missing_values"] == findings["infinite_values"] == {"rsi_14": 2}
