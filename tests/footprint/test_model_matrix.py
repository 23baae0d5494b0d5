from riskpanel.operators import context, panel
from riskpanel.operators.screening import MODEL_FEATURES
from riskpanel.plans import datasets
from riskpanel.plans.inputs import TargetPanelSource
from tests.builders import write_data_folder, make_price_history, random_walk
from tests.duck import assert_same_table


def write_market_data(path):
    indices = [
        {"yf_ticker": prefix, "prefix": prefix} for prefix in context.MARKET_PREFIXES
    ]
    index_histories = [
        make_price_history(name, random_walk(seed, 300))
        for seed, name in enumerate(context.MARKET_PREFIXES)
    ]
    stock_history = make_price_history("A.NS", random_walk(9, 310))
    return write_data_folder(
        path,
        stock_bars=stock_history,
        index_bars=sum(index_histories, []),
        core_indices=indices,
    )


def test_index_features_are_not_materialized_per_stock(spark, tmp_path, monkeypatch):
    original_split_rows = datasets.split_rows
    stored_columns = []

    def spy_split_rows(df):
        stored_columns.extend(df.columns)
        return original_split_rows(df)

    monkeypatch.setattr(datasets, "split_rows", spy_split_rows)
    matrix = datasets.model_matrix(spark, write_market_data(tmp_path))
    assert matrix.columns[5:] == list(MODEL_FEATURES) and "return_20d" in stored_columns
    assert {
        "nifty50_return_20d",
        "sector_return_20d",
        *context.RELATIVE_FEATURES,
    }.isdisjoint(stored_columns)


def test_restored_features_match_panel_features(spark, tmp_path):
    source = TargetPanelSource(spark, write_market_data(tmp_path))
    expected = source.select(MODEL_FEATURES)
    restored = source.restore(
        source.select(panel.get_base_columns(MODEL_FEATURES)), MODEL_FEATURES
    )
    assert_same_table(restored.select(*expected.columns), expected)
