from riskpanel.operators.features import SESSIONS_PER_YEAR
from riskpanel.sources.folder import Folder
from riskpanel.streaming import final_tables_sql
from riskpanel.streaming.bars import stream_latest_indicators
from riskpanel.streaming.tails import CORRECTION_WINDOW_BARS
from tests.builders import write_data_folder, make_price_history, random_walk
from tests.duck import assert_same_table, run_sql


def test_indicators_are_materialized_only_for_tail_window(spark, tmp_path, monkeypatch):
    original_store, row_counts = Folder.store, []

    def spy_store(folder, name, df):
        stored_df = original_store(folder, name, df)
        if "rsi_14" in df.columns:
            row_counts.append(stored_df.count())
        return stored_df

    monkeypatch.setattr(Folder, "store", spy_store)
    data_dir = write_data_folder(
        tmp_path, stock_bars=make_price_history("A.NS", random_walk(0, 900))
    )
    expected = run_sql(data_dir, final_tables_sql.LATEST_INDICATORS_SQL)
    assert_same_table(stream_latest_indicators(spark, data_dir), expected)
    assert row_counts == [SESSIONS_PER_YEAR + CORRECTION_WINDOW_BARS]
