from riskpanel.sources.folder import Folder
from riskpanel.streaming.refresh import incremental_panel_refresh
from tests.builders import write_data_folder, make_price_history, random_walk


def test_initial_load_does_not_shuffle_feature_columns(
    spark, tmp_path, monkeypatch, plan_of
):
    original_write, plans = Folder.write, {}

    def spy_write(folder, name, df, *args, **kwargs):
        if name.startswith("data/1-"):
            plans[folder.path.rpartition("/")[2]] = plan_of(df)
            assert "REBALANCE" not in plan_of(df)
        original_write(folder, name, df, *args, **kwargs)

    monkeypatch.setattr(Folder, "write", spy_write)
    data_dir = write_data_folder(
        tmp_path, stock_bars=make_price_history("A.NS", random_walk(0, 400))
    )
    assert incremental_panel_refresh(spark, data_dir).count() == 400
    assert "Exchange" not in plans["panel"].partition("MapInArrow")[0]
    assert "Window" not in plans["tails"]
