from riskpanel.plans import ranking
from tests.builders import write_data_folder, day


def test_scores_are_repartitioned_by_row_count_before_aggregation(
    spark, tmp_path, as_if_huge, plan_of, monkeypatch
):
    scores = [(i, day(i), "A.NS", "downside", 0.5) for i in range(300)]
    as_if_huge(task_rows=1)
    monkeypatch.setattr(ranking.ranking, "rank_stocks", lambda df: df)
    plan = plan_of(
        ranking._load_ranked_scores(
            spark, write_data_folder(tmp_path, model_scores=scores)
        )
    )
    assert plan.count("Exchange") == 1
    assert ", 300)" in plan and "Aggregate" not in plan.partition("Exchange")[2]
