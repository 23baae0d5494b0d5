from riskpanel.operators import matching
from riskpanel.plans import discovery
from riskpanel.sources.quotes import parse_quotes
from tests.builders import (
    collect_by_key,
    write_data_folder,
    make_df,
    make_price_history,
)


def make_search_hits(*responses, index_name="Nifty Oil & Gas"):
    return [
        (hit_id, index_name, "Search", response)
        for hit_id, response in enumerate(responses)
    ]


def test_parse_quotes_keeps_only_valid_json_objects_with_string_symbol(spark):
    # Synthetic vendor responses that are deliberately malformed.
    invalid_responses = [
        None,
        "ERROR: timed out",
        '[{"symbol": "A"}]',
        '{"symbol": "A", "x": {"y": 1}',
        '{"symbol": "A"} {"symbol": "B"}',
        '{"symbol": "A"}, {"symbol": "B"}',
        "{'symbol': 'A'}",
        '{"symbol": 5}',
        '{"symbol": ""}',
        '{"Symbol": "A", "inner": {"symbol": "A"}}',
    ]
    valid_response = (
        ' {"symbol": "Caf\\u00e9 ", "shortname": "", "shortName": "B", "market": [1]}\n'
    )
    (quote,) = parse_quotes(
        make_df(
            spark, "search_hits", make_search_hits(*invalid_responses, valid_response)
        )
    ).collect()
    actual = (quote.candidate_symbol, quote.candidate_shortname, quote.candidate_market)
    assert actual == ("Café ", "B", None)


def test_categorize_uses_first_category_with_keyword_substring_match(spark):
    expected = {
        "India VIX Bank": "volatility",
        "Nifty Quality 30": "sector",
        "Nifty 50 Value": "factor_strategy",
        "Nifty 500": "broad_market",
        "Nifty  50": "other",
    }
    names_df = make_df(spark, "index_name string", [(name,) for name in expected])
    assert (
        collect_by_key(matching.categorize(names_df), "index_name", "index_category")
        == expected
    )


def test_candidate_score_sums_all_signals(spark):
    search_hits = make_search_hits(
        '{"symbol": "^OIL", "quoteType": "INDEX", "exchange": "NSE",'
        ' "longname": "Nifty India oil gas"}',
        '{"symbol": "FUND", "quoteType": "ETF", "shortname": "Oil and more oil"}',
    )
    scored_df = matching.score_candidates(
        parse_quotes(make_df(spark, "search_hits", search_hits))
    )
    scores = collect_by_key(scored_df, "candidate_symbol", "candidate_score")
    assert scores == {"^OIL": 4 + 4 + 3 + 2 + 1 + 2 * 2, "FUND": 2 - 4}


def test_discovery_selects_best_candidate_with_price_history(spark, tmp_path):
    responses = ('{"symbol": "^OIL"}', '{"symbol": "^A"}', '{"symbol": "^B"}')
    data_dir = write_data_folder(
        tmp_path / "in",
        search_hits=[
            *make_search_hits(*responses),
            (9, "Other", "Lookup", responses[1]),
        ],
        index_bars=[*make_price_history("^A", [1]), *make_price_history("^B", [1, 2])],
    )
    matches_df = discovery.index_discovery(
        spark, data_dir, str(tmp_path / "out"), core_names=["Other"]
    )
    assert collect_by_key(matches_df, "index_name", "yf_ticker") == {
        "Nifty Oil & Gas": "^B",
        "Other": "^A",
    }
    core_matches_df = spark.read.csv(str(tmp_path / "out/core_matches"), header=True)
    assert list(collect_by_key(core_matches_df, "index_name")) == ["Other"]
