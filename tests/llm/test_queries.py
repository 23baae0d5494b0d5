"""End-to-end tests for the LLM queries and the corpus pipeline."""

import hashlib
import zlib

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from riskpanel.llm import queries, queries_sql
from riskpanel.llm.pii_patterns import PII_KINDS, pattern_spans
from tests.builders import make_arrow_table
from tests.duck import assert_same_table, run_sql
from tests.llm.corpus import DOCS_SCHEMA, EDGE_CASE_DOCS, table

SQL_BY_QUERY = {
    queries.nearest_embeddings: queries_sql.TOP_INNER_PRODUCTS_SQL,
    queries.archived_pages: queries_sql.RECORD_TYPES_SQL,
    queries.embedding_duplicates: queries_sql.COSINE_COMPONENTS_SQL,
    queries.text_duplicates: queries_sql.SHINGLE_COMPONENTS_SQL,
}


def index_by_doc_id(arrow_table):
    return arrow_table.to_pandas().set_index("doc_id").sort_index()


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def docs(small_data):
    return index_by_doc_id(
        run_sql(small_data, "FROM documents LEFT JOIN labels USING (doc_id)")
    )


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, small_data, query):
    assert_same_table(
        query(spark, small_data), run_sql(small_data, SQL_BY_QUERY[query])
    )


def test_tokenization_round_trips_every_document(spark, small_data, docs):
    result = index_by_doc_id(queries.token_round_trip(spark, small_data).toArrow())
    assert list(result.decoded_sha256) == list(map(sha256, docs.text))


def test_pii_counts_match_patterns_without_tagger_false_positives(
    spark, small_data, docs
):
    result = index_by_doc_id(queries.personal_data(spark, small_data).toArrow())
    for row, spans in zip(
        result.itertuples(), map(pattern_spans, docs.text), strict=True
    ):
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        counts = (sum(span.kind == kind for span in spans) for kind in PII_KINDS)
        assert row[1:] == (*counts, sha256(serialized_spans), serialized_spans)


def test_all_tokens_are_packed_with_little_padding(spark, small_data, docs):
    pieces = index_by_doc_id(queries.packed_pieces(spark, small_data).toArrow())
    doc_totals = pieces.groupby("doc_id").agg({"length": "sum", "doc_tokens": "max"})
    assert (
        len(doc_totals) == len(docs)
        and (doc_totals.length == doc_totals.doc_tokens).all()
    )
    assert 0.98 * 2048 <= pieces.groupby("sequence_id").length.sum().mean()


def test_class_bigrams_beat_unigrams_on_held_out_documents(spark, small_data):
    result = index_by_doc_id(queries.class_model_scores(spark, small_data).toArrow())
    assert list(result.held_out) == [
        zlib.crc32(b"%d" % doc_id) % 7 == 2 for doc_id in result.index
    ]
    assert set(result.train_tokens) == {result.n_tokens[~result.held_out].sum()}
    held_out = result[result.held_out]
    assert (held_out.score > held_out.base_score).mean() > 0.85


def test_quality_predictions_match_held_out_labels(spark, small_data, docs):
    result = index_by_doc_id(queries.quality_scores(spark, small_data).toArrow()).join(
        docs
    )
    assert list(result.held_out) == [
        zlib.crc32(b"%d" % doc_id) % 3 == 1 for doc_id in result.index
    ]
    labelled_held_out = result[result.held_out & result.quality.notna()]
    assert (labelled_held_out.predicted == labelled_held_out.quality).mean() >= 0.97


def test_each_stage_consumes_previous_stage_output(spark, small_data, docs, tmp_path):
    pieces = corpus_pipeline.run(spark, small_data, output_dir=str(tmp_path)).toPandas()
    filtered, deduped, masked = (
        index_by_doc_id(pq.read_table(tmp_path / name))
        for name, _ in corpus_pipeline.STAGES[:3]
    )
    retention_rate = (
        docs.assign(kept=docs.index.isin(filtered.index)).groupby("quality").kept.mean()
    )
    assert retention_rate[0] <= 0.02 and retention_rate[1] >= 0.99
    assert deduped.equals(filtered.loc[deduped.index]) and deduped.text.is_unique
    assert 0.8 * len(filtered) < len(deduped) < filtered.text.nunique()
    assert list(masked.text != deduped.text) == [
        bool(pattern_spans(t)) for t in deduped.text
    ]
    assert not any(map(pattern_spans, masked.text))
    assert (masked.n_chars == masked.text.map(len)).all()
    assert list(masked) == list(filtered) and set(pieces.doc_id) == set(masked.index)


@pytest.mark.parametrize(
    ("rows", "kept"), [(EDGE_CASE_DOCS, [8, 10, 11, 11]), ([], [0] * 4)]
)
def test_every_stage_handles_edge_cases_and_empty_input(spark, tmp_path, rows, kept):
    pq.write_table(
        make_arrow_table("doc_id bigint, quality int", []), tmp_path / "labels.parquet"
    )
    input_df = table(
        spark, f"{DOCS_SCHEMA}, lang string, source string, n_chars bigint", rows
    )
    *doc_dfs, pieces_df = (
        stage(spark, input_df, str(tmp_path)) for _, stage in corpus_pipeline.STAGES
    )
    assert all(df.dtypes == input_df.dtypes for df in doc_dfs)
    assert [
        len(df.collect()) for df in (*doc_dfs, pieces_df.where("start = 0"))
    ] == kept
