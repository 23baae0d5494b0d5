"""Queries that run each operator on a full table in a data directory with production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    transform,
)

from riskpanel.llm import archive, bpe, class_lm, packing, pii, pivot_search, warc
from riskpanel.llm.embedding_dedup import embedding_components
from riskpanel.llm.pretokens import resolve_tokenizer_path
from riskpanel.llm.quality import fit_quality_model
from riskpanel.llm.text_dedup import text_components
from riskpanel.sources.folder import Folder
from riskpanel.sources.workspace import prepare_job_folder

MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"
PACKING_TOKENIZER = "byte_bpe_50k.json"
END_OF_DOCUMENT = 1
QUALITY_THRESHOLD = 0.5


def read_corpus_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``<table>.parquet`` from the data directory."""
    return spark.read.parquet(Folder(spark, str(data_dir)).path_of(f"{table}.parquet"))


def read_quality_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the document quality labels as ``doc_id`` and ``label``."""
    return read_corpus_table(spark, data_dir, "labels").selectExpr(
        "doc_id", "quality AS label"
    )


def _is_in_fold(num_folds: int, fold: int) -> Column:
    """Return whether ``doc_id`` hashes to the given fold; false for null ids."""
    checksum = crc32(col("doc_id").cast("string"))
    return (checksum % num_folds).eqNullSafe(fold).alias("held_out")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 quantized inner products for each vector whose id is divisible by 100."""
    vectors = read_corpus_table(spark, data_dir, "embeddings").select(
        "vec_id", pivot_search.quantize(col("embedding")).alias("vector")
    )
    return pivot_search.top_inner_products(vectors, col("vec_id") % 100 == 0, k=10)


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded bytes."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return bpe.encode_documents(
        docs, resolve_tokenizer_path(MULTILINGUAL_RANKS), decode=True
    ).select(
        "doc_id",
        "n_tokens",
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, plus per-kind counts and a digest of pattern matches."""
    docs = read_corpus_table(spark, data_dir, "documents")
    spans_df = docs.select(
        "doc_id", pii.detect_pii_spans(pii.fit_on_corpus(docs)).alias("spans")
    )
    pattern_matches = F.filter("spans", lambda span: ~span.learned)

    def count_matches(kind: str) -> Column:
        return array_size(
            F.filter(pattern_matches, lambda span: span.kind == kind)
        ).cast("bigint")

    def format_spans(spans: Column) -> Column:
        formatted = transform(spans, lambda s: concat_ws(":", s.kind, s.start, s.end))
        return array_join(formatted, ",")

    return spans_df.select(
        "doc_id",
        *(count_matches(kind).alias(f"n_{kind}") for kind in pii.PII_KINDS),
        sha2(format_spans(pattern_matches), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return the position of each document piece."""
    docs = read_corpus_table(spark, data_dir, "documents")
    sequences = packing.pack_documents(
        docs, resolve_tokenizer_path(PACKING_TOKENIZER), END_OF_DOCUMENT
    )
    return packing.build_piece_index(sequences).drop("token_ids")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages to shared storage, read them back and return each record's metadata."""
    path = prepare_job_folder(spark, "archived_pages").path
    archive.archive_pages(read_corpus_table(spark, data_dir, "pages"), path)
    header = col("header")
    return archive.restore_records(spark, path).select(
        warc.get_header_field(header, warc.PAGE_ID).cast("bigint").alias("page_id"),
        col("content_bytes").alias("payload_bytes"),
        col("content_digest").alias("payload_digest"),
        warc.get_header_field(header, "WARC-Type").alias("record_type"),
        warc.get_header_field(header, warc.REFERS_TO_PAGE_ID)
        .cast("bigint")
        .alias("refers_to"),
    )


def class_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a class bigram model fit on 6 of 7 folds."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _is_in_fold(7, 2)
    model = class_lm.fit_class_model(docs.filter(~held_out))
    train_tokens = lit(model.tokens).cast("bigint").alias("train_tokens")
    return class_lm.score_documents(docs, model).select(
        "doc_id",
        held_out,
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's edge count and connected component at a cosine threshold of 0.9."""
    return embedding_components(
        read_corpus_table(spark, data_dir, "embeddings"), threshold=0.9
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score from a model trained on two thirds of the labels."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _is_in_fold(3, 1)
    model = fit_quality_model(
        docs, read_quality_labels(spark, data_dir).filter(~held_out)
    )
    scores = docs.select("doc_id", held_out, model.score().alias("score"))
    return scores.withColumn(
        "predicted", (col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def text_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard threshold of 0.85 on three-word shingles."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return text_components(docs, shingle_words=3, threshold=0.85)
