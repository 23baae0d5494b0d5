"""Build training sequences from raw documents: quality filter, near-dedup, PII redaction, packing.

Each stage consumes the full output of the previous one. Stage outputs are written to shared
storage as Parquet and read back, so losing an executor recomputes at most part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, when

from riskpanel.llm import packing, pii, queries
from riskpanel.llm.pretokens import resolve_tokenizer_path
from riskpanel.llm.quality import fit_quality_model
from riskpanel.llm.text_dedup import drop_near_duplicates
from riskpanel.sources.workspace import prepare_job_folder


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labels in ``sf_dir``.

    Documents with no words are also dropped.
    """
    model = fit_quality_model(docs, queries.read_quality_labels(spark, sf_dir))
    return docs.filter(model.score() >= queries.QUALITY_THRESHOLD)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per cluster of near-duplicates, including exact duplicate rows.

    Documents with no words are never treated as duplicates.
    """
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``. Rows without PII are unchanged."""
    redacted = pii.redact_pii(pii.fit_on_corpus(docs))
    n_chars = when(redacted != docs["text"], length(redacted)).otherwise(
        docs["n_chars"]
    )
    return docs.withColumns({"text": redacted, "n_chars": n_chars})


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece with its ids and position."""
    tokenizer_path = resolve_tokenizer_path(queries.PACKING_TOKENIZER)
    return packing.build_piece_index(
        packing.pack_documents(docs, tokenizer_path, queries.END_OF_DOCUMENT)
    )


STAGES = [
    ("quality", keep_good_documents),
    ("near_dedup", keep_one_of_each_group),
    ("pii", redact_personal_data),
    ("packing", pack_sequences),
]


def run(
    spark: SparkSession, sf_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``. Empty input gives empty output."""
    job_folder = prepare_job_folder(spark, "corpus_pipeline", output_dir)
    docs = queries.read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = job_folder.store(name, stage(spark, docs, sf_dir))
    return docs
