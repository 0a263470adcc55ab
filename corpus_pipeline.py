"""Prepare a corpus for training: drop toxic, duplicate and contaminated documents, redact secrets, and tokenize.

Each stage consumes the output of the previous one, and all but the last preserve the input schema. Null text is
treated as an empty string and passes every filter, long texts are not truncated, and empty input produces empty
output. The near-duplicate stage keeps at most one row per id, including for exact duplicate rows, and keeps all rows
with a null id. Extra columns pass through unchanged until the last stage, regardless of their names or null values.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, struct, when

from reportlift.llm.decontamination import as_completion_items, find_leaks
from reportlift.llm.near_duplicates import drop_near_duplicates
from reportlift.llm.pieces import load_piece_model, sample_pieces
from reportlift.llm.queries import (
    TOXICITY_THRESHOLD,
    read_corpus_table,
    train_toxicity_model,
)
from reportlift.llm.secrets import redact_secrets
from reportlift.llm.toxicity import score_toxicity
from reportlift.scratch import keeps_only_result, materialize
from reportlift.session import build_session, entry_point


@entry_point
def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on ``labels``. Keep all if no label is toxic."""
    model = train_toxicity_model(docs, read_corpus_table(spark, sf_dir, "labels"))
    return (
        score_toxicity(_pack_rows(docs), model)
        .filter(col("toxicity") < TOXICITY_THRESHOLD)
        .select("row.*")
    )


@entry_point
def drop_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the one with the smallest id in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


@entry_point
def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that leak an item from the ``benchmark`` table."""
    benchmark_items = as_completion_items(read_corpus_table(spark, sf_dir, "benchmark"))
    return (
        find_leaks(_pack_rows(docs), benchmark_items)
        .filter(size("leaks") == 0)
        .select("row.*")
    )


@entry_point
def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets in each text and update its ``n_chars``. No documents are dropped."""
    redacted_row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        redacted_row = redacted_row.withField(
            "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
        )
    row = when(col("n_secrets") > 0, redacted_row).otherwise(col("row"))
    return redact_secrets(_pack_rows(docs)).select(row.alias("row")).select("row.*")


@entry_point
def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each text with subword sampling and return its ``doc_id``, piece ids and piece count."""
    encoded = sample_pieces(docs, load_piece_model())
    return encoded.select("doc_id", "piece_ids", size("piece_ids").alias("n_pieces"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_repeats),
    ("decontamination", drop_contaminated),
    ("secrets", hide_secrets),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir``, writing each result to the shared checkpoint directory."""
    return _apply_stages(read_corpus_table(spark, sf_dir, "documents"), sf_dir)


@keeps_only_result
def _apply_stages(docs: DataFrame, sf_dir: str) -> DataFrame:
    *upstream_stages, final_stage = (stage for _, stage in STAGES)
    for stage in upstream_stages:
        docs = materialize(stage(docs.sparkSession, docs, sf_dir))
    return final_stage(docs.sparkSession, docs, sf_dir)


def _pack_rows(docs: DataFrame) -> DataFrame:
    """Pack each row into a struct alongside ``text``, so columns added by operators cannot overwrite its fields."""
    return docs.select(struct("*").alias("row"), "text")


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Filter, redact and tokenize a corpus."
    )
    parser.add_argument(
        "inputs",
        help="a folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="a new Parquet folder for the result")
    options = parser.parse_args()
    run(build_session("corpus pipeline"), options.inputs).write.parquet(options.output)
