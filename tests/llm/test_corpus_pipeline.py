"""Tests for the corpus pipeline. All secrets and toxic terms in these documents are synthetic."""

from pyspark.sql.functions import length, lit

import corpus_pipeline
from reportlift.llm.pieces import decode_pieces, load_piece_model
from reportlift.scratch import materialize
from tests.llm.support import EDGE_CASE_TEXTS, by_id, make_documents, random_text
from tests.support.compare import collect_rows

LABELS = "doc_id bigint, toxic int"
BENCHMARK = "item_id bigint, text string"


def test_each_stage_applies_its_transform_and_preserves_clean_documents(
    spark, folder_of
):
    benchmark_text = random_text(30, 900)
    clean = dict(
        enumerate(
            [
                *(random_text(40, seed) for seed in range(200)),
                *EDGE_CASE_TEXTS,
                random_text(50_000, 901),
            ]
        )
    )
    clean[None] = random_text(40, 905)
    toxic = {doc_id: f"{random_text(40, doc_id)} zorblat" for doc_id in range(300, 340)}
    duplicates = {400: clean[0], 401: f"{clean[1]} more"}
    contaminated = {
        500: f"{random_text(70, 902)} {benchmark_text} {random_text(70, 903)}"
    }
    with_secrets = {600: f"{random_text(9, 904)} password: hunter22 end"}
    texts = clean | toxic | duplicates | contaminated | with_secrets

    conflicting_columns = dict.fromkeys(
        ["toxicity", "leaks", "n_secrets", "row", "kept", "piece_ids"], lit("mine")
    )
    docs_df = make_documents(spark, [*texts.items(), (2, clean[2])])
    docs_df = docs_df.withColumns(
        {
            "lang": lit(None).cast("string"),
            "n_chars": length("text").cast("long"),
            **conflicting_columns,
        }
    )
    labels = [
        (None, 1),
        (3, None),
        *((doc_id, int(doc_id in toxic)) for doc_id in [*clean, *toxic][::2]),
    ]
    input_dir = folder_of(
        labels=spark.createDataFrame(labels, LABELS),
        benchmark=spark.createDataFrame([(1, benchmark_text), (2, None)], BENCHMARK),
    )

    *filter_stages, (_, encode) = corpus_pipeline.STAGES
    for (name, stage), dropped in zip(
        filter_stages, [toxic, duplicates, contaminated, {}], strict=True
    ):
        filtered_df = materialize(stage(spark, docs_df, input_dir))
        texts = {
            doc_id: text for doc_id, text in texts.items() if doc_id not in dropped
        }
        if name == "secrets":
            texts[600] = texts[600].replace("hunter22", "[REDACTED]")
        assert filtered_df.dtypes == docs_df.dtypes
        assert by_id(filtered_df, "text") == texts
        docs_df = filtered_df

    assert docs_df.count() == len(texts)
    for row in collect_rows(docs_df):
        assert row["n_chars"] == (None if row["text"] is None else len(row["text"]))
        assert {row[name] for name in conflicting_columns} == {"mine"}
    decoded_df = decode_pieces(encode(spark, docs_df, input_dir), load_piece_model())
    assert by_id(decoded_df, "decoded") == {
        doc_id: text or "" for doc_id, text in texts.items()
    }


def test_empty_input_returns_no_rows(spark, folder_of):
    labels_df, benchmark_df = (
        spark.createDataFrame([], schema) for schema in (LABELS, BENCHMARK)
    )
    result_df = corpus_pipeline.run(
        spark,
        folder_of(
            documents=make_documents(spark, []),
            labels=labels_df,
            benchmark=benchmark_df,
        ),
    )
    assert result_df.columns == ["doc_id", "piece_ids", "n_pieces"]
    assert result_df.collect() == []
