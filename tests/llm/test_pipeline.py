"""Tests that each pipeline stage consumes the previous stage's output and native operators run no Python on executors."""

import os

import pytest
import tokenizers
from pyspark.sql import functions as F

import corpus_pipeline
from foliomark.llm import mixing, paragraph_sketch, queries, quotations
from foliomark.llm.rows import document_key, join_document_rows
from foliomark.workspace import materialize_as_parquet
from tests.comparison import collect_sorted_rows
from tests.llm.corpus import generate_text, with_conflicting_columns

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
# Synthetic test card number.
CARD_NUMBER = "4111111111111111"


@pytest.fixture
def folder(spark, tmp_path) -> str:
    """Write a corpus of clean documents (0-99), spam (100-139), an exact and a near duplicate, PII and edge cases."""
    texts = [generate_text(n, 2000 if n == 0 else 60 + n) for n in range(100)]
    texts += [generate_text(n).upper().replace(" ", "!! ") for n in range(100, 140)]
    texts += [
        texts[1],
        f"{texts[0]} Ka.",
        f"{generate_text(142)} {CARD_NUMBER} {generate_text(143)}",
        None,
        "",
    ]
    rows = [
        (n, text, "en", ("a", "b", None)[n % 3], text and len(text) or None)
        for n, text in enumerate(texts)
    ]
    docs_df = spark.createDataFrame(rows + rows[5:6], DOCUMENT_SCHEMA)
    with_conflicting_columns(docs_df).write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(n, int(n < 100), 0) for n in range(20, 130)] + [
        (143, 0, 0),
        (144, 0, None),
    ]
    spark.createDataFrame(
        labels, "doc_id bigint, quality int, toxic int"
    ).write.parquet(f"{tmp_path}/labels.parquet")
    return str(tmp_path)


def test_each_stage_consumes_previous_stage_output(spark, folder):
    docs_df = spark.read.parquet(f"{folder}/documents.parquet")
    outputs = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs_df, folder).write.parquet(f"{folder}/{name}")
        assert spark.read.parquet(f"{folder}/{name}").schema == docs_df.schema
        docs_df = spark.read.parquet(f"{folder}/{name}")
        outputs[name] = collect_sorted_rows(docs_df, "doc_id", "text")
    assert [doc_id for doc_id, _ in outputs["quality"]] == sorted(
        [*range(100), 5, 140, 141, 142]
    )
    assert [doc_id for doc_id, _ in outputs["near_dedup"]] == [*range(100), 142]
    assert (
        outputs["pii"][:-1] == outputs["near_dedup"][:-1]
        and CARD_NUMBER not in outputs["pii"][-1][1]
    )
    assert set(outputs["mix"]) <= set(outputs["pii"]) and len(
        outputs["mix"]
    ) > 1.3 * len(outputs["pii"])

    reference = tokenizers.Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)
    )
    expected = [
        (doc_id, reference.encode(text, add_special_tokens=False).ids)
        for doc_id, text in outputs["mix"]
    ]
    assert (
        collect_sorted_rows(corpus_pipeline.run(spark, folder), "doc_id", "token_ids")
        == expected
    )


def test_failed_run_resumes_after_last_completed_stage(spark, folder, monkeypatch):
    calls = []

    def filter_stage(spark, docs_df, data_dir):
        calls.append("first")
        return docs_df.where("doc_id < 3")

    def fail_once_stage(spark, docs_df, data_dir):
        calls.append("second")
        return docs_df.where(
            F.assert_true(
                F.lit(len(calls) > 2) | (F.col("doc_id") < 2), "stopped"
            ).isNull()
        )

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("first", filter_stage), ("second", fail_once_stage)],
    )
    with pytest.raises(Exception, match="stopped"):
        corpus_pipeline.run(spark, folder, f"{folder}/run")
    for _ in range(2):
        assert collect_sorted_rows(
            corpus_pipeline.run(spark, folder, f"{folder}/run"), "doc_id"
        ) == [(0,), (1,), (2,)]
    assert calls == ["first", "second", "second"]


def test_cli_requires_pseudonym_key(spark, tmp_path, monkeypatch, capsys):
    monkeypatch.setattr(corpus_pipeline, "build_session", lambda: spark)
    with pytest.raises(SystemExit):
        corpus_pipeline.main(["--input", str(tmp_path), "--output", str(tmp_path)])
    assert queries.PSEUDONYM_KEY_SETTING in capsys.readouterr().err


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("quality", [None, None, 1, 2, 3, 3, 4, 4, 5]),
        ("near_dedup", [None, 1, 3, 4, 4, 5]),
        ("pii", [None, None, 1, 2, 3, 3, 4, 4, 5]),
        ("mix", [None, None, 3, 3, 4, 4, 4, 4, 5]),
        ("bpe", [None, None, 1, 2, 3, 3, 4, 4, 5]),
    ],
)
def test_each_stage_handles_edge_cases_and_unlabelled_rows(spark, folder, name, kept):
    texts = [
        (None, generate_text(1)),
        (1, None),
        (2, ""),
        (3, generate_text(3)),
        (3, generate_text(3)),
        (4, generate_text(4)),
        (4, generate_text(5)),
    ]
    rows = [(*row, "en", "a", 9) for row in texts] + [
        (None,) * 5,
        (5, generate_text(6, 50_000), None, None, None),
    ]
    docs_df = with_conflicting_columns(
        spark.createDataFrame(rows, DOCUMENT_SCHEMA).coalesce(2)
    )
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs_df, folder)
    assert (
        sorted(
            result_df.toArrow()["doc_id"].to_pylist(), key=lambda doc_id: doc_id or 0
        )
        == kept
    )


def test_each_stage_returns_empty_output_for_empty_input(spark, folder):
    docs_df = spark.createDataFrame([], DOCUMENT_SCHEMA)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs_df, folder).isEmpty()


def test_native_operator_plans_have_no_python_udfs_or_cross_joins(spark, folder):
    docs_df = spark.read.parquet(f"{folder}/documents.parquet")
    digests = paragraph_sketch.paragraph_digests(F.col("text"))
    messages_df = docs_df.withColumnsRenamed(
        {"source": "thread_id", "doc_id": "message_id", "lang": "role"}
    )
    for df in (
        queries.pseudonymised_documents(spark, folder),
        quotations.link_conversations(messages_df),
        docs_df.select(paragraph_sketch.diff_digests(digests, digests)),
        mixing.plan_mix(docs_df, queries.MIX_CONFIG).usage(),
    ):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert not any(
            node in plan
            for node in ("Python", "Arrow", "Pandas", "Cartesian", "NestedLoop")
        )


def test_join_document_rows_shuffles_each_side_once(spark, folder, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    docs_df = spark.read.parquet(f"{folder}/documents.parquet")
    keys_df = materialize_as_parquet(
        docs_df.select(document_key("text").alias("identity"))
    )
    plan = (
        join_document_rows(docs_df, keys_df, "text")
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert plan.count("Exchange") == 2
