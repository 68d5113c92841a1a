"""Tests for the quality and toxicity classifiers, including held-out accuracy. Spam and toxic examples are synthetic."""

from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from foliomark.llm import queries
from foliomark.llm.quality import FactorisationMachine, QualityClassifier
from foliomark.llm.toxicity import ToxicityChain, fit_classifier_chain
from foliomark.llm.training import sample_labelled_documents
from tests.comparison import collect_sorted_rows
from tests.llm.corpus import documents, evaluate, generate_text


def compute_held_out_accuracy(
    spark, data_dir, scores_df, prediction_col: str, label_col: str
) -> list[float]:
    """Return the per-class accuracy on held-out rows for labels 0 and 1."""
    labels_df = spark.read.parquet(f"{data_dir}/labels.parquet").select(
        "doc_id", F.col(label_col).alias("truth")
    )
    accuracy_expr = F.avg(
        (F.col(prediction_col).cast("int") == F.col("truth")).cast("int")
    )
    return [
        accuracy
        for _, accuracy in collect_sorted_rows(
            scores_df.filter("held_out")
            .join(labels_df, "doc_id")
            .groupBy("truth")
            .agg(accuracy_expr)
        )
    ]


def test_quality_is_accurate_on_held_out_documents(spark, sample_data):
    scores_df = queries.quality_scores(spark, sample_data)
    assert (
        min(
            compute_held_out_accuracy(
                spark, sample_data, scores_df, "predicted", "quality"
            )
        )
        >= 0.9
    )


@pytest.mark.xfail(
    strict=True,
    reason="37 toxic examples do not teach the rarer languages' abuse: 10 of 14 are found",
)
def test_toxicity_is_accurate_on_held_out_documents(spark, sample_data):
    scores_df = queries.toxicity_scores(spark, sample_data)
    assert (
        min(compute_held_out_accuracy(spark, sample_data, scores_df, "toxic", "toxic"))
        >= 0.9
    )


def test_toxicity_has_high_specificity_and_recall_on_large_dataset(spark, large_data):
    specificity, recall = compute_held_out_accuracy(
        spark, large_data, queries.toxicity_scores(spark, large_data), "toxic", "toxic"
    )
    assert specificity >= 0.99 and recall >= 0.9


def test_toxicity_does_not_overfit_duplicates_and_generalises_to_inflections(spark):
    benign_text = " ".join(f"{i}word" for i in range(200))
    toxic_texts = [f"{benign_text} grobnik"] * 150 + [
        f"{generate_text(n, 30)} grobnik{'aeo'[n % 3]}" for n in range(50)
    ]
    docs_df = documents(
        spark,
        list(enumerate(toxic_texts + [generate_text(n, 30) for n in range(50, 650)])),
    )
    chain = ToxicityChain.fit(
        docs_df,
        docs_df.select("doc_id", (F.col("doc_id") < 200).cast("int").alias("toxic")),
    )
    benign_probs, inflected_probs = evaluate(
        spark, chain.probabilities, [benign_text, "You grobnikus!"]
    )
    assert benign_probs["toxic"] < 0.1 < 0.5 < inflected_probs["toxic"]


def test_toxicity_depends_on_relative_term_frequency(spark):
    texts = [
        generate_text(n, 100) + " grobnik" * (4 if n < 60 else n < 200)
        for n in range(600)
    ]
    docs_df = documents(spark, list(enumerate(texts)))
    chain = ToxicityChain.fit(
        docs_df,
        docs_df.select("doc_id", (F.col("doc_id") < 60).cast("int").alias("toxic")),
    )
    unseen_texts = [
        generate_text(700, 100) + " grobnik",
        generate_text(701, 20_000) + " grobnik" * 4,
        generate_text(702, 100) + " grobnik" * 4,
    ]
    single_score, diluted_score, frequent_score = (
        probs["toxic"] for probs in evaluate(spark, chain.probabilities, unseen_texts)
    )
    assert max(single_score, diluted_score) < 0.5 < frequent_score


def test_linear_time_margin_matches_pairwise_sum():
    rng = np.random.default_rng(7)
    parameters = rng.normal(size=(50, 5))
    feature_ids = rng.permutation(50)[:20]
    values = rng.normal(size=20)
    active_params = parameters[feature_ids]
    pairwise_sum = sum(
        active_params[a, 1:] @ active_params[b, 1:] * values[a] * values[b]
        for a, b in combinations(range(20), 2)
    )
    model = FactorisationMachine(0.3, parameters, np.zeros(0), np.ones(0))
    assert model.margin(feature_ids, values) == pytest.approx(
        0.3 + active_params[:, 0] @ values + pairwise_sum
    )


def test_quality_learns_nonlinear_interaction_between_words_and_metadata(spark):
    docs_df = documents(spark, [(n, ("recipe", "theorem")[n % 2]) for n in range(200)])
    docs_df = docs_df.withColumn("site", F.floor(F.col("doc_id") / 2) % 2)
    label = (F.col("doc_id") % 2 == F.col("site")).cast("int").alias("quality")
    model = QualityClassifier.fit(
        docs_df,
        docs_df.filter("doc_id < 100").select("doc_id", label),
        [F.col("site")],
        steps=3000,
    )
    assert collect_sorted_rows(model.keep_good(docs_df, 0.7)) == collect_sorted_rows(
        docs_df.filter(label == 1)
    )


def test_quality_scores_full_text_and_handles_null_and_empty_text(spark):
    spam_texts = [generate_text(n).upper().replace(" ", "!! ") for n in range(30)]
    docs_df = documents(
        spark,
        list(
            enumerate(
                [*spam_texts, *(generate_text(n, 5 * n) for n in range(1, 90)), None]
            )
        ),
    )
    labels_df = spark.createDataFrame(
        [(n, int(n >= 30)) for n in range(119)] + [(119, None)],
        "doc_id long, quality int",
    )
    model = QualityClassifier.fit(docs_df, labels_df, steps=3000)
    texts = [
        None,
        "",
        generate_text(500, 100_000),
        generate_text(501, 1000) + " BUY!!" * 100_000,
    ]
    scores_df = documents(spark, list(enumerate(texts))).select("doc_id", model.score())
    null_score, empty_score, long_score, spam_score = (
        score for _, score in collect_sorted_rows(scores_df)
    )
    assert 0 <= null_score == empty_score <= 1 and long_score > 0.7 > spam_score


def test_empty_training_data_gives_neutral_scores_and_keeps_all_documents(spark):
    docs_df = documents(spark, [(1, "text")])
    labels_df = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    quality_model = QualityClassifier.fit(docs_df, labels_df)
    chain = ToxicityChain.fit(docs_df.limit(0), labels_df, seeds={"kind": ["a"]})
    assert collect_sorted_rows(
        docs_df.select(
            quality_model.score(), chain.probabilities(F.col("text"))["toxic"]
        )
    ) == [(0.5, 0.5)]
    assert quality_model.keep_good(docs_df.limit(0), 0.7).isEmpty()
    assert collect_sorted_rows(
        quality_model.keep_good(docs_df, 0.7)
    ) == collect_sorted_rows(docs_df)


def test_training_sample_is_bounded_deterministic_and_has_unique_valid_ids(spark):
    docs_df = documents(
        spark, [(n % 500, "text") for n in range(1000)] + [(None, "text")]
    )
    labels_df = spark.createDataFrame(
        [(n % 900, n % 7 or None) for n in range(1800)] + [(None, 1)],
        "doc_id long, y int",
    )
    features = F.split("text", "")
    sample = sample_labelled_documents(docs_df, features, labels_df, 50)
    assert (
        len(set(sample["doc_id"].to_pylist()) & set(range(500)))
        == sample.num_rows
        == 50
    )
    assert sample.equals(
        sample_labelled_documents(
            docs_df.repartition(3), features, labels_df.repartition(5), 50
        )
    )
    assert sample_labelled_documents(
        docs_df, features, labels_df, 50, max_features=43
    ).equals(sample[:10])


def test_classifier_chain_uses_out_of_fold_predictions():
    fold_ids = np.arange(200) % 4
    is_positive = np.arange(200) < 80
    # Positive rows contain a token unique to their fold, so the signal cannot generalise across folds.
    texts = pa.array(
        [
            [int(token)] if label else []
            for token, label in zip(fold_ids, is_positive, strict=True)
        ]
    )
    classifiers, out_of_fold = fit_classifier_chain(
        texts, np.c_[is_positive, is_positive], fold_ids, max_words=9, penalty=0.1
    )
    assert classifiers[0].predict(texts, np.zeros((200, 0)))[is_positive].min() > 0.9
    assert out_of_fold[is_positive, 0].max() < 0.1


def test_rare_label_benefits_from_previous_classifier_in_chain(spark):
    toxic_words = [f"slur{i}" for i in range(40)]
    rows = [
        (
            n,
            (
                f"{generate_text(n, 20)} {toxic_words[n % 40].upper()}!"
                if n < 480
                else generate_text(n, 20)
            ),
        )
        for n in range(1400)
    ]
    # Only a sixth of the insults are labelled as reported, too few to learn that label from any single word.
    labels = [(n, int(n < 480), int(n < 80)) for n in range(1400)]
    labels = spark.createDataFrame(labels, "doc_id long, insult int, reported int")
    chain = ToxicityChain.fit(documents(spark, rows), labels, ["insult", "reported"])
    long_text = generate_text(9999, 100_000)
    null_probs, empty_probs, benign_probs, toxic_probs = evaluate(
        spark, chain.probabilities, [None, "", long_text, f"{long_text} slur7"]
    )
    assert (
        null_probs == empty_probs
        and benign_probs["insult"] < 0.1 < 0.8 < toxic_probs["insult"]
    )
    assert toxic_probs["reported"] > 5 * benign_probs["reported"]
