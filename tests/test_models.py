"""Test sketches and models against exact results and held-out data."""

from collections import Counter
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from foliomark import Store
from foliomark.catalog import HOLDINGS, MARKET_DATA, TRANSACTIONS
from foliomark.definitions import load_sql_definitions
from foliomark.models import anomalies, neighbours, queries, segments, volatility
from foliomark.models.sectors import SectorModel
from foliomark.operators import activity
from foliomark.plans.queries import approx_active_accounts
from foliomark.quality.price_audit import price_quantiles
from foliomark.sources.tables import create_literal_df
from tests.builders import parse_utc, make_df, make_holding, make_tick, make_trade
from tests.comparison import connect_duckdb, collect_sorted_rows


def _run_reference_sql(query_name: str, data_dir: str) -> pd.DataFrame:
    return connect_duckdb(data_dir).sql(load_sql_definitions()[query_name]).df()


def _assert_near_optimal_neighbours(
    result_pdf: pd.DataFrame, series_pdf: pd.DataFrame
) -> None:
    """Assert each symbol has five distinct neighbours (if available), ranked by exact, near-optimal correlations."""
    corr_matrix = np.corrcoef(series_pdf.to_numpy())
    np.fill_diagonal(corr_matrix, -np.inf)
    k = min(5, len(series_pdf) - 1)
    result_pdf = result_pdf.sort_values(["symbol", "neighbour_rank"])
    assert result_pdf.groupby("symbol")[
        "neighbour"
    ].nunique().to_dict() == dict.fromkeys(series_pdf.index, k)
    exact_corrs = corr_matrix[
        series_pdf.index.get_indexer(result_pdf["symbol"]),
        series_pdf.index.get_indexer(result_pdf["neighbour"]),
    ]
    np.testing.assert_allclose(result_pdf["correlation"], exact_corrs, atol=1e-9)
    assert (np.diff(exact_corrs.reshape(-1, k)) <= 1e-9).all()
    assert exact_corrs.mean() >= np.sort(corr_matrix)[:, -k:].mean() - 0.03


@pytest.mark.parametrize("size", [3, 2_000])
def test_neighbours_are_near_optimal_on_noise_with_many_duplicates(spark, size):
    noise = np.random.default_rng(1).normal(size=(size, 65))
    noise[: size // 3] = noise[0]
    noise -= noise.mean(axis=1, keepdims=True)
    series_pdf = pd.DataFrame(
        noise / np.linalg.norm(noise, axis=1, keepdims=True),
        index=map(str, range(size)),
    )
    rows = [
        {"symbol": symbol, "series": values.tolist()}
        for symbol, values in series_pdf.iterrows()
    ]
    result_df = neighbours.find_correlated_symbols(
        create_literal_df(spark, rows, "symbol string, series array<double>")
    )
    _assert_near_optimal_neighbours(result_df.toPandas(), series_pdf)


def test_neighbour_recall_is_at_least_90_percent_on_noise(spark):
    noise = np.random.default_rng(2).normal(size=(1_000, 65))
    noise /= np.linalg.norm(noise, axis=1, keepdims=True)
    similarities = noise @ noise.T
    np.fill_diagonal(similarities, -np.inf)
    expected_pairs = {
        (str(n), str(neighbour))
        for n, top_k in enumerate(np.argsort(similarities)[:, -5:])
        for neighbour in top_k
    }
    rows = [{"symbol": str(n), "series": row.tolist()} for n, row in enumerate(noise)]
    result_df = neighbours.find_correlated_symbols(
        create_literal_df(spark, rows, "symbol string, series array<double>")
    )
    assert len(
        expected_pairs.intersection(
            collect_sorted_rows(result_df, "symbol", "neighbour")
        )
    ) >= 0.9 * len(expected_pairs)


def test_price_quantiles_are_within_rank_error_tolerance(spark):
    prices_df = spark.range(1, 100_001, numPartitions=7).select(
        F.lit("A").alias("symbol"),
        F.lit(parse_utc("2024-12-31 23:59")).alias("price_timestamp"),
        F.col("id").cast("decimal(19,4)").alias("price"),
    )
    (row,) = price_quantiles(prices_df).collect()
    assert (row.price_year, row.tick_count, row.min_price, row.max_price) == (
        2024,
        100_000,
        1,
        100_000,
    )
    assert [row.p01, row.p50, row.p99] == pytest.approx(
        [1_000, 50_000, 99_000], abs=100
    )


def test_account_is_counted_once_per_period_even_with_empty_id(spark):
    account_days = [
        ("", "2024-12-31"),
        ("", "2025-01-01"),
        ("", "2025-02-01"),
        ("a", "2025-02-01"),
        ("A", "2025-02-02"),
    ]
    trades_df = make_df(
        spark,
        TRANSACTIONS,
        [
            make_trade("BUY", 1, 1, day, account_id=account)
            for account, day in account_days * 2
        ],
    )
    result_df = activity.estimate_active_accounts(
        activity.aggregate_monthly_activity(trades_df)
    )
    assert collect_sorted_rows(result_df.drop("symbol")) == [
        ("2024", 2, 1),
        ("2024-12", 2, 1),
        ("2025", 8, 3),
        ("2025-01", 2, 1),
        ("2025-02", 6, 3),
        ("all", 10, 3),
    ]


def test_no_segment_is_empty_given_enough_distinct_allocations(spark):
    rows = [
        make_holding(
            "A", 1, 1, account_id=f"crowd {n}", sector=" Tech" if n % 2 else "tech"
        )
        for n in range(60)
    ]
    for i in range(1, 5):
        rows.append(
            make_holding("A", 100**i, 1, sector="Tech", account_id=f"almost {i}")
        )
        rows.append(make_holding("B", 1, 1, sector="Food", account_id=f"almost {i}"))
    accounts_df, model = segments.segment_accounts(
        make_df(spark, HOLDINGS, [*rows, make_holding("A", 1, 1, sector=" ")])
    )
    assert collect_sorted_rows(model.summary, "segment_size") == [(1,)] * 4 + [(60,)]
    assert accounts_df.count() == 64


def test_sector_classifier_outperforms_majority_class_baseline(spark, large_data):
    labelled_rows = (
        queries.sector_classifier(spark, large_data)
        .dropna(subset="known_sector")
        .collect()
    )
    correct_count = sum(
        row.known_sector == row.predicted_sector for row in labelled_rows
    )
    majority_count = max(Counter(row.known_sector for row in labelled_rows).values())
    assert (correct_count - majority_count) / len(labelled_rows) >= 0.4


def _predict_sectors(spark, documents: list[tuple], **fit_options) -> list[str]:
    rows = [
        {"symbol": f"{n:04}", "words": words, "known_sector": sector}
        for n, (sector, words) in enumerate(documents)
    ]
    symbols_df = create_literal_df(
        spark, rows, "symbol string, words array<string>, known_sector string"
    )
    predictions_df = SectorModel.fit(symbols_df, **fit_options).predict(symbols_df)
    return [
        sector
        for _, sector in collect_sorted_rows(
            predictions_df, "symbol", "predicted_sector"
        )
    ]


def _reference_naive_bayes(documents: list[tuple]) -> list[str]:
    """Return a leave-one-out prediction for each document, scoring every sector in the remaining documents."""
    corpus_counts = Counter(word for _, words in documents for word in words)
    predictions = []
    for i, (_, words) in enumerate(documents):
        training_docs, scores = documents[:i] + documents[i + 1 :], {}
        for sector, doc_count in Counter(
            label for label, _ in training_docs if label
        ).items():
            counts = Counter(
                word
                for label, tokens in training_docs
                if label == sector
                for word in tokens
            )
            likelihoods = [
                counts[word] / max(1, counts.total())
                + corpus_counts[word] / corpus_counts.total()
                for word in words
            ]
            scores[sector] = round(np.log(doc_count) + np.log(likelihoods).sum(), 8)
        predictions.append(max(sorted(scores), key=scores.get))
    return predictions


def test_word_shared_by_100_sectors_contributes_to_each_score(spark):
    shared_words = [f"shared{n}" for n in range(20)]
    documents = [(f"sector{n}", [*shared_words, f"own{n}"]) for n in range(100)] * 2
    assert _predict_sectors(spark, documents) == [sector for sector, _ in documents]


@pytest.mark.parametrize("sectors_per_word", [2, 64])
def test_sector_predictions_match_naive_bayes_regardless_of_candidate_limit(
    spark, sectors_per_word
):
    rng = np.random.default_rng(5)
    documents = [("wordless", []), (None, ["unheard"])]
    for sector_id in rng.integers(100, size=300):
        words = [f"shared{n}" for n in rng.integers(12, size=rng.integers(25))] + [
            f"own{sector_id}"
        ] * rng.integers(4)
        documents.append((f"sector{sector_id}" if rng.random() < 0.9 else None, words))
    assert _predict_sectors(
        spark, documents, sectors_per_word=sectors_per_word
    ) == _reference_naive_bayes(documents)


def test_sector_predictions_use_leave_one_out_scoring(spark):
    documents = [
        ("Tech", "chips code"),
        ("Tech", "chips bread"),
        ("Food", "bread bread"),
        ("Mines", "ore"),
        (None, ""),
    ]

    def predict(held_out_index: int | None) -> list[tuple]:
        rows = [
            {
                "symbol": str(n),
                "words": text.split(),
                "known_sector": None if n == held_out_index else sector,
            }
            for n, (sector, text) in enumerate(documents)
        ]
        symbols_df = create_literal_df(
            spark, rows, "symbol string, words array<string>, known_sector string"
        )
        return collect_sorted_rows(
            SectorModel.fit(symbols_df).predict(symbols_df),
            "symbol",
            "predicted_sector",
        )

    baseline = predict(None)
    assert [predict(i)[i] for i in range(4)] == baseline[:4]
    assert baseline[3:] == [("3", "Tech"), ("4", "Tech")]


@pytest.mark.parametrize("symbols", [1, 20])
def test_forecast_has_no_leakage_from_target_or_later_months(spark, symbols):
    def forecast_april(future_swing: float) -> list[tuple]:
        rows = [
            {
                "symbol": str(n),
                "month_start": date(2025, month, 1),
                "actual_swing": future_swing * (month >= 4),
            }
            for n in range(symbols)
            for month in range(1, 7)
        ]
        swings_df = create_literal_df(
            spark, rows, "symbol string, month_start date, actual_swing double"
        )
        features_df = volatility.build_forecast_features(
            swings_df.withColumn("upper_quartile", F.col("actual_swing"))
        )
        forecasts_df = volatility.predict(
            features_df, volatility.fit(features_df, before=date(2025, 4, 1))
        )
        return [
            swing
            for (swing,) in collect_sorted_rows(
                forecasts_df.where("month_start = '2025-04-01'"), "predicted_swing"
            )
        ]

    assert forecast_april(0.5) == forecast_april(0.01) == pytest.approx([0] * symbols)


def test_injected_anomalies_score_highest_on_the_affected_feature(spark):
    rng = np.random.default_rng(2)
    timestamps = [
        parse_utc("2025-03-03 15:00") + timedelta(days=day)
        for day in range(120)
        if day % 7 < 5
    ]
    prices = 100 * np.exp(rng.normal(0, 0.01, len(timestamps)).cumsum())
    rows = [
        make_tick("A", f"{price:.2f}", ts, volume=500)
        for price, ts in zip(prices, timestamps, strict=True)
    ]
    anomalous_rows = [
        {**rows[20], "id": "price", "price": f"{prices[20] * 10:.2f}"},
        {**rows[40], "id": "volume", "volume": 10**9},
        {
            **rows[60],
            "id": "timing",
            "price_timestamp": timestamps[60] - timedelta(hours=12),
        },
        make_tick("ALONE", -1, id="impossible"),
    ]
    features_df = anomalies.build_tick_features(
        make_df(spark, MARKET_DATA, rows + anomalous_rows * 2)
    )
    scores = (
        anomalies.TickModel.fit(features_df)
        .score(features_df)
        .toPandas()
        .set_index("id")
    )
    assert len(scores) == len(rows) + len(anomalous_rows)
    assert set(scores.index[scores["is_anomaly"]]) == {
        "price",
        "volume",
        "timing",
        "impossible",
    }
    for feature in ("price", "volume", "timing"):
        assert scores.drop("impossible")[f"{feature}_score"].idxmax() == feature


def test_reloaded_model_scores_next_day_ticks(spark, store):
    history = [
        make_tick(
            "A",
            100 + day % 3,
            parse_utc("2025-03-03 15:00") + timedelta(day),
            volume=500,
        )
        for day in range(120)
    ]
    anomalies.TickModel.fit(
        anomalies.build_tick_features(make_df(spark, MARKET_DATA, history))
    ).save(store)
    cases = {
        "usual": (102, 15),
        "triple": (300, 15),
        "wild": (40_000, 15),
        "night": (101, 3),
        "negative": (-1, 15),
    }
    ticks = [
        make_tick("A", price, f"2025-07-01 {hour:02d}:00", id=name)
        for name, (price, hour) in cases.items()
    ]
    features_df = anomalies.build_tick_features(
        make_df(spark, MARKET_DATA, [*ticks, make_tick("NEW", 5, id="unknown")])
    )
    scores = (
        anomalies.TickModel.load(Store(spark, store.root))
        .score(features_df)
        .toPandas()
        .set_index("id")
    )
    assert set(scores.index[scores["is_anomaly"]]) == {
        "triple",
        "wild",
        "night",
        "negative",
    }
    assert scores.loc["wild", "price_score"] > 5 * scores.loc["triple", "price_score"]
    assert list(scores.index[scores["is_impossible"]]) == ["negative"]
    assert list(scores.index[scores["is_unknown_symbol"]]) == ["unknown"]


def test_regular_market_hour_is_not_anomalous_when_unseen_for_symbol(spark):
    start_times = {
        "BARS": parse_utc("2025-03-03"),
        "BUSY": parse_utc("2025-03-03 15:00"),
    }
    history = [
        make_tick(symbol, 100, start + timedelta(day))
        for symbol, start in start_times.items()
        for day in range(120)
    ]
    model = anomalies.TickModel.fit(
        anomalies.build_tick_features(make_df(spark, MARKET_DATA, history))
    )
    incoming_df = make_df(
        spark,
        MARKET_DATA,
        [
            make_tick("BARS", 100, f"2025-07-01 {hour}:00", id=hour)
            for hour in ("03", "15")
        ],
    )
    assert collect_sorted_rows(
        model.score(anomalies.build_tick_features(incoming_df)), "id", "is_anomaly"
    ) == [("03", True), ("15", False)]


def test_feed_screening_flags_price_outliers_and_passes_most_ticks(spark, sample_data):
    scores = queries.tick_feed_screening(spark, sample_data).toPandas()
    price_ratio = scores["price"].astype(float) / scores["usual_price"]
    assert scores["is_anomaly"][(price_ratio > 5) | (price_ratio < 0.2)].mean() > 0.95
    assert scores["is_anomaly"].mean() < 0.1


def test_neighbour_search_splits_oversized_cells_into_bounded_groups(
    spark, monkeypatch
):
    matcher = neighbours._best_matcher(5)

    def match_with_size_limit(
        query_pdf: pd.DataFrame, candidates_pdf: pd.DataFrame
    ) -> pd.DataFrame:
        if max(len(query_pdf), len(candidates_pdf)) > 30:
            raise MemoryError
        return matcher(query_pdf, candidates_pdf)

    noise = np.random.default_rng(3).normal(size=(300, 8))
    rows = [
        {"symbol": str(n), "series": (row / np.linalg.norm(row)).tolist()}
        for n, row in enumerate(noise)
    ]
    series_df = create_literal_df(spark, rows, "symbol string, series array<double>")
    expected = collect_sorted_rows(
        neighbours.find_correlated_symbols(series_df).drop("correlation")
    )
    monkeypatch.setattr(neighbours, "_best_matcher", lambda _: match_with_size_limit)
    assert (
        collect_sorted_rows(
            neighbours.find_correlated_symbols(series_df, group_rows=12).drop(
                "correlation"
            )
        )
        == expected
    )


def test_sector_and_segment_models_scale_to_20k_sectors_and_reload(spark, store):
    sector = F.concat(F.lit("sector"), F.col("id") % 20_000)
    symbols_df = spark.range(40_000).select(
        F.col("id").cast("string").alias("symbol"),
        F.array(F.lit("the"), sector).alias("words"),
        sector.alias("known_sector"),
    )
    SectorModel.fit(symbols_df, sectors_per_word=4).save(store)
    unseen_df = spark.sql(
        "SELECT 'NEW' symbol, array('the', 'sector77') words, NULL::string known_sector"
    )
    assert collect_sorted_rows(
        SectorModel.load(store).predict(unseen_df), "predicted_sector"
    ) == [("sector77",)]

    holdings_df = symbols_df.selectExpr(
        "left(symbol, 3) account_id",
        "known_sector sector",
        "1.0 shares",
        "1.0 avg_cost",
    )
    accounts_df, model = segments.segment_accounts(
        holdings_df, max_steps=0, tolerance=0
    )
    assert accounts_df.count() == 1000
    assert collect_sorted_rows(model.save(store).summary, "segment", "steps") == [
        (segment, 0) for segment in range(5)
    ]
    assert (
        segments.SegmentModel.load(store)
        .assign(segments.compute_sector_weights(holdings_df))
        .count()
        == 1000
    )


def test_loading_missing_model_raises_file_not_found(store):
    with pytest.raises(FileNotFoundError):
        SectorModel.load(store)
