"""Keyed appends minimize full-row shuffles and never reject a row based on its hash alone."""

import pytest
from pyspark.sql import functions as F

from foliomark.catalog import INDICATORS
from foliomark.operators import keyed
from foliomark.plans import loads
from foliomark.quality.constraints import flag_unique_violations
from tests.builders import make_df
from tests.comparison import collect_sorted_rows
from tests.shuffles import generate_incompressible_text, measure_shuffle_bytes


def _make_indicator_row(name: str | None, **overrides: object) -> dict:
    return {"indicator_name": name, "indicator_date": "2025-01-01", **overrides}


def test_full_rows_are_shuffled_at_most_once_and_only_for_existing_keys(spark, run):
    row_count, row_size = 200, 10_000
    df = make_df(
        spark,
        INDICATORS,
        [
            _make_indicator_row(str(n), units=generate_incompressible_text(n, row_size))
            for n in range(row_count)
        ],
    )
    assert (
        measure_shuffle_bytes(
            spark, lambda: loads.append_unique(run, INDICATORS, df, "first")
        )
        < 0.1 * row_count * row_size
    )
    assert (
        measure_shuffle_bytes(
            spark, lambda: loads.append_unique(run, INDICATORS, df, "again")
        )
        < 1.2 * row_count * row_size
    )
    assert collect_sorted_rows(run.store.read(INDICATORS)) == collect_sorted_rows(df)
    assert (
        collect_sorted_rows(run.quarantined("again", f"{INDICATORS.name}_keys"))
        == [("id_stored",)] * row_count
    )


@pytest.mark.parametrize("broadcast", [True, False])
def test_hash_collisions_and_null_keys_are_not_rejected(
    spark, monkeypatch, configure, broadcast
):
    original_xxhash64 = F.xxhash64
    monkeypatch.setattr(
        F, "xxhash64", lambda *cols: F.pmod(original_xxhash64(*cols), 7)
    )
    if not broadcast:
        monkeypatch.setattr(keyed, "_MAX_BROADCAST_HASHES", -1)
        configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    names_by_id = {
        "a": "new",
        "b": "old",
        "c": "twice",
        "d": "twice",
        "e": None,
        "f": None,
        "g": "new",
        "h": "other",
    }
    incoming_df = make_df(
        spark,
        INDICATORS,
        [_make_indicator_row(name, id=row_id) for row_id, name in names_by_id.items()],
    )
    flagged_df = flag_unique_violations(
        incoming_df,
        make_df(spark, INDICATORS, [_make_indicator_row("old", id="a")]),
        INDICATORS.unique,
    )
    expected_reasons = {"a": "id_stored", "b": "key_stored", "d": "repeated"}
    assert collect_sorted_rows(flagged_df, "id", "reason") == [
        (row_id, expected_reasons.get(row_id)) for row_id in names_by_id
    ]
