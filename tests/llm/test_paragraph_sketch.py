"""Tests that subtracting and decoding sketches recovers the paragraph set difference between two versions of a text."""

import random

import pytest
from pyspark.sql import functions as F

from foliomark.llm import paragraph_sketch as sketches
from tests.llm.corpus import evaluate


def make_paragraphs(paragraph_ids) -> str:
    return "\n".join(f"Paragraph {paragraph_id}." for paragraph_id in paragraph_ids)


def compare_pairs(spark, pairs: list) -> list[dict]:
    def build_diff_expr(pair):
        digest_diff = sketches.diff_digests(
            *(sketches.paragraph_digests(pair[side]) for side in (0, 1))
        )
        return F.transform(
            F.array(digest_diff),
            lambda diff: diff.withField(
                "added", sketches.find_paragraphs_by_digest(pair[1], diff["added"])
            ).withField(
                "removed", sketches.find_paragraphs_by_digest(pair[0], diff["removed"])
            ),
        )[0]

    return evaluate(spark, build_diff_expr, pairs, "array<string>")


def fingerprint(text):
    return sketches.to_fingerprint(
        sketches.build_sketch(sketches.paragraph_digests(text))
    )


def test_differences_of_any_size_are_recovered_exactly(spark):
    rng = random.Random(6)
    pairs = [
        [make_paragraphs(rng.sample(range(n), rng.randint(1, n))) for _ in "ab"]
        for n in [*range(1, 150), 4000]
    ]
    diffs = compare_pairs(spark, pairs)
    for diff, (old, new) in zip(
        diffs, ([set(text.split("\n")) for text in pair] for pair in pairs), strict=True
    ):
        assert (set(diff["added"]), set(diff["removed"])) == (new - old, old - new)
        assert diff["likeness"] == pytest.approx(len(old & new) / len(old | new))
    assert diffs[0]["width"] == sketches.DEFAULT_WIDTH and diffs[-1]["width"] > 500


def test_small_edit_to_long_text_decodes_without_retry(spark):
    (diff,) = compare_pairs(
        spark, [[make_paragraphs(range(50_000)), make_paragraphs(range(1, 50_001))]]
    )
    assert (diff["removed"], diff["added"]) == (["Paragraph 0."], ["Paragraph 50000."])
    assert diff["width"] == sketches.DEFAULT_WIDTH


def test_jaccard_similarity_handles_edge_cases(spark):
    pairs = [
        [None, None],
        [None, " \n\t"],
        ["", "a"],
        ["a\r\n\r\nb\nb", " b\na "],
        ["a\nb", "a\nc"],
    ]
    assert [diff["likeness"] for diff in compare_pairs(spark, pairs)] == [
        1,
        1,
        0,
        1,
        pytest.approx(1 / 3),
    ]
    assert compare_pairs(spark, []) == []


def test_fingerprints_are_equal_for_equal_texts_only(spark):
    null, empty, original, duplicate, different = evaluate(
        spark, fingerprint, [None, "", "a\nb", "a\nb", "a\nc"]
    )
    assert null == empty != original == duplicate != different
    assert len(null) == len(different)


def test_stored_fingerprints_decode_without_source_texts(spark):
    def build_diff_expr(pair):
        old, new = (
            sketches.from_fingerprint(fingerprint(pair[side])) for side in (0, 1)
        )
        return sketches.decode_sketch(sketches.subtract_sketches(new, old))

    pairs = [
        [make_paragraphs(range(900)), make_paragraphs(range(2, 901))],
        [make_paragraphs(range(900)), ""],
    ]
    small_diff, oversized_diff = evaluate(
        spark, build_diff_expr, pairs, "array<string>"
    )
    removed, added = evaluate(
        spark,
        sketches.paragraph_digests,
        [make_paragraphs([0, 1]), make_paragraphs([900])],
    )
    assert small_diff == {"added": added, "removed": sorted(removed), "complete": True}
    assert not oversized_diff["complete"]
