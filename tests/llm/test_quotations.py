"""Tests for reconstructing reply trees from quoted text and stripping the quotes. All messages are synthetic."""

import random

from foliomark.llm.quotations import link_conversations, quote_levels, without_quotes
from tests.comparison import collect_sorted_rows
from tests.llm.corpus import evaluate, generate_text, with_conflicting_columns

MESSAGE_SCHEMA = "thread_id bigint, message_id bigint, role string, text string"


def make_linked_conversations(spark, rows):
    return link_conversations(
        with_conflicting_columns(
            spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(2)
        )
    )


def quote_lines(text: str) -> str:
    return "\n".join(f"> {line}" for line in text.split("\n"))


def test_quote_levels_groups_by_depth_and_drops_attribution_lines(spark):
    lines = [
        "Yes.",
        "",
        "On Monday, Kim wrote:",
        "> Lee wrote:",
        ">> Lunch?",
        "> > At noon?",
        "> Where?",
    ]
    text = "\r\n".join([*lines, "As I wrote:", "2 > 1"])
    assert evaluate(spark, quote_levels, [text, None]) == [
        [
            {"depth": 0, "text": "Yes.\n\n\n\n\nAs I wrote:\n2 > 1"},
            {"depth": 1, "text": "Where?"},
            {"depth": 2, "text": "Lunch?\nAt noon?"},
        ],
        [{"depth": 0, "text": ""}],
    ]


def test_strips_indented_quotes_and_preserves_body_indentation(spark):
    text = "Voilà:\n    été > hiver\n \t> > Déjà?\n>\n\tEnd"
    assert evaluate(spark, without_quotes, [text, "> all", None]) == [
        "Voilà:\n    été > hiver\n\tEnd",
        "",
        "",
    ]


def test_links_replies_in_example_thread(spark):
    texts = [
        "The build fails on Mondays. Does anyone know why?",
        "Unrelated: the office is closed.",
        "Kim wrote:\n> does ANYONE\n> know   why?\n\nThe cache expires.",
        "Thanks!\n> The cache expires.\n>> The build fails on Mondays. Does anyone know why?",
        "> The build fails on Mondays.\nOn Fridays too.",
        "> Nobody said this.\n> Written later.\nSo what?",
        "Written later.",
    ]
    rows = [(1, message_id, "user", text) for message_id, text in enumerate(texts)] + [
        (2, 9, "user", "> Thanks!\nHm.")
    ]
    result_df = make_linked_conversations(spark, rows)
    assert collect_sorted_rows(
        result_df, "message_id", "parent_id", "root_id", "depth", "position", "text"
    ) == [
        (0, None, 0, 0, 0, texts[0]),
        (1, None, 1, 0, 0, texts[1]),
        (2, 0, 0, 1, 1, "The cache expires."),
        (3, 2, 0, 2, 3, "Thanks!"),
        (4, 0, 0, 1, 2, "On Fridays too."),
        (5, None, 5, 0, 0, "So what?"),
        (6, None, 6, 0, 0, texts[6]),
        (9, None, 9, 0, 0, "Hm."),
    ]


def test_reconstructs_deep_and_wide_reply_tree(spark):
    rng = random.Random(4)
    bodies = [generate_text(message_id, 30) for message_id in range(300)]
    parent_ids = [None] + [
        n - 1 if n < 40 else rng.choice([0, rng.randrange(n)])
        for n in range(1, len(bodies))
    ]
    texts, depths = [bodies[0]], [0]
    for body, parent_id in zip(bodies[1:], parent_ids[1:], strict=True):
        texts.append(f"{body}\n{quote_lines(texts[parent_id])}")
        depths.append(depths[parent_id] + 1)
    expected_order = sorted(
        range(len(bodies)), key=lambda message_id: (depths[message_id], message_id)
    )
    result_df = make_linked_conversations(
        spark, [(1, message_id, "user", text) for message_id, text in enumerate(texts)]
    )
    assert collect_sorted_rows(
        result_df, "position", "message_id", "parent_id", "depth", "text"
    ) == [
        (
            position,
            message_id,
            parent_ids[message_id],
            depths[message_id],
            bodies[message_id],
        )
        for position, message_id in enumerate(expected_order)
    ]


def test_nested_quotes_disambiguate_parents_with_identical_text(spark):
    bodies = [
        "Once upon a time.",
        "Go on.",
        "There was a fox.",
        "Go on.",
        "It ran away.",
        "There was a hen.",
    ]
    parent_ids, texts = [None, 0, 1, 2, 3, 1], []
    for body, parent_id in zip(bodies, parent_ids, strict=True):
        texts.append(
            body if parent_id is None else f"{body}\n{quote_lines(texts[parent_id])}"
        )
    result_df = make_linked_conversations(
        spark, [(1, message_id, "user", text) for message_id, text in enumerate(texts)]
    )
    assert collect_sorted_rows(result_df, "message_id", "parent_id") == list(
        enumerate(parent_ids)
    )


def test_parent_ids_match_brute_force_with_repeated_sentences(spark):
    rng = random.Random(7)
    sentences = ["ha" * length for length in range(1, 13)]
    messages = [
        [set(rng.sample(sentences, rng.randrange(4))) for _ in range(3)]
        for _ in range(150)
    ]

    def find_expected_parent(message_id: int) -> int | None:
        candidates = []
        for candidate_id in range(message_id):
            for start_depth in (1, 2):
                level_pairs = zip(
                    messages[message_id][start_depth:],
                    messages[candidate_id],
                    strict=False,
                )
                overlap_lengths = [
                    sum(map(len, quoted & original)) for quoted, original in level_pairs
                ]
                if overlap_lengths[0]:
                    candidates.append(
                        (
                            -start_depth,
                            overlap_lengths[0],
                            sum(overlap_lengths),
                            candidate_id,
                        )
                    )
        return max(candidates)[-1] if candidates else None

    def render_message(levels: list[set[str]]) -> str:
        return "\n".join(
            f"{'> ' * depth}{line}."
            for depth, level in enumerate(levels)
            for line in sorted(level)
        )

    result_df = make_linked_conversations(
        spark,
        [
            (1, message_id, "user", render_message(levels))
            for message_id, levels in enumerate(messages)
        ],
    )
    assert collect_sorted_rows(result_df, "message_id", "parent_id") == [
        (message_id, find_expected_parent(message_id))
        for message_id in range(len(messages))
    ]


def test_link_conversations_handles_edge_cases(spark):
    long_text = generate_text(1, 60_000)
    reply = (None, 2, "assistant", f"{quote_lines(long_text[-300:])}\nAgreed.")
    rows = [
        (None, 1, None, long_text),
        reply,
        reply,
        (None, None, "user", "> Agreed."),
        (3, 1, "user", None),
    ]
    assert collect_sorted_rows(
        make_linked_conversations(spark, rows),
        "thread_id",
        "position",
        "message_id",
        "parent_id",
        "formatted",
    ) == [
        (None, 0, 1, None, f"<|im_start|>user\n{long_text}<|im_end|>\n"),
        *[(None, 1, 2, 1, "<|im_start|>assistant\nAgreed.<|im_end|>\n")] * 2,
        (None, 2, None, 2, "<|im_start|>user\n<|im_end|>\n"),
        (3, 0, 1, None, "<|im_start|>user\n<|im_end|>\n"),
    ]
    assert make_linked_conversations(spark, []).isEmpty()


def test_link_conversations_scans_input_once(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    rows = [(1, 1, "user", "Lunch?"), (1, 2, "user", "> Lunch?\nYes.")]
    messages_df = (
        spark.createDataFrame(rows, MESSAGE_SCHEMA)
        .coalesce(1)
        .mapInArrow(count_rows, MESSAGE_SCHEMA)
    )
    assert collect_sorted_rows(
        link_conversations(messages_df), "message_id", "parent_id"
    ) == [(1, None), (2, 1)]
    assert rows_read.value == len(rows)
