"""Reconstruct conversations from quoted replies and strip the quotes, using only built-in expressions.

Mail and forum archives rarely record a reply's parent, but it can be inferred from the quotes. Each text is parsed
into its ``>`` quote levels. Every sentence of a level is normalised and hashed, so a quote matches even if it was
trimmed or rewrapped. Only these digests are joined. Any earlier message that authored a passage is a candidate source.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foliomark.llm.expressions import let, empty_if_null
from foliomark.operators.keyed import skew_join, union_all
from foliomark.operators.ordered import OrderedGroups, running_max, running_sum
from foliomark.workspace import materialize_as_parquet

CHAT_TEMPLATE = "<|im_start|>%s\n%s<|im_end|>\n"

_QUOTE_PREFIX_CHARS = "> \t"
# Attribution lines that mail clients insert before a quote, in English, German, French and Spanish.
_ATTRIBUTION_PATTERN = (
    r"(?i)\b(?:wrote|writes|said|schrieb|a écrit|escribió)[^:]{0,120}:\s*+$"
)
_SENTENCE_ENDS = (". ", ".\n", "? ", "?\n", "! ", "!\n", "。", "\n\n")
_SPACES = (" ", "\t", "\N{NO-BREAK SPACE}")
_SPLIT_MARKER = "\x1e"
_MESSAGE_KEY = ["thread", "message"]
_PASSAGE_KEY = ["digest", "thread", "depth"]
_MAX_ID = 2**63 - 1


def _parse_lines(text: Column) -> Column:
    """Parse each line into its quote ``depth`` and ``content``, dropping attribution lines before a deeper quote."""

    def parse_line(line: Column) -> Column:
        def build_line_struct(content: Column) -> Column:
            # Slice as binary, because substring on a string counts all its characters first.
            prefix = F.substring(
                line.cast("binary"), 1, F.octet_length(line) - F.octet_length(content)
            )
            depth = F.size(F.split(prefix.cast("string"), ">")) - 1
            return F.struct(
                depth.alias("depth"),
                F.when(depth > 0, content).otherwise(line).alias("content"),
            )

        return let(F.ltrim(line, F.lit(_QUOTE_PREFIX_CHARS)), build_line_struct)

    def drop_attributions(lines: Column) -> Column:
        def is_body_line(line: Column, index: Column) -> Column:
            next_line = F.get(lines, index + 1)
            line_after_next = F.get(lines, index + 2)
            next_depth = F.greatest(
                next_line["depth"],
                F.when(next_line["content"] == "", line_after_next["depth"]),
                F.lit(0),
            )
            return ~(
                (next_depth > line["depth"])
                & line["content"].rlike(_ATTRIBUTION_PATTERN)
            )

        return F.filter(lines, is_body_line)

    lines = F.split(F.replace(empty_if_null(text), F.lit("\r\n"), F.lit("\n")), "\n")
    return let(F.transform(lines, parse_line), drop_attributions)


def _group_by_quote_depth(lines: Column) -> Column:
    def build_level(depth: Column) -> Column:
        level_lines = F.transform(
            lines,
            lambda line: F.when(line["depth"] == depth, line["content"]).otherwise(""),
        )
        return F.struct(
            depth.alias("depth"),
            F.btrim(F.concat_ws("\n", level_lines), F.lit("\n")).alias("text"),
        )

    return F.transform(F.sort_array(F.array_distinct(lines["depth"])), build_level)


def _extract_unquoted_text(lines: Column) -> Column:
    return F.btrim(
        F.concat_ws("\n", F.filter(lines, lambda line: line["depth"] == 0)["content"]),
        F.lit("\n"),
    )


def quote_levels(text: Column) -> Column:
    """Return the ``text`` at each quote ``depth`` present, where 0 is unquoted. Lines at other depths become blank."""
    return let(_parse_lines(text), _group_by_quote_depth)


def without_quotes(text: Column) -> Column:
    """Return the unquoted lines, or an empty string for null input."""
    return _extract_unquoted_text(_parse_lines(text))


def _split_passages(text: Column) -> Column:
    """Split a text into distinct sentences, lowercased and with whitespace removed.

    A line break may be a soft wrap or the end of an unpunctuated sentence, so sentences are emitted whole and per line.
    """
    replacements = [[end, _SPLIT_MARKER] for end in _SENTENCE_ENDS] + [
        [space, ""] for space in _SPACES
    ]

    def apply_replacement(acc: Column, pair: Column) -> Column:
        # Most delimiters are absent from most texts, and contains is much cheaper than a no-op replace.
        return F.when(
            acc.contains(pair[0]), F.replace(acc, pair[0], pair[1])
        ).otherwise(acc)

    def split(acc: Column) -> Column:
        return F.array_union(
            *(
                F.split(F.replace(acc, F.lit("\n"), F.lit(sep)), _SPLIT_MARKER)
                for sep in ("", _SPLIT_MARKER)
            )
        )

    return F.array_remove(
        F.aggregate(
            F.lit(replacements),
            F.concat(F.lower(text), F.lit("\n")),
            apply_replacement,
            split,
        ),
        "",
    )


def _parse_message(text: Column) -> Column:
    """Parse a message into unquoted ``text``, digests of its own passages (``written``) and ``quoted`` passages."""

    def hash_written_passages(level: Column) -> Column:
        return F.transform(
            _split_passages(level["text"]), lambda passage: F.xxhash64(passage)
        )

    def parse_quoted_passages(level: Column) -> Column:
        def build_passage_struct(passage: Column) -> Column:
            digest = F.xxhash64(passage).alias("digest")
            length = F.octet_length(passage).alias("length")
            return F.struct(digest, length, level["depth"].alias("depth"))

        return F.transform(_split_passages(level["text"]), build_passage_struct)

    def build_message(lines: Column, levels: Column) -> Column:
        unquoted = F.filter(levels, lambda x: x["depth"] == 0)
        quoted = F.filter(levels, lambda x: x["depth"] > 0)
        return F.struct(
            _extract_unquoted_text(lines).alias("text"),
            F.flatten(F.transform(unquoted, hash_written_passages)).alias("written"),
            F.flatten(F.transform(quoted, parse_quoted_passages)).alias("quoted"),
        )

    return let(
        _parse_lines(text),
        lambda lines: let(
            _group_by_quote_depth(lines), lambda levels: build_message(lines, levels)
        ),
    )


def _find_parents(messages: DataFrame) -> DataFrame:
    """Find each reply's ``parent``: the most-quoted earlier message at the shallowest matching quote depth.

    Ties go to the message whose own quotes cover most of the deeper levels, then to the latest message.
    """
    written = messages.select(*_MESSAGE_KEY, F.explode("written").alias("digest"))
    join_keys = ["digest", "thread"]
    quoted = messages.select(*_MESSAGE_KEY, F.inline("quoted"))
    sources = written.groupBy(join_keys).agg(
        F.min("message").alias("first"), F.max("message").alias("last")
    )
    matches = skew_join(quoted, sources, join_keys, "inner").filter("first < message")
    # A parent is unambiguous if it authored every matched passage of a level and is the only source of at least one.
    is_unambiguous = (F.min("first") == F.max("first")) & (
        F.min("last") == F.min("first")
    )
    levels = matches.groupBy(*_MESSAGE_KEY, "depth").agg(
        F.when(is_unambiguous, F.min("first")).alias("parent")
    )
    shallowest = levels.groupBy(_MESSAGE_KEY).agg(
        F.min("depth").alias("top"), F.min_by("parent", "depth").alias("parent")
    )
    replies = materialize_as_parquet(shallowest)
    resolved = replies.dropna(subset="parent").drop("top")
    ambiguous = replies.filter("parent is null").drop("parent")
    if ambiguous.isEmpty():
        return resolved
    # Shift quote depths so that they are relative to the parent.
    quotes = (
        quoted.join(ambiguous, _MESSAGE_KEY)
        .withColumn("depth", F.col("depth") - F.col("top"))
        .filter("depth >= 0")
    )
    quotes = materialize_as_parquet(quotes.drop("top").distinct())
    passage_index = written.withColumn("depth", F.lit(0)).unionByName(
        quoted.drop("length")
    )
    passage_index = passage_index.join(
        quotes.select(_PASSAGE_KEY).distinct(), _PASSAGE_KEY
    ).withColumnRenamed("message", "parent")
    return resolved.unionByName(
        _select_best_parents(quotes, materialize_as_parquet(passage_index.distinct()))
    )


def _add_earlier_matches(quotes: DataFrame, passage_index: DataFrame) -> DataFrame:
    """Return the ``quotes`` found in earlier messages, with the match count (``holders``) and ``latest`` match."""
    events = union_all([quotes, passage_index.withColumn("message", F.col("parent"))])
    ordered = OrderedGroups.of(
        events, _PASSAGE_KEY, ["message", F.asc_nulls_first("parent")]
    ).with_running(
        latest=running_max(F.col("parent")),
        holders=running_sum(F.col("parent").isNotNull().cast("int")),
    )
    return ordered.to_frame().filter("parent is null and holders > 0").drop("parent")


def _select_best_parents(quotes: DataFrame, passage_index: DataFrame) -> DataFrame:
    """Select each ``parent`` by ranking earlier messages on overlap at depth 0, then deeper overlap, then recency.

    The latest message containing the rarest passage is tried first. If it contains every passage it is optimal, which
    avoids generating candidate pairs for common passages. Otherwise every message that could tie or beat it is scored.
    """
    window = Window.partitionBy(_MESSAGE_KEY)
    candidate_key = [*_MESSAGE_KEY, "parent"]
    initial_parent = F.min(F.struct("holders", "latest")).over(window)["latest"]
    direct_length = F.when(F.col("depth") == 0, F.col("length")).otherwise(0)
    # Prune candidates that authored only passages whose combined length is below the initial parent's overlap.
    running_length = F.sum(direct_length).over(
        window.orderBy(F.desc("holders"), "digest")
    )
    is_decisive = (F.col("depth") == 0) & (
        running_length
        >= F.sum(F.when(F.col("holds"), direct_length).otherwise(0)).over(window)
    )
    initial_matches = materialize_as_parquet(
        _add_earlier_matches(quotes, passage_index)
        .withColumn("parent", initial_parent)
        .join(
            passage_index.withColumn("holds", F.lit(True)),
            [*_PASSAGE_KEY, "parent"],
            "left",
        )
        .withColumns(
            {
                "settled": F.every(F.col("holds").isNotNull()).over(window),
                "decisive": is_decisive,
            }
        )
    )
    pending = initial_matches.filter("not settled").drop("parent")
    candidates = (
        pending.filter("decisive")
        .join(passage_index, _PASSAGE_KEY)
        .filter("parent < message")
        .select(candidate_key)
        .distinct()
    )
    overlap = candidates.join(pending, _MESSAGE_KEY).join(
        passage_index, [*_PASSAGE_KEY, "parent"], "left_semi"
    )
    scores = overlap.groupBy(candidate_key).agg(
        F.sum(direct_length).alias("own"), F.sum("length").alias("all")
    )
    best_parents = scores.groupBy(_MESSAGE_KEY).agg(
        F.max(F.struct("own", "all", "parent"))["parent"].alias("parent")
    )
    return (
        initial_matches.filter("settled")
        .select(candidate_key)
        .distinct()
        .unionByName(best_parents)
    )


def _resolve_roots(replies: DataFrame) -> DataFrame:
    """Add each reply's ``root`` and ``depth`` by pointer jumping, which takes log n iterations for a chain of n.

    Each iteration writes only the replies that were still unresolved when it started.
    """
    paths = materialize_as_parquet(
        replies.withColumns(
            {"root": F.col("parent"), "depth": F.lit(1), "open": F.lit(True)}
        )
    )
    updates = {
        "root": F.coalesce("above.root", "root"),
        "depth": F.col("depth") + F.coalesce("above.depth", F.lit(0)),
        "open": F.coalesce("above.open", F.lit(False)),
    }
    pointer = F.struct("root", "depth", "open").alias("above")
    resolved = []
    while not paths.filter("open").isEmpty():
        ancestors = union_all([*resolved, paths]).select(
            pointer, "thread", F.col("message").alias("root")
        )
        resolved.append(paths.filter("not open"))
        joined = paths.filter("open").join(ancestors, ["thread", "root"], "left")
        paths = materialize_as_parquet(joined.withColumns(updates).drop("above"))
    return union_all([*resolved, paths]).drop("open")


def link_conversations(messages: DataFrame, template: str = CHAT_TEMPLATE) -> DataFrame:
    """Group ``messages`` (``thread_id``, ``message_id``, ``role``, ``text``) into conversations by matching quotes.

    Quotes are matched within a thread, which may be as large as a whole mailing list. Message ids are integers
    that increase over time.

    A conversation is a root message and all its descendants. Every row is returned with its ``parent_id``, the
    ``root_id`` of its conversation, its ``depth``, its ``position`` (zero-based, ordered by depth and then id, so
    always after its parent), its ``text`` without quotes, and that text ``formatted`` with ``template``. The
    output has one row per turn regardless of conversation length.

    Null text is treated as empty and a null role is formatted as ``user``. Null thread ids form one thread, and a
    null message id sorts last. Rows that share an id, identical or not, are treated as one message and all get its
    position. Quotes with no earlier source create no link. Other columns are ignored. Empty input gives empty output.

    Texts are read and parsed once. Quoted text is never materialized or shuffled.
    """
    keys = {
        "thread": F.concat_ws("=", F.lit(""), "thread_id"),
        "message": F.coalesce("message_id", F.lit(_MAX_ID)),
    }
    parsed = messages.select(
        "thread_id",
        "message_id",
        "role",
        F.inline(F.array(_parse_message(F.col("text")))),
    )
    messages = materialize_as_parquet(parsed).withColumns(keys)
    ordered = OrderedGroups.of(
        _resolve_roots(_find_parents(messages)),
        ["thread", "root"],
        ["depth", "message"],
    )
    turns = messages.join(
        ordered.with_running(position=running_sum(1)).to_frame(), _MESSAGE_KEY, "left"
    )
    return turns.select(
        "thread_id",
        "message_id",
        F.col("parent").alias("parent_id"),
        F.coalesce("root", "message_id").alias("root_id"),
        F.coalesce("depth", F.lit(0)).alias("depth"),
        F.coalesce("position", F.lit(0)).alias("position"),
        "role",
        "text",
        F.format_string(template, F.coalesce("role", F.lit("user")), "text").alias(
            "formatted"
        ),
    )
