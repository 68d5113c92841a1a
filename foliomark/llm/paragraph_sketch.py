"""Document fingerprints as invertible Bloom lookup table (IBLT) sketches of paragraphs, using only built-in expressions.

A sketch has three hash tables, and each paragraph digest is inserted into one cell per table. Subtracting two
sketches cancels out all paragraphs shared by the two versions. The difference is decoded by peeling: a pure cell
(one that holds a single digest) yields that digest, and removing it from its other cells can make those pure too.
If peeling stalls, the difference was too large for the sketch, and decoding is retried with a larger one (Eppstein,
Goodrich, Uyeda and Varghese, "What's the Difference?", 2011).

A paragraph is a non-blank line with surrounding whitespace trimmed. A document is treated as a set of paragraphs,
so order and duplicates are ignored, and null, empty and blank texts all map to the empty set.
All expressions are row-local, so duplicate rows, extra columns and empty tables need no special handling.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from foliomark.llm.expressions import let, empty_if_null

TABLES = 3
DEFAULT_WIDTH = 8
GROWTH_FACTOR = 4

# Enough retries for the sketch size to exceed the paragraph count of any text that fits in a row.
_MAX_RETRIES = 13
# Each round peels all pure cells. Only a nearly full sketch needs more rounds, and it is treated as stalled.
_ROUNDS = 10
_WHITESPACE = " \t\r\x0b\x0c"
_LOW_32_BITS_MASK = 2**32 - 1
_HEX_DIGITS_PER_CELL = 32


def _split_paragraphs(text: Column) -> Column:
    lines = F.transform(
        F.split(empty_if_null(text), "\n"),
        lambda line: F.btrim(line, F.lit(_WHITESPACE)),
    )
    return F.array_distinct(F.array_remove(lines, ""))


def paragraph_digests(text: Column) -> Column:
    """Return the distinct XXH64 digests of the paragraphs in ``text``."""
    return F.array_distinct(
        F.transform(_split_paragraphs(text), lambda paragraph: F.xxhash64(paragraph))
    )


def find_paragraphs_by_digest(text: Column, digests: Column) -> Column:
    """Return the paragraphs of ``text`` that match ``digests`` (e.g. from ``diff_digests``), in document order."""
    return let(
        digests,
        lambda targets: F.filter(
            _split_paragraphs(text),
            lambda line: F.array_contains(targets, F.xxhash64(line)),
        ),
    )


def _checksum(digest: Column) -> Column:
    return F.xxhash64(digest).bitwiseAND(_LOW_32_BITS_MASK)


def _make_cell(count: Column, digest: Column, checksum: Column) -> Column:
    return F.struct(
        count.alias("count"), digest.alias("digest"), checksum.alias("check")
    )


def _is_nonempty(cell: Column) -> Column:
    return (cell["count"] != 0) | (cell["digest"] != 0) | (cell["check"] != 0)


def _to_signed_cells(digests: Column, sign: int) -> Column:
    return F.transform(
        digests, lambda digest: _make_cell(F.lit(sign), digest, _checksum(digest))
    )


def _combine_cells(cell: Column, other: Column, sign: int) -> Column:
    digest, checksum = (
        cell[field].bitwiseXOR(other[field]) for field in ("digest", "check")
    )
    return _make_cell(cell["count"] + sign * other["count"], digest, checksum)


def _cell_index(digest: Column, table: int, width: Column) -> Column:
    """Return the digest's cell index for ``table``. The hash includes the width, so retries are independent."""
    return table * width + F.pmod(F.xxhash64(F.lit(table), width, digest), width)


def _update_cells(
    items: Column, sign: int, get_cell: Callable[[Column], Column], width: Column
) -> Column:
    """Add or subtract ``items`` (single-digest cells), starting from the cells given by ``get_cell(index)``.

    Each entry packs a cell index into the high 32 bits and a 1-based item index into the low 32 bits. Every cell
    also gets a sentinel entry with item index 0. Sorting groups each cell's items between two sentinels, which
    avoids scanning all items for every cell.
    """

    def apply_items(items: Column) -> Column:
        def pack_entries(item: Column, index: Column) -> Column:
            return F.array(
                *(
                    F.shiftleft(_cell_index(item["digest"], n, width), 32) + index + 1
                    for n in range(TABLES)
                )
            )

        def aggregate_by_cell(entries: Column) -> Column:
            def update_cell(offset: Column, next_offset: Column) -> Column:
                initial = get_cell(F.shiftright(entries[offset], 32))
                updated = F.aggregate(
                    F.slice(entries, offset + 2, next_offset - offset - 1),
                    initial,
                    lambda acc, entry: _combine_cells(
                        acc, items[entry.bitwiseAND(_LOW_32_BITS_MASK) - 1], sign
                    ),
                )
                return F.when(next_offset - offset == 1, initial).otherwise(updated)

            indices = F.sequence(F.lit(0), F.size(entries) - 1)
            offsets = F.filter(
                indices, lambda index: entries[index].bitwiseAND(_LOW_32_BITS_MASK) == 0
            )
            return let(
                offsets,
                lambda xs: F.zip_with(
                    *(F.slice(xs, n, TABLES * width) for n in (1, 2)), update_cell
                ),
            )

        sentinels = F.transform(
            F.sequence(F.lit(0), TABLES * width),
            lambda n: F.shiftleft(n.cast("bigint"), 32),
        )
        return let(
            F.sort_array(
                F.concat(sentinels, F.flatten(F.transform(items, pack_entries)))
            ),
            aggregate_by_cell,
        )

    return let(items, apply_items)


def build_sketch(digests: Column, width: Column | int = DEFAULT_WIDTH) -> Column:
    """Build a sketch of ``TABLES * width`` cells, each with a ``count``, XORed ``digest`` and checksum ``check``."""
    zero = F.lit(0).cast("bigint")
    return _update_cells(
        _to_signed_cells(digests, 1),
        1,
        lambda _: _make_cell(F.lit(0), zero, zero),
        F.lit(width),
    )


def subtract_sketches(cells: Column, other: Column) -> Column:
    """Subtract two sketches of equal width. Digests only in ``cells`` count +1, and those only in ``other`` -1."""
    return F.zip_with(
        cells, other, lambda cell, other_cell: _combine_cells(cell, other_cell, -1)
    )


def decode_sketch(cells: Column, width: Column | int = DEFAULT_WIDTH) -> Column:
    """Decode a difference sketch into ``added`` (+1) and ``removed`` (-1) digests, with a ``complete`` flag."""
    width = F.lit(width)

    def make_state(cells: Column, recovered: Column, stalled: Column) -> Column:
        return F.struct(
            cells.alias("cells"), recovered.alias("found"), stalled.alias("stuck")
        )

    def peel_round(state: Column, _: Column) -> Column:
        def is_peelable(cell: Column, index: Column) -> Column:
            # If a digest is pure in several cells, peel it only from the first.
            indices = (
                _cell_index(cell["digest"], table, width) for table in range(TABLES)
            )
            first_index = F.coalesce(
                *(F.when(state["cells"][i] == cell, i) for i in indices)
            )
            return (
                (F.abs(cell["count"]) == 1)
                & (cell["check"] == _checksum(cell["digest"]))
                & (first_index == index)
            )

        def peel(pure_cells: Column) -> Column:
            remaining = _update_cells(
                pure_cells, -1, lambda index: state["cells"][index], width
            )
            next_state = make_state(
                remaining, F.concat(state["found"], pure_cells), F.lit(False)
            )
            # Spark copies the state after every round, even a no-op, so the final state keeps only unpeeled cells.
            final_state = make_state(
                F.filter(state["cells"], _is_nonempty), state["found"], F.lit(True)
            )
            return F.when(F.size(pure_cells) > 0, next_state).otherwise(final_state)

        return F.when(state["stuck"], state).otherwise(
            let(F.filter(state["cells"], is_peelable), peel)
        )

    def finish(state: Column) -> Column:
        def get_digests(sign: int) -> Column:
            return F.sort_array(
                F.filter(state["found"], lambda cell: cell["count"] == sign)["digest"]
            )

        is_empty = ~F.exists(state["cells"], _is_nonempty)
        return F.struct(
            get_digests(1).alias("added"),
            get_digests(-1).alias("removed"),
            is_empty.alias("complete"),
        )

    empty = _to_signed_cells(F.array().cast("array<bigint>"), 1)
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(_ROUNDS)),
        make_state(cells, empty, F.lit(False)),
        peel_round,
        finish,
    )


def diff_digests(old: Column, new: Column, width: int = DEFAULT_WIDTH) -> Column:
    """Diff two versions' ``paragraph_digests`` using sketches, widened by ``GROWTH_FACTOR`` after each failed decode.

    Returns the ``added`` and ``removed`` digests, the ``width`` that decoded them, and ``likeness``: the Jaccard
    similarity of the two paragraph sets, or 1 if both are empty.
    """

    def compare_versions(versions: Column) -> Column:
        def try_decode(width: Column) -> Column:
            sketches = F.transform(
                versions, lambda digests: build_sketch(digests, width)
            )
            decoded = decode_sketch(
                let(sketches, lambda pair: subtract_sketches(pair[1], pair[0])), width
            )
            return let(
                decoded,
                lambda diff: F.when(
                    diff["complete"], make_result(diff["added"], diff["removed"], width)
                ),
            )

        def make_result(added: Column, removed: Column, width: Column) -> Column:
            intersection_size = F.size(versions[0]) - F.size(removed)
            union_size = F.size(versions[0]) + F.size(added)
            similarity = F.coalesce(
                F.try_divide(intersection_size, union_size), F.lit(1.0)
            )
            fields = {
                "added": added,
                "removed": removed,
                "width": width,
                "likeness": similarity,
            }
            return F.struct(*(value.alias(name) for name, value in fields.items()))

        widths = F.lit(
            [
                width * GROWTH_FACTOR**retry
                for retry in range(_MAX_RETRIES)
                if width * GROWTH_FACTOR**retry < 2**29
            ]
        )
        initial = F.lit(None).cast(
            "struct<added: array<bigint>, removed: array<bigint>, width: int, likeness: double>"
        )
        # Each cell yields at most one digest, so skip sketches with fewer cells than the difference in set sizes.
        viable_widths = F.filter(
            widths,
            lambda width: TABLES * width
            >= F.abs(F.size(versions[0]) - F.size(versions[1])),
        )
        return F.aggregate(
            viable_widths,
            initial,
            lambda acc, width: F.coalesce(acc, try_decode(width)),
        )

    return let(F.array(old, new), compare_versions)


def to_fingerprint(cells: Column) -> Column:
    """Serialise a document's sketch to a fixed-length hex string for storage or transfer."""

    def encode_cell(cell: Column) -> Column:
        count_and_checksum = (
            F.shiftleft(cell["count"].cast("bigint"), 32) + cell["check"]
        )
        return F.concat(
            *(
                F.lpad(F.hex(half), 16, "0")
                for half in (count_and_checksum, cell["digest"])
            )
        )

    return F.lower(F.concat_ws("", F.transform(cells, encode_cell)))


def from_fingerprint(fingerprint: Column) -> Column:
    """Deserialise a fingerprint into a sketch. Two sketches can be subtracted and decoded without the source texts."""

    def parse_cell(hex_digits: Column) -> Column:
        count, checksum, high, low = (
            F.conv(F.substring(hex_digits, start, 8), 16, 10).cast("bigint")
            for start in range(1, _HEX_DIGITS_PER_CELL, 8)
        )
        return _make_cell(
            count.cast("int"), F.shiftleft(high, 32).bitwiseOR(low), checksum
        )

    return F.transform(
        F.regexp_extract_all(fingerprint, F.lit(f".{{{_HEX_DIGITS_PER_CELL}}}"), 0),
        parse_cell,
    )
