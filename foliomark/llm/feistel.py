"""Keyed permutations as column expressions, using a Feistel network with a SHA-256 round function."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from foliomark.llm.expressions import let, integer_divide

ROUNDS = 10

# Cycle walking can only exceed this limit for domains where each step lands out of range with probability
# below 1/64, so the overall probability is below 2^-384.
_MAX_CYCLE_WALK_STEPS = 64


def permute_digits(digits: Column, radices: Column, key: Column) -> Column:
    """Apply a keyed bijection to an array of mixed-radix digits. Each digit must be less than its radix.

    The Feistel halves are the even and odd positions. Each round shifts one half by a digest of the other.
    """

    def apply_network(params: Column) -> Column:
        def apply_round(state: Column, round_number: Column) -> Column:
            def shift_half(digest: Column) -> Column:
                def shift_digit(digit: Column, index: Column) -> Column:
                    radix = params["radices"][index]
                    shifted = (digit + F.pmod(F.xxhash64(digest, index), radix)) % radix
                    return F.when(index % 2 == round_number % 2, shifted).otherwise(
                        digit
                    )

                return F.transform(state, shift_digit)

            unchanged_half = F.filter(
                state, lambda _, index: index % 2 != round_number % 2
            )
            hash_inputs = [
                params["key"],
                params["radices"],
                round_number,
                unchanged_half,
            ]
            return let(
                F.sha2(
                    F.concat_ws("|", *(part.cast("string") for part in hash_inputs)),
                    256,
                ),
                shift_half,
            )

        return F.aggregate(
            F.sequence(F.lit(1), F.lit(ROUNDS)),
            digits.cast("array<bigint>"),
            apply_round,
        )

    return let(
        F.struct(key.alias("key"), radices.cast("array<bigint>").alias("radices")),
        apply_network,
    )


def permute_number(number: Column, size: Column, key: Column) -> Column:
    """Apply a keyed permutation of the range ``[0, size)`` to ``number``.

    The number is encoded as two digits. Out-of-range results are permuted again until in range (cycle walking).
    """
    width = F.ceil(F.sqrt(size))
    height = integer_divide(size + width - 1, width)

    def cycle_walk_step(current: Column, step: Column) -> Column:
        digits = permute_digits(
            F.array(integer_divide(current, width), current % width),
            F.array(height, width),
            key,
        )
        permuted = let(digits, lambda pair: pair[0] * width + pair[1])
        return F.when((step == 0) | (current >= size), permuted).otherwise(current)

    max_extra_steps = F.least(width * height - size, F.lit(_MAX_CYCLE_WALK_STEPS))
    return F.aggregate(
        F.sequence(F.lit(0), max_extra_steps), number.cast("bigint"), cycle_walk_step
    )
