"""A keyed permutation of mixed-radix digit strings, implemented as a column expression."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    concat_ws,
    lit,
    pmod,
    sequence,
    sha2,
    size,
    transform,
    when,
    xxhash64,
)

from plumecast.functions.arrays import let

_PASSES = 10


def permute(
    digits: Column, radices: Column, key: Column, *, inverse: bool = False
) -> Column:
    """Encrypt an array of digits, each less than its radix, into another array of the same format.

    Uses an alternating Feistel network whose halves are the even and odd positions. Each round shifts one half
    by offsets derived from the SHA-256 of the key and the other half. Every round is invertible, so distinct
    inputs never collide. The output always lies within the domain, so no cycle walking is needed.
    """
    rounds = (
        sequence(lit(_PASSES), lit(1)) if inverse else sequence(lit(1), lit(_PASSES))
    )

    def run_rounds(bases: Column) -> Column:
        def apply_round(state: Column, round_number: Column) -> Column:
            def is_active(position: Column) -> Column:
                return (position + round_number) % 2 == 0

            def shift_digit(seed: Column, digit: Column, position: Column) -> Column:
                offset = pmod(xxhash64(seed, position), bases[position])
                return pmod(
                    digit - offset if inverse else digit + offset, bases[position]
                )

            inactive_half = F.filter(state, lambda _, i: ~is_active(i))
            seed_parts = (
                key,
                round_number.cast("string"),
                size(state).cast("string"),
                inactive_half.cast("array<string>"),
            )
            return let(
                sha2(concat_ws(",", *seed_parts), 256),
                lambda seed: transform(
                    state,
                    lambda d, i: when(is_active(i), shift_digit(seed, d, i)).otherwise(
                        d
                    ),
                ),
            )

        return aggregate(rounds, digits.cast("array<long>"), apply_round)

    return let(radices, run_rounds)
