"""A keyed permutation of mixed-radix numbers, implemented as a column expression.

The digits at even and odd positions form the two halves of a Feistel network. Each round adds a keyed hash
of one half to the other, digit by digit and modulo each digit's radix. Every round is therefore invertible
and every digit stays within its radix, with no need for cycle walking (Black and Rogaway, "Ciphers with
Arbitrary Finite Domains", CT-RSA 2002).
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    concat_ws,
    conv,
    get,
    lit,
    pmod,
    sha2,
    substring,
    transform,
    when,
)

from flowforest.llm.columns import let

ROUNDS = 10


def permute(
    digits: Column, radices: Column, key: str, backwards: bool = False
) -> Column:
    """Apply the permutation, or its inverse if ``backwards``, to ``digits``, each below its entry in ``radices``."""
    rounds = list(range(ROUNDS))[:: -1 if backwards else 1]

    def apply_round(state: Column, round_no: Column, bound_radices: Column) -> Column:
        fixed_half = F.filter(state, lambda _, i: i % 2 != round_no % 2)
        key_material = concat_ws(
            "|",
            lit(key),
            round_no,
            _join_with_commas(bound_radices),
            _join_with_commas(fixed_half),
        )

        def shift_digit(digit: Column, index: Column, round_key: Column) -> Column:
            shift = conv(
                substring(sha2(concat_ws("|", round_key, index), 256), 1, 15), 16, 10
            ).cast("bigint")
            shifted = pmod(
                digit - shift if backwards else digit + shift, get(bound_radices, index)
            )
            return when(index % 2 == round_no % 2, shifted.cast("int")).otherwise(digit)

        return let(
            sha2(key_material, 256),
            lambda round_key: transform(
                state, lambda digit, i: shift_digit(digit, i, round_key)
            ),
        )

    return let(
        radices,
        lambda bound: aggregate(
            lit(rounds),
            digits,
            lambda state, round_no: apply_round(state, round_no, bound),
        ),
    )


def _join_with_commas(numbers: Column) -> Column:
    return array_join(numbers.cast("array<string>"), ",")
