"""Helpers to build, slice, validate and serialize feature arrays."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import expr

from flowforest.functions.numbers import is_finite, quoted
from flowforest.schema import FEATURES

# Before Java 19, some very small and very large doubles are formatted with extra digits. For those, increase the
# precision until the string round-trips. A power of two may round-trip only if its 16th digit is rounded up.
_MAY_PRINT_EXTRA_DIGITS = (
    f"number != 0 AND abs(number) NOT BETWEEN 1e-7 AND 1e15 AND {is_finite('number')}"
)
_SCIENTIFIC_FORMS = """
    transform(sequence(1, 15), decimals -> format_string(concat('%.', decimals, 'E'), number))
    || array(
        concat(
            IF(number < 0, '-', ''),
            ceil(CAST(substring_index(string(abs(number)), 'E', 1) AS DECIMAL(20, 18)), 15),
            'E', substring_index(string(number), 'E', -1)),
        format_string('%.16E', number))
"""
_SHORTEST_SCIENTIFIC_FORM = f"regexp_replace(filter({_SCIENTIFIC_FORMS}, text -> double(text) = number)[0], 'E[+]?(-?)0*', 'E$1')"


def columns_to_array(columns: Sequence[str] = FEATURES) -> Column:
    """Combine ``columns`` into a single array column, in the given order."""
    return expr(f"array({', '.join(map(quoted, columns))})")


def select_elements(array_col: str, indices: Sequence[int]) -> Column:
    """Select the elements of ``array_col`` at ``indices``, in the given order."""
    return expr(
        f"array({', '.join(f'{quoted(array_col)}[{index}]' for index in indices)})"
    )


def is_valid_vector(array_col: str, length: int) -> Column:
    """Check whether ``array_col`` has exactly ``length`` elements, all finite. The result is never null."""
    quoted_col = quoted(array_col)
    return expr(
        f"(size({quoted_col}) = {length} AND forall({quoted_col}, number -> {is_finite('number')})) IS TRUE"
    )


def join_numbers(array_col: str) -> Column:
    """Format ``array_col`` as a comma-separated string, using each number's shortest round-trip representation.

    Null elements are skipped. Returns null if the array has no non-null elements.
    """
    col = quoted(array_col)
    format_sql = (
        f"IF({_MAY_PRINT_EXTRA_DIGITS}, {_SHORTEST_SCIENTIFIC_FORM}, string(number))"
    )
    return expr(
        f"IF(array_max({col}) IS NULL, NULL, concat_ws(',', transform({col}, number -> {format_sql})))"
    )


def as_matrix(batch: pa.RecordBatch, columns: Sequence[str] = FEATURES) -> np.ndarray:
    """Convert an Arrow batch to a NumPy matrix with one row per input column. Runs on executors."""
    return np.stack([batch.column(name).to_numpy() for name in columns])
