"""Column expressions for arrays and ML vectors."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if it is referenced repeatedly."""
    return F.get(F.transform(F.array(value), lambda x: body(x)), 0)


def array_max_ignore_nan(weights: Column) -> Column:
    """Return the maximum element, ignoring nulls and NaNs, or null if there is none."""
    return F.array_max(F.array_remove(weights, F.lit(float("nan")).cast("float")))


def argmax(weights: Column) -> Column:
    """Return the zero-based index of the first maximum, ignoring nulls and NaNs."""
    return (F.array_position(weights, array_max_ignore_nan(weights)) - 1).cast("int")


def tally(items: Column) -> Column:
    """Count each distinct item, returning ``array<struct<item, n>>`` in ascending item order.

    Counting within the row avoids the shuffle that ``explode`` plus ``groupBy`` would require.
    """

    def run_length_encode(sorted_items: Column) -> Column:
        run_ends = F.array_compact(
            F.transform(
                sorted_items,
                lambda item, i: F.when(~item.eqNullSafe(F.get(sorted_items, i + 1)), i),
            )
        )
        return let(
            run_ends,
            lambda ends: F.transform(
                ends,
                lambda end, i: F.struct(
                    F.get(sorted_items, end).alias("item"),
                    (end - F.coalesce(F.get(ends, i - 1), F.lit(-1))).alias("n"),
                ),
            ),
        )

    return let(F.sort_array(items), run_length_encode)


def sparse_indices(vector: Column) -> Column:
    """Return the indices of a sparse ML vector in ascending order."""
    return F.unwrap_udt(vector)["indices"]


def sparse_values(vector: Column) -> Column:
    """Return the values of a sparse ML vector, aligned with ``sparse_indices``."""
    return F.unwrap_udt(vector)["values"]
