"""Array column expressions, mostly for arrays that hold a time series with one element per step."""

import math
from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_repeat,
    arrays_overlap,
    ceil,
    coalesce,
    concat,
    flatten,
    floor,
    forall,
    get,
    greatest,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply `body` to `value`, evaluating `value` only once.

    Spark re-evaluates an expression at every reference, and once per element inside a lambda.
    """
    return transform(F.array(value), lambda x: body(x))[0]


def literal_array(items: Iterable) -> Column:
    return F.array(*map(lit, items))


def nulls(count: Column | int) -> Column:
    """Return an array of `count` null doubles, or an empty array if `count` is negative."""
    return array_repeat(lit(None).cast("double"), count)


def indices(count: Column) -> Column:
    """Return the indices 0 to `count` - 1. Unlike `sequence`, the result is empty when `count` is 0."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(
        F.array().cast("array<int>")
    )


def head(array: Column, count: Column | int) -> Column:
    """Return the first `count` elements, or an empty array if `count` is negative."""
    return F.slice(array, 1, greatest(lit(count), lit(0)))


def tail(array: Column, skip: Column | int) -> Column:
    """Return the elements after the first `skip`, or the whole array if `skip` is negative."""
    return F.slice(array, greatest(lit(skip), lit(0)) + 1, size(array))


def array_sum(array: Column, func: Callable[[Column], Column] = lambda x: x) -> Column:
    return aggregate(array, lit(0.0), lambda acc, x: acc + func(x))


def array_mean(array: Column, func: Callable[[Column], Column] = lambda x: x) -> Column:
    """Return the mean of `func` over an array without nulls, or null if the array is empty."""
    return try_divide(array_sum(array, func), size(array))


def is_number_array(array: Column, *shape: Column) -> Column:
    """Check that a nested array has exactly the given shape and contains only finite numbers. Never returns null."""
    if len(shape) > 1:
        elements_valid = forall(array, lambda x: is_number_array(x, *shape[1:]))
    else:
        # A null element makes `arrays_overlap` return null instead of false, which also counts as invalid.
        elements_valid = ~arrays_overlap(
            array, literal_array([math.nan, math.inf, -math.inf])
        )
    return coalesce(
        array.isNotNull() & (size(array) == shape[0]) & elements_valid, lit(False)
    )


def sorted_percentile(sorted_array: Column, quantile: Column | float) -> Column:
    """Return the linearly interpolated percentile of a sorted array without nulls."""
    position = (size(sorted_array) - 1) * quantile
    lower_index = floor(position).cast("int")
    lower = get(sorted_array, lower_index)
    upper = get(sorted_array, ceil(position).cast("int"))
    return lower + (upper - lower) * (position - lower_index)


def densify(entries: Column, first: Column, last: Column) -> Column:
    """Convert sorted (step, value) structs to a dense array from step `first` to `last`, filling gaps with null."""

    def fill_gaps(in_range: Column) -> Column:
        def previous_step(index: Column) -> Column:
            return coalesce(get(in_range, index - 1)["step"], first - 1)

        runs = transform(
            in_range,
            lambda e, i: array_append(
                nulls(e["step"] - previous_step(i) - 1), e["value"]
            ),
        )
        padded = concat(flatten(runs), nulls(last - previous_step(size(in_range))))
        return when(size(in_range) == last - first + 1, in_range["value"]).otherwise(
            padded
        )

    return let(
        F.filter(entries, lambda entry: entry["step"].between(first, last)), fill_gaps
    )


def sample_indices(count: Column, sample_size: int, *seed: Column) -> Column:
    """Sample up to `sample_size` indices below `count` without replacement and return them sorted."""
    hashed = transform(
        indices(count),
        lambda i: struct(xxhash64(*seed, i).alias("lot"), i.alias("index")),
    )
    return sort_array(F.slice(sort_array(hashed), 1, sample_size)["index"])
