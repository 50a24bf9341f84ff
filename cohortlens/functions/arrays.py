"""Array expressions with Python-style indexing: 0-based, or from the end if negative. A null array returns null."""

from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F


def element(items: Column, index: int) -> Column:
    """Return `items[index]`, or null if the index is out of bounds."""
    return F.try_element_at(items, F.lit(index + 1 if index >= 0 else index))


def take_slice(
    items: Column, start: int | None = None, stop: int | None = None, step: int = 1
) -> Column:
    """Return `items[start:stop:step]`."""
    if step == 0:
        raise ValueError("step must not be 0")
    if step < 0:
        # Index i of an array is index -i - 1 of the reversed array.
        reversed_bounds = [
            None if bound is None else -bound - 1 for bound in (start, stop)
        ]
        return take_slice(F.reverse(items), *reversed_bounds, -step)
    size = F.array_size(items)

    def resolve_bound(bound: int) -> Column:
        return F.lit(bound) if bound >= 0 else F.greatest(size + bound, F.lit(0))

    start_index = resolve_bound(start or 0)
    stop_index = size if stop is None else resolve_bound(stop)
    sliced = F.slice(
        items, start_index + 1, F.greatest(stop_index - start_index, F.lit(0))
    )
    return (
        sliced if step == 1 else F.filter(sliced, lambda _, offset: offset % step == 0)
    )


def index_of(items: Column, value: Any) -> Column:
    """Return the index of the first occurrence of `value`, or null if it is not found."""
    return (F.nullif(F.array_position(items, value), F.lit(0)) - 1).cast("int")


def set_element(items: Column, index: int, value: Any) -> Column:
    """Replace `items[index]` with `value`. The array is unchanged if the index is out of bounds."""
    if index < 0:
        return F.reverse(set_element(F.reverse(items), -index - 1, value))
    return F.transform(
        items, lambda item, position: F.when(position == index, value).otherwise(item)
    )


def remove_first(items: Column, value: Any) -> Column:
    """Remove only the first occurrence of `value` from the array."""
    position = index_of(items, value)
    without_value = F.concat(
        F.slice(items, 1, position), F.slice(items, position + 2, F.array_size(items))
    )
    return F.coalesce(without_value, items)


def extend(items: Column, values: Sequence[Any]) -> Column:
    """Append `values` to the array."""
    return F.concat(items, F.lit(list(values)))


def repeat(items: Column, times: int) -> Column:
    """Concatenate `times` copies of the array."""
    return F.when(items.isNotNull(), F.flatten(F.array_repeat(items, times)))


def filter_and_transform(
    items: Column,
    predicate: Callable[[Column], Column],
    transform: Callable[[Column], Column],
) -> Column:
    """Return `[transform(item) for item in items if predicate(item)]`."""
    return F.transform(F.filter(items, predicate), transform)


def sort(items: Column, descending: bool = False) -> Column:
    """Sort the array, with nulls last in either direction."""
    return F.sort_array(items, asc=False) if descending else F.array_sort(items)


def total(items: Column) -> Column:
    """Return the sum of the non-null elements, or 0 if there are none."""
    return F.aggregate(
        items, F.lit(0.0), lambda acc, item: acc + F.coalesce(item, F.lit(0.0))
    )


def mean(items: Column) -> Column:
    """Return the mean of the non-null elements, or null if there are none."""
    return F.try_divide(total(items), F.array_size(F.array_compact(items)))
