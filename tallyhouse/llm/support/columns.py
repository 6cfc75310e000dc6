"""Column expressions on texts and arrays, made of built-in functions only."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    concat,
    crc32,
    element_at,
    flatten,
    greatest,
    lit,
    make_valid_utf8,
    sequence,
    size,
    transform,
    zip_with,
)

_SCAN_BLOCK = 128


def sanitize_text(name: str = "text") -> Column:
    """A text column with null as the empty text and invalid UTF-8 as replacement characters."""
    return coalesce(make_valid_utf8(name), lit(""))


def in_fold(n_folds: int, fold: int) -> Column:
    """Whether the checksum of `doc_id` puts a row into this fold. A null id is in none."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body(value)` with the value computed once, even if the body uses it inside a loop."""
    return transform(array(value), lambda bound: body(bound))[0]


def running_totals(numbers: Column) -> Column:
    """The totals before each number of an array, followed by the total of all."""
    return _scan(numbers, lambda so_far, number: so_far + number)


def running_maxima(numbers: Column) -> Column:
    """The greatest before each number of an array, or zero, followed by the greatest of all."""
    return _scan(numbers, lambda so_far, number: greatest(so_far, number))


def _scan(numbers: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Zero, followed by the running results of an associative operation that zero leaves as is.

    Appending to an array copies it, so a long array is scanned in blocks.
    """

    def steps(values: Column, start: Column) -> Column:
        return aggregate(
            values,
            array(start),
            lambda done, value: concat(
                done, array(combine(element_at(done, -1), value))
            ),
        )

    def blocks_of(values: Column) -> Column:
        starts = sequence(lit(1), size(values) + 1, lit(_SCAN_BLOCK))
        return transform(starts, lambda start: F.slice(values, start, _SCAN_BLOCK))

    def scan_blocks(blocks: Column) -> Column:
        zero = lit(0).cast("bigint")
        carried = steps(
            transform(blocks, lambda block: aggregate(block, zero, combine)), zero
        )
        scanned = zip_with(
            blocks,
            F.slice(carried, 1, size(blocks)),
            lambda block, start: F.slice(steps(block, start), 2, _SCAN_BLOCK),
        )
        return concat(array(zero), flatten(scanned))

    return let(let(numbers, blocks_of), scan_blocks)
