"""Let bindings and prefix scans for column expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once no matter how often the body references it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def scan(
    values: Column, initial: Column, step: Callable[[Column, Column], Column]
) -> Column:
    """Like ``aggregate``, but return the initial state followed by the state after each value.

    Spark copies the accumulated array at every step. To limit copying to about ``n ** (4 / 3)`` for n
    values, the input is split into chunks and each chunk's starting state is computed first.
    """

    def accumulate(
        items: Column, start: Column, merge: Callable[[Column, Column], Column]
    ) -> Column:
        def append_state(states: Column, item: Column) -> Column:
            return F.concat(states, F.array(merge(F.element_at(states, -1), item)))

        return F.slice(
            F.aggregate(items, F.array(start), append_state), 2, F.size(items)
        )

    def split_into_chunks(items: Column) -> Column:
        size = F.cbrt(F.size(items)).cast("int") + 1
        return F.transform(
            F.sequence(F.lit(1), F.size(items) + 1, size),
            lambda pos: F.slice(items, pos, size),
        )

    def scan_chunks(chunks: Column) -> Column:
        end_states = accumulate(
            chunks, initial, lambda state, chunk: F.aggregate(chunk, state, step)
        )
        start_states = F.slice(
            F.concat(F.array(initial), end_states), 1, F.size(chunks)
        )
        return F.flatten(
            F.zip_with(
                chunks,
                start_states,
                lambda chunk, start: accumulate(chunk, start, step),
            )
        )

    return F.concat(F.array(initial), let(let(values, split_into_chunks), scan_chunks))
