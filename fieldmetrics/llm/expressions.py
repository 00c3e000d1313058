"""Build and align union-free regular expressions over an element's children.

Based on Crescenzi, Mecca and Merialdo, "RoadRunner" (VLDB 2001). An expression starts as one token
stream and is generalized by aligning it with others: tokens on only one side become optional, and
recurring tokens form a repeated group. Two expressions align the same way, so they can be learned
independently and then merged. Tokens are unique within an expression, which makes matching deterministic.
"""

from bisect import bisect_right
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

_Groups = tuple[tuple[int, int], ...]


@dataclass(frozen=True)
class Expression:
    """An ordered token sequence, its optional tokens, and the inclusive bounds of each repeated group."""

    tokens: tuple[int, ...] = ()
    optional: frozenset[int] = frozenset()
    groups: _Groups = ()

    @classmethod
    def of_stream(cls, stream: Sequence[int]) -> "Expression":
        """Build an expression from a single token stream, collapsing repetitions into groups."""
        tokens = tuple(dict.fromkeys(stream))
        return (
            cls(tokens)
            if len(tokens) == len(stream)
            else _resolve_expression(tokens, frozenset(), [(stream, ())])
        )

    @classmethod
    def parse(cls, text: str) -> "Expression":
        """Parse an expression from its ``str`` representation."""
        terms = text.split()
        tokens = tuple(int(term.strip("()+?")) for term in terms)
        group_starts, group_ends = (
            [pos for pos, term in enumerate(terms) if paren in term] for paren in "()"
        )
        optional = frozenset(token for token, term in zip(tokens, terms) if "?" in term)
        return cls(tokens, optional, tuple(zip(group_starts, group_ends)))

    def __str__(self) -> str:
        return " ".join(
            self.terms(
                [f"{token}{'?' * (token in self.optional)}" for token in self.tokens]
            )
        )

    def terms(self, labels: Sequence[str]) -> list[str]:
        """Return the labels, one per token, with ``(`` and ``)+`` added around each repeated group."""
        terms = list(labels)
        for first, last in self.groups:
            terms[first] = f"({terms[first]}"
            terms[last] += ")+"
        return terms

    def aligned(self, other: "Expression") -> "Expression":
        """Return a merged expression that accepts every stream accepted by either input."""
        if other == self:
            return self
        inputs = [(self.tokens, self.groups), (other.tokens, other.groups)]
        return _resolve_expression(
            _interleave_tokens(self.tokens, other.tokens),
            self.optional | other.optional,
            inputs,
        )

    def accepts(self, stream: Sequence[int]) -> bool:
        """Return whether the stream matches. Matching time is independent of the expression's size."""
        if tuple(stream) == self.tokens:
            return True
        path = list(map(self._places.get, stream))
        required_before = self._required_before
        return None not in path and all(
            span is not None and required_before[span[0]] == required_before[span[1]]
            for span in _iter_skipped_ranges(path, self.groups, len(self.tokens))
        )

    def repeats(self, token: int) -> bool:
        """Return whether the token is in a repeated group."""
        return (
            token in self._places
            and _group_at(self.groups, self._places[token]) is not None
        )

    @cached_property
    def _places(self) -> dict[int, int]:
        return {token: pos for pos, token in enumerate(self.tokens)}

    @cached_property
    def _required_before(self) -> list[int]:
        return list(
            accumulate((token not in self.optional for token in self.tokens), initial=0)
        )


def _interleave_tokens(left: Sequence[int], right: Sequence[int]) -> tuple[int, ...]:
    """Merge tokens in ``left`` order, inserting each right-only token after its preceding shared token."""
    insertions: dict[int | None, list[int]] = {token: [] for token in (None, *left)}
    anchor = None
    for token in right:
        if token in insertions:
            anchor = token
        else:
            insertions[anchor].append(token)
    return tuple(
        token
        for anchor, added in insertions.items()
        for token in (anchor, *added)
        if token is not None
    )


def _resolve_expression(
    tokens: tuple[int, ...],
    optional: frozenset[int],
    inputs: Sequence[tuple[Sequence[int], _Groups]],
) -> Expression:
    """Infer the repeated groups and optional tokens needed for ``tokens`` to match every input stream.

    Tokens spanned by a backward transition or by an input's existing group form a repeated group.
    Any token that a stream then skips becomes optional.
    """
    positions = {token: pos for pos, token in enumerate(tokens)}
    paths = []
    for stream, input_groups in inputs:
        path = [positions[token] for token in stream]
        # Traversing a group twice covers every transition that any number of repetitions would.
        for first, last in reversed(input_groups):
            path[first:first] = path[first : last + 1]
        paths.append(path)
    groups: list[tuple[int, int]] = []
    for first, last in sorted(
        {(dst, src) for path in paths for src, dst in zip(path, path[1:]) if dst <= src}
    ):
        if groups and first <= groups[-1][1]:
            first = groups[-1][0]
            last = max(last, groups.pop()[1])
        groups.append((first, last))
    skipped, max_end = set(optional), 0
    for first, end in sorted(
        span
        for path in paths
        for span in _iter_skipped_ranges(path, groups, len(tokens))
    ):
        skipped.update(tokens[max(first, max_end) : end])
        max_end = max(max_end, end)
    return Expression(tokens, frozenset(skipped), tuple(groups))


def _iter_skipped_ranges(
    path: list[int], groups: Sequence[tuple[int, int]], n_tokens: int
) -> Iterator[tuple[int, int] | None]:
    """Yield each ``[first, end)`` range the path skips, or ``None`` for a backward step outside a group."""
    for src, dst in set(zip([-1, *path], [*path, n_tokens])):
        if dst > src:
            yield src + 1, dst
        elif (group := _group_at(groups, dst)) and src <= group[1]:
            yield from ((src + 1, group[1] + 1), (group[0], dst))
        else:
            yield None


def _group_at(groups: Sequence[tuple[int, int]], pos: int) -> tuple[int, int] | None:
    index = bisect_right(groups, pos, key=lambda group: group[0])
    return groups[index - 1] if index and pos <= groups[index - 1][1] else None
