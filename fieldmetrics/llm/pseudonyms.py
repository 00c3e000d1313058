"""Format-preserving pseudonymization of PII and secrets.

Every possible start position is matched against every format (see ``value_formats``), so candidates may
overlap, e.g. a year followed by a card number. Overlaps are resolved after validation, by selecting the
non-overlapping valid candidates that cover the most text. Each is parsed as a mixed-radix number,
passed through the keyed permutation in ``feistel`` and rendered in its original format.

For a given key, the mapping is deterministic across documents and one-to-one, and needs no lookup table
or shuffle. Pseudonyms are themselves valid: they pass the same checksum, and dates are real calendar
dates. Only Spark's built-in functions are used.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldmetrics.llm.feistel import FeistelPermutation
from fieldmetrics.llm.folds import let, scan
from fieldmetrics.llm.value_formats import (
    FORMATS,
    KINDS,
    MAX_NUMBER_LENGTH,
    NUMBER_START_PATTERN,
    WORD_START,
    ValueFormat,
)

# Every supported value contains a match, so this cheap check skips most texts.
_PII_PREFILTER_PATTERN = r"[0-9@=:_-]|A[KSI][Iz][Aa]"
# Maximum lookbehind of any pattern, in characters.
_LOOK_BACK = 6
_MAX_TEXT_LENGTH = 2**31 - 1


def pseudonymize(
    docs: DataFrame, key: str, column: str = "text", kinds: Sequence[str] | None = None
) -> DataFrame:
    """Pseudonymize valid values of the given kinds (default: all ``KINDS``) in a free-text column.

    Adds a ``pseudonyms`` column listing the kind of each changed value in order, replacing any existing
    column of that name. All rows, including duplicates, and all other columns are preserved; empty input
    gives empty output. Null text stays null, with no pseudonyms. Values that fail validation, such as a
    card number with a wrong check digit, are left unchanged. Texts and values may be of any length.

    The query plan exposes a digest of the key that can reverse the pseudonyms, so treat logs as sensitive.
    """
    return _pseudonymize_column(docs, FeistelPermutation(key), column, kinds)


def restore(
    docs: DataFrame, key: str, column: str = "text", kinds: Sequence[str] | None = None
) -> DataFrame:
    """Reverse :func:`pseudonymize` using the same key.

    Ambiguous pseudonyms do not round-trip: a day-first date that also parses as month-first, or a
    number whose digit groups pass a checksum when combined with adjacent groups. A date without
    leading zeros may be restored with them.
    """
    return _pseudonymize_column(
        docs, FeistelPermutation(key, inverse=True), column, kinds
    )


def _pseudonymize_column(
    docs: DataFrame,
    feistel: FeistelPermutation,
    column: str,
    kinds: Sequence[str] | None,
) -> DataFrame:
    if kinds is not None and (not kinds or set(kinds) - set(KINDS)):
        raise ValueError(f"choose at least one kind, and only from {KINDS}")
    formats = [fmt for fmt in FORMATS if kinds is None or fmt.kind in kinds]

    # Temporarily rename columns by position to avoid name collisions.
    aliases = {name: f"column{index}" for index, name in enumerate(docs.columns)}
    text = F.col(aliases[column]).cast("string")
    candidates = F.col("found")
    steps = [
        _find_candidate_starts(text, formats),
        _with_byte_offsets(candidates),
        F.flatten(F.transform(candidates, lambda hit: _readings(hit, formats))),
        _schedule_weighted_intervals(candidates),
        _drop_overlaps(candidates),
        F.transform(
            candidates,
            lambda candidate: _build_replacement(candidate, formats, feistel),
        ),
    ]
    df = docs.toDF(*aliases.values())
    for step in steps:
        # Wrap each step in a generator so it is evaluated once, however often the next step references it.
        df = df.select(*aliases.values(), F.explode(F.array(step)).alias("found"))
    input_columns = {
        name: F.col(alias)
        for name, alias in aliases.items()
        if name.lower() != "pseudonyms"
    }
    output_columns = input_columns | {
        column: F.when(
            F.size(candidates) > 0,
            _apply_replacements(F.make_valid_utf8(text), candidates),
        ).otherwise(text),
        "pseudonyms": F.coalesce(F.array_compact(candidates["kind"]), F.array()),
    }
    return df.select([expr.alias(name) for name, expr in output_columns.items()])


def _find_candidate_starts(text: Column, formats: Sequence[ValueFormat]) -> Column:
    """Return a hit for each possible value start, with the ``gap`` since the previous hit; null if none.

    An open-ended value is consumed whole as ``taken``, since nothing inside it needs its own pseudonym.
    Numbers use a zero-width match that captures a lookahead ``window``, so overlapping starts are found too.
    """
    open_ended_pattern, number_pattern = (
        "|".join(
            dict.fromkeys(
                fmt.pattern for fmt in formats if fmt.is_open_ended == is_open_ended
            )
        )
        or "(?!)"
        for is_open_ended in (True, False)
    )
    window_pattern = rf"(?={NUMBER_START_PATTERN})(?={number_pattern})(?=(.{{1,{MAX_NUMBER_LENGTH}}}))"
    scan_pattern = rf"{WORD_START}(?:{open_ended_pattern}|{window_pattern})"
    # Prepend a space, since a zero-width match at position 0 wouldn't split the text.
    padded = F.concat(F.lit(" "), F.make_valid_utf8(text))

    def build_hits(windows: Column) -> Column:
        gaps = F.slice(F.split(padded, scan_pattern), 1, F.size(windows))
        hits = F.arrays_zip(
            gaps, F.regexp_extract_all(padded, F.lit(scan_pattern), 0), windows
        )
        named_hits = hits.cast("array<struct<gap string, taken string, window string>>")
        return F.when(F.size(windows) > 0, named_hits)

    return F.when(
        text.rlike(_PII_PREFILTER_PATTERN),
        let(F.regexp_extract_all(padded, F.lit(scan_pattern), 1), build_hits),
    )


def _with_byte_offsets(hits: Column) -> Column:
    """Add each hit's ``start``, as a byte offset into the unpadded text."""

    def with_start(hit: Column, offset: Column) -> Column:
        return hit.withField("start", offset + F.octet_length(hit["gap"]))

    sizes = F.transform(
        hits, lambda hit: F.octet_length(hit["gap"]) + F.octet_length(hit["taken"])
    )
    offsets = scan(sizes, F.lit(-1), lambda acc, size: acc + size)
    return F.zip_with(hits, F.slice(offsets, 1, F.size(hits)), with_start)


def _readings(hit: Column, formats: Sequence[ValueFormat]) -> Column:
    """Return the valid candidates that start at a hit, each with its byte range ``[start, end)``."""

    def match_format(index: int, fmt: ValueFormat, context: Column) -> Column:
        if fmt.is_open_ended:
            match = F.regexp_extract(hit["taken"], rf"\A(?:{fmt.pattern})\z", 0)
        else:
            match = F.regexp_extract(
                context, rf"(?s)\A.{{{_LOOK_BACK}}}({fmt.pattern})", 1
            )
        texts = (
            let(match, lambda full_match: _matching_prefixes(full_match, fmt))
            if fmt.may_end_early
            else F.array(match)
        )
        return F.transform(
            texts,
            lambda text: F.struct(F.lit(index).alias("format"), text.alias("text")),
        )

    def match_all_formats(context: Column) -> Column:
        matches = F.concat(
            *[match_format(index, fmt, context) for index, fmt in enumerate(formats)]
        )
        return F.filter(matches, lambda match: match["text"] != "")

    def parse_match(match: Column) -> Column:
        text = match["text"]
        size = F.octet_length(match["text"])
        is_typical = F.regexp_like(
            text, F.lit([rf"\A{fmt.usual}" for fmt in formats])[match["format"]]
        )
        fields = {
            "start": hit["start"],
            "end": hit["start"] + size,
            "worth": 2 * size.cast("bigint") + is_typical.cast("int"),
            "format": match["format"],
            "text": text,
            "places": _dispatch_by_format(
                match, formats, lambda fmt: fmt.to_places(text)
            ),
        }
        return F.struct(*[expr.alias(name) for name, expr in fields.items()])

    lookbehind = F.lpad(F.right(hit["gap"], F.lit(_LOOK_BACK)), _LOOK_BACK, " ")
    candidates = F.transform(
        let(F.concat(lookbehind, hit["window"]), match_all_formats), parse_match
    )
    return F.filter(candidates, lambda candidate: candidate["places"].isNotNull())


def _matching_prefixes(match: Column, fmt: ValueFormat) -> Column:
    """Return the match and each of its prefixes that ends before a space and still matches the format."""
    group_counts = F.sequence(F.size(F.split(match, " ")), F.lit(1))
    prefixes = F.transform(
        group_counts, lambda n: F.call_function("substring_index", match, F.lit(" "), n)
    )
    return F.filter(prefixes, lambda text: text.rlike(rf"\A(?:{fmt.pattern})\z"))


def _schedule_weighted_intervals(candidates: Column) -> Column:
    """Use weighted interval scheduling to keep candidates that are optimal unless an earlier one overlaps them.

    A backward pass computes ``best``, the maximum total weight achievable from each candidate onward.
    The state retains only the later candidates that the current one could overlap, plus one more.
    """

    def build_state(start: Column, best_weight: Column, is_selected: Column) -> Column:
        fields = (
            start.alias("start"),
            best_weight.alias("best"),
            is_selected.alias("is_worthwhile"),
        )
        return F.array(F.struct(*fields))

    def update_state(state: Column, candidate: Column) -> Column:
        take_weight = (
            candidate["worth"]
            + F.filter(state, lambda entry: entry["start"] >= candidate["end"])[0][
                "best"
            ]
        )
        skip_weight = state[0]["best"]
        n_in_range = F.size(
            F.filter(
                state,
                lambda entry: entry["start"] - candidate["start"] < MAX_NUMBER_LENGTH,
            )
        )
        head = build_state(
            candidate["start"],
            F.greatest(take_weight, skip_weight),
            take_weight >= skip_weight,
        )
        return F.concat(head, F.slice(state, 1, n_in_range + 1))

    initial_state = build_state(
        F.lit(_MAX_TEXT_LENGTH), F.lit(0).cast("bigint"), F.lit(False)
    )
    states = F.reverse(scan(F.reverse(candidates), initial_state, update_state))
    selected = F.zip_with(
        candidates,
        states,
        lambda candidate, state: F.when(state[0]["is_worthwhile"], candidate),
    )
    return F.array_compact(selected)


def _drop_overlaps(candidates: Column) -> Column:
    def advance_end(last_end: Column, candidate: Column) -> Column:
        return F.when(candidate["start"] >= last_end, candidate["end"]).otherwise(
            last_end
        )

    return let(
        scan(candidates, F.lit(0), advance_end),
        lambda last_ends: F.filter(
            candidates, lambda candidate, i: candidate["start"] >= last_ends[i]
        ),
    )


def _build_replacement(
    candidate: Column, formats: Sequence[ValueFormat], feistel: FeistelPermutation
) -> Column:
    """Return a struct of ``start``, ``end``, the pseudonym as ``text``, and ``kind`` (null if unchanged)."""

    def render(digits: Column) -> Column:
        return _dispatch_by_format(
            candidate, formats, lambda fmt: fmt.from_places(candidate["text"], digits)
        )

    def to_struct(pseudonym: Column) -> Column:
        span = [candidate[name].alias(name) for name in ("start", "end")]
        return F.struct(
            *span,
            pseudonym.alias("text"),
            F.when(pseudonym != candidate["text"], kind).alias("kind"),
        )

    kind = F.lit([fmt.kind for fmt in formats])[candidate["format"]]
    return let(let(feistel.permute(candidate["places"], kind), render), to_struct)


def _apply_replacements(text: Column, replacements: Column) -> Column:
    """Apply the replacements to the text. Slices bytes, since character indexing requires a linear scan."""

    def splice(text_bytes: Column) -> Column:
        def slice_after(previous: Column, end: Column) -> Column:
            start = F.coalesce(previous["end"], F.lit(0))
            return F.substring(text_bytes, start + 1, end - start).cast("string")

        segments = F.transform(
            replacements,
            lambda current, i: F.concat(
                slice_after(F.get(replacements, i - 1), current["start"]),
                current["text"],
            ),
        )
        return F.concat_ws(
            "",
            segments,
            slice_after(F.element_at(replacements, -1), F.length(text_bytes)),
        )

    return let(text.cast("binary"), splice)


def _dispatch_by_format(
    match: Column,
    formats: Sequence[ValueFormat],
    handler: Callable[[ValueFormat], Column],
) -> Column:
    return F.coalesce(
        *[
            F.when(match["format"] == index, handler(fmt))
            for index, fmt in enumerate(formats)
        ]
    )
