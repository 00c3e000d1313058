"""Convert conversations into training examples, one per assistant turn.

An example is the conversation up to and including that turn, and only the reply is trainable::

    <s>[SYS] Be brief. [/SYS][INST] Hello [/INST][REPLY] Hi</s>

Control strings in message text are escaped with a backslash after their first character, even if they
already have backslashes there. This prevents text from injecting a turn and keeps escaping reversible.

Very long conversations are numbered across multiple tasks and split into parts with a bounded number
of turns, so no single task or value holds an entire one.
"""

import hashlib
import re
from collections.abc import Iterable
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fieldmetrics.functions.columns import ascending_nulls_last
from fieldmetrics.llm.tasks import Batches, map_batches
from fieldmetrics.operators.joins import align_by_key
from fieldmetrics.operators.ordering import with_row_number
from fieldmetrics.storage import materialize, materialize_with_cleanup

# Chat template: the beginning-of-sequence token and each role's start and end markers.
BOS_TOKEN = "<s>"
ROLE_MARKERS = {
    "system": ("[SYS] ", " [/SYS]"),
    "user": ("[INST] ", " [/INST]"),
    "assistant": ("[REPLY] ", "</s>"),
}
# For any other role, the role name goes between the first two markers and the text before the third.
FALLBACK_ROLE_MARKERS = ("[ROLE] ", " [TEXT] ", " [/TEXT]")

_CONTROL_STRINGS = [
    marker.strip()
    for marker in (BOS_TOKEN, *sum(ROLE_MARKERS.values(), ()), *FALLBACK_ROLE_MARKERS)
]
# A long conversation's examples are distributed across tasks in chunks of this size.
_EXAMPLES_PER_TASK = 32
_DIGEST_SCHEMA = "n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"
_DIGESTS_PER_BATCH = 10_000


def expand_conversations(
    turns_df: DataFrame,
    keep_unanswered: bool = False,
    train_end_marker: bool = False,
    part_turns: int = 1024,
) -> DataFrame:
    """Build one example per assistant turn, with all earlier turns as its context.

    ``turns_df`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. Returns
    ``conv_id``, ``n_turns`` (in this example), ``is_last`` (of its conversation), ``part``, ``text``,
    and the loss mask as ``loss_start`` (zero-based) and ``loss_length``, in code points. The mask covers
    the reply text and, with ``train_end_marker``, its end marker.

    An example of up to ``part_turns`` turns is one row, with ``part`` 0. A longer one has one row per
    chunk of that many turns. Concatenating their texts in order gives the full example, and only the
    last row has a non-empty mask.

    Turns after the last reply are dropped, unless ``keep_unanswered`` is set, which adds an example with
    an empty mask for them. A null role or text is treated as empty. Rows are ordered by ``turn``, nulls
    last, then by role and text, and duplicates are kept. Rows with a null id form one conversation, and
    empty input produces no examples.
    """
    if part_turns < 1:
        raise ValueError("a part holds at least one turn")
    filled_cols = [
        F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
        for name in ("role", "text")
    ]
    turns_df = turns_df.select("conv_id", "turn", *filled_cols)
    turn_counts_df = turns_df.groupBy(F.col("conv_id").alias("long_id")).count()
    long_ids_df = materialize(turn_counts_df.where(F.col("count") > part_turns))
    is_long = F.col("conv_id").eqNullSafe(F.col("long_id"))

    short_df = _number_turns_single_task(
        turns_df.join(long_ids_df, is_long, "left_anti")
    )
    examples_df = _build_final_parts(
        _build_parts(short_df, part_turns, keep_unanswered), train_end_marker
    )
    if long_ids_df.isEmpty():
        return examples_df

    def split_long_conversations() -> DataFrame:
        numbered_df = _number_turns_distributed(
            turns_df.join(long_ids_df, is_long, "left_semi")
        )
        return _build_parts(numbered_df, part_turns, keep_unanswered)

    parts_df = materialize_with_cleanup(turns_df.sparkSession, split_long_conversations)
    return examples_df.union(_build_final_parts(parts_df, train_end_marker)).union(
        _build_context_parts(parts_df)
    )


def compute_audit_digests(examples_df: DataFrame) -> DataFrame:
    """Compute per-conversation digests from the examples, for reconciliation with the source.

    ``turns_sha256`` covers each turn's role and text, both followed by a line feed. ``loss_chars``
    and ``loss_sha256`` cover all trainable text in order, and ``formatted_chars`` covers all examples.
    SHA-256 can't be parallelized, so one task streams through each conversation, a batch at a time.
    """
    parsed_df = examples_df.select(
        "conv_id",
        "n_turns",
        "part",
        trainable_text().alias("reply"),
        F.length("text").alias("chars"),
        F.when(F.col("is_last"), parse_turns(F.col("text")))
        .otherwise(F.array())
        .alias("turns"),
    )
    schema = f"conv_id {examples_df.schema['conv_id'].dataType.simpleString()}, {_DIGEST_SCHEMA}"
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def digest_conversations(batches: Batches) -> Batches:
        rows = (row for batch in batches for row in batch.to_pylist())
        digests = (
            {"conv_id": key, **_compute_conversation_digest(group)}
            for key, group in groupby(rows, itemgetter("conv_id"))
        )
        while digest_batch := list(islice(digests, _DIGESTS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(digest_batch, arrow_schema)

    sorted_df = parsed_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "n_turns", "part"
    )
    return map_batches(sorted_df, digest_conversations, schema)


def escape(text: Column) -> Column:
    """Escape the control strings in ``text``."""
    return F.regexp_replace(
        text, rf"([<\[])(?=\\*+(?:{_control_suffix_pattern()}))", r"$1\\"
    )


def unescape(text: Column) -> Column:
    """Reverse :func:`escape`."""
    return F.regexp_replace(
        text, rf"([<\[])\\(?=\\*+(?:{_control_suffix_pattern()}))", "$1"
    )


def trainable_text() -> Column:
    """Return the unescaped text covered by an example's loss mask."""
    return unescape(
        F.substr(
            "text",
            (F.col("loss_start") + 1).cast("int"),
            F.col("loss_length").cast("int"),
        )
    )


def parse_turns(text: Column) -> Column:
    """Parse an example's text into an array of ``(role, text)`` structs."""
    role_patterns = {
        role: "(.*?)".join(map(re.escape, markers))
        for role, markers in ROLE_MARKERS.items()
    }
    fallback_pattern = "(.*?)".join(map(re.escape, FALLBACK_ROLE_MARKERS))

    def parse_turn(turn: Column) -> Column:
        def extract(pattern: str, group: int) -> Column:
            return unescape(F.regexp_extract(turn, f"(?s){pattern}", group))

        role_cases = [
            F.when(
                turn.startswith(ROLE_MARKERS[role][0]),
                F.array(F.lit(role), extract(pattern, 1)),
            )
            for role, pattern in role_patterns.items()
        ]
        return F.coalesce(
            *role_cases,
            F.array(extract(fallback_pattern, 1), extract(fallback_pattern, 2)),
        )

    turns = F.regexp_extract_all(
        text, F.lit(f"(?s){'|'.join([*role_patterns.values(), fallback_pattern])}"), 0
    )
    return F.transform(
        F.transform(turns, parse_turn),
        lambda pair: F.struct(pair[0].alias("role"), pair[1].alias("text")),
    )


def _number_turns_single_task(turns_df: DataFrame) -> DataFrame:
    """Add the turn number ``n_turns`` and the conversation's ``last_turn`` and ``last_reply`` numbers."""
    window = Window.partitionBy("conv_id")
    turn_number = F.row_number().over(
        window.orderBy(*ascending_nulls_last("turn", "role", "text"))
    )
    return turns_df.withColumn("n_turns", turn_number).withColumns(
        {
            "last_turn": F.max("n_turns").over(window),
            "last_reply": _last_assistant_turn("n_turns").over(window),
        }
    )


def _number_turns_distributed(turns_df: DataFrame) -> DataFrame:
    """Number turns like :func:`_number_turns_single_task`, but sort each conversation across many tasks."""
    indexed_df = with_row_number(
        turns_df, ascending_nulls_last("conv_id", "turn", "role", "text"), "place"
    )
    offset = F.min("place") - 1
    bounds_df = indexed_df.groupBy("conv_id").agg(
        offset.alias("before"),
        (F.max("place") - offset).alias("last_turn"),
        (_last_assistant_turn("place") - offset).alias("last_reply"),
    )
    joined_df = align_by_key(indexed_df, [materialize(bounds_df)], ["conv_id"])
    return joined_df.withColumn("n_turns", F.col("place") - F.col("before"))


def _last_assistant_turn(number_col: str) -> Column:
    return F.max(F.when(F.col("role") == "assistant", F.col(number_col)))


def _build_parts(
    numbered_df: DataFrame, part_turns: int, keep_unanswered: bool
) -> DataFrame:
    """Group turns into parts, each with its rendered ``text`` and example boundaries (``cuts``)."""
    n_turns = F.col("n_turns").cast("bigint")
    role = F.col("role")
    text = F.col("text")
    final_turn = F.col("last_turn" if keep_unanswered else "last_reply")
    rendered = F.concat(
        F.when(n_turns == 1, BOS_TOKEN).otherwise(""), _render_turn(role, text)
    )
    running_window = Window.partitionBy("conv_id", "part").orderBy("n_turns")
    rendered_df = (
        numbered_df.where(n_turns <= final_turn)
        .withColumns(
            {"part": F.floor((n_turns - 1) / part_turns), "rendered": rendered}
        )
        .withColumn("end", F.sum(F.length("rendered")).over(running_window))
        .withColumn("reply_length", F.when(role == "assistant", F.length(escape(text))))
    )
    boundary = F.struct(
        n_turns.alias("n_turns"),
        (n_turns == final_turn).alias("is_last"),
        "end",
        "reply_length",
    )
    return rendered_df.groupBy("conv_id", "part").agg(
        F.array_join(
            F.sort_array(F.collect_list(F.struct("end", "rendered")))["rendered"], ""
        ).alias("text"),
        F.collect_list(
            F.when((role == "assistant") | (n_turns == final_turn), boundary)
        ).alias("cuts"),
        F.floor((F.max(final_turn) - 1) / part_turns).alias("last_part"),
    )


def _build_final_parts(parts_df: DataFrame, train_end_marker: bool) -> DataFrame:
    """Build each example's final part, which ends with its reply."""
    end_marker = ROLE_MARKERS["assistant"][1]
    chunk_starts = F.sequence(
        F.lit(1), F.greatest(F.size("cuts"), F.lit(1)), F.lit(_EXAMPLES_PER_TASK)
    )
    chunk = F.explode(
        F.transform(
            chunk_starts, lambda start: F.slice("cuts", start, _EXAMPLES_PER_TASK)
        )
    )
    boundaries_df = (
        parts_df.withColumn("cuts", chunk)
        .hint("rebalance")
        .select("*", F.inline("cuts"))
    )
    reply_length = F.col("reply_length").cast("bigint")
    end = F.col("end")
    return boundaries_df.select(
        "conv_id",
        "n_turns",
        "is_last",
        "part",
        F.left("text", end.cast("int")).alias("text"),
        F.coalesce(end - len(end_marker) - reply_length, end).alias("loss_start"),
        F.zeroifnull(reply_length + len(end_marker) * train_end_marker).alias(
            "loss_length"
        ),
    )


def _build_context_parts(parts_df: DataFrame) -> DataFrame:
    """Build each example's earlier parts. Each join key matches one part to the examples of one later part."""
    part = F.col("part")
    last_part = F.col("last_part")
    context_df = parts_df.where(part < last_part).select(
        "conv_id",
        part,
        "text",
        F.explode(F.sequence(part + 1, last_part)).alias("closing_part"),
    )
    boundaries_df = parts_df.where(part > 0).select(
        "conv_id",
        part.alias("closing_part"),
        "cuts",
        F.explode(F.sequence(F.lit(0), part - 1)).alias("part"),
    )
    joined_df = align_by_key(
        boundaries_df, [context_df], ["conv_id", "part", "closing_part"]
    ).select("*", F.inline("cuts"))
    return joined_df.select(
        "conv_id", "n_turns", "is_last", "part", "text"
    ).withColumns({"loss_start": F.length("text"), "loss_length": F.lit(0)})


def _compute_conversation_digest(rows: Iterable[dict]) -> dict:
    """Aggregate one conversation's parsed example rows, in order, into counts and SHA-256 digests."""
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    totals = dict.fromkeys(("n_turns", "loss_chars", "formatted_chars"), 0)
    for row in rows:
        turns_hash.update(
            "".join(
                f"{turn['role']}\n{turn['text']}\n" for turn in row["turns"]
            ).encode()
        )
        loss_hash.update(row["reply"].encode())
        totals["n_turns"] += len(row["turns"])
        totals["loss_chars"] += len(row["reply"])
        totals["formatted_chars"] += row["chars"]
    return totals | {
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }


def _render_turn(role: Column, text: Column) -> Column:
    start_marker = F.concat(
        F.lit(FALLBACK_ROLE_MARKERS[0]), escape(role), F.lit(FALLBACK_ROLE_MARKERS[1])
    )
    end_marker = F.lit(FALLBACK_ROLE_MARKERS[2])
    for name, markers in ROLE_MARKERS.items():
        start_marker = F.when(role == name, markers[0]).otherwise(start_marker)
        end_marker = F.when(role == name, markers[1]).otherwise(end_marker)
    return F.concat(start_marker, escape(text), end_marker)


def _control_suffix_pattern() -> str:
    return "|".join(re.escape(control[1:]) for control in _CONTROL_STRINGS)
