"""Convert a chat service's event log into training texts with loss masks.

The log records changes to conversations: messages are streamed in chunks, edited, regenerated and
deleted. `replay_events` reconstructs the final visible messages, and `render_conversations` formats
them with a chat template.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedloom.functions.once import let
from feedloom.llm.chat_templates import INSTRUCT, ChatTemplate
from feedloom.llm.columns import text_or_empty

MESSAGE, DELTA, EDIT, REGENERATE, DELETE = EVENT_KINDS = (
    "message",
    "delta",
    "edit",
    "regenerate",
    "delete",
)

_TYPICAL_MAX_TURNS = 256
_MESSAGE_KEY = ["conv_id", "turn", "message_id"]


def replay_events(events: DataFrame) -> DataFrame:
    """Replay an event log and return the final messages (`conv_id`, `turn`, `role`, `text`).

    Each event has a `conv_id`, a sequence number `seq` within that conversation, the zero-based `turn` of the
    message it applies to, a `role`, a `text` and one of the following `kind` values:

    - `message` replaces the turn's text, and `delta` appends to it;
    - `edit` and `regenerate` also replace the text, and discard later turns that started before the event;
    - `delete` removes the message, including any deltas that arrive afterwards.

    An optional `message_id` distinguishes messages in the same turn. A message takes the last non-null role of
    its events, or an empty string. Null text is treated as empty. Null `conv_id` values form one conversation,
    a null `turn` sorts last, and a null `seq` sorts first. Duplicate events are applied once; ties on `seq` are
    broken by `EVENT_KINDS` order, then by text. Events with an unknown or null kind are ignored.

    The log is shuffled once, by conversation, and `render_conversations` reuses that partitioning. To limit
    skew, the later turns of long conversations are first compacted per message across the cluster, so only
    their final texts reach the conversation's partition.
    """
    valid_events = events.where(F.col("kind").isin(*EVENT_KINDS)).select(
        *(
            "conv_id",
            "turn",
            (
                "message_id"
                if "message_id" in events.columns
                else F.lit(0).alias("message_id")
            ),
        ),
        *("seq", "kind", "role", text_or_empty("text").alias("text")),
        F.when(F.col("kind").isin(EDIT, REGENERATE), F.col("seq")).alias("rewound_at"),
    )
    is_early_turn = F.coalesce(
        F.col("turn").between(0, _TYPICAL_MAX_TURNS), F.lit(False)
    )
    snapshots = _compact_events(
        valid_events.where(~is_early_turn).repartition(*_MESSAGE_KEY)
    )
    messages = _compact_events(
        valid_events.where(is_early_turn).unionByName(snapshots).repartition("conv_id")
    )

    turn_order = F.coalesce(F.col("turn").cast("long"), F.lit(2**63 - 1))
    prior_turns_window = (
        Window.partitionBy("conv_id")
        .orderBy(turn_order)
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    with_cutoff = messages.withColumn(
        "cut_at", F.max("rewound_at").over(prior_turns_window)
    )
    visible_messages = with_cutoff.where(
        f"kind != '{DELETE}' AND (cut_at IS NULL OR seq >= cut_at)"
    )
    return visible_messages.select(
        "conv_id", "turn", text_or_empty("role").alias("role"), "text"
    )


def render_conversations(
    messages: DataFrame,
    template: ChatTemplate = INSTRUCT,
    *,
    trained_roles: Sequence[str] = ("assistant",),
    turns_per_part: int | None = None,
) -> DataFrame:
    """Render each conversation as one row with `conv_id`, `part`, `n_turns`, `text` and `loss_spans`.

    Each span covers the escaped text of one turn in `trained_roles`, excluding the markers. `start` and `end`
    are code point offsets, and `byte_start` and `byte_end` are UTF-8 offsets, all zero-based and end-exclusive.

    Turns are ordered by `turn` (nulls last), role and text; duplicate rows are all rendered. A null role or
    text is treated as empty. A rendered text is a single value that must fit in one task, so set
    `turns_per_part` to split very long conversations into one row per range of that many turn numbers.
    Otherwise `part` is 0.
    """
    role = text_or_empty("role")
    body = template.escape(text_or_empty("text"))
    part = F.floor(F.col("turn") / turns_per_part) if turns_per_part else F.lit(0)
    turns = messages.select(
        *("conv_id", part.cast("long").alias("part"), "turn", role.alias("role")),
        *(
            template.opening(role).alias("opening"),
            body.alias("body"),
            template.closing(role).alias("closing"),
        ),
    ).withColumn("marked", F.concat("opening", "body", "closing"))

    turn_window = Window.partitionBy("conv_id", "part").orderBy(
        F.asc_nulls_last("turn"), "role", "body"
    )
    cumulative_window = turn_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    span_bounds = []
    for prefix, length_fn in (("", F.length), ("byte_", F.octet_length)):
        end = (
            length_fn(F.lit(template.start))
            + F.sum(length_fn("marked")).over(cumulative_window)
            - length_fn("closing")
        )
        span_bounds += [
            (end - length_fn("body")).alias(f"{prefix}start"),
            end.alias(f"{prefix}end"),
        ]
    turns_with_spans = turns.select(
        *("conv_id", "part"),
        F.struct(F.row_number().over(turn_window).alias("place"), "marked").alias(
            "entry"
        ),
        F.when(F.col("role").isin(*trained_roles), F.struct(*span_bounds)).alias(
            "span"
        ),
    )
    joined_text = F.array_join(F.sort_array(F.collect_list("entry"))["marked"], "")
    return turns_with_spans.groupBy("conv_id", "part").agg(
        F.count("*").alias("n_turns"),
        F.concat(F.lit(template.start), joined_text).alias("text"),
        F.sort_array(F.collect_list("span")).alias("loss_spans"),
    )


def extract_loss_texts(
    text: Column, loss_spans: Column, template: ChatTemplate = INSTRUCT
) -> Column:
    """Return the unescaped text of each loss span. Slices by byte offset, since code point offsets need a scan."""

    def slice_span(encoded: Column, span: Column) -> Column:
        return F.substr(
            encoded,
            (span.byte_start + 1).cast("int"),
            (span.byte_end - span.byte_start).cast("int"),
        )

    return let(
        text.cast("binary"),
        lambda encoded: F.transform(
            loss_spans,
            lambda span: template.unescape(slice_span(encoded, span).cast("string")),
        ),
    )


def audit_rendered(rendered: DataFrame, template: ChatTemplate = INSTRUCT) -> DataFrame:
    """Compute checksums of the training input, using only the rendered text and its loss mask.

    `turns_sha256` hashes the role, a newline, the text and a newline for each of the `n_turns` turns.
    `loss_chars` and `loss_sha256` cover the concatenated loss span texts. `formatted_chars` is the rendered length.
    """
    parsed = rendered.select(
        "conv_id",
        template.parse(F.col("text")).alias("turns"),
        F.array_join(
            extract_loss_texts(F.col("text"), F.col("loss_spans"), template), ""
        ).alias("masked"),
        F.length("text").cast("long").alias("formatted_chars"),
    )
    serialized_turns = F.transform(
        "turns", lambda turn: F.concat(turn.role, F.lit("\n"), turn.text, F.lit("\n"))
    )
    return parsed.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(serialized_turns, ""), 256).alias("turns_sha256"),
        F.length("masked").cast("long").alias("loss_chars"),
        F.sha2("masked", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def _compact_events(events: DataFrame) -> DataFrame:
    """Compact each message's events into one equivalent event, without collecting superseded texts."""
    kind_order = F.array_position(F.lit(list(EVENT_KINDS)), F.col("kind"))
    event_window = Window.partitionBy(*_MESSAGE_KEY).orderBy(
        "seq", kind_order, "text", "role"
    )
    unbounded_window = event_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    step = F.col("step")
    last_start = F.max(F.when(F.col("kind") != DELTA, step).otherwise(1)).over(
        unbounded_window
    )
    numbered_events = (
        events.distinct()
        .withColumn("step", F.row_number().over(event_window))
        .withColumn("last_start", last_start)
    )

    active_events = F.sort_array(
        F.collect_list(
            F.when(step >= F.col("last_start"), F.struct("step", "seq", "kind", "text"))
        )
    )
    return numbered_events.groupBy(*_MESSAGE_KEY).agg(
        active_events[0].seq.alias("seq"),
        active_events[0].kind.alias("kind"),
        F.max_by("role", F.when(F.col("role").isNotNull(), step)).alias("role"),
        F.array_join(active_events["text"], "").alias("text"),
        F.max("rewound_at").alias("rewound_at"),
    )
