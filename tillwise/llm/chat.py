"""Convert chat logs to training text: replay each message's events, then render the turns with a loss mask.

A turn is rendered as ``<turn>role<text>content</turn>`` followed by a newline. In roles and content, backslashes
are doubled and each of the three markers is escaped with a backslash after its ``<``. This prevents turn injection
and lets all text be parsed back losslessly. The implementation uses only DataFrame expressions.
"""

from collections.abc import Sequence
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions.columns import or_else
from tillwise.llm.expressions import let, prefix_scan, make_span, extract_substrings

OPEN = "<turn>"
CONTENT = "<text>"
CLOSE = "</turn>\n"
# These events discard a message's previous content, whereas a ``delta`` appends to it.
RESET_EVENT_KINDS = ["message", "edit", "regenerate", "delete"]


def format_chats(
    events_df: DataFrame,
    loss_roles: Sequence[str] = ("assistant",),
    turns_per_part: int | None = None,
    message_id: str | None = None,
) -> DataFrame:
    """Build training text from an event log, combining :func:`replay_events` and :func:`render_chats` in one shuffle.

    With ``turns_per_part``, tasks replay and render a long conversation one part at a time. ``is_whole`` then
    flags the parts known to contain their entire conversation; it is always false for a null key.
    """
    split_df, keys = _split_conversations(events_df, turns_per_part)
    chats_df = _render_messages(
        _fold_events(split_df.repartition(*keys), keys, message_id), keys, loss_roles
    )
    if not turns_per_part:
        return chats_df
    # Wrap the value in a struct so that min and max do not ignore nulls.
    bounds_df = split_df.groupBy("conv_id").agg(
        F.min(F.struct("part")).alias("low"), F.max(F.struct("part")).alias("high")
    )
    single_part_df = bounds_df.filter("low.part = high.part").select(
        "conv_id", "low.part", F.lit(True).alias("is_whole")
    )
    return chats_df.join(single_part_df.hint("shuffle_hash"), keys, "left").fillna(
        {"is_whole": False}
    )


def replay_events(events_df: DataFrame, message_id: str | None = None) -> DataFrame:
    """Replay ``(conv_id, turn, seq, kind, role, text)`` events into final ``(conv_id, turn, role, text)`` messages.

    ``turn``, of any sortable type, identifies a message within a conversation. If several messages share a turn,
    ``message_id`` names an additional key column. Events apply in ``seq`` order: ``message``, ``edit`` and
    ``regenerate`` replace the content, ``delta`` appends to it, and ``delete`` removes the message until its
    content is next replaced. The latest non-null role is used.

    Duplicate events are applied once. Ties in ``seq`` put reset events first, then sort by kind and text; a null
    ``seq`` sorts first. Null text is treated as empty, null keys are grouped like any other key, and other event
    kinds and extra columns are ignored. The log is partitioned by conversation and turn, so a long conversation is
    spread across tasks and only one message's history is held at a time.
    """
    return _fold_events(events_df, ["conv_id"], message_id)


def render_chats(
    messages_df: DataFrame,
    loss_roles: Sequence[str] = ("assistant",),
    turns_per_part: int | None = None,
) -> DataFrame:
    """Render ``(conv_id, turn, role, text)`` messages as ``(conv_id, formatted, loss_spans)`` rows.

    Spans are end-exclusive code point ranges covering exactly the content of the ``loss_roles``. Every row becomes
    a turn, including duplicates. Turns are sorted by ``turn`` with nulls last, then by role and text; a null role
    or text is treated as empty. Each output row holds an entire conversation. For very long conversations,
    ``turns_per_part`` buckets an integer ``turn`` into ranges and returns one row per conversation and ``part``.
    Concatenating the parts in order gives the same text.
    """
    return _render_messages(
        *_split_conversations(messages_df, turns_per_part), loss_roles
    )


def audit_chats(chats_df: DataFrame) -> DataFrame:
    """Compute per-conversation counts and digests of the turns and loss text, using only the rendered chats.

    Compare them with those of the source to verify that formatting neither dropped nor added content. Parts are
    parsed, and single-part conversations hashed, before the shuffle. SHA-256 digests are not mergeable, so the
    parsed text of any other conversation is collected into one row before hashing.
    """
    defaults = {"part": F.lit(0), "is_whole": F.lit("part" not in chats_df.columns)}
    parsed_df = chats_df.select(
        "conv_id",
        *[
            name if name in chats_df.columns else value.alias(name)
            for name, value in defaults.items()
        ],
        parse_turns(F.col("formatted")).alias("turns"),
        unescape(
            F.array_join(
                extract_substrings(F.col("formatted"), F.col("loss_spans")), ""
            )
        ).alias("loss_text"),
        F.length("formatted").alias("formatted_chars"),
    )
    is_whole = F.col("is_whole")

    def hash_if(condition: Column, text: Column) -> Column:
        return F.when(condition, F.sha2(text, 256)).otherwise(text)

    lines = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    texts = {"lines": F.array_join(lines, ""), "loss": F.col("loss_text")}
    part = F.struct(
        F.isnull("part"),
        "part",
        *[hash_if(is_whole, text).alias(name) for name, text in texts.items()],
    )
    aggregated_df = parsed_df.groupBy("conv_id", "is_whole").agg(
        F.sum(F.size("turns")).alias("n_turns"),
        F.sum(F.length("loss_text")).alias("loss_chars"),
        F.sum("formatted_chars").alias("formatted_chars"),
        F.sort_array(F.collect_list(part)).alias("pieces"),
    )
    return aggregated_df.select(
        "conv_id",
        "n_turns",
        hash_if(~is_whole, F.array_join("pieces.lines", "")).alias("turns_sha256"),
        "loss_chars",
        hash_if(~is_whole, F.array_join("pieces.loss", "")).alias("loss_sha256"),
        "formatted_chars",
    )


def parse_turns(formatted: Column) -> Column:
    """Parse a rendered conversation into an array of ``(role, text)`` turns."""

    def parse_turn(turn: Column) -> Column:
        role = F.substring_index(F.substring_index(turn, CONTENT, 1), OPEN, -1)
        return F.struct(
            unescape(role).alias("role"),
            unescape(F.substring_index(turn, CONTENT, -1)).alias("text"),
        )

    return F.transform(F.array_remove(F.split(formatted, CLOSE), ""), parse_turn)


def escape(text: Column) -> Column:
    """Escape backslashes and turn markers in the text."""
    return F.regexp_replace(
        F.replace(text, F.lit("\\"), F.lit("\\\\")), "<(?=/?turn>|text>)", r"<\\"
    )


def unescape(text: Column) -> Column:
    """Reverse :func:`escape`."""
    return F.regexp_replace(text, r"\\(.)", "$1")


def _split_conversations(
    df: DataFrame, turns_per_part: int | None
) -> tuple[DataFrame, list[str]]:
    """Return the DataFrame, with a ``part`` column if requested, and the grouping keys for one training text."""
    if not turns_per_part:
        return df, ["conv_id"]
    return df.withColumn("part", F.floor(F.col("turn") / turns_per_part)), [
        "conv_id",
        "part",
    ]


def _fold_events(
    events_df: DataFrame, keys: Sequence[str], message_id: str | None
) -> DataFrame:
    event = F.struct(
        "seq", (F.col("kind") == "delta").alias("appends"), "kind", "text", "role"
    )
    histories_df = (
        events_df.filter(F.col("kind").isin("delta", *RESET_EVENT_KINDS))
        .groupBy(*keys, "turn", *([message_id] if message_id else []))
        .agg(F.sort_array(F.collect_set(event)).alias("history"))
    )

    def make_state(
        count: Column, start: Column, is_deleted: Column, role: Column
    ) -> Column:
        return F.struct(
            count.alias("seen"),
            start.alias("since"),
            is_deleted.alias("deleted"),
            role.alias("role"),
        )

    def apply_event(state: Column, event: Column) -> Column:
        count = state["seen"] + 1
        role = F.coalesce(event["role"], state["role"])
        appended = make_state(count, state["since"], state["deleted"], role)
        return F.when(event["appends"], appended).otherwise(
            make_state(count, count, event["kind"] == "delete", role)
        )

    def build_message(state: Column) -> Column:
        # The fold only tracks where the current content starts; concatenating once keeps long streams linear-time.
        text = F.array_join(F.slice("history.text", state["since"], state["seen"]), "")
        return F.when(
            ~state["deleted"],
            F.array(F.struct(state["role"].alias("role"), text.alias("text"))),
        )

    initial = make_state(F.lit(0), F.lit(1), F.lit(False), F.lit(None).cast("string"))
    return histories_df.select(
        *keys,
        "turn",
        F.inline(F.aggregate("history", initial, apply_event, build_message)),
    )


def _render_messages(
    messages_df: DataFrame, keys: Sequence[str], loss_roles: Sequence[str]
) -> DataFrame:
    turn = F.struct(
        F.isnull("turn"),
        "turn",
        or_else("role", "").alias("role"),
        or_else("text", "").alias("text"),
    )
    turns_df = messages_df.groupBy(*keys).agg(
        F.sort_array(F.collect_list(turn)).alias("turns")
    )

    def render_turn(turn: Column) -> Column:
        return let(
            escape(turn["text"]),
            lambda content: F.struct(
                F.concat(
                    F.lit(OPEN),
                    escape(turn["role"]),
                    F.lit(CONTENT),
                    content,
                    F.lit(CLOSE),
                ).alias("text"),
                F.when(turn["role"].isin(*loss_roles), F.length(content)).alias(
                    "loss_chars"
                ),
            ),
        )

    def make_loss_span(length: Column, end: Column) -> Column:
        return F.when(
            length.isNotNull(), make_span(end - len(CLOSE) - length, end - len(CLOSE))
        )

    end_offsets = prefix_scan(
        F.transform("turns.text", lambda text: F.length(text)), add
    )
    output_cols = {
        "formatted": F.array_join("turns.text", ""),
        "loss_spans": F.array_compact(
            F.zip_with("turns.loss_chars", end_offsets, make_loss_span)
        ),
    }
    return (
        turns_df.withColumn("turns", F.transform("turns", render_turn))
        .withColumns(output_cols)
        .drop("turns")
    )
