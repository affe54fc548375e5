"""Test chat event replay and rendering. All turns are synthetic."""

import re
from hashlib import sha256
from random import Random

from pyspark.sql import functions as F

from tests.llm.corpus import get_physical_plan
from tillwise.llm.chat import (
    audit_chats,
    format_chats,
    parse_turns,
    render_chats,
    replay_events,
)

EVENTS_SCHEMA = (
    "conv_id long, turn long, seq long, kind string, role string, text string"
)
MESSAGES_SCHEMA = "conv_id long, turn long, role string, text string"


def test_replay_applies_deltas_edits_regenerations_and_deletions_in_order(spark):
    events = [
        (1, 0, 1, "message", "user", "Helo"),
        (1, 1, 2, "delta", "assistant", "Wh"),
        (1, 1, 3, "delta", None, "at?"),
        (1, 0, 4, "edit", None, "Hello"),
        (1, 1, 5, "regenerate", None, None),
        (1, 1, 5, "delta", None, "H"),
        (1, 1, 6, "delta", None, "i"),
        (1, 1, 6, "delta", None, "i"),
        (1, 1, 7, "delta", None, "i"),
        (1, 1, 8, "rating", None, "good"),
        (1, 2, 9, "message", "user", "oops"),
        (1, 2, 10, "delete", None, None),
        (1, 2, 11, "delta", None, "late"),
        (None, None, None, "delta", None, None),
        (2, 0, 1, None, "user", "no kind"),
    ]
    Random(0).shuffle(events)
    events_df = spark.createDataFrame(events, EVENTS_SCHEMA).withColumn(
        "history", F.lit(1)
    )
    assert set(replay_events(events_df).collect()) == {
        (1, 0, "user", "Hello"),
        (1, 1, "assistant", "Hii"),
        (None, None, None, ""),
    }
    chat = format_chats(events_df).filter("conv_id = 1").first()
    assert (
        chat.formatted
        == "<turn>user<text>Hello</turn>\n<turn>assistant<text>Hii</turn>\n"
    )
    assert [chat.formatted[start:end] for start, end in chat.loss_spans] == ["Hii"]
    assert not re.search(
        "Python|Arrow", get_physical_plan(audit_chats(format_chats(events_df)))
    )
    assert format_chats(events_df.limit(0)).collect() == []


def test_adversarial_text_round_trips(spark):
    rng = Random(8)
    fragments = [
        "<turn>",
        "</turn>",
        "</turn>\n",
        "<text>",
        "<",
        "turn>",
        "\\",
        "\\\\",
        "<\\",
        "\n",
        "😀",
        "\ufeff",
        "$1",
    ]
    roles = ["user", "assistant", "assistant", "<text>\\", None]
    chats = {
        conv_id: [
            (rng.choice(roles), "".join(rng.choices(fragments, k=rng.randrange(7))))
            for _ in range(n_turns)
        ]
        for conv_id, n_turns in enumerate([1, 2, 3, 5, 8] * 10 + [3000])
    }
    chats[99] = [("assistant", None), ("assistant", "long " * 200_000)]
    rows = [
        (conv_id, turn, *message)
        for conv_id, turns in chats.items()
        for turn, message in enumerate(turns)
    ]
    audit_rows = audit_chats(
        render_chats(spark.createDataFrame(rows[::-1], MESSAGES_SCHEMA))
    ).collect()
    assert len(audit_rows) == len(chats)
    for row in audit_rows:
        turns = [(role or "", text or "") for role, text in chats[row.conv_id]]
        loss_text = "".join(text for role, text in turns if role == "assistant")
        assert (
            row.turns_sha256
            == sha256(
                "".join(f"{role}\n{text}\n" for role, text in turns).encode()
            ).hexdigest()
        )
        assert (row.n_turns, row.loss_chars) == (len(turns), len(loss_text))
        assert row.loss_sha256 == sha256(loss_text.encode()).hexdigest()


def test_render_keeps_tied_and_duplicate_turns_and_parts_concatenate_to_full_chat(
    spark,
):
    rows = [
        (1, None, "user", "last"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 0, "user", "a"),
        (1, 5, "x", "c"),
    ]
    messages_df = spark.createDataFrame(rows, MESSAGES_SCHEMA)
    full_chat = (
        render_chats(messages_df)
        .select("formatted", parse_turns(F.col("formatted"))["text"])
        .first()
    )
    assert full_chat[1] == ["a", "a", "b", "c", "last"]
    parts = (
        render_chats(messages_df, turns_per_part=2)
        .orderBy(F.asc_nulls_last("part"))
        .collect()
    )
    assert len(parts) == 3
    assert "".join(part.formatted for part in parts) == full_chat.formatted


def test_splitting_long_conversation_preserves_audit_result(spark):
    messages = [(1, turn, "assistant", f"<turn> {turn}") for turn in range(-3, 40)] + [
        (1, None, "assistant", "last")
    ]
    messages += [
        (2, 0, "user", "a"),
        (2, 0, "user", "a"),
        (2, 1, "assistant", None),
        (3, None, "user", "b"),
    ]
    messages += [
        (4, 0, "user", "c"),
        (4, None, "user", "d"),
        (None, 0, None, "e"),
        (None, 1, "assistant", "f"),
    ]
    events = [
        (conv_id, turn, 0, "message", role, text, uid)
        for uid, (conv_id, turn, role, text) in enumerate(messages)
    ]
    events_df = spark.createDataFrame(
        events * 2, f"{EVENTS_SCHEMA}, uid long"
    ).selectExpr("*", "uid AS part", "1 AS is_whole")
    parts_df = format_chats(events_df, turns_per_part=8, message_id="uid")

    assert parts_df.filter("conv_id = 1").count() == 7
    assert parts_df.filter("is_whole").select("conv_id").collect() == [(2,)]
    unsplit_df = render_chats(spark.createDataFrame(messages, MESSAGES_SCHEMA))
    assert set(audit_chats(parts_df).collect()) == set(
        audit_chats(unsplit_df).collect()
    )


def test_format_chats_shuffles_text_once(spark, like_a_cluster):
    events_df = spark.createDataFrame(
        [(1, 0, 0, "message", "user", "a")], EVENTS_SCHEMA
    )
    assert get_physical_plan(format_chats(events_df)).count("Exchange") == 1
    # The two extra exchanges shuffle only conversation IDs and part numbers.
    assert (
        get_physical_plan(format_chats(events_df, turns_per_part=8)).count("Exchange")
        == 3
    )
