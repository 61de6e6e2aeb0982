"""Chat transcripts for training, rebuilt from the event logs of conversations.

A log is dealt out by conversation and sorted by sequence number. Streamed pieces, edits
and regenerations are folded into the final messages by running values over that order,
and the messages are written in one template. Control strings within texts are escaped,
so a text can neither end its own turn nor begin another's, and every text can be read back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: A turn: TURN role SAYS text DONE.
TURN, SAYS, DONE = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
#: What follows the first sign of control strings: those above and of other common templates.
_CONTROL = r"(?=\|[A-Za-z_]+\|>|/?s>|/?INST\])"


def escape(text: Column) -> Column:
    """Break up control strings by a backslash after their first sign; one already broken up gets one more."""
    return F.regexp_replace(text, rf"([<\[])(\\*){_CONTROL}", r"$1\\$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])\\(\\*){_CONTROL}", "$1$2")


def final_messages(events: DataFrame) -> DataFrame:
    """``[conv_id, message, begun, role, text]``: what each conversation came to.

    ``events`` holds ``[conv_id, seq, message, event, role, text]``. An event ``edit``
    replaces its message's text and ``regenerate`` does too, but also drops the messages
    begun since that message, as they answered a text that is gone; any other event adds its
    text at the end. ``begun`` orders the messages by their first event.

    An event delivered twice counts once; different events of one ``seq`` are taken in the
    order of their other columns. Null texts are empty, a role is the first non-null one of
    the message (else empty), and null ids form a conversation or message of their own. Other
    columns are ignored.
    """
    columns = ["conv_id", "seq", "message", "event", "role", "text"]
    event = F.struct(*columns[1:])
    log = Window.partitionBy("conv_id").orderBy(*columns[1:])
    rows = events.select(*columns).withColumns({"position": F.row_number().over(log), "again": event.eqNullSafe(F.lag(event).over(log))})
    replaces = F.when(F.col("event").isin("edit", "regenerate"), F.col("position"))
    named = F.when(F.col("role").isNotNull(), F.col("position"))
    message = Window.partitionBy("conv_id", "message")
    rows = rows.filter("position = 1 or not again").withColumns({
        "begun": F.min("position").over(message),
        "written": F.max(replaces).over(message),
        "role": F.coalesce(F.min_by("role", named).over(message), F.lit("")),
    })
    anew = F.when(F.col("event") == "regenerate", F.col("position"))
    earlier = Window.partitionBy("conv_id").orderBy("begun").rangeBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("dropped", F.max(anew).over(earlier))
    rows = rows.filter("(written is null or position >= written) and (dropped is null or begun > dropped)")
    pieces = F.array_sort(F.collect_list(F.struct("position", F.coalesce("text", F.lit("")).alias("text"))))
    return rows.groupBy("conv_id", "message", "begun", "role").agg(F.array_join(pieces["text"], "").alias("text"))


def format_chats(messages: DataFrame, learned_role: str = "assistant") -> DataFrame:
    """``[conv_id, segments]``, one row per conversation: its transcript in pieces ``[text, loss]``.

    Joined, the pieces are the transcript. ``loss`` marks those that a model learns to
    write: the texts of ``learned_role``, without the template's marks. A conversation is one
    row, however long.
    """
    turn = F.struct("begun", escape(F.col("role")).alias("role"), escape(F.col("text")).alias("text"), (F.col("role") == learned_role).alias("loss"))

    def written(t: Column) -> Column:
        mark = F.lit(False).alias("loss")
        return F.array(
            F.struct(F.concat(F.lit(TURN), t["role"], F.lit(SAYS)).alias("text"), mark),
            F.struct(t["text"].alias("text"), t["loss"].alias("loss")),
            F.struct(F.lit(DONE).alias("text"), mark),
        )

    turns = messages.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    return turns.select("conv_id", F.flatten(F.transform("turns", written)).alias("segments"))


def transcript(segments: Column) -> Column:
    """The formatted text."""
    return F.array_join(segments["text"], "")


def learned_text(segments: Column) -> Column:
    """All text under the loss mask, as it was before it was escaped."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")


def read_turns(formatted: Column) -> Column:
    """The turns ``[role, text]`` of a formatted text."""

    def literal(mark: str) -> str:
        return mark.replace("|", r"\|")

    def read(turn: Column) -> Column:
        parts = F.split(turn, f"{literal(TURN)}|{literal(SAYS)}")
        return F.struct(unescape(parts[1]).alias("role"), unescape(parts[2]).alias("text"))

    turns = F.split(formatted, literal(DONE))
    return F.transform(F.slice(turns, 1, F.size(turns) - 1), read)
