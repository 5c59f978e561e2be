"""Chat transcripts rebuilt from event logs and rendered as training text.

A log holds events in sequence: pieces of a message as they were streamed
(``delta``), and ``edit`` or ``regenerate`` events that restart a message. A
restart also voids everything logged before for later messages, since those
answered a text that is gone. What remains of each message is joined in order,
and the messages are rendered with a template:

    <|im_start|>role<|im_sep|>text<|im_end|>

Control strings that occur inside a text, these or another template's, get a
backslash after their first character, and backslashes are doubled, so the
original text can be read back. Only the assistant's texts lie under the loss
mask.

Everything here is built from Spark SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
# A backslash, or the place after the first character of a control string: <|...|>, <s>, </s>, <<SYS>>, [INST], [/INST].
TO_ESCAPE = r"\\|(?<=<)(?=\||/?s>|</?SYS>>)|(?<=\[)(?=/?INST\])"
ESCAPED = r"(?s)\\(.)"
LOSS_ROLE = "assistant"
RESTARTS = ("edit", "regenerate")


def escape(text: Column) -> Column:
    """``text`` with no control string left in it."""
    return F.regexp_replace(text, TO_ESCAPE, r"\\$0")


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.regexp_replace(text, ESCAPED, "$1")


def turn_events(turns: DataFrame) -> DataFrame:
    """A table of finished turns (``conv_id``, ``turn``, ``role``, ``text``) as an event log.

    Every row is a message of its own, also when a turn number repeats.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    numbered = turns.select("conv_id", "role", "text", F.row_number().over(order).cast("long").alias("message"))
    return numbered.select("conv_id", F.col("message").alias("seq"), "message", F.lit("delta").alias("op"), "role", "text")


def final_messages(events: DataFrame) -> DataFrame:
    """One row per conversation: ``messages``, an array of (message, role, text) in order.

    ``events`` has ``conv_id``, ``seq``, ``message``, ``op``, ``role`` and ``text``. An
    event is void if a later restart names its message or an earlier one.
    Null texts and roles are empty; events of equal ``seq`` are ordered by their text. A
    null ``conv_id`` is a conversation of its own. Other columns are ignored.
    """
    later = Window.partitionBy("conv_id").orderBy(F.desc("seq"), F.desc("text")).rowsBetween(Window.unboundedPreceding, -1)
    restarted = F.min(F.when(F.col("op").isin(*RESTARTS), F.col("message"))).over(later)
    current = events.withColumn("restarted", restarted).where("restarted IS NULL OR restarted > message")
    part = F.struct("seq", F.coalesce("text", F.lit("")).alias("text"))
    joined = F.concat_ws("", F.sort_array(F.collect_list(part))["text"])
    messages = current.groupBy("conv_id", "message").agg(F.coalesce(F.max("role"), F.lit("")).alias("role"), joined.alias("text"))
    return messages.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("message", "role", "text"))).alias("messages"))


def render(conversations: DataFrame) -> DataFrame:
    """Render ``messages`` with the template.

    Returns ``conv_id``, ``formatted`` (the training text) and ``segments``: the same
    text cut where the loss mask changes, each piece with ``loss`` true or false.
    """

    def pieces(message: Column) -> Column:
        head = F.concat(F.lit(START), escape(message["role"]), F.lit(SEPARATOR))
        return F.array(
            F.struct(head.alias("text"), F.lit(False).alias("loss")),
            F.struct(escape(message["text"]).alias("text"), (message["role"] == LOSS_ROLE).alias("loss")),
            F.struct(F.lit(END).alias("text"), F.lit(False).alias("loss")),
        )

    cut = conversations.select("conv_id", F.flatten(F.transform("messages", pieces)).alias("segments"))
    return cut.select("conv_id", F.concat_ws("", F.col("segments.text")).alias("formatted"), "segments")


def read_back(rendered: DataFrame) -> DataFrame:
    """``turns`` (role, text) parsed from the training text, ``loss_text`` and ``formatted_chars``."""
    turns = F.filter(F.split("formatted", r"\Q" + END + r"\E"), lambda t: t != "")

    def parse(turn: Column) -> Column:
        head = F.substring_index(turn, SEPARATOR, 1)
        body = F.substring(turn, F.length(head) + len(SEPARATOR) + 1, F.length(turn))
        return F.struct(
            unescape(F.substring(head, F.lit(len(START) + 1), F.length(head))).alias("role"), unescape(body).alias("text")
        )

    under_loss = F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"]))
    return rendered.select(
        "conv_id",
        F.transform(turns, parse).alias("turns"),
        F.concat_ws("", under_loss).alias("loss_text"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def formatted_digests(turns: DataFrame) -> DataFrame:
    """Format all conversations and describe what can be read back from the output.

    Per conversation: the number of turns and a digest of their roles and
    texts, length and digest of the text under the loss mask, and the length
    of the formatted text.
    """
    rendered = render(final_messages(turn_events(turns)))
    back = read_back(rendered)
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return back.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.concat_ws("", lines), 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"),
        F.sha2("loss_text", 256).alias("loss_sha256"),
        "formatted_chars",
    )
