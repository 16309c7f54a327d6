"""Chat formatting as plain text with a loss mask, in Spark expressions only.

A conversation becomes blocks, one for each run of turns by the same role::

    ### user:
    first message
    </part>
    second message
    </turn>

Control strings inside texts are broken up with a backslash and backslashes are doubled, so
the text reads back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HEAD, HEAD_END, PART, TURN = "### ", ":\n", "\n</part>\n", "\n</turn>\n"
#: What a control string looks like inside a text.
ESCAPES = {"\\": "\\\\", "### ": "#\\## ", "</part>": "<\\/part>", "</turn>": "<\\/turn>"}


def escape(text: Column) -> Column:
    """``text`` without control strings; ``unescape`` gives it back."""
    for plain, escaped in ESCAPES.items():
        text = F.replace(text, F.lit(plain), F.lit(escaped))
    return text


def unescape(text: Column) -> Column:
    """The original of an escaped text: a backslash stands for the character after it."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def format_chats(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                 text_col: str = "text", learned_role: str = "assistant") -> DataFrame:
    """One row a conversation: the id, ``formatted`` and ``loss_spans``.

    Turns go by number, null first, and those with the same number by role and text, so
    repeated rows stay and any order of the input gives the same result. Null roles and texts
    count as empty. Neighbouring turns of one role share a block. ``loss_spans`` holds start
    and end, in characters of ``formatted``, of each text of the learned role.
    """
    blank = lambda c: F.coalesce(F.col(f"`{c}`").cast("string"), F.lit(""))
    chats = turns.select(F.col(f"`{id_col}`"), F.struct(
        F.col(f"`{turn_col}`").alias("turn"), blank(role_col).alias("role"), blank(text_col).alias("text")).alias("_turn"))
    chats = chats.groupBy(f"`{id_col}`").agg(F.sort_array(F.collect_list("_turn")).alias("_turns"))
    role_at = lambda i: F.get("_turns", i)["role"]
    chats = chats.withColumn("_starts", F.filter(F.sequence(F.lit(0), F.size("_turns") - 1),
                                                 lambda i: (i == 0) | (role_at(i) != role_at(i - 1))))
    chats = chats.withColumn("_blocks", F.transform("_starts", lambda at, k: F.struct(
        role_at(at).alias("role"),
        F.transform(F.slice("_turns", at + 1, F.coalesce(F.get("_starts", k + 1), F.size("_turns")) - at),
                    lambda t: escape(t["text"])).alias("parts"))))
    # Each text with what stands before it, so that its place is a running sum of lengths.
    head = lambda b: F.concat(F.lit(HEAD), F.replace(escape(b["role"]), F.lit(HEAD_END), F.lit(":\\\n")), F.lit(HEAD_END))
    pieces = F.flatten(F.transform("_blocks", lambda b, k: F.transform(b["parts"], lambda text, i: F.struct(
        F.when(i > 0, F.lit(PART)).when(k > 0, F.concat(F.lit(TURN), head(b))).otherwise(head(b)).alias("before"),
        text.alias("text"), (b["role"] == learned_role).alias("learned")))))
    chats = chats.withColumn("_pieces", pieces)
    formatted = F.concat(F.array_join(F.transform("_pieces", lambda p: F.concat(p["before"], p["text"])), ""), F.lit(TURN))
    none = F.expr("struct(0L as at, cast(array() as array<struct<start: bigint, end: bigint>>) as spans)")

    def step(done: Column, piece: Column) -> Column:
        start = done["at"] + F.length(piece["before"])
        end = start + F.length(piece["text"])
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(piece["learned"], F.concat(done["spans"], span)).otherwise(done["spans"]).alias("spans"))

    return chats.select(f"`{id_col}`", formatted.alias("formatted"),
                        F.aggregate("_pieces", none, step)["spans"].alias("loss_spans"))


def read_back(formatted: Column) -> Column:
    """The turns of a formatted conversation: an array of (role, text)."""
    blocks = F.split(formatted, TURN, -1)
    blocks = F.slice(blocks, 1, F.size(blocks) - 1)

    def turns(block: Column) -> Column:
        role = F.substring_index(block, HEAD_END, 1)
        body = F.substring(block, F.length(role) + len(HEAD_END) + 1, F.length(block))
        return F.transform(F.split(body, PART, -1), lambda text: F.struct(
            unescape(F.substring(role, F.lit(len(HEAD) + 1), F.length(role))).alias("role"), unescape(text).alias("text")))

    return F.flatten(F.transform(blocks, turns))


def learned_text(formatted: Column, spans: Column) -> Column:
    """All text under the loss mask, as it was before escaping."""
    return F.array_join(F.transform(spans, lambda s: unescape(
        F.substring(formatted, (s["start"] + 1).cast("int"), (s["end"] - s["start"]).cast("int")))), "")


def chat_digest(turns: DataFrame) -> DataFrame:
    """Formats conversations and describes what reads back from the formatted text."""
    chats = format_chats(turns).withColumns({
        "_back": read_back(F.col("formatted")), "_loss": learned_text(F.col("formatted"), F.col("loss_spans"))})
    listed = F.array_join(F.transform("_back", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return chats.select("conv_id", F.size("_back").cast("long").alias("n_turns"), F.sha2(listed, 256).alias("turns_sha256"),
                        F.length("_loss").cast("long").alias("loss_chars"), F.sha2("_loss", 256).alias("loss_sha256"),
                        F.length("formatted").cast("long").alias("formatted_chars"))
