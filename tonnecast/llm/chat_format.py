"""Training texts from conversations, cut into windows of a token budget.

Turns are marked by control strings; the same strings inside a turn are escaped
so that they can be read back. Prefix sums of the turns' tokens choose where
windows begin, always at a turn. Every window starts with the conversation's
system turn and some of the turns before it; assistant texts bear loss only in
the window where they are new. Only columns and SQL functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
#: Where a backslash goes: before backslashes, and inside anything that common chat templates treat as control.
CONTROL = r"(\\|(?<=<)(?=\||/?s>|</?SYS>>)|(?<=\[)(?=/?INST\]))"


def escaped(text: Column) -> Column:
    """Text without control strings; ``unescaped`` gives it back."""
    return F.regexp_replace(text, CONTROL, r"\\$1")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def estimated_tokens(formatted: Column) -> Column:
    """A token per four characters, rounded up."""
    return F.ceil(F.length(formatted) / 4)


def chat_windows(turns: DataFrame, max_tokens: int = 1024, history_tokens: int = 256, conversation_col: str = "conv_id",
                 turn_col: str = "turn", role_col: str = "role", text_col: str = "text",
                 tokens_col: str | None = None) -> DataFrame:
    """One row per window: the conversation, ``window`` (from 0), ``formatted``, ``loss`` and ``n_repeated``.

    ``loss`` lists the spans of ``formatted`` (code points, end exclusive) that bear
    loss; ``n_repeated`` is the number of turns at its start that earlier windows
    hold too. A turn larger than the budget gets a window of its own. Null roles
    and texts are empty. Turns are ordered by number (nulls first), then role and
    text. Conversations without an id count as one. The turns of one conversation
    are gathered in one row. ``tokens_col`` holds the tokens of each turn with its
    control strings; without it, or where it is null, they are estimated from the
    characters, far too low for Chinese, Japanese or dense code. Other columns are
    ignored.
    """
    counted = F.lit(None) if tokens_col is None else F.col(tokens_col)
    head = F.concat(F.lit(TURN), escaped(F.col("role")), F.lit(TEXT))
    order = Window.partitionBy("conversation").orderBy("turn", "role", "text")
    parts = (turns.select(F.col(conversation_col).alias("conversation"), F.col(turn_col).alias("turn"),
                          F.coalesce(role_col, F.lit("")).alias("role"), F.coalesce(text_col, F.lit("")).alias("text"),
                          counted.cast("long").alias("counted"))
             .withColumns({"at": F.row_number().over(order), "lead": F.length(head),
                           "part": F.concat(head, escaped(F.col("text")), F.lit(END))})
             .withColumn("tokens", F.coalesce("counted", estimated_tokens(F.col("part"))))
             .withColumn("until", F.sum("tokens").over(order.rowsBetween(Window.unboundedPreceding, 0))))
    whole = parts.groupBy("conversation").agg(F.array_sort(F.collect_list(
        F.struct("at", "role", "lead", "part", "tokens", "until"))).alias("turns"))

    all_turns = F.col("turns")
    system = F.when(all_turns[0]["role"] == "system", 1).otherwise(0)
    room = F.greatest(max_tokens - history_tokens - system * all_turns[0]["tokens"], F.lit(1))

    def choose(state: Column, turn: Column) -> Column:
        """Begin a new window with the turn that would exceed the room of the current one."""
        full = (turn["until"] - state["base"] > F.col("room")) & (turn["at"] > 1)
        return F.struct(F.when(full, turn["until"] - turn["tokens"]).otherwise(state["base"]).alias("base"),
                        F.when(full, F.concat(state["starts"], F.array(turn["at"]))).otherwise(state["starts"]).alias("starts"))

    begin = F.struct(F.lit(0).cast("long").alias("base"), F.array(F.lit(1)).alias("starts"))
    cut = whole.withColumns({"system": system, "room": room}).withColumn(
        "starts", F.aggregate("turns", begin, choose, lambda state: state["starts"]))

    def window(start: Column, no: Column) -> Column:
        end = F.coalesce(F.get("starts", no + 1), F.size("turns") + 1)
        before = F.slice("turns", F.col("system") + 1, F.greatest(start - 1 - F.col("system"), F.lit(0)))
        reach = F.element_at("turns", start)["until"] - F.element_at("turns", start)["tokens"] - history_tokens
        history = F.filter(before, lambda t: t["until"] - t["tokens"] >= reach)
        repeated = F.concat(F.when(start > 1, F.slice("turns", 1, F.col("system"))).otherwise(F.slice("turns", 1, 0)), history)
        return F.struct(no.alias("window"), F.size(repeated).alias("n_repeated"),
                        F.concat(repeated, F.slice("turns", start, end - start)).alias("turns"))

    windows = cut.select("conversation", F.explode(F.transform("starts", window)).alias("w")).select("conversation", "w.*")

    def mark(state: Column, turn: Column) -> Column:
        """Add the place of an assistant text that is new in this window."""
        end = state["at"] + F.length(turn["part"])
        span = F.struct((state["at"] + turn["lead"]).alias("start"), (end - len(END)).alias("end"))
        bears = (state["no"] >= F.col("n_repeated")) & (turn["role"] == "assistant")
        return F.struct(end.alias("at"), (state["no"] + 1).alias("no"),
                        F.when(bears, F.concat(state["loss"], F.array(span))).otherwise(state["loss"]).alias("loss"))

    nothing = F.struct(F.lit(0).alias("at"), F.lit(0).alias("no"), F.array().cast("array<struct<start:int,end:int>>").alias("loss"))
    return windows.select(F.col("conversation").alias(conversation_col), "window",
                          F.array_join(F.transform("turns", lambda t: t["part"]), "").alias("formatted"),
                          F.aggregate("turns", nothing, mark, lambda state: state["loss"]).alias("loss"), "n_repeated")


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted window, as an array of ``role`` and ``text``."""
    quoted = lambda marker: marker.replace("|", r"\|")
    parts = F.split(formatted, quoted(END))
    halves = F.transform(F.slice(parts, 1, F.size(parts) - 1), lambda p: F.split(F.replace(p, F.lit(TURN), F.lit("")), quoted(TEXT)))
    return F.transform(halves, lambda h: F.struct(unescaped(h[0]).alias("role"), unescaped(h[1]).alias("text")))


def conversation_digests(windows: DataFrame, conversation_col: str = "conv_id") -> DataFrame:
    """What the windows of each conversation hold, read back from them.

    ``turns_sha256`` is the digest of role, newline, text and newline of every turn
    once; ``loss_sha256`` that of all texts that bear loss, one after the other.
    """
    new = F.slice("read", F.col("n_repeated") + 1, F.size("read"))
    learned = F.transform("loss", lambda s: unescaped(F.substring(F.col("formatted"), s["start"] + 1, s["end"] - s["start"])))
    read = windows.withColumn("read", read_turns(F.col("formatted"))).select(
        conversation_col, "window", F.length("formatted").alias("chars"), F.size(new).alias("n_turns"),
        F.array_join(F.transform(new, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "").alias("turns"),
        F.array_join(learned, "").alias("learned"))
    in_order = F.array_sort(F.collect_list(F.struct("window", "turns", "learned")))
    whole = read.groupBy(conversation_col).agg(F.sum("n_turns").alias("n_turns"), F.sum("chars").alias("formatted_chars"),
                                               in_order.alias("parts"))
    joined = lambda name: F.array_join(F.transform("parts", lambda p: p[name]), "")
    return whole.select(conversation_col, "n_turns", F.sha2(joined("turns"), 256).alias("turns_sha256"),
                        F.length(joined("learned")).cast("long").alias("loss_chars"),
                        F.sha2(joined("learned"), 256).alias("loss_sha256"), "formatted_chars")
