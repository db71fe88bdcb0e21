"""Conversations as training texts: windows of whole turns within a token budget, with a loss mask.

Running totals of turn tokens say where a window ends, so no turn has to wait for the ones
before it, and a conversation of any length is spread over tasks. Every window begins with the
system turn and the last turns of the window before. Only assistant texts that are new in a
window count towards the loss. All of this is stated as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.operators.ordering import with_position

START, MIDDLE, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
#: What follows the opening bracket of a control string, in this template and in other common ones.
CONTROL = r"(\|[^<>|]+\|>|/?s>|/?INST\]|</?SYS>>)"
#: Words, digits and marks count as a token each, and so do the three control strings of a turn.
TOKEN = r"[\p{L}\p{M}]+|\p{N}|[^\s\p{L}\p{M}\p{N}]"
#: Part of a window's room that its slot takes.
SLOT_SHARE = 0.75


def escape(text: Column) -> Column:
    """Put a backslash after the opening bracket of each control string, before those that are there."""
    return F.regexp_replace(text, r"([<\[])(\\*)" + CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + CONTROL, "$1$2$3")


def _turns(conversations: DataFrame) -> DataFrame:
    """Each distinct turn of a conversation once, with the number of its ``copies``."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    rows = conversations.where("conv_id is not null").select(
        "conv_id", F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"))
    key = F.md5(F.concat_ws("\n", F.coalesce(F.col("turn").cast("string"), F.lit("-")), F.length("role").cast("string"), "role", "text"))
    return rows.withColumn("name", key).groupBy("conv_id", "name").agg(
        *[F.first(c).alias(c) for c in ("turn", "role", "text")], F.count(F.lit(1)).alias("copies"))


def _places(turns: DataFrame, budget: int, history: int) -> DataFrame:
    """``conv_id``, ``name``, ``window``, ``start`` and ``repeated`` for every place that a turn takes, without any text.

    ``start`` counts the tokens before a turn. New turns lie in slots that take most of what the budget leaves beside
    history and system turn. The rest is for a turn that crosses into the slot; a longer one has a window of its own.
    """
    size = F.regexp_count("text", F.lit(TOKEN)) + F.regexp_count("role", F.lit(TOKEN)) + 3
    narrow = turns.select("conv_id", "name", "turn", "copies", size.cast("long").alias("tokens"), (size * F.col("copies")).alias("all"),
                          F.substring("role", 1, 64).alias("role_start"), F.substring("text", 1, 64).alias("text_start"),
                          (F.col("role") == "system").alias("is_system"))
    order = [F.col("conv_id"), F.col("turn").asc_nulls_first(), F.col("role_start"), F.col("text_start"), F.col("name")]
    placed = with_position(narrow, order, sums=("all",)).withColumn("from", F.col("all_running") - F.col("all"))
    whole = placed.groupBy("conv_id").agg(
        F.min("from").alias("zero"), F.max("all_running").alias("last"),
        F.min_by(F.when(F.col("is_system"), F.col("tokens")).otherwise(0), "from").alias("system"))
    each = placed.join(whole, "conv_id").select(
        "conv_id", "name", "tokens", "system", (F.col("last") - F.col("zero")).alias("total"),
        F.explode(F.transform(F.sequence(F.lit(0), F.col("copies") - 1),
                              lambda i: F.col("from") - F.col("zero") + i * F.col("tokens"))).alias("start"))
    head = (F.col("start") == 0) & (F.col("system") > 0)
    room = F.greatest(F.lit(budget - history) - F.col("system"), F.lit(1))
    width = F.greatest(F.floor(room * SLOT_SHARE), F.lit(1))
    offset = F.col("start") - F.col("system")
    slot, last = F.floor(offset / width), F.floor((offset + F.col("tokens") - 1) / width)
    fits = F.col("tokens") <= room - width
    later = each.where(~head).withColumns({"slot": F.when(fits, last).otherwise(slot), "crosses": (last > slot) & ~fits})
    slots = later.groupBy("conv_id", "slot", "crosses").agg(
        F.min("start").alias("window"), F.max(F.col("start") + F.col("tokens")).alias("next"))
    new = F.struct("window", F.lit(False).alias("repeated"))
    again = F.struct(F.col("next").alias("window"), F.lit(True).alias("repeated"))
    repeats = (F.col("next") < F.col("total")) & (F.col("next") - F.col("start") <= history)
    later = later.join(slots, ["conv_id", "slot", "crosses"]).select(
        "conv_id", "name", "start", F.inline(F.when(repeats, F.array(new, again)).otherwise(F.array(new))))
    first = F.coalesce("window", "system")
    system = each.where(head).join(slots.select("conv_id", "window"), "conv_id", "left").select(
        "conv_id", "name", "start", first.alias("window"), (first > F.col("system")).alias("repeated"))
    return later.select(*system.columns).unionByName(system)


def chat_windows(conversations: DataFrame, budget: int = 2048, history: int = 256) -> DataFrame:
    """Training texts of all conversations (``conv_id``, ``turn``, ``role``, ``text``; other columns are left out).

    Returns per window: ``conv_id``, ``window`` (ascending within a conversation), ``n_repeated`` (turns
    at its start that an earlier window has, too), ``formatted``, and ``loss_spans`` (start and end, in code
    points of ``formatted``, of each text to learn). Every turn is new in exactly one window.

    A window holds ``budget`` tokens at most, unless one turn or the system turn is too long for that; turns
    are never cut. Null roles and texts are empty ones, null turns come first, those of equal ``turn`` follow by
    role and text, repeated rows count again, and rows without ``conv_id`` are left out.
    """
    turns = _turns(conversations)
    texts = turns.select("conv_id", "name", (F.col("role") == "assistant").alias("answer"),
                         F.concat(F.lit(START), escape(F.col("role")), F.lit(MIDDLE)).alias("opening"), escape(F.col("text")).alias("text"))
    places = _places(turns, budget, history).join(texts, ["conv_id", "name"])
    windows = places.groupBy("conv_id", "window").agg(
        F.array_sort(F.collect_list(F.struct("start", "repeated", "answer", "opening", "text"))).alias("turns"))
    nothing = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))

    def add(done, turn):
        start = done["at"] + F.length(turn["opening"])
        end = start + F.length(turn["text"])
        learn = turn["answer"] & ~turn["repeated"]
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        return F.struct((end + len(END)).alias("at"), F.when(learn, F.concat(done["spans"], span)).otherwise(done["spans"]).alias("spans"))

    return windows.select(
        "conv_id", "window", F.size(F.filter("turns", lambda t: t["repeated"])).alias("n_repeated"),
        F.array_join(F.transform("turns", lambda t: F.concat(t["opening"], t["text"], F.lit(END))), "").alias("formatted"),
        F.aggregate("turns", nothing, add, lambda done: done["spans"]).alias("loss_spans"))


def read_windows(windows: DataFrame) -> DataFrame:
    """``conv_id``, ``window``, its new ``turns`` (role and text) and ``learnt`` texts as they were before formatting."""
    pieces = F.split("formatted", r"\Q" + END + r"\E")
    new = F.slice(pieces, F.col("n_repeated") + 1, F.size(pieces) - 1 - F.col("n_repeated"))

    def turn(piece):
        opening = F.substring_index(piece, MIDDLE, 1)
        return F.struct(unescape(F.substr(opening, F.lit(len(START) + 1))).alias("role"),
                        unescape(F.substr(piece, F.length(opening) + len(MIDDLE) + 1)).alias("text"))

    learnt = F.transform("loss_spans", lambda s: unescape(F.substr("formatted", s["start"] + 1, s["end"] - s["start"])))
    return windows.select("conv_id", "window", F.transform(new, turn).alias("turns"), learnt.alias("learnt"))
