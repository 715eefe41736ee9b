"""Chat formatting: each conversation becomes one training string, and back.

Adjacent turns of one role share a block: ``<|role>text<+>text</>``. Inside roles
and texts ``&``, ``<`` and ``>`` are written as ``&amp;``, ``&lt;`` and ``&gt;``, so
no text can imitate a control string and every text survives the round trip.
Everything is a Spark expression.

Defined cases: null texts and roles are empty; turns with equal numbers are
ordered by role, then text; repeated rows are repeated turns; rows without a
conversation id form one conversation; an empty table gives an empty table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

OPEN, OPENED, ALSO, CLOSE = "<|", ">", "<+>", "</>"
ESCAPES = (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"))


def escape(text: Column) -> Column:
    for plain, written in ESCAPES:
        text = F.replace(text, F.lit(plain), F.lit(written))
    return text


def unescape(text: Column) -> Column:
    for plain, written in reversed(ESCAPES):
        text = F.replace(text, F.lit(written), F.lit(plain))
    return text


def format_conversations(turns: DataFrame, learn_role: str = "assistant") -> DataFrame:
    """One row per conversation from rows of (conv_id, turn, role, text).

    ``blocks`` are the merged turns, array<struct<role, texts>>, with escaped
    texts; ``formatted`` is their string. The loss mask covers the texts of
    ``learn_role`` and nothing between them: ``loss_spans`` holds where each of these
    texts starts in ``formatted``, from 0, and its length in characters.
    """
    plain = turns.select("conv_id", "turn", escape(F.coalesce("role", F.lit(""))).alias("role"),
                         escape(F.coalesce("text", F.lit(""))).alias("text"))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    # What stands between a text and the one before it.
    last, opened = F.lag("role").over(order), F.concat(F.lit(OPEN), "role", F.lit(OPENED))
    head = F.when(last.isNull(), opened).when(last == F.col("role"), ALSO).otherwise(F.concat(F.lit(CLOSE), opened))
    length = F.length("text").cast("long")
    end = F.sum(F.col("head") + length).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    rows = (plain.withColumn("head", F.length(head)).withColumn("start", end - length)
            .groupBy("conv_id")
            .agg(F.array_sort(F.collect_list(F.struct("start", length.alias("length"), "role", "text"))).alias("turns")))
    # Places (from 1) where a block starts, and one past the end.
    starts = F.expr("filter(sequence(1, size(turns)), i -> i = 1 "
                    "or turns[i - 1].role != turns[greatest(i - 2, 0)].role)")
    blocks = F.expr("transform(starts, (s, k) -> struct(turns[s - 1].role as role, slice(turns.text, s, "
                    "coalesce(get(starts, k + 1), size(turns) + 1) - s) as texts))")
    written = F.transform("blocks", lambda b: F.concat(
        F.lit(OPEN), b["role"], F.lit(OPENED), F.array_join(b["texts"], ALSO), F.lit(CLOSE)))
    learnt = F.transform(F.filter("turns", lambda t: t["role"] == escape(F.lit(learn_role))),
                         lambda t: F.struct(t["start"].alias("start"), t["length"].alias("length")))
    return (rows.withColumn("starts", starts).withColumn("blocks", blocks)
            .select("conv_id", "blocks", F.array_join(written, "").alias("formatted"),
                    learnt.alias("loss_spans")))


def read_turns(formatted: Column) -> Column:
    """Turns of a formatted string: array<struct<role, text>>, unescaped."""
    blocks = F.filter(F.split(formatted, CLOSE), lambda b: b != "")

    def turns(block: Column) -> Column:
        role = F.substring_index(block, OPENED, 1)
        body = F.substr(block, F.length(role) + len(OPENED) + 1)
        role = unescape(F.substr(role, F.lit(len(OPEN) + 1)))
        return F.transform(F.split(body, r"<\+>"),
                           lambda t: F.struct(role.alias("role"), unescape(t).alias("text")))

    return F.flatten(F.transform(blocks, turns))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Digests of what can be read back from each formatted conversation."""
    told = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    cut = lambda s: F.substr("formatted", (s["start"] + 1).cast("int"), s["length"].cast("int"))
    loss = F.array_join(F.transform("loss_spans", lambda s: unescape(cut(s))), "")
    return (format_conversations(turns)
            .select("conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"), loss.alias("loss"))
            .select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                    F.sha2(F.array_join(told, ""), 256).alias("turns_sha256"),
                    F.length("loss").cast("long").alias("loss_chars"),
                    F.sha2("loss", 256).alias("loss_sha256"),
                    F.length("formatted").cast("long").alias("formatted_chars")))
