"""Training examples from chats: one per assistant turn, with all earlier turns as context.

Turns are written between marks, and control strings inside texts are escaped so
that the text can be read back exactly.  Each example holds its chat from the first turn
to its reply, the only part to train on.

Defined results: null texts and roles count as empty, null ``conv_id`` as one chat; a
repeated turn is kept, ordered by turn, role and text; turns after the last reply make a
last row, also with all earlier turns, without a trained part; an empty table gives an empty result; further columns
are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, BODY, END = "<|turn|>", "<|text|>", "<|end|>"
TRAINED_ROLE = "assistant"
#: The start of a control string of this or another common template.
_CONTROL = r"([<\[])(?=\||/?s>|/?INST\]|</?SYS>>|/?SYS>>)"


def escape(text: Column) -> Column:
    """Break control strings with a backslash; backslashes are doubled."""
    return F.regexp_replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), _CONTROL, r"$1\\")


def unescape(text: Column) -> Column:
    """The text before ``escape``."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def expand_turns(turns: DataFrame) -> DataFrame:
    """One row per assistant turn of ``turns(conv_id, turn, role, text)``.

    ``formatted`` is the text of all turns up to the reply, of which the first ``context_chars``
    are in the chat's previous example too; ``loss_start`` and ``loss_end`` bound the trained
    part of ``formatted``.  All count code points.
    """
    role, text = (escape(F.coalesce(c, F.lit(""))) for c in ("role", "text"))
    ordered = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    trained = F.coalesce(F.col("role") == TRAINED_ROLE, F.lit(False))
    replies = F.count(F.when(trained, 1)).over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    turn = F.struct(F.row_number().over(ordered).alias("place"), trained.alias("trained"),
                    F.concat(F.lit(START), role, F.lit(BODY), text, F.lit(END)).alias("formatted"),
                    F.length(text).alias("chars"))
    examples = (turns.select("conv_id", replies.alias("example"), turn.alias("t"))
                .groupBy("conv_id", "example").agg(F.array_sort(F.collect_list("t")).alias("t")))
    last = F.element_at("t", -1)
    added = examples.select("conv_id", "example", last["trained"].alias("trained"), last["chars"].alias("chars"),
                            F.concat_ws("", F.col("t.formatted")).alias("added"))
    upto = Window.partitionBy("conv_id").orderBy("example").rowsBetween(Window.unboundedPreceding, 0)
    whole = added.withColumn("formatted", F.concat_ws("", F.collect_list("added").over(upto)))
    end = F.when(F.col("trained"), F.length("formatted") - len(END))
    return whole.select("conv_id", "example", "formatted", (end - F.col("chars")).alias("loss_start"),
                        end.alias("loss_end"), (F.length("formatted") - F.length("added")).alias("context_chars"))


def read_turns(formatted: Column) -> Column:
    """The turns in formatted text, as an array of ``role`` and ``text``."""
    parts = F.filter(F.split(formatted, r"<\|end\|>"), lambda part: part != "")
    inner = lambda part: F.split(F.substr(part, F.lit(len(START) + 1)), r"<\|text\|>")
    return F.transform(parts, lambda part: F.struct(
        unescape(inner(part)[0]).alias("role"), unescape(inner(part)[1]).alias("text")))


def loss_text(examples: DataFrame) -> Column:
    """The trained text of each example, as it was before escaping."""
    start, end = examples["loss_start"], examples["loss_end"]
    return unescape(F.substr(examples["formatted"], start + 1, end - start))


def chat_digests(turns: DataFrame) -> DataFrame:
    """Per chat: digests of its turns, read back from the last example, and of the trained texts of all;
    ``formatted_chars`` is the length of all examples."""
    examples = expand_turns(turns)
    parts = (examples.select("conv_id", "example", "formatted", F.length("formatted").alias("chars"),
                             F.coalesce(loss_text(examples), F.lit("")).alias("loss"))
             .groupBy("conv_id")
             .agg(F.max(F.struct("example", "formatted"))["formatted"].alias("formatted"),
                  F.array_sort(F.collect_list(F.struct("example", "loss"))).alias("parts"),
                  F.sum("chars").alias("formatted_chars"))
             .withColumn("turns", read_turns(F.col("formatted"))))
    said = F.concat_ws("", F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))))
    loss = F.concat_ws("", F.col("parts.loss"))
    return parts.select("conv_id", F.size("turns").cast("bigint").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
                        F.length(loss).cast("bigint").alias("loss_chars"), F.sha2(loss, 256).alias("loss_sha256"),
                        "formatted_chars")
