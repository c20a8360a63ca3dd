"""Turn conversations into training examples, one for every assistant reply.

A turn is written as ``<|im_start|>role``, a line feed, its text, ``<|im_end|>`` and a line feed. Each
assistant turn becomes an example of its own: all turns before it are context, and only its text is
trained on. The contexts of one conversation are prefixes of the same string, so the string is kept once
and an example says how much of it is context; a long conversation takes room in proportion to its length.

Texts cannot forge a marker. Wherever ``<`` is followed by bars, a text gets one more bar, and reading
takes it away again, so ``<|im_end|>`` in a text is written ``<||im_end|>``. In role names a line feed is
written ``<|nl|>``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN_START, TURN_END, LINE_FEED = "<|im_start|>", "<|im_end|>\n", "<|nl|>"


def escape(text: Column) -> Column:
    """Text in which no marker can be read."""
    return F.regexp_replace(text, r"<(\|+)", r"<|$1")


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.regexp_replace(text, r"<\|(\|+)", "<$1")


def format_conversations(turns: DataFrame) -> DataFrame:
    """Write every conversation of (conv_id, turn, role, text) as one string with its examples.

    Returns (conv_id, formatted, examples); ``examples`` has for each assistant turn, in order, its number
    among all turns from 0, ``context_chars``, the part of ``formatted`` that comes before the reply, and
    the ``reply`` as written there. Turns go by ``turn``, null first, and by role and text where that is
    equal; repeated rows are turns of their own. Null roles and texts count as empty. Rows without
    conv_id form one conversation.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    plain = turns.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    written = plain.withColumns({
        "head": F.concat(F.lit(TURN_START), F.replace(escape(F.col("role")), F.lit("\n"), F.lit(LINE_FEED)), F.lit("\n")),
        "body": escape(F.col("text")),
    })
    after_head = F.length("body") + len(TURN_END)
    placed = written.select(
        "conv_id", "role", "head", "body",
        (F.row_number().over(order) - 1).alias("n"),
        F.sum(F.length("head") + after_head).over(order.rowsBetween(Window.unboundedPreceding, 0)).alias("chars"),
    )
    turn = F.struct("n", F.concat("head", "body", F.lit(TURN_END)).alias("written"))
    example = F.struct(F.col("n").alias("turn"), (F.col("chars") - after_head).alias("context_chars"), F.col("body").alias("reply"))
    return placed.groupBy("conv_id").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(turn)), lambda t: t["written"]), "").alias("formatted"),
        F.array_sort(F.collect_list(F.when(F.col("role") == "assistant", example))).alias("examples"),
    )


def expand_examples(formatted: DataFrame) -> DataFrame:
    """One row per assistant turn: the conversation's columns, turn, context_chars, reply and context.

    The text of an example is ``context`` followed by ``reply`` and the end marker; the loss mask covers
    ``reply``. Select ``context`` and ``formatted`` only where they are consumed: together, the contexts of one conversation
    grow with the square of its length.
    """
    own = [c for c in formatted.columns if c != "examples"]
    return formatted.select(*own, F.inline("examples")).withColumn(
        "context", F.substring("formatted", F.lit(1), F.col("context_chars").cast("int"))
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation as an array of (role, text), as they were before escaping."""
    parts = F.split(formatted, r"<\|im_end\|>\n")
    return F.transform(
        F.slice(parts, 1, F.size(parts) - 1), lambda part: F.struct(*(c.alias(n) for n, c in zip(("role", "text"), _read_turn(part))))
    )


def _read_turn(part: Column) -> tuple[Column, Column]:
    """Role and text of one written turn without its end marker."""
    role = F.substring(F.substring_index(part, "\n", 1), F.lit(len(TURN_START) + 1), F.length(part))
    text = F.substring(part, len(TURN_START) + F.length(role) + 2, F.length(part))
    return unescape(F.replace(role, F.lit(LINE_FEED), F.lit("\n"))), unescape(text)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and read back what was written, to prove that nothing is lost or leaks.

    Per conversation: its number of turns and the digest of roles and texts read from the formatted
    string, the length and digest of all text under the loss masks of its examples, and the length of the
    formatted string.
    """
    return formatted_digests(format_conversations(turns))


def formatted_digests(formatted: DataFrame) -> DataFrame:
    """The digests of formatted conversations; text under a loss mask is cut out of the formatted string.

    The string is taken apart once, and each mask is read in its own turn, so the work grows with the length of a conversation. A mask
    that begins before its turn covers nothing.
    """
    written = F.split("formatted", r"<\|im_end\|>\n")
    # A mask for each turn up to the last reply, null for turns that are only context.
    no_mask = F.get("examples", F.lit(-1))

    def with_context(example: Column, k: Column) -> Column:
        before = F.when(k > 0, F.get("examples", k - 1)["turn"]).otherwise(-1)
        return F.concat(F.array_repeat(no_mask, (example["turn"] - before - 1).cast("int")), F.array(example))

    masks = F.flatten(F.transform("examples", with_context))
    turns = formatted.select(
        "conv_id", F.slice(written, 1, F.size(written) - 1).alias("part"), masks.alias("mask")
    ).select("conv_id", F.posexplode(F.arrays_zip("part", "mask")).alias("n", "turn")).select("conv_id", "n", "turn.*")
    size = F.length("part") + len(TURN_END)
    upto = Window.partitionBy("conv_id").orderBy("n").rowsBetween(Window.unboundedPreceding, 0)
    start = F.col("mask.context_chars") - (F.sum(size).over(upto) - size)
    masked = F.when(start >= 0, F.substring("part", (start + 1).cast("int"), F.length("mask.reply")))
    role, text = _read_turn(F.col("part"))
    read = turns.select(
        "conv_id", "n", size.alias("size"), unescape(masked).alias("reply"),
        F.concat(role, F.lit("\n"), text, F.lit("\n")).alias("turn"),
    )

    def in_order(name: str) -> Column:
        return F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("n", name))), lambda t: t[name]), "")

    whole = read.groupBy("conv_id").agg(
        F.count("*").alias("n_turns"), in_order("turn").alias("turns"), in_order("reply").alias("loss"), F.sum("size").alias("formatted_chars")
    )
    return whole.select(
        "conv_id", "n_turns", F.sha2("turns", 256).alias("turns_sha256"), F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars",
    )
