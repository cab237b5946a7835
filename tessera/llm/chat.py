r"""Conversations as training text, with a loss mask and attachments.

A turn has typed parts. Each kind of part is flattened in its own way: text is escaped, an image, a
sound or a document becomes a placeholder, and is recorded as an attachment with its reference and the
number of tokens that will stand in the placeholder's place. A turn is written as
``<|turn|>role<|text|>...<|end|>``.

Control strings inside texts are escaped reversibly: backslashes are doubled, and ``<|``, ``<s>``,
``</s>``, ``[INST]`` and ``[/INST]`` get a backslash after their first character, so that no text can
pose as a turn; so does the start of one at the end of a part. ``unescape`` takes both back, and ``read_turns`` reads the turns from the formatted text.

Lengths and offsets count code points. Turns are formatted where they lie; one shuffle by conversation
then numbers and joins them. Defined results: null texts, roles and parts are empty, a part of an unknown
kind becomes a placeholder of no tokens, repeated turns are all kept, in the order of their texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
PARTS = "array<struct<kind:string,text:string,ref:string,width:int,height:int,seconds:double,pages:int>>"
PATCH, SOUND_RATE, PAGE_TOKENS = 28, 25, 256
# A control string, or the start of one at the end of a part, which the next part could complete.
_CONTROL = r"(<(?=\||/?s>|/?s?\z)|\[(?=/?INST\]|/?(?:I|IN|INS|INST)?\z))"


def escape(text: Column) -> Column:
    doubled = F.replace(F.coalesce(text, F.lit("")), F.lit("\\"), F.lit("\\\\"))
    return F.regexp_replace(doubled, _CONTROL, r"$1\\")


def unescape(text: Column) -> Column:
    """A backslash before another stands for itself; any other was put in."""
    return F.regexp_replace(text, r"\\(\\?)", "$1")


def _tokens(part: Column) -> Column:
    """Tokens that an attachment takes once it is expanded."""
    image = F.ceil(part["width"] / PATCH) * F.ceil(part["height"] / PATCH)
    sound, pages = F.ceil(part["seconds"] * SOUND_RATE), part["pages"] * PAGE_TOKENS
    kinds = F.when(part["kind"] == "image", image).when(part["kind"] == "audio", sound).when(part["kind"] == "document", pages)
    return F.coalesce(kinds.cast("bigint"), F.lit(0))


def _is_text(part: Column) -> Column:
    return F.coalesce(part["kind"], F.lit("text")) == "text"


def _visit(part: Column) -> Column:
    return F.when(_is_text(part), escape(part["text"])).otherwise(F.concat(F.lit("<|"), escape(part["kind"]), F.lit("|>")))


def text_part(text: Column) -> Column:
    """The parts of a turn that is only text."""
    empty = [F.lit(None).alias(n) for n in ("ref", "width", "height", "seconds", "pages")]
    return F.array(F.struct(F.lit("text").alias("kind"), text.alias("text"), *empty)).cast(PARTS)


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row for each conversation of ``turns`` (``conv_id``, ``turn``, ``role``, ``parts``):
    ``n_turns``, ``formatted``, ``loss`` (``start`` and ``length`` of each assistant text in it, from 0 on)
    and ``attachments`` (``turn``, ``kind``, ``ref``, ``tokens``), in order."""
    parts = F.coalesce("parts", F.array().cast(PARTS))
    content = F.array_join(F.transform(parts, _visit), "")
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), content.alias("content"), parts.alias("parts"))
    head = F.concat(F.lit(TURN), escape(F.col("role")), F.lit(TEXT))
    rows = rows.withColumns({"head": F.length(head), "piece": F.concat(head, "content", F.lit(END))})
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "content")
    start = F.sum(F.length("piece")).over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.length("piece")
    loss = F.when(F.col("role") == "assistant", F.struct((start + F.col("head")).alias("start"), F.length("content").cast("bigint").alias("length")))
    added = F.transform(
        F.filter("parts", lambda p: ~_is_text(p)),
        lambda p: F.struct(F.col("turn").alias("turn"), p["kind"].alias("kind"), p["ref"].alias("ref"), _tokens(p).alias("tokens")),
    )
    placed = rows.select("conv_id", F.struct(start.alias("start"), "piece", loss.alias("loss"), added.alias("added")).alias("t"))
    whole = placed.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t"))
    return whole.select(
        "conv_id",
        F.size("t").cast("bigint").alias("n_turns"),
        F.array_join("t.piece", "").alias("formatted"),
        F.filter("t.loss", lambda x: x.isNotNull()).alias("loss"),
        F.flatten("t.added").alias("attachments"),
    )


def read_turns(formatted: Column) -> Column:
    """Turns read back from formatted text: structs of ``role`` and ``text``, placeholders as written."""
    pieces = F.filter(F.split(formatted, r"<\|end\|>"), lambda x: x != "")
    sides = F.transform(pieces, lambda x: F.split(F.substring(x, F.lit(len(TURN) + 1), F.length(x)), r"<\|text\|>"))
    return F.transform(sides, lambda s: F.struct(unescape(s[0]).alias("role"), unescape(s[1]).alias("text")))


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """What can be read back from formatted conversations: digests of the turns and of the loss text."""
    turns = F.array_join(F.transform(read_turns(F.col("formatted")), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    cut = lambda s: unescape(F.substring(F.col("formatted"), s["start"].cast("int") + 1, s["length"].cast("int")))
    rows = formatted.withColumn("learnt", F.array_join(F.transform("loss", cut), ""))
    return rows.select(
        "conv_id",
        F.size(read_turns(F.col("formatted"))).cast("bigint").alias("n_turns"),
        F.sha2(turns, 256).alias("turns_sha256"),
        F.length("learnt").cast("bigint").alias("loss_chars"),
        F.sha2("learnt", 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"),
    )
