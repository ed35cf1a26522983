"""Chat conversations as marked-up training text, and back, in Spark expressions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Marks around turns: start of a block, end of its role, next turn of the same role, end of block.
START, ROLE_END, NEXT, END = "<|im_start|>", "<|im_sep|>", "<|im_next|>", "<|im_end|>"

#: What opens a control string here or in other common chat templates, with the backslashes in it.
_CONTROL = r"([<\[])(\\*)(\||/?s>|/?INST\])"
_ESCAPED = r"([<\[])\\(\\*)(\||/?s>|/?INST\])"


def escape(text: Column) -> Column:
    """Put a backslash into every control string, so that no text can end a turn."""
    return F.regexp_replace(text, _CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, _ESCAPED, "$1$2$3")


def format_conversations(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """Write each conversation as one text with marked turns.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. Turns are
    ordered by ``turn`` (null first), then role and text; repeated rows are turns of their own. A
    null role or text is empty. Neighbouring turns of one role share a block. Returns one row per
    conversation: ``conv_id``, ``formatted``, and ``segments``, the same text in pieces of (text,
    loss), where loss marks what a model is trained on: the texts of ``trained_role``.
    """
    row = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    grouped = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(row)).alias("turns"))
    piece = lambda text, loss=F.lit(False): F.struct(text.alias("text"), loss.alias("loss"))

    def marked(t: Column, i: Column) -> Column:
        same = lambda k: F.coalesce(F.get("turns", k)["role"] == t["role"], F.lit(False))
        head = F.when(same(i - 1), F.lit(NEXT)).otherwise(F.concat(F.lit(START), escape(t["role"]), F.lit(ROLE_END)))
        tail = F.when(same(i + 1), F.lit("")).otherwise(F.lit(END))
        return F.array(piece(head), piece(escape(t["text"]), t["role"] == trained_role), piece(tail))

    out = grouped.select("conv_id", F.flatten(F.transform("turns", marked)).alias("segments"))
    return out.select("conv_id", F.array_join(F.transform("segments", lambda s: s["text"]), "").alias("formatted"), "segments")


def parse_conversation(formatted: Column) -> Column:
    """The turns of a formatted conversation, an array of (role, text)."""
    quoted = lambda mark: mark.replace("|", r"\|")

    def turns(block: Column) -> Column:
        role = F.substring_index(F.substring(block, len(START) + 1, 1 << 30), ROLE_END, 1)
        texts = F.split(F.get(F.split(block, quoted(ROLE_END), 2), F.lit(1)), quoted(NEXT), -1)
        return F.transform(texts, lambda t: F.struct(unescape(role).alias("role"), unescape(t).alias("text")))

    blocks = F.filter(F.split(formatted, quoted(END), -1), lambda b: b != "")
    return F.flatten(F.transform(blocks, turns))


def read_back(formatted: DataFrame) -> DataFrame:
    """Digests of formatted conversations, taken from the text and its loss mask.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (of role, line feed, text, line feed for each
    turn), ``loss_chars`` and ``loss_sha256`` (of all text under the loss mask, unescaped) and
    ``formatted_chars``.
    """
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    loss = F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"]))
    out = formatted.select("conv_id", F.length("formatted").cast("long").alias("formatted_chars"), parse_conversation(F.col("formatted")).alias("turns"), F.array_join(loss, "").alias("loss"))
    return out.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
                      F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars")
