"""Conversations as training text that can be read back exactly.

A turn is written as ``<|im_start|>role<|im_sep|>text<|im_end|>``.  A text may
hold such a marker itself, or a string that a tokenizer takes for a control
token; the parser accepts neither as text.  Each turn is therefore first written
as it is and parsed; where the parser gives back something else, the control
strings in it are escaped, which the parser undoes.  Other texts stay as they are.

A control string is escaped by a mark after its first character, and one more
mark if it already has some.  No control string has its first character again
further on, so neither they nor the marks can overlap.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
# Strings that common tokenizers read as control tokens.
RESERVED = ("<s>", "</s>", "[INST]", "[/INST]", "<|endoftext|>", "<|startoftext|>")
MARK = "␛"


CONTROL = "|".join(rf"\Q{x}\E" for x in (START, SEPARATOR, END, *RESERVED))


def _pattern(marks: str) -> str:
    """Matches the control strings, ``marks`` between first character and rest."""
    strings = (START, SEPARATOR, END, *RESERVED)
    rests = {c: "|".join(rf"\Q{x[1:]}\E" for x in strings if x[0] == c) for c in "<["}
    return "|".join(rf"(?<=\Q{c}\E){marks}(?={MARK}*(?:{rest}))" for c, rest in rests.items())


def escape(text: Column) -> Column:
    return F.regexp_replace(text, _pattern(""), MARK)


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, _pattern(MARK), "")


def write_turn(role: Column, text: Column) -> Column:
    return F.concat(F.lit(START), role, F.lit(SEPARATOR), text, F.lit(END))


def parse(formatted: Column) -> Column:
    """The turns of a formatted conversation: an array of role and text.  Either
    is null where it holds a control string that isn't escaped."""
    turns = F.split(formatted, rf"\Q{END}\E", -1)
    turns = F.slice(turns, F.lit(1), F.size(turns) - 1)

    def plain(part: Column) -> Column:
        return F.when(~part.rlike(CONTROL), unescape(part))

    def turn(written: Column) -> Column:
        parts = F.split(written, rf"\Q{SEPARATOR}\E", 2)
        role = F.substr(parts[0], F.lit(len(START) + 1))
        return F.struct(plain(role).alias("role"), plain(F.get(parts, F.lit(1))).alias("text"))

    return F.transform(turns, turn)


def format_conversations(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """``conv_id, formatted, loss_runs`` of each conversation.

    ``loss_runs`` is the loss mask as run lengths, one entry per turn:
    ``masked`` characters (code points) without loss, ``trained`` ones with
    loss, and the turn's remaining ``rest`` without.

    Turns are ordered by ``turn``, null first, then role and text.  A null role
    or text counts as empty; repeated rows are turns of their own; rows without
    ``conv_id`` form one conversation.
    """
    role, text = (F.coalesce(F.col(x).cast("string"), F.lit("")) for x in ("role", "text"))
    plain = turns.select("conv_id", "turn", role.alias("role"), text.alias("text"))
    found = parse(write_turn(F.col("role"), F.col("text")))
    same = found == F.array(F.struct("role", "text"))
    safe = plain.select(
        "conv_id", "turn", (F.col("role") == trained_role).alias("trained"),
        *(F.when(same, F.col(x)).otherwise(escape(F.col(x))).alias(x) for x in ("role", "text")),
    )
    head = F.length("role") + len(START + SEPARATOR)
    learned = F.when(F.col("trained"), F.length("text")).otherwise(0)
    run = F.struct(
        head.alias("masked"), learned.alias("trained"), (F.length("text") - learned + len(END)).alias("rest")
    )
    written = F.struct("turn", "role", "text", run.alias("run"))
    grouped = safe.groupBy("conv_id").agg(F.sort_array(F.collect_list(written)).alias("turns"))
    return grouped.select(
        "conv_id",
        F.array_join(F.transform("turns", lambda x: write_turn(x["role"], x["text"])), "").alias("formatted"),
        F.transform("turns", lambda x: x["run"]).alias("loss_runs"),
    )


def trained_text(formatted: Column, loss_runs: Column) -> Column:
    """All text under the loss mask, unescaped, with nothing between turns."""
    written = F.split(formatted, rf"\Q{END}\E", -1)
    learned = F.zip_with(written, loss_runs, lambda x, run: F.substr(x, run["masked"] + 1, run["trained"]))
    return F.array_join(F.transform(learned, unescape), "")


def read_back(formatted: DataFrame) -> DataFrame:
    """Digests of each conversation as the parser reads it.

    ``turns_sha256`` covers role, line feed, text and line feed of each turn,
    ``loss_sha256`` the text under the loss mask.
    """
    turns = formatted.select("conv_id", "formatted", parse(F.col("formatted")).alias("turns"), trained_text(F.col("formatted"), F.col("loss_runs")).alias("learned"))
    lines = F.array_join(F.transform("turns", lambda x: F.concat(x["role"], F.lit("\n"), x["text"], F.lit("\n"))), "")
    return turns.select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(lines, 256).alias("turns_sha256"),
        F.length("learned").cast("bigint").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"),
    )
