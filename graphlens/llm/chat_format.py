"""Conversations as training text, proven by reading them back.

A turn is written as ``<s>role``, a line break, its text and ``</s>``. Roles are URL-encoded, so they never
hold a marker. A conversation is first written with its texts as they are. A deterministic parser reads the
result; where the turns that it finds differ from the source, or a text holds a marker, the texts are written with
an escape that no marker survives, and the result is read again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = "<s>", "</s>"
TURNS = "array<struct<role:string,text:string>>"
LEARNT_ROLE = "assistant"


def escape(text: Column) -> Column:
    """Put a backslash behind the ``<`` of every marker, and of every marker that already has some."""
    return F.regexp_replace(text, r"<(\\*+)(/?s>)", r"<\\$1$2")


def unescape(text: Column) -> Column:
    """Take one such backslash away again."""
    return F.regexp_replace(text, r"<\\(\\*+)(/?s>)", r"<$1$2")


def render(turns: Column, text_of) -> Column:
    """All turns as one text; ``text_of`` writes a turn's text."""
    turn = lambda t: F.concat(F.lit(OPEN), F.url_encode(t["role"]), F.lit("\n"), text_of(t["text"]), F.lit(CLOSE))
    return F.array_join(F.transform(turns, turn), "")


def _written(piece: Column) -> Column:
    """A turn's text as it stands in the output, from all that lies before its closing marker."""
    return F.substring(piece, F.instr(piece, "\n") + 1, F.length(piece))


def _pieces(formatted: Column) -> Column:
    parts = F.split(formatted, CLOSE)
    return F.slice(parts, F.lit(1), F.size(parts) - 1)


def parse(formatted: Column) -> Column:
    """The turns of a formatted text, unescaped; what breaks the grammar gives a null role."""

    def turn(piece: Column) -> Column:
        role = F.when(piece.rlike(rf"^{OPEN}[^\n]*+\n"), F.regexp_extract(piece, rf"^{OPEN}([^\n]*+)\n", 1))
        return F.struct(F.try_url_decode(role).alias("role"), unescape(_written(piece)).alias("text"))

    return F.transform(_pieces(formatted), turn).cast(TURNS)


def loss_spans(formatted: Column) -> Column:
    """``array<struct<start, end>>``: where the assistant's texts lie, in code points, end exclusive."""
    none = F.array().cast("array<struct<start:int,end:int>>")

    def step(done: Column, piece: Column) -> Column:
        end = done["at"] + F.length(piece)
        span = F.struct((end - F.length(_written(piece))).alias("start"), end.alias("end"))
        learnt = piece.startswith(f"{OPEN}{LEARNT_ROLE}\n")
        spans = F.when(learnt, F.concat(done["spans"], F.array(span))).otherwise(done["spans"])
        return F.struct((end + len(CLOSE)).alias("at"), spans.alias("spans"))

    start = F.struct(F.lit(0).alias("at"), none.alias("spans"))
    return F.aggregate(_pieces(formatted), start, step, lambda done: done["spans"])


def format_chats(turns: DataFrame) -> DataFrame:
    """``conv_id, formatted, loss_spans, faithful`` from ``turns(conv_id, turn, role, text)``.

    Turns follow their number, nulls first; equal numbers go by role, then text, and repeated rows stay. Null
    roles and texts become empty ones; rows without a conversation form one together. ``faithful`` says that
    the parser recovers exactly the source's turns. Other columns are ignored, an empty table gives no row.
    A conversation becomes a single value, so one must fit into a task, as any training example must.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    chats = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("rows"))
    source = F.transform("rows", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).cast(TURNS)
    chats = chats.select("conv_id", source.alias("source")).withColumn("plain", render(F.col("source"), lambda t: t))
    marked = F.exists("source", lambda t: t["text"].rlike(f"{OPEN}|{CLOSE}"))
    same = ~marked & (parse(F.col("plain")) == F.col("source"))
    chats = chats.withColumn("formatted", F.when(same, F.col("plain")).otherwise(render(F.col("source"), escape)))
    return chats.select(
        "conv_id",
        "formatted",
        loss_spans(F.col("formatted")).alias("loss_spans"),
        (parse(F.col("formatted")) == F.col("source")).alias("faithful"),
    )


def chat_digests(turns: DataFrame) -> DataFrame:
    """What the formatted conversations say when read back: turn count and digests of turns and learnt text."""
    chats = format_chats(turns).withColumn("turns", parse(F.col("formatted")))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    masked = lambda s: unescape(F.substring("formatted", s["start"] + 1, s["end"] - s["start"]))
    chats = chats.withColumn("learnt", F.array_join(F.transform("loss_spans", masked), ""))
    return chats.select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.length("learnt").cast("bigint").alias("loss_chars"),
        F.sha2("learnt", 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"),
        "faithful",
    )
