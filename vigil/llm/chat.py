"""Chat formatting of conversations whose messages have typed parts.

A visitor turns each part into text or a placeholder, and notes the attachment with the number of tokens it expands
to. Messages are then marked as turns. Control strings that occur inside a text are escaped, so that the formatted
conversation can be read back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
PART = "struct<type:string,text:string,ref:string,width:int,height:int,seconds:double,pages:int>"

# What attachments expand to: an image by square patches, audio by time, a document by pages.
PATCH, TOKENS_PER_SECOND, TOKENS_PER_PAGE = 28, 25, 512


def escape(text: Column) -> Column:
    """Text without control strings: ``<|`` gets a backslash inside, and so does each ``<\\|`` that was there."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def _escape_role(role: Column) -> Column:
    """Roles stand on a line of their own, so line feeds and backslashes are escaped as well."""
    return escape(F.replace(F.replace(F.coalesce(role, F.lit("")), F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n")))


def _unescape_role(role: Column) -> Column:
    parts = F.transform(F.split(unescape(role), r"\\\\"), lambda p: F.replace(p, F.lit("\\n"), F.lit("\n")))
    return F.array_join(parts, "\\")


def _blocks(size: Column) -> Column:
    return F.ceil(F.coalesce(size, F.lit(0)) / PATCH)


def _tokens(count: Column) -> Column:
    return F.greatest(F.ceil(F.coalesce(count, F.lit(0))), F.lit(1)).cast("long")


#: For each type of attachment, the tokens that take the place of its placeholder.
VISITORS = {
    "image": lambda p: _tokens(_blocks(p.width) * _blocks(p.height)),
    "audio": lambda p: _tokens(p.seconds * TOKENS_PER_SECOND),
    "document": lambda p: _tokens(p.pages * TOKENS_PER_PAGE),
}


def visit(part: Column) -> Column:
    """One part as ``text, kind, ref, tokens``. Parts of an unknown type count as text; NULL text is empty."""
    made = F.struct(escape(part.text).alias("text"), F.lit(None).cast("string").alias("kind"),
                    F.lit(None).cast("string").alias("ref"), F.lit(0).cast("long").alias("tokens"))
    for kind, tokens in VISITORS.items():
        made = F.when(part.type == kind, F.struct(
            F.lit(f"<|{kind}|>").alias("text"), F.lit(kind).alias("kind"), part.ref.alias("ref"),
            tokens(part).alias("tokens"))).otherwise(made)
    return made


def text_parts(text: Column) -> Column:
    """A plain text as the parts of a message."""
    missing = {"ref": "string", "width": "int", "height": "int", "seconds": "double", "pages": "int"}
    return F.array(F.struct(F.lit("text").alias("type"), text.alias("text"),
                            *[F.lit(None).cast(t).alias(c) for c, t in missing.items()]))


def format_conversations(messages: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One row per conversation of ``messages`` (conv_id, turn, role, parts).

    ``formatted`` is the marked-up text, ``loss`` the spans (start and length in code points) of what ``trained_role``
    says, ``attachments`` the references in order with their turn's position, ``expanded_tokens`` the sum of their
    tokens. Parts of one message are joined by line feeds. Messages go by turn; ties, repeated rows included, are all
    kept, ordered by role and text. NULL turns come first, NULL conv_ids form one conversation, and a message without
    parts is empty. Other columns are ignored.
    """
    seen = F.transform(F.coalesce("parts", F.array().cast(f"array<{PART}>")), visit)
    rows = messages.select("conv_id", "turn", "role", seen.alias("seen")).select(
        "conv_id", "turn", "role", F.array_join(F.transform("seen", lambda p: p.text), "\n").alias("body"),
        F.filter("seen", lambda p: p.kind.isNotNull()).alias("seen"))
    head = F.concat(F.lit(START), _escape_role(F.col("role")), F.lit("\n"))
    rows = rows.withColumn("head", head).withColumn("piece", F.concat("head", "body", F.lit(f"{END}\n")))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "body")
    rows = rows.withColumn("at", F.row_number().over(order)).withColumn(
        "begins", F.sum(F.length("piece")).over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.length("piece"))
    span = F.when(F.col("role") == trained_role, F.struct(
        (F.col("begins") + F.length("head")).alias("start"), F.length("body").cast("long").alias("length")))
    refs = F.transform("seen", lambda p: F.struct(F.col("at").alias("turn"), p.kind.alias("kind"), p.ref.alias("ref"),
                                                  p.tokens.alias("tokens")))
    turns = rows.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("at", "piece", refs.alias("refs")))).alias("turns"),
        F.sort_array(F.collect_list(span)).alias("loss"))
    attachments = F.flatten(F.transform("turns", lambda t: t.refs))
    return turns.select(
        "conv_id", F.array_join(F.transform("turns", lambda t: t.piece), "").alias("formatted"), "loss",
        attachments.alias("attachments")).withColumn(
        "expanded_tokens", F.aggregate("attachments", F.lit(0).cast("long"), lambda n, a: n + a.tokens))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation as an array of ``role`` and ``text``, unescaped."""
    pieces = F.filter(F.split(formatted, r"<\|im_start\|>"), lambda p: p != "")

    def turn(piece):
        role = F.substring_index(piece, "\n", 1)
        body = F.substring(piece, F.length(role) + 2, F.length(piece) - F.length(role) - 2 - len(END))
        return F.struct(_unescape_role(role).alias("role"), unescape(body).alias("text"))

    return F.transform(pieces, turn)


def conversation_digests(messages: DataFrame) -> DataFrame:
    """Format ``messages`` and describe each conversation by what is read back: its turns and what is trained on."""
    rows = format_conversations(messages).select(
        "conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"), "expanded_tokens",
        F.transform("loss", lambda s: unescape(F.substring(F.col("formatted"), (s.start + 1).cast("int"),
                                                           s.length.cast("int")))).alias("trained"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return rows.withColumn("trained", F.array_join("trained", "")).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"), F.sha2("trained", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"), "expanded_tokens")
