"""Write conversations as training text with a loss mask, and read them back.

A template says how each role's turn is marked and whether a model is trained
on it.  The markers are control strings; where a text happens to hold one, a
backslash is put after its first character, so markers in the output are
always real turn bounds and the original text can be restored.

Turn order is checked by a finite-state machine whose states are roles.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """Markers by role, the roles trained on, and which role may follow which.

    Roles without a marker of their own are written as ``[ROLE=name] ``.
    ``follows`` lists the roles allowed after each role; ``start`` opens a
    conversation.  ``ends`` are roles a complete conversation can end with.
    """

    markers: dict[str, str] = field(default_factory=lambda: {
        "system": "[SYS] ", "user": "[INST] ", "assistant": "[/INST] "})
    trained: tuple[str, ...] = ("assistant",)
    follows: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        "start": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)})
    ends: tuple[str, ...] = ("assistant",)

    end_of_turn = "</s>"
    #: A control string, with the backslashes that escaping has put into it.
    control = r"([<\[])(\\*)(/s>|/?INST\]|SYS\]|ROLE=)"


def escape(text: Column, template: ChatTemplate) -> Column:
    return F.regexp_replace(text, template.control, r"$1\\$2$3")


def unescape(text: Column, template: ChatTemplate) -> Column:
    return F.regexp_replace(text, template.control.replace(r"(\\*)", r"\\(\\*)"), "$1$2$3")


def _sql_map(pairs: dict) -> Column:
    return F.create_map(*[F.lit(x) for pair in pairs.items() for x in pair])


def format_conversations(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """One row per conversation: its segments, and whether its turns are in order.

    ``turns`` has ``conv_id, turn, role, text``.  Returns ``conv_id, segments,
    order_ok``; ``segments`` is an array of (text, loss) that joined gives the
    training text.  Turns are sorted by ``turn``, null first, then by role and
    text, so repeated rows and ties have one fixed order and all are kept.  Null roles and
    texts count as empty.  Conversations out of order are formatted too; filter
    on ``order_ok`` to leave them out.  An empty table gives an empty result.
    """
    marker = F.coalesce(F.element_at(_sql_map(template.markers), F.col("role")),
                        F.concat(F.lit("[ROLE="), F.url_encode("role"), F.lit("] ")))
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                        F.coalesce("text", F.lit("")).alias("text"))
    grouped = rows.select("conv_id", F.struct(
        "turn", "role", escape(F.col("text"), template).alias("text"), marker.alias("marker")).alias("t")).groupBy(
        "conv_id").agg(F.array_sort(F.collect_list("t")).alias("turns"))
    allowed = F.array(*[F.lit(f"{a}\n{b}") for a, after in template.follows.items() for b in after])
    state = F.aggregate(F.transform("turns", lambda t: t["role"]), F.lit("start"), lambda was, role: F.when(
        F.array_contains(allowed, F.concat(was, F.lit("\n"), role)), role).otherwise(F.lit("out of order")))
    segments = F.flatten(F.transform("turns", lambda t: F.array(
        F.struct(t["marker"].alias("text"), F.lit(False).alias("loss")),
        F.struct(t["text"].alias("text"), t["role"].isin(*template.trained).alias("loss")),
        F.struct(F.lit(template.end_of_turn).alias("text"), F.lit(False).alias("loss")))))
    return grouped.select("conv_id", segments.alias("segments"), state.isin(*template.ends).alias("order_ok"))


def formatted_text(segments: Column) -> Column:
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def trained_text(segments: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """The original text under the loss mask, one segment after the other."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]),
                                    lambda s: unescape(s["text"], template)), "")


def read_turns(text: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """Parse a formatted conversation back into an array of (role, text)."""
    role_of = _sql_map({marker: role for role, marker in template.markers.items()})
    marker = r"^(\[(?:/?INST|SYS|ROLE=[^\]]*)\] )"
    pieces = F.slice(F.split(text, template.end_of_turn), F.lit(1), F.size(F.split(text, template.end_of_turn)) - 1)
    return F.transform(pieces, lambda p: F.struct(
        F.coalesce(F.element_at(role_of, F.regexp_extract(p, marker, 1)),
                   F.url_decode(F.regexp_extract(p, r"^\[ROLE=([^\]]*)\]", 1))).alias("role"),
        unescape(F.regexp_replace(p, marker, ""), template).alias("text")))


def conversation_digests(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Format conversations, read the output back and fingerprint what it says.

    Comparing these digests with those of the source shows that formatting lost
    nothing and that the loss mask covers just the trained turns.
    """
    out = format_conversations(turns, template).withColumn("formatted", formatted_text(F.col("segments")))
    out = out.select("conv_id", "order_ok", "formatted", trained_text(F.col("segments"), template).alias("trained"),
                     read_turns(F.col("formatted"), template).alias("turns"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(
        t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return out.select(
        "conv_id", F.size("turns").cast("bigint").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length("trained").cast("bigint").alias("loss_chars"), F.sha2("trained", 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"), "order_ok")
