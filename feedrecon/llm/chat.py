"""Format conversations for training, with a loss flag on every segment of text.

A template declares what marks a turn, which roles may follow each other and whose
texts are learned. A finite-state machine walks the turns by those rules and names
the first turn out of order. Control strings inside texts are escaped, so the
formatted text always reads back into the turns it came from.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Template:
    """How a turn is written, and which turn may follow which.

    ``opening``, the role, ``heading``, the text and ``closing`` make a turn. The
    markers must start with ``<|``: the escape keeps that out of texts.
    """

    opening: str = "<|im_start|>"
    heading: str = "\n"
    closing: str = "<|im_end|>\n"
    learned: tuple[str, ...] = ("assistant",)
    follows: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        "": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)})
    final: tuple[str, ...] = ("assistant",)


CHAT = Template()


def escape(text: Column) -> Column:
    r"""Put one more backslash into every ``<|``, ``<\|``, ``<\\|`` and so on."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def _escape_role(role: Column) -> Column:
    """A role in one line."""
    return F.replace(F.replace(escape(role), F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A"))


def _unescape_role(role: Column) -> Column:
    return unescape(F.replace(F.replace(role, F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%")))


def out_of_order(turns: Column, template: Template = CHAT) -> Column:
    """Place (from 0) of the first turn that may not stand there, or of the missing next one; null if none."""
    allowed = F.create_map(*(F.lit(x) for pair in template.follows.items() for x in (pair[0], list(pair[1]))))

    def step(state: Column, turn: Column) -> Column:
        fits = F.coalesce(F.array_contains(F.try_element_at(allowed, state["role"]), turn["role"]), F.lit(False))
        return F.struct(turn["role"].alias("role"), (state["at"] + 1).alias("at"),
                        F.coalesce(state["wrong"], F.when(~fits, state["at"])).alias("wrong"))

    start = F.struct(F.lit("").alias("role"), F.lit(0).alias("at"), F.lit(None).cast("int").alias("wrong"))
    return F.aggregate(turns, start, step, lambda s: F.coalesce(
        s["wrong"], F.when(~s["role"].isin(*template.final), s["at"])))


def format_conversations(turns: DataFrame, template: Template = CHAT) -> DataFrame:
    """Per conversation: conv_id, segments (text, loss), and out_of_order.

    ``turns`` has conv_id, turn, role and text in rows of any order. They stand by
    turn (null first), then by role and text, so repeated rows and turn numbers have
    one order; every row is written. A null role or text is empty. Turns out of order
    are written too: ``out_of_order`` lets the caller decide. Other columns are not read.
    """
    row = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    whole = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(row)).alias("turns"))

    def segments(t: Column) -> Column:
        part = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
        head = F.concat(F.lit(template.opening), _escape_role(t["role"]), F.lit(template.heading))
        return F.array(part(head, F.lit(False)), part(escape(t["text"]), t["role"].isin(*template.learned)),
                       part(F.lit(template.closing), F.lit(False)))

    return whole.select("conv_id", F.flatten(F.transform("turns", segments)).alias("segments"),
                        out_of_order(F.col("turns"), template).alias("out_of_order"))


def formatted_text(segments: Column) -> Column:
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def read_turns(text: Column, template: Template = CHAT) -> Column:
    """array<struct<role,text>>: the turns of a formatted text."""
    # Between two openings stands one turn; no text or role holds an opening.
    quoted = lambda s: "\\Q" + s + "\\E"
    turns = F.slice(F.split(text, quoted(template.opening), -1), 2, 1 << 30)
    # The role ends at the first heading.
    return F.transform(turns, lambda t: F.struct(
        _unescape_role(F.split(t, quoted(template.heading), 2)[0]).alias("role"),
        unescape(F.left(F.split(t, quoted(template.heading), 2)[1],
                        F.length(F.split(t, quoted(template.heading), 2)[1]) - len(template.closing))).alias("text")))


def learned_text(segments: Column) -> Column:
    """All text under the loss mask, as it was before it was escaped."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")


def chat_report(turns: DataFrame) -> DataFrame:
    """Format ``turns`` and return what the formatted conversations hold: digests of turns and of learned text."""
    made = format_conversations(turns).withColumn("formatted", formatted_text(F.col("segments"))).withColumn(
        "learned", learned_text(F.col("segments"))).withColumn("read", read_turns(F.col("formatted")))
    told = F.array_join(F.transform("read", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return made.select(
        "conv_id", F.size("read").cast("long").alias("n_turns"), F.sha2(told, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"), "out_of_order")
