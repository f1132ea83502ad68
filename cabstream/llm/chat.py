"""Format conversations for training, with a loss flag on every segment, and read them back.

A template declares how a turn is marked, which roles are learned from, and which role
may follow which.  Everything is a Spark SQL expression.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Template:
    """A turn reads ``begin`` role newline text ``end``.

    ``follows`` is the state machine of roles: for the start and each role, the roles that
    may come next.  A conversation may stop after the roles in ``final``.  ``control`` lists
    further strings that a tokenizer gives a meaning of their own.  Texts must not contain
    them nor the marks, so ``escape`` and a letter stand for each.  The end mark must not begin
    as it ends: after a text with that beginning, it would be found too early.
    """

    begin: str = "<|turn|>"
    end: str = "<|end|>"
    learned: tuple[str, ...] = ("assistant",)
    follows: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        "": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)})
    final: tuple[str, ...] = ("assistant",)
    control: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
    escape: str = "\\"

    def __post_init__(self) -> None:
        if any(self.end.startswith(self.end[k:]) for k in range(1, len(self.end))):
            raise ValueError(f"the end mark {self.end!r} begins as it ends")

    def codes(self) -> list[tuple[str, str]]:
        """What is replaced, in this order: the escape sign first, then every control string."""
        strings = [self.escape, self.begin, self.end, *self.control]
        return [(x, self.escape + chr(ord("a") + k)) for k, x in enumerate(strings)]


def escaped(text: Column, template: Template) -> Column:
    for plain, code in template.codes():
        text = F.replace(text, F.lit(plain), F.lit(code))
    return text


def unescaped(text: Column, template: Template) -> Column:
    for plain, code in reversed(template.codes()):
        text = F.replace(text, F.lit(code), F.lit(plain))
    return text


def format_conversations(turns: DataFrame, template: Template = Template()) -> DataFrame:
    """One row for each conversation of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``); other columns are ignored.

    Returns ``conv_id``, ``segments`` (text and whether it counts for the loss) and
    ``first_fault``, the place (from 0) of the first turn whose role may not stand there, the
    number of turns if the conversation only stops too early, and null if it is in order.
    Conversations with faults are formatted like others.

    Turns go by ``turn``, nulls first; ties by role and text.  Repeated rows are turns of their
    own.  A null text or role counts as empty.  Rows with a null conv_id form one conversation.
    A newline in a role becomes a space.
    """
    order = F.array_sort(F.collect_list(F.struct(
        F.col("turn").isNotNull().alias("known"), F.coalesce("turn", F.lit(0)).alias("turn"),
        F.translate(F.coalesce("role", F.lit("")), "\n", " ").alias("role"), F.coalesce("text", F.lit("")).alias("text"))))
    steps = F.create_map(*[x for role, after in template.follows.items() for x in (F.lit(role), F.array(*map(F.lit, after)))])

    def step(state: Column, turn: Column) -> Column:
        allowed = F.coalesce(F.array_contains(F.try_element_at(steps, state["role"]), turn["role"]), F.lit(False))
        fault = F.when(state["fault"].isNull() & ~allowed, state["at"]).otherwise(state["fault"])
        return F.struct(turn["role"].alias("role"), (state["at"] + 1).alias("at"), fault.alias("fault"))

    begin = F.struct(F.lit("").alias("role"), F.lit(0).alias("at"), F.lit(None).cast("int").alias("fault"))
    fault = F.aggregate("turns", begin, step, lambda s: F.coalesce(s["fault"], F.when(~s["role"].isin(*template.final), s["at"])))

    def segment(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    segments = F.flatten(F.transform("turns", lambda t: F.array(
        segment(F.concat(F.lit(template.begin), escaped(t["role"], template), F.lit("\n")), F.lit(False)),
        segment(escaped(t["text"], template), t["role"].isin(*template.learned)),
        segment(F.lit(template.end), F.lit(False)))))
    return turns.groupBy("conv_id").agg(order.alias("turns")).select("conv_id", segments.alias("segments"), fault.alias("first_fault"))


def read_back(formatted: Column, template: Template = Template()) -> Column:
    """The turns (role and text) that a formatted conversation was made from."""
    parts = F.split_part  # the marks cannot occur in escaped texts
    pieces = F.filter(F.split(formatted, _literal(template.end), -1), lambda p: p != "")
    bare = F.transform(pieces, lambda p: F.substring(p, F.lit(len(template.begin) + 1), F.char_length(p)))
    return F.transform(bare, lambda p: F.struct(
        unescaped(parts(p, F.lit("\n"), F.lit(1)), template).alias("role"),
        unescaped(F.substring(p, F.locate("\n", p) + 1, F.char_length(p)), template).alias("text")))


def _literal(text: str) -> str:
    return r"\Q" + text + r"\E"


def learned_text(segments: Column, template: Template = Template()) -> Column:
    """All text that counts for the loss, as it was before escaping."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescaped(s["text"], template)), "")


def conversation_digests(turns: DataFrame, template: Template = Template()) -> DataFrame:
    """Format every conversation and report what can be read back from the result."""
    done = format_conversations(turns, template).withColumn("formatted", F.array_join(F.transform("segments", lambda s: s["text"]), ""))
    back, loss = read_back(F.col("formatted"), template), learned_text(F.col("segments"), template)
    said = F.array_join(F.transform(back, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return done.select(
        "conv_id", F.size(back).cast("long").alias("n_turns"), F.sha2(said.cast("binary"), 256).alias("turns_sha256"),
        F.char_length(loss).cast("long").alias("loss_chars"), F.sha2(loss.cast("binary"), 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"), "first_fault")
