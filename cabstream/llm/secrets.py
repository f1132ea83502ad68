"""Find and mask secrets in texts: known forms, and strings too random to be words.

Everything is a Spark SQL expression, so a scan is one pass without a shuffle.
Positions count code points; a span ends before ``stop``.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Known forms: a kind, its pattern, and the least length of the pattern's last group.
ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
FORMS = [
    ("assign", ASSIGN, 6),
    ("access", r"(AKIA[A-Z0-9]{16,})", 20),
    ("hex", r"((?<![0-9a-f])[0-9a-f]{24,})", 24),
]
# Strings looked at for randomness: a character class, the pattern of its strings, the
# characters it counts, and the entropy in bits that a window of 20 must exceed.
WINDOW = 20
PIECE = 256
DIGITS, SMALL, CAPITALS = "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
CLASSES = [
    ("hexadecimal", r"(?<![A-Za-z0-9+/_=-])[0-9A-F]{20,}(?![A-Za-z0-9+/_=-])", DIGITS + "ABCDEF", 3.0),
    ("mixed", r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*+[0-9])(?=[a-z0-9+/_=-]*+[A-Z])(?=[A-Z0-9+/_=-]*+[a-z])[A-Za-z0-9+/_=-]{20,}", DIGITS + SMALL + CAPITALS + "+/_=-", 3.7),
]
# The same for strings of one case, which may also stand after a name and "=", "-" or "_".
ONE_CASE = [
    ("small", r"(?<![A-Za-z0-9+/])(?=[a-z]*[0-9])(?=[0-9a-f]*[g-z])[a-z0-9]{20,}(?![A-Za-z0-9+/])", DIGITS + SMALL, 3.5),
    ("capital", r"(?<![A-Za-z0-9+/])(?=[A-Z]*[0-9])(?=[0-9A-F]*[G-Z])[A-Z0-9]{20,}(?![A-Za-z0-9+/])", DIGITS + CAPITALS, 3.5),
]
# Part of a path that looks like words and numbers.
WORDY = r"(?:[-_=+]|(?>[A-Z]++[a-z]{2,}+|[a-z]{3,}+|[A-Z]{2,}+(?![0-9])|[A-Za-z]?[0-9]++(?![A-Za-z])|[A-Za-z][a-z]?(?![A-Za-z0-9])))*+"
# Random-looking strings that are no secrets: paths and addresses, of which one short part may be
# anything, integrity digests that pages publish, names put together from words, in which a small
# letter follows every capital, and words of one case with a number before or after them.
ALLOWED = [rf"^(?=/?[^/]+/[^/]+/)(?:{WORDY}/)*+(?:[^/]{{1,12}}(?:/|$))?(?:{WORDY}/)*+{WORDY}$", r"^sha(256|384|512)-",
           r"^(?=.*[A-Z].*[a-z])(?!.*[A-Z](?![a-z]))[A-Za-z0-9_-]+$", r"^([a-z]+[0-9]+|[0-9]+[a-z]+|[A-Z]+[0-9]+|[0-9]+[A-Z]+)$"]


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value worked out once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _pieces(items: Column) -> Column:
    """An array in pieces of ``PIECE``.  Gathering results piece by piece copies each of them a bounded number of times."""
    return _bound(items, lambda x: F.transform(
        F.sequence(F.lit(0), F.floor((F.size(x) - 1) / PIECE).cast("int")), lambda k: F.slice(x, k * PIECE + 1, F.lit(PIECE))))


def _matches(text: Column, kind: str, pattern: str, group: int = 0) -> Column:
    """All matches in order, each with its kind, start, stop and the value of ``group``."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    # what stands before each match; the lengths of gaps and matches add up to positions
    parts = F.arrays_zip(F.transform(F.split(text, pattern, -1), F.char_length).alias("gap"), F.transform(found, F.char_length).alias("size"), values.alias("value"))
    start = F.lit(0).cast("long")
    empty = F.array().cast("array<struct<kind:string,start:long,stop:long,value:string>>")

    def step(done: Column, part: Column) -> Column:
        begin = done["at"] + part["gap"]
        span = F.struct(F.lit(kind).alias("kind"), begin.alias("start"), (begin + part["size"]).alias("stop"), part["value"].alias("value"))
        return F.struct((begin + part["size"]).alias("at"), F.concat(done["spans"], F.array(span)).alias("spans"))

    def piece(done: Column, some: Column) -> Column:
        more = F.aggregate(some, F.struct(done["at"].alias("at"), empty.alias("spans")), step)
        return _bound(more, lambda x: F.struct(x["at"].alias("at"), F.concat(done["spans"], F.array(x["spans"])).alias("spans")))

    begin = F.struct(start.alias("at"), F.array().cast("array<array<struct<kind:string,start:long,stop:long,value:string>>>").alias("spans"))
    # the last part is what follows the last match
    some = F.aggregate(_pieces(F.slice(parts, F.lit(1), F.size(found))), begin, piece, lambda done: F.flatten(done["spans"]))
    return F.when(F.rlike(text, F.lit(pattern)), some).otherwise(empty)


def peak_entropy(value: Column, alphabet: str, window: int = WINDOW) -> Column:
    """The greatest Shannon entropy, in bits, of any ``window`` neighbouring characters.

    The window keeps a count for each character.  A step raises the count of the character
    that enters and lowers that of the one that leaves, and corrects the sum of c log c by
    those two terms alone.
    """
    codes = F.transform(F.split(value, ""), lambda c: F.instr(F.lit(alphabet), c))

    def weight(count: Column) -> Column:
        return F.when(count > 1, count * F.log2(count)).otherwise(0.0)

    def step(state: Column, i: Column) -> Column:
        enters, leaves = F.get(state["codes"], i), F.when(i >= window, F.get(state["codes"], i - window)).otherwise(-1)
        more, fewer = F.get(state["counts"], enters), F.coalesce(F.get(state["counts"], F.when(leaves >= 0, leaves)), F.lit(0))
        change = F.when(enters == leaves, 0.0).otherwise(weight(more + 1) - weight(more) + weight(fewer - 1) - weight(fewer))
        counts = F.transform(state["counts"], lambda c, k: c + (k == enters).cast("int") - (k == leaves).cast("int"))
        least = F.when(i >= window - 1, F.least(state["least"], state["total"] + change)).otherwise(state["least"])
        return F.struct(state["codes"].alias("codes"), counts.alias("counts"), (state["total"] + change).alias("total"), least.alias("least"))

    begin = F.struct(codes.alias("codes"), F.array_repeat(F.lit(0), len(alphabet) + 1).alias("counts"), F.lit(0.0).alias("total"), F.lit(math.inf).alias("least"))
    return F.aggregate(F.sequence(F.lit(0), F.char_length(value) - 1), begin, step, lambda state: math.log2(window) - state["least"] / window)


def find_secrets(docs: DataFrame, allowed: list[str] | None = None, column: str = "secrets") -> DataFrame:
    """Add ``column``: spans (kind, start, stop) by start, then kind in the order of ``FORMS``.

    Known forms always count.  Other strings count, as kind ``random``, if the entropy of
    some window exceeds what their character class allows, unless they match one of
    ``allowed`` (patterns, ``ALLOWED`` by default) or touch a known form.

    A null text counts as empty and has no secrets.  All rows and columns are kept, but for an
    earlier one called ``column``.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    allow = "|".join(f"(?:{x})" for x in (ALLOWED if allowed is None else allowed))

    def form(kind: str, pattern: str, least: int) -> Column:
        return F.filter(_matches(text, kind, pattern, 1), lambda s: F.char_length(s["value"]) >= least)

    def high(pattern: str, alphabet: str, most: float) -> Column:
        spans = _matches(text, "random", pattern)
        spans = F.filter(spans, lambda s: ~F.rlike(s["value"], F.lit(allow))) if allow else spans
        return F.filter(spans, lambda s: peak_entropy(s["value"], alphabet) > most)

    known = F.concat(*[form(*x) for x in FORMS])
    strange, one_case = (F.concat(*[high(*x[1:]) for x in classes]) for classes in (CLASSES, ONE_CASE))
    rank = {kind: k for k, (kind, _, _) in enumerate(FORMS)} | {"random": len(FORMS)}

    def ordered(spans: Column) -> Column:
        place = F.create_map(*[F.lit(x) for pair in rank.items() for x in pair])
        keyed = F.transform(spans, lambda s: F.struct(s["start"], place[s["kind"]].alias("rank"), s["stop"], s["kind"]))
        return F.transform(F.array_sort(keyed), lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["stop"].alias("stop")))

    # the spans pass through a generator, so that later uses do not repeat the scan
    scanned = docs.drop(column).select("*", F.explode(F.array(F.struct(known.alias("known"), strange.alias("strange"), one_case.alias("one_case")))).alias(column))
    spans = F.col(column)

    def apart(some: Column, others: Column) -> Column:
        return F.filter(some, lambda s: ~F.exists(others, lambda k: (k["start"] < s["stop"]) & (s["start"] < k["stop"])))

    fresh = F.concat(apart(spans["strange"], spans["known"]), apart(apart(spans["one_case"], spans["strange"]), spans["known"]))
    return scanned.withColumn(column, ordered(F.concat(spans["known"], fresh)))


def mask_secrets(docs: DataFrame, mask: str = "<SECRET>") -> DataFrame:
    """Documents with every secret in their text replaced by ``mask``; ``n_chars`` follows the text if it is there."""
    text, spans = F.col("text"), "found secrets"

    def piece(done: Column, some: Column) -> Column:
        """Append the text from the last span of the pieces before to the last of this one."""
        base = done["at"]
        stop = F.greatest(base, F.array_max(F.transform(some, lambda s: s["stop"])))

        def step(local: Column) -> Callable[[Column, Column], Column]:
            def add(so_far: Column, span: Column) -> Column:
                at, start = so_far["at"], span["start"] - base
                gap = F.substring(local, (at + 1).cast("int"), F.greatest(start - at, F.lit(0)).cast("int"))
                return F.struct(F.greatest(at, span["stop"] - base).alias("at"), F.concat(so_far["text"], F.when(start >= at, F.concat(gap, F.lit(mask))).otherwise("")).alias("text"))

            return add

        begin = F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("text"))
        clean = _bound(F.substring(text, (base + 1).cast("int"), (stop - base).cast("int")), lambda local: F.aggregate(some, begin, step(local), lambda x: x["text"]))
        return F.struct(stop.alias("at"), F.concat(done["texts"], F.array(clean)).alias("texts"))

    begin = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<string>").alias("texts"))
    clean = F.aggregate(_pieces(F.col(spans)), begin, piece,
                        lambda done: F.concat(F.array_join(done["texts"], ""), F.substring(text, (done["at"] + 1).cast("int"), F.char_length(text))))
    masked = find_secrets(docs, column=spans).withColumn("text", F.when(F.size(spans) > 0, clean).otherwise(text))
    if "n_chars" in docs.columns:
        masked = masked.withColumn("n_chars", F.when(F.size(spans) > 0, F.char_length("text").cast("long")).otherwise(F.col("n_chars")))
    return masked.select(docs.columns)
