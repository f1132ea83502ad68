"""Find benchmark questions in documents, also with other numbers, names and units.

Both sides are turned into templates: a number, a name and a unit after a number each
become a placeholder.  Windows of template words are hash-joined, and so are windows of the
actual words, which find copies in any case.  Matches of a document and an item along one
alignment count together, and what fills the placeholders must agree: a value of the item
always stands for the same value of the document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabstream.llm.repeats import anchored_runs
from cabstream.llm.texts import blocks, double, longs, lowered, pair_name, settle, word_names, words

# A window has 8 words.  Only anchors are looked up: any 13 words in a row hold one, the same wherever they stand.
WINDOW, SEEN = 8, 13
# Placeholders up to this far around a window are compared too, so that those at an item's ends are.
REACH = SEEN - WINDOW
PLACE_BITS = 5
# A template window needs so many words that aren't placeholders, and a leak this share of its item's windows.
PLAIN_WORDS, SHARE = 4, 0.5
# Item windows up to this number are sent to every executor (about 50 MB); more are joined by a shuffle.
BROADCAST_WINDOWS = 1_000_000
# Document windows are dropped early if no item window has the same last bits in its name.
NAME_BITS = 22
TEMPLATE, ACTUAL, WHOLE = range(3)
UNITS = ("% $ € £ mm cm m km in ft yd mi inch inches foot feet yard yards mile miles meter meters metre metres mg g kg lb lbs oz gram grams kilogram kilograms "
         "pound pounds ounce ounces ml l liter liters litre litres gallon gallons s sec second seconds min minute minutes h hr hour hours day days week weeks "
         "month months year years cent cents dollar dollars euro euros percent degrees mph kmh")
NUMBER, NAME, UNIT = (np.uint64(x) for x in (1, 2, 3))


def _table(characters: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(characters)] = True
    return table


DIGIT, NUMERIC, SMALL = _table(b"0123456789"), _table(b"0123456789.,:/+-"), _table(bytes(range(97, 123)))
OUTER = _table(b"\"'()[]{}<>.,;:!?*_`")


def _name_list(text: str) -> np.ndarray:
    data = np.frombuffer(text.encode(), np.uint8)
    start, stop, _ = words(data, np.array([0, len(data)]))
    return np.sort(word_names(data, start, stop))


UNIT_NAMES = _name_list(UNITS)


def templates(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The template word and the actual word at each place, and the first word of each text.

    Case and outer punctuation do not count.  A capital makes a name wherever the word stands, since names
    begin sentences too; other first words then are placeholders as well.  Neighbours that are all in capitals
    are ordinary words.
    """
    start, stop, first = words(data, bounds)
    if not len(start):
        return np.zeros(0, np.uint64), np.zeros(0, np.uint64), first
    for _ in range(3):
        start = start + (OUTER[data[start]] & (stop - start > 1))
        stop = stop - (OUTER[data[stop - 1]] & (stop - start > 1))
    low = lowered(data)
    capital = low != data
    actual = word_names(low, start, stop)
    digits, numeric, capitals, small = (np.append(0, np.cumsum(x)) for x in (DIGIT[data], NUMERIC[data], capital, SMALL[data]))
    number = (digits[stop] > digits[start]) & (numeric[stop] - numeric[start] == stop - start)
    after = np.flatnonzero(number[:-1]) + 1
    unit = after[UNIT_NAMES[np.minimum(np.searchsorted(UNIT_NAMES, actual[after]), len(UNIT_NAMES) - 1)] == actual[after]]
    spelled = np.flatnonzero(~number)
    loud = (capitals[stop] > capitals[start])[spelled] & (small[stop] == small[start])[spelled]
    text = np.searchsorted(first, spelled, "right")
    both = np.flatnonzero(loud[1:] & loud[:-1] & (text[1:] == text[:-1]))
    name = capital[start] | (data[start] >= 0xC3) & capital[np.minimum(start + 1, stop - 1)]
    name[spelled[both]] = name[spelled[both + 1]] = False
    template = np.where(number, NUMBER, np.where(name, NAME, actual))
    template[unit] = UNIT
    return template, actual, first


def _anchors(template: np.ndarray, actual: np.ndarray, first: np.ndarray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Anchored windows of template words and of actual words: kind, size, first words and names."""
    for kind, symbols in ((TEMPLATE, template), (ACTUAL, actual)):
        names = pair_name(double(symbols, 1, WINDOW), np.uint64(kind))
        at = np.unique(anchored_runs(names, first, WINDOW, SEEN)[3])
        if kind == TEMPLATE:
            at = at[(template < 4)[at[:, None] + np.arange(WINDOW)].sum(1) <= WINDOW - PLAIN_WORDS]
        yield kind, WINDOW, at, names[at]


def _windows(sizes: list[int], wanted: np.ndarray | None = None):
    """For ``mapInArrow``: windows of each text, their number in it, and what fills the placeholders in and near them.

    A filling is a word's name, whose last bits tell its place.  Items (no ``wanted``) of one of
    ``sizes`` are a window as a whole.  Documents have each different window of these sizes once.
    """
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for docs, data, bounds in blocks(batches):
            template, actual, first = templates(data, bounds)
            parts, names = list(_anchors(template, actual, first)), actual
            for size in range(1, max(sizes, default=0) + 1):
                names = pair_name(names[:-1], actual[size - 1:]) if size > 1 else names
                if size not in sizes:
                    continue
                if wanted is None:
                    at = first[:-1][np.diff(first) == size]
                else:
                    at = np.flatnonzero(wanted[pair_name(names, np.uint64(WHOLE + size)) & np.uint64(len(wanted) - 1)])
                    text = np.searchsorted(first, at, "right") - 1
                    at, text = (x[at + size <= first[text + 1]] for x in (at, text))
                    at = at[np.unique(pair_name(names[at], text.astype(np.uint64)), return_index=True)[1]]
                parts.append((WHOLE, size, at, pair_name(names[at], np.uint64(WHOLE + size))))
            for kind, size, at, names_at in parts:
                text = np.searchsorted(first, at, "right") - 1
                windows = np.bincount(text, minlength=len(first))[text]
                if wanted is not None:
                    met = wanted[names_at & np.uint64(len(wanted) - 1)]
                    at, names_at, text, windows = at[met], names_at[met], text[met], windows[met]
                if not len(at):
                    continue
                near = at[:, None] + np.arange(-REACH, WINDOW + REACH)
                inside = (near >= first[text][:, None]) & (near < first[text + 1][:, None])
                window, place = np.nonzero(inside & (np.append(template, NUMBER)[np.clip(near, 0, len(template))] < 4))
                fills = actual[near[window, place]] >> np.uint64(PLACE_BITS) << np.uint64(PLACE_BITS) | place.astype(np.uint64)
                yield pa.RecordBatch.from_pydict({
                    "id": docs.column("id").take(pa.array(text)), "kind": pa.array(np.full(len(at), kind)), "size": pa.array(np.full(len(at), size)),
                    "windows": pa.array(windows), "place": pa.array(at - first[text]), "name": longs(names_at),
                    "fills": pa.ListArray.from_arrays(pa.array(np.searchsorted(window, np.arange(len(at) + 1)).astype(np.int32)), longs(fills))})
    return rows


def find_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Pairs of documents and benchmark items they contain: ``doc_id``, ``item_id``, ``first_word``, ``n_words`` and ``exact``.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``; other columns are
    ignored.  A document leaks an item if at least half of the item's windows stand in it in the
    same places, with consistently filled placeholders.  ``exact`` tells whether the
    fillings are the item's own.  An item of fewer than 13 words leaks where all its words stand
    in a row, so very short items match many documents.  Null texts are empty; repeated rows
    give each pair once.
    """
    schema = "id long, kind long, size long, windows long, place long, name long, fills array<long>"
    asked = settle(items.select(F.col("item_id").cast("long").alias("id"), F.col("text").cast("string")).mapInArrow(_windows(list(range(1, SEEN))), schema))
    asked = asked.select(F.col("id").alias("item_id"), "kind", "size", "windows", F.col("place").alias("item_place"), "name", F.col("fills").alias("item_fills")).distinct()
    wanted = np.zeros(1 << NAME_BITS, bool)
    wanted[asked.select(F.col("name").bitwiseAND(len(wanted) - 1).alias("bits")).distinct().toArrow().column(0).to_numpy()] = True
    sizes = [row["size"] for row in asked.where(F.col("kind") == WHOLE).select("size").distinct().collect()]
    told = docs.select(F.col("doc_id").cast("long").alias("id"), F.col("text").cast("string")).mapInArrow(_windows(sizes, wanted), schema).drop("kind", "size", "windows")
    hits = told.join(F.broadcast(asked) if asked.count() <= BROADCAST_WINDOWS else asked, "name")

    line = ["id", "item_id", "kind", "size", "windows", (F.col("place") - F.col("item_place")).alias("shift")]

    def value(fill: Column) -> Column:
        return F.shiftright(fill, PLACE_BITS)

    def same_place(fill: Column) -> Column:
        return F.filter("fills", lambda other: other.bitwiseAND((1 << PLACE_BITS) - 1) == fill.bitwiseAND((1 << PLACE_BITS) - 1))

    pairs = F.flatten(F.transform("item_fills", lambda one: F.transform(same_place(one), lambda other: F.struct(value(one).alias("item"), value(other).alias("doc")))))
    hits = hits.select(*line, "place", pairs.alias("pairs"))
    pairs = F.array_distinct(F.flatten(F.collect_set("pairs")))
    found = hits.groupBy("id", "item_id", "kind", "size", "windows", "shift").agg(F.count_distinct("place").alias("met"), F.min("place").alias("first_word"), (F.max("place") + F.col("size")).alias("stop"), pairs.alias("pairs"))
    agree = F.size(F.array_distinct(F.transform("pairs", lambda p: p["item"]))) == F.size("pairs")
    return (found.where((F.col("met") >= SHARE * F.col("windows")) & agree)
            .groupBy(F.col("id").alias("doc_id"), "item_id")
            .agg(F.min("first_word").alias("first_word"), F.max(F.col("stop") - F.col("first_word")).alias("n_words"), F.max(F.forall("pairs", lambda p: p["item"] == p["doc"])).alias("exact")))


def drop_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that contain no benchmark item.  Rows without a doc_id go."""
    return docs.where("doc_id is not null").join(find_leaks(docs, items).select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)
