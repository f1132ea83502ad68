"""Finding every repeated string of a fixed length without a row for every position.

Strings are sequences of symbols (bytes or words).  A *gram* is a short string
with a 64-bit name.  Every window of ``length`` symbols holds the same least gram,
its anchor, wherever it occurs, so equal windows always meet at equal anchors.
Neighbouring windows with one anchor form a *run*: a few dozen windows in one row.

- Runs with equal names repeat as a whole.
- Two different runs with the same anchor gram may still share some windows.  Only
  these runs are opened: each of their windows gets a row of its own.

A text that repeats a short pattern has a new anchor at every repetition.  Such
neighbouring runs have equal names and are taken together, so that a long row of
dashes costs no more than other text.

A span is packed into one long, ``start << 31 | size``, which also sorts by start.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

from cabstream.llm.texts import blocks, longs, pair_name

SIZE_BITS = 31
PLACE = np.uint64((1 << 31) - 1)
# Gives the names of all grams of a block and the bounds of its texts, counted in symbols.
Reader = Callable[[np.ndarray, np.ndarray, int], tuple[np.ndarray, np.ndarray]]


def gram_size(length: int) -> int:
    """The power of two at or below a third of the string length."""
    return 1 << max(3, (length // 3).bit_length() - 1)


def string_names(grams: np.ndarray, gram: int, at: np.ndarray, length: int) -> np.ndarray:
    """Names of the strings of ``length`` symbols at ``at``, from the names of their overlapping halves."""
    if length == gram:
        return grams[at]
    half = gram
    while half * 2 < length:
        half *= 2
    return pair_name(string_names(grams, gram, at, half), string_names(grams, gram, at + (length - half), half))


def anchored_runs(grams: np.ndarray, bounds: np.ndarray, gram: int, length: int):
    """Text, first window, last window and anchor of every run."""
    reach = length - gram + 1
    if len(grams) < reach:
        return (np.zeros(0, np.int64),) * 4
    least = (grams & ~PLACE) | np.arange(len(grams), dtype=np.uint64)
    step = 1
    while step * 2 <= reach:
        least = np.minimum(least[:-step], least[step:])
        step *= 2
    if step < reach:
        least = np.minimum(least[:step - reach], least[reach - step:])
    anchor = (least & PLACE).astype(np.int64)
    turn = np.ones(len(anchor), bool)
    np.not_equal(anchor[1:], anchor[:-1], out=turn[1:])
    turn[bounds[bounds < len(anchor)]] = True
    first = np.flatnonzero(turn)
    text = np.searchsorted(bounds, first, "right") - 1
    last = np.minimum(np.append(first[1:], len(anchor)) - 1, bounds[text + 1] - length)
    whole = last >= first
    return text[whole], first[whole], last[whole], anchor[first[whole]]


def run_rows(read: Reader, length: int, linked: bool = False):
    """For ``mapInArrow``: a row for each run, or for each chain of neighbouring runs with one name.

    If ``linked``, a chain is one row with all its span and its neighbours' names.
    Otherwise its first run is a row like any other and the rest of it a second row,
    marked ``again`` and with a bucket of its own: it repeats what stands before it.
    """
    gram = gram_size(length)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for docs, data, bounds in blocks(batches):
            grams, bounds = read(data, bounds, gram)
            text, first, last, anchor = anchored_runs(grams, bounds, gram, length)
            if not len(text):
                continue
            name = pair_name(pair_name(string_names(grams, gram, first, length), string_names(grams, gram, last, length)), (last - first).astype(np.uint64))
            head = np.append(True, (name[1:] != name[:-1]) | (text[1:] != text[:-1]))
            begin = np.flatnonzero(head)
            end = np.append(begin[1:], len(head)) - 1
            bucket = grams[anchor]
            if linked:
                stop, windows = last[end], (last - first + 1)[begin]
                text, first, name, bucket = text[begin], first[begin], name[begin], bucket[begin]
                same = text[1:] == text[:-1]
                more = {"before": longs(np.append(np.uint64(0), np.where(same, name[:-1], np.uint64(0)))),
                        "after": longs(np.append(np.where(same, name[1:], np.uint64(0)), np.uint64(0))), "windows": pa.array(windows)}
            else:
                begin, rest, end = np.append(begin, begin[end > begin] + 1), end > begin, end
                stop = np.append(last[begin[:len(rest)]], last[end[rest]])
                again = np.arange(len(begin)) >= len(rest)
                text, first, name = text[begin], first[begin], name[begin]
                bucket = np.where(again, pair_name(name, first.astype(np.uint64)), bucket[begin])
                more = {"again": pa.array(again)}
            span = ((first - bounds[text]) << SIZE_BITS) | (stop - first + length)
            yield pa.RecordBatch.from_pydict({"doc_id": docs.column("doc_id").take(pa.array(text)), "bucket": longs(bucket), "name": longs(name), "span": pa.array(span)} | more)

    return rows


def flat_lists(column: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """The row of each list element, and the elements."""
    sizes = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
    return np.repeat(np.arange(len(sizes)), sizes), column.flatten()


def window_rows(read: Reader, length: int):
    """For ``mapInArrow``: a row for each window of the chains of runs listed in ``runs`` (span and windows of a run).

    A window that recurs in every run of its chain is one row, whose span covers them all.
    """
    gram = gram_size(length)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for docs, data, bounds in blocks(batches):
            text, runs = flat_lists(docs.column("runs"))
            if not len(text):
                continue
            grams, bounds = read(data, bounds, gram)
            span, count = (runs.field(x).to_numpy(zero_copy_only=False).astype(np.int64) for x in ("span", "windows"))
            start, size = span >> SIZE_BITS, span & ((1 << SIZE_BITS) - 1)
            fits = bounds[text] + start + size <= bounds[text + 1]
            text, start, size, count = text[fits], start[fits], size[fits], count[fits]
            at = np.repeat(start - np.append(0, np.cumsum(count))[:len(count)], count) + np.arange(count.sum())
            text, size = np.repeat(text, count), np.repeat(size - count + 1, count)
            name = string_names(grams, gram, at + bounds[text], length)
            yield pa.RecordBatch.from_pydict({"doc_id": docs.column("doc_id").take(pa.array(text)), "name": longs(name), "span": pa.array((at << SIZE_BITS) | size)})

    return rows


def covered(column: pa.Array, bounds: np.ndarray) -> np.ndarray:
    """Which symbols of a block lie in a span of their text's list (spans end with the text)."""
    text, span = flat_lists(column)
    span = span.to_numpy(zero_copy_only=False).astype(np.int64)
    change = np.zeros(bounds[-1] + 1, np.int64)
    if len(span):
        start = np.minimum(bounds[text] + (span >> SIZE_BITS), bounds[text + 1])
        stop = np.minimum(start + (span & ((1 << SIZE_BITS) - 1)), bounds[text + 1])
        change += np.bincount(start, minlength=len(change)) - np.bincount(stop, minlength=len(change))
    return np.cumsum(change[:-1]) > 0


def removed_runs(gone: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The maximal removed runs of each text, as (start, stop) counted from its beginning."""
    if not len(gone):
        start = stop = np.zeros(0, np.int64)
    else:
        begin, end = gone.copy(), gone.copy()
        begin[1:] &= ~gone[:-1]
        end[:-1] &= ~gone[1:]
        inner = bounds[:-1][np.diff(bounds) > 0]
        begin[inner] = gone[inner]
        inner = bounds[1:][np.diff(bounds) > 0] - 1
        end[inner] = gone[inner]
        start, stop = np.flatnonzero(begin), np.flatnonzero(end) + 1
    base = bounds[np.searchsorted(bounds, start, "right") - 1]
    runs = pa.StructArray.from_arrays([pa.array(start - base), pa.array(stop - base)], ["start", "stop"])
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(start, bounds).astype(np.int32)), runs)
