"""Texts as flat byte arrays, so that numpy works on many documents at once.

The operators that run Python read Arrow batches in blocks of about half a
megabyte: one array holds the bytes of all texts of a block, ``bounds`` the place
where each begins.  Memory then depends on the block, or on the longest single
text, and never on the partition.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabstream.session import checkpoint_root

BLOCK_BYTES = 1 << 19
BLOCK_TEXTS = 1 << 12
# Words are maximal runs of other bytes than these (space, tab to carriage return).
GAPS = np.zeros(256, bool)
GAPS[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
WORD = r"[^\x20\x09-\x0D]+"
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

# Small letters of the characters that take two bytes (Latin with accents, Greek, Cyrillic).
LOWER_TWO = np.array([ord(low) if len(low := chr(c).lower()) == 1 and 0x80 <= ord(low) < 0x800 else c for c in range(0x800)])


def lowered(data: np.ndarray) -> np.ndarray:
    """UTF-8 text in small letters, byte for byte as long as before."""
    low = LOWER[data]
    lead = np.flatnonzero((data >= 0xC3) & (data < 0xE0))
    code = LOWER_TWO[(data[lead] & 0x1F).astype(np.int64) << 6 | data[lead + 1] & 0x3F]
    low[lead], low[lead + 1] = 0xC0 | code >> 6, 0x80 | code & 0x3F
    return low


def settle(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the cluster's shared checkpoint folder and read it from there.

    Later steps then neither repeat the work nor depend on shuffle files of
    executors that may be lost.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark).rstrip('/')}/tables/{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def word_count(text: Column) -> Column:
    """Words of a text; none for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Rows with a ``text`` column in blocks: the rows, their bytes, and where each text begins and ends."""
    for batch in batches:
        text = batch.column("text").cast(pa.large_binary())
        if text.null_count:
            text = pc.fill_null(text, b"")
        _, places, content = text.buffers()
        places = np.frombuffer(places, np.int64)[text.offset:text.offset + len(text) + 1] if len(text) else np.zeros(1, np.int64)
        content = np.frombuffer(content, np.uint8) if content else np.zeros(0, np.uint8)
        at = 0
        while at < len(text):
            to = min(at + BLOCK_TEXTS, max(at + 1, int(np.searchsorted(places, places[at] + BLOCK_BYTES, "right")) - 1))
            yield batch.slice(at, to - at), content[places[at]:places[to]], places[at:to + 1] - places[at]
            at = to


def scramble(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (multiply and shift)."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def pair_name(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """One 64-bit name for each ordered pair of names."""
    x = left * np.uint64(0x9E3779B97F4A7C15) + right
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(29)
    return x


def double(names: np.ndarray, size: int, to: int) -> np.ndarray:
    """Names of longer grams: each pairs its own name with the one ``size`` symbols later."""
    while size < to:
        names = pair_name(names[:-size], names[size:]) if len(names) > size else names[:0]
        size *= 2
    return names


@lru_cache(maxsize=2)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse, modulo 2^64."""
    base = 0x5851F42D4C957F2D
    both = []
    for factor in (base, pow(base, -1, 1 << 64)):
        x = np.full(1 << bits, factor, np.uint64)
        x[0] = 1
        both.append(np.multiply.accumulate(x))
    return both[0], both[1]


BYTE_NAMES = scramble(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and stop of every word, and the first word of each text (with the total at the end)."""
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(bounds), np.int64)
    gap = GAPS[data]
    begin, end = ~gap, ~gap
    begin[1:] &= gap[:-1]
    end[:-1] &= gap[1:]
    edge = bounds[:-1][np.diff(bounds) > 0]
    begin[edge] = ~gap[edge]
    edge = bounds[1:][np.diff(bounds) > 0] - 1
    end[edge] = ~gap[edge]
    start = np.flatnonzero(begin)
    return start, np.flatnonzero(end) + 1, np.searchsorted(start, bounds)


def word_names(data: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """A 64-bit name for each word's bytes."""
    power, inverse = _powers(max(20, len(data).bit_length()))
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_NAMES[data] * power[:len(data)], out=total[1:])
    return pair_name((total[stop] - total[start]) * inverse[start], (stop - start).astype(np.uint64))


def text_array(data: np.ndarray, bounds: np.ndarray, kind: pa.DataType) -> pa.Array:
    """Bytes and bounds as an Arrow column."""
    return pa.Array.from_buffers(kind, len(bounds) - 1, [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(data))])


def longs(x: np.ndarray) -> pa.Array:
    """64-bit names or numbers as an Arrow column of signed integers."""
    return pa.array(np.ascontiguousarray(x).view(np.int64))
