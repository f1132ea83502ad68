"""Reject documents whose statistics are far from those of their language and source.

Per language and source, a minimum-covariance-determinant estimate gives the centre and
spread of the most concentrated three quarters of the documents, so that junk does not
widen the limits that should exclude it.  The subset is refined in rounds over all
documents: each round keeps those closest to the last estimate and estimates anew, which
never raises the determinant.  A document is rejected by its Mahalanobis distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabstream.llm.texts import GAPS, blocks, double, pair_name, settle, word_names, words

SYMBOLS = np.zeros(256, bool)
SYMBOLS[list(b"#*$%&|<>")] = True
STATISTICS = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"]

# Share of the documents that an estimate rests on, and rounds of refinement.
CORE, ROUNDS = 0.75, 4
# Spread that each transformed statistic may have in any source, as a standard deviation.
# It is added to the estimate, since clean sources often have no variation at all in some of
# them, and it carries most weight for sources of few documents.
SLACK = {"length": 1.0, "word_length": 0.6, "symbols": 0.12, "dup_lines": 0.16, "repeats": 0.16}
PRIOR_DOCUMENTS = 20
# Lines and words counted besides a text's own, so that one repeated line of a short text is no large share.
MORE_LINES, MORE_WORDS = 10, 50
# Squared distance above which a document is rejected: with five statistics, one normal document in a million is.
LIMIT = 36.0


def _sums(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    total = np.append(0, np.cumsum(flags))
    return total[bounds[1:]] - total[bounds[:-1]]


def _distinct(names: np.ndarray, text: np.ndarray, count: int) -> np.ndarray:
    """Distinct names of each text."""
    keys = np.unique(pair_name(names, text.astype(np.uint64)), return_index=True)[1]
    return np.bincount(text[keys], minlength=count)


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for docs, data, bounds in blocks(batches):
        count = len(bounds) - 1
        start, stop, first = words(data, bounds)
        names, text = word_names(data, start, stop), np.repeat(np.arange(count), np.diff(first))
        letters = ~GAPS[data] & ((data & 0xC0) != 0x80)

        # lines with a word, named by their first word's place up to the newline
        ends = data == 0x0A
        line_start = np.union1d(np.flatnonzero(ends) + 1, bounds[:-1])
        line_start = line_start[line_start < len(data)]
        line_text = np.searchsorted(bounds, line_start, "right") - 1
        line_stop = np.minimum(np.append(line_start[1:], len(data)), bounds[line_text + 1])
        line_stop = line_stop - (ends[line_stop - 1] & (line_stop > line_start) if len(line_stop) else 0)
        full = np.searchsorted(start, line_stop) > np.searchsorted(start, line_start)
        line_start, line_stop, line_text = line_start[full], line_stop[full], line_text[full]
        lines = np.bincount(line_text, minlength=count)

        # words in a window of three that the text has more than once
        repeated = np.zeros(len(names) + 1, np.int64)
        if len(names) > 2:
            three = pair_name(double(names, 1, 2)[:-1], names[2:])
            inside = np.flatnonzero(text[2:] == text[:-2])
            _, which, often = np.unique(pair_name(three[inside], text[inside].astype(np.uint64)), return_inverse=True, return_counts=True)
            again = inside[often[which] > 1]
            for k in range(3):
                repeated[again + k] = 1
        out = {"n_words": np.diff(first), "word_chars": _sums(letters, bounds), "n_symbols": _sums(SYMBOLS[data], bounds), "n_lines": lines,
               "n_dup_lines": lines - _distinct(word_names(data, line_start, line_stop), line_text, count), "n_repeat_words": _sums(repeated[:-1], first)}
        yield pa.RecordBatch.from_pydict({"doc_id": docs.column("doc_id"), "place": docs.column("place")} | {k: pa.array(v.astype(np.int64)) for k, v in out.items()})


def measure(docs: DataFrame) -> DataFrame:
    """Text statistics of every document, and ``place``, which names its language and source."""
    place = F.to_json(F.struct(F.col("lang").cast("string"), F.col("source").cast("string")))
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), place.alias("place"))
    return texts.mapInArrow(_measure, "doc_id long, place string, " + ", ".join(f"{x} long" for x in STATISTICS))


def transformed() -> dict[str, Column]:
    """Statistics on scales where those of ordinary texts are roughly normal."""
    share = {"symbols": ("n_symbols", "n_words"), "dup_lines": ("n_dup_lines", F.col("n_lines") + MORE_LINES), "repeats": ("n_repeat_words", F.col("n_words") + MORE_WORDS)}
    count = F.greatest(F.col("n_words"), F.lit(1))
    return {"length": F.log(count), "word_length": F.col("word_chars") / count} | {
        name: F.sqrt(F.col(part) / F.greatest(whole, F.lit(1))) for name, (part, whole) in share.items()}


def _distance(names: list[str]) -> Column:
    """Squared Mahalanobis distance of a row from the ``centre`` joined to it."""
    off = [F.col(x) - F.col("centre")[i] for i, x in enumerate(names)]
    n = len(names)
    return sum(off[i] * off[j] * F.col("precision")[i * n + j] * (1 if i == j else 2) for i in range(n) for j in range(i, n))


def _estimates(subset: DataFrame, names: list[str]) -> DataFrame:
    """Mean and inverse covariance of each place, from sums that merge before they are shuffled."""
    n = len(names)
    slack = np.diag([SLACK[x] ** 2 for x in names])
    sums = [F.sum(x).alias(f"s{i}") for i, x in enumerate(names)]
    products = [F.sum(F.col(names[i]) * F.col(names[j])).alias(f"p{i}_{j}") for i in range(n) for j in range(i, n)]

    def solve(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            count = frame["members"].to_numpy(float)[:, None]
            centre = frame[[f"s{i}" for i in range(n)]].to_numpy(float) / count
            cov = np.empty((len(frame), n, n))
            for i in range(n):
                for j in range(i, n):
                    cov[:, i, j] = cov[:, j, i] = frame[f"p{i}_{j}"] / count[:, 0] - centre[:, i] * centre[:, j]
            weight = PRIOR_DOCUMENTS / (count[:, :, None] + PRIOR_DOCUMENTS)
            cov = (1 - weight) * cov / CORE + (0.25 + weight) * slack
            yield pd.DataFrame({"place": frame["place"], "centre": list(centre), "precision": list(np.linalg.inv(cov).reshape(len(frame), -1))})

    return settle(subset.groupBy("place").agg(F.count("*").alias("members"), *sums, *products).mapInPandas(solve, "place string, centre array<double>, precision array<double>"))


def judge(docs: DataFrame) -> DataFrame:
    """The statistics of every document, and the verdict on it.

    ``docs`` has ``doc_id``, ``text``, ``lang`` and ``source``; other columns are ignored.
    ``base_failed`` marks documents of fewer than 50 words, or with more than half of their words
    in repeated three-word windows.  The others are held against their language and source
    (null is a source like any other); ``distance`` is the squared distance, and ``kept`` is
    false if it exceeds ``LIMIT``.  A null text counts as empty.  Every row gives one row.
    """
    base = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    stats = settle(measure(docs).withColumn("base_failed", base))
    scales = transformed()
    names = list(scales)
    scored = stats.where("not base_failed").select("place", *[c.alias(x) for x, c in scales.items()])

    # Start from medians, with the slack as spread.  What is known of each place is written first: its
    # size then shows, and unless it is large, the documents of a place needn't meet in one task.
    middle = settle(scored.groupBy("place").agg(F.array(*[F.percentile_approx(x, 0.5).cast("double") for x in names]).alias("centre")))
    flat = [0.0 if i != j else SLACK[names[i]] ** -2 for i in range(len(names)) for j in range(len(names))]
    estimate = middle.withColumn("precision", F.array(*map(F.lit, flat)))
    for _ in range(ROUNDS):
        placed = scored.join(estimate, "place").select("place", *names, _distance(names).alias("distance"))
        cut = settle(placed.groupBy("place").agg(F.percentile_approx("distance", CORE).alias("cut")))
        estimate = _estimates(placed.join(cut, "place").where("distance <= cut"), names)

    distance = F.when(~F.col("base_failed"), _distance(names))
    return (stats.withColumns(scales).join(estimate, "place", "left").withColumn("distance", distance)
            .select("doc_id", *STATISTICS, "base_failed", "distance", (~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= LIMIT)).alias("kept")))


def drop_low_quality(docs: DataFrame) -> DataFrame:
    """The documents that ``judge`` keeps, with all their columns.

    Rows without a doc_id go.  Rows that repeat one stay together if any of them is kept.
    """
    return docs.join(judge(docs).where("kept").select("doc_id").distinct(), "doc_id", "left_semi").select(docs.columns)
