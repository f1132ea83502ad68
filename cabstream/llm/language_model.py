"""Score documents by how well each word is predicted from the words on both sides of it.

The score is a masked pseudo-log-likelihood: a small network sees two words before and two
after a place, but not the word there, and gives a probability for it; the logarithms are
summed over the document.  Natural text scores high, word salad and noise score low.

Each word has a vector for its use as context and one for being predicted.  Its probability is
its share of the corpus times ``exp(hidden . vector)``, divided by the same sum over all words.
That sum is estimated from ``NOISE`` words which stand for equal shares of the corpus, so a place
costs the same for any vocabulary.  Words are hashed to buckets, whose number grows with the
cube root of the corpus: some 30,000 for 10 million words, 2 million (0.4 GB) for 100 TB.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabstream.llm.texts import LOWER, blocks, word_names, words
from cabstream.session import settle

MOST_BUCKETS = 1 << 22
WIDTH, HIDDEN, SIDE = 16, 32, 2
ROW = WIDTH + HIDDEN
BATCH, RATE, DRAWN, NOISE = 1024, 0.1, 64, 256
# A shard has so many words for each weight of the network: what shards send is then small beside their text.
WORDS_PER_WEIGHT = 2
ROWS_SENT = 1024


def _buckets(data: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    data = LOWER[data]
    start, stop, first = words(data, bounds)
    return (word_names(data, start, stop) % np.uint64(size)).astype(np.int64), first


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(MOST_BUCKETS, np.int64)
    for _, data, bounds in blocks(batches):
        np.add.at(total, _buckets(data, bounds, MOST_BUCKETS)[0], 1)
    seen = np.flatnonzero(total)
    yield pa.RecordBatch.from_pydict({"bucket": pa.array(seen), "n": pa.array(total[seen])})


def bucket_number(n_words: int) -> int:
    """Buckets for a corpus of so many words: a power of two, 64 times the cube root or more."""
    return min(MOST_BUCKETS, 1 << int(np.ceil(np.log2(64 * max(1, n_words) ** (1 / 3)))))


def contexts(names: np.ndarray, first: np.ndarray, at: np.ndarray, none: int) -> np.ndarray:
    """The words around each place; ``none`` where the text has no word."""
    text = np.searchsorted(first, at, "right") - 1
    near = at[:, None] + np.array([*range(-SIDE, 0), *range(1, SIDE + 1)])
    inside = (near >= first[text][:, None]) & (near < first[text + 1][:, None])
    return np.where(inside, names.take(near, mode="clip"), none)


def _add_rows(names: np.ndarray, change: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different names, and the sum of the rows of each."""
    order = np.argsort(names)
    new = np.flatnonzero(np.append(True, np.diff(names[order]) != 0))
    return names[order[new]], np.add.reduceat(change.take(order, 0), new, axis=0)


class Network:
    """Word vectors and the layer between them, over the shares of the words in the corpus."""

    def __init__(self, counts: np.ndarray, weights: np.ndarray | None = None):
        self.shares = ((counts + 1) / (counts + 1).sum()).astype(np.float32)
        self.upto = np.cumsum(self.shares, dtype=np.float64)
        size, inner = len(counts), 2 * SIDE * WIDTH * HIDDEN
        if weights is None:
            random = np.random.default_rng(1)
            weights = np.zeros((size + 1 - -inner // ROW, ROW), np.float32)
            weights[:size + 1, :WIDTH] = random.normal(0, 0.3, (size + 1, WIDTH))
            weights[size + 1:].ravel()[:inner] = random.normal(0, 0.125, inner)
        # tables of their own: numpy copies the whole of a slice of columns whenever it takes rows from it
        self.seen, self.aims = weights[:size + 1, :WIDTH].copy(), weights[:size, WIDTH:].copy()
        self.inner = weights[size + 1:].reshape(-1)[:inner].reshape(-1, HIDDEN).copy()
        self.slopes = np.full(size + 1, 1e-8, np.float32), np.full(size, 1e-8, np.float32), np.full_like(self.inner, 1e-8)

    def weights(self) -> np.ndarray:
        """One table, so that all weights travel alike: a row for each word, one for "no word", then the inner layer."""
        size = len(self.aims)
        table = np.zeros((size + 1 - -self.inner.size // ROW, ROW), np.float32)
        table[:size + 1, :WIDTH], table[:size, WIDTH:] = self.seen, self.aims
        table[size + 1:].reshape(-1)[:self.inner.size] = self.inner.ravel()
        return table

    def noise(self, size: int, shift: float) -> np.ndarray:
        """Words that each stand for an equal share of the corpus."""
        return np.minimum(np.searchsorted(self.upto, (np.arange(size) + shift) / size), len(self.upto) - 1)

    def _predict(self, context: np.ndarray, target: np.ndarray, noise: np.ndarray):
        near = self.seen.take(context.ravel(), 0).reshape(len(context), -1)
        hidden = np.tanh(near @ self.inner)
        aim, share = self.aims.take(target, 0), self.shares.take(target)
        own = np.einsum("ij,ij->i", hidden, aim)
        others = hidden @ self.aims[noise].T
        np.exp(others, out=others)
        others *= ((1 - share) / len(noise))[:, None]
        return near, hidden, aim, own, others, share * np.exp(own)

    def learn(self, context: np.ndarray, target: np.ndarray, noise: np.ndarray) -> None:
        """One step of gradient descent, with rates that fall as a word's gradients add up."""
        near, hidden, aim, _, others, share = self._predict(context, target, noise)
        total = others.sum(1) + share
        error = (share / total - 1)[:, None]
        others /= total[:, None]
        back = (error * aim + others @ self.aims[noise]) * (1 - hidden * hidden)
        inner = near.T @ back
        changes = (_add_rows(context.ravel(), (back @ self.inner.T).reshape(-1, WIDTH)),
                   _add_rows(np.append(target, noise), np.concatenate([error * hidden, others.T @ hidden])))
        for (names, change), slopes, table in zip(changes, self.slopes, (self.seen, self.aims)):
            slopes[names] += np.einsum("ij,ij->i", change, change) / change.shape[1]
            table[names] -= RATE * change / np.sqrt(slopes[names])[:, None]
        self.slopes[2][:] += inner * inner
        self.inner -= RATE * inner / np.sqrt(self.slopes[2])

    def log_likelihood(self, context: np.ndarray, target: np.ndarray) -> np.ndarray:
        """The logarithm of the probability of each target word."""
        noise, out = self.noise(NOISE, 0.5), np.empty(len(target), np.float32)
        for at in range(0, len(target), BATCH):
            some = target[at:at + BATCH]
            *_, own, others, share = self._predict(context[at:at + BATCH], some, noise)
            out[at:at + BATCH] = np.log(self.shares[some]) + own - np.log(others.sum(1) + share)
        return out


def _train(counts: np.ndarray, weights: np.ndarray | None):
    """For ``mapInArrow``: a shard's trained weights, and how often it has the word of each row."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, random, size = Network(counts, weights), np.random.default_rng(2), len(counts)
        seen = np.zeros(len(model.weights()), np.int64)
        for _, data, bounds in blocks(batches):
            names, first = _buckets(data, bounds, size)
            for at in range(0, len(names), BATCH):
                some = np.arange(at, min(at + BATCH, len(names)))
                model.learn(contexts(names, first, some, size), names[some], model.noise(DRAWN, random.random()))
            np.add.at(seen, names, 1)
            seen[size:] += len(names)
        if seen[-1]:
            shard, trained = TaskContext.get().partitionId(), model.weights()
            for at in range(0, len(seen), ROWS_SENT):
                yield pa.RecordBatch.from_pydict({"part": pa.array([at]), "shard": pa.array([shard]), "seen": pa.array([seen[at:at + ROWS_SENT].tobytes()]),
                                                  "weights": pa.array([trained[at:at + ROWS_SENT].tobytes()])})
    return rows


def _average(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For ``mapInArrow`` over rows sorted by part: the average weights of each part, one shard in memory at a time."""
    def done() -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"part": pa.array([part]), "seen": pa.array([count.tobytes()]), "weights": pa.array([(total / np.maximum(count, 1)[:, None]).astype(np.float32).tobytes()])})

    part = None
    for batch in batches:
        for row in batch.to_pylist():
            seen, weights = np.frombuffer(row["seen"], np.int64), np.frombuffer(row["weights"], np.float32).reshape(-1, ROW)
            if row["part"] != part:
                if part is not None:
                    yield done()
                part, count, total = row["part"], np.zeros(len(seen), np.int64), np.zeros(weights.shape)
            count = count + seen
            total += weights * seen[:, None].astype(np.float64)
    if part is not None:
        yield done()


def _train_round(texts: DataFrame, shards: int, counts: np.ndarray, weights: np.ndarray | None) -> np.ndarray:
    """Train every shard from the same weights; a word's new vectors are the average over the shards, by how often they have it."""
    # by number, so that there are as many networks as shards, whatever number of partitions the session prefers
    dealt = texts.repartitionById(shards, F.pmod(F.hash("key"), F.lit(shards)).cast("int")).sortWithinPartitions("key").select("text")
    sent = dealt.mapInArrow(_train(counts, weights), "part long, shard long, seen binary, weights binary")
    merged = sent.repartition("part").sortWithinPartitions("part", "shard").mapInArrow(_average, "part long, seen binary, weights binary")
    out = Network(counts, weights).weights()
    for row in merged.toLocalIterator():
        fresh = np.frombuffer(row["seen"], np.int64) > 0
        out[row["part"]:row["part"] + len(fresh)][fresh] = np.frombuffer(row["weights"], np.float32).reshape(-1, ROW)[fresh]
    return out


def fit(texts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Word counts and weights of a network that has learnt from every word of ``texts``.

    Rows are dealt to shards by a hash of their contents and sorted by it, and the number of shards
    follows from the number of words, so the network does not depend on how ``texts`` is partitioned.
    One shard is trained first, to give all of them a common start.  The driver receives one number
    for each bucket and each weight.
    """
    fine = settle(texts.mapInArrow(_count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")))
    n_words = fine.agg(F.sum("n")).first()[0] or 0
    counts = np.zeros(bucket_number(n_words), np.int64)
    known = fine.groupBy((F.col("bucket") % len(counts)).alias("bucket")).agg(F.sum("n").alias("n")).toArrow()
    counts[known["bucket"].to_numpy()] = known["n"].to_numpy()
    keyed = texts.withColumn("key", F.xxhash64("doc_id", "text"))
    shards = 1 + n_words // (WORDS_PER_WEIGHT * ROW * len(counts))
    weights = _train_round(keyed.where(F.pmod("key", F.lit(shards)) == 0), 1, counts, None)
    return counts, _train_round(keyed, shards, counts, weights)


def _score(counts: np.ndarray, weights: np.ndarray):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, size = Network(counts, weights), len(counts)
        for docs, data, bounds in blocks(batches):
            names, first = _buckets(data, bounds, size)
            likely = model.log_likelihood(contexts(names, first, np.arange(len(names)), size), names) if len(names) else np.zeros(0)
            total = np.append(0.0, np.cumsum(likely, dtype=np.float64))
            yield pa.RecordBatch.from_pydict({"doc_id": docs.column("doc_id"), "n_words": pa.array(np.diff(first)), "log_likelihood": pa.array(total[first[1:]] - total[first[:-1]])})
    return rows


def score_documents(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words``, ``log_likelihood`` (summed over all words) and ``per_word``, from a model of the documents themselves.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  Every row gives one row.  A
    text that is null or has no word scores 0, with a null ``per_word``.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    scored = texts.mapInArrow(_score(*fit(texts)), "doc_id long, n_words long, log_likelihood double")
    return scored.withColumn("per_word", F.when(F.col("n_words") > 0, F.col("log_likelihood") / F.greatest("n_words", F.lit(1))))
