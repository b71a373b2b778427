"""Document quality scored by a small convolutional network over raw bytes.

A text's UTF-8 bytes are covered by overlapping chunks. Learned filters slide over every
chunk and each chunk keeps its strongest response per filter; a hidden layer turns these
into the chunk's evidence, and the mean evidence of all chunks becomes one probability.
Chunks that repeat themselves trigger few filters and chunks of symbols trigger others, so
both kinds of junk show without any hand-written rule. Training and scoring are numpy.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WIDTH = 8
STRIDE = 2
BLOCK = 128
CHUNK = 2 * BLOCK
FILTERS = 24
HIDDEN = 16
TILE = 1 << 13
BYTES_AT_ONCE = 1 << 22


def product(rows: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """``rows @ weights``, added up in the same order for any number of rows, unlike ``@`` itself."""
    total = rows[:, :1] * weights[0]
    for i in range(1, len(weights)):
        total += rows[:, i:i + 1] * weights[i]
    return total


@dataclass
class Network:
    """Filters by (place in window, byte), then the layers above the pooled responses."""

    filters: np.ndarray
    bias: np.ndarray
    inner: np.ndarray
    inner_bias: np.ndarray
    outer: np.ndarray
    outer_bias: np.ndarray

    @classmethod
    def start(cls, rng: np.random.Generator, prior: float) -> Network:
        def draw(*shape: int, scale: float) -> np.ndarray:
            return rng.normal(0, scale, shape).astype(np.float32)

        return cls(draw(WIDTH, 256, FILTERS, scale=0.3), np.zeros(FILTERS, np.float32),
                   draw(FILTERS, HIDDEN, scale=0.25), np.zeros(HIDDEN, np.float32),
                   draw(HIDDEN, scale=0.25), np.array([np.log(prior / (1 - prior))], np.float32))

    def parts(self) -> list[np.ndarray]:
        return [self.filters, self.bias, self.inner, self.inner_bias, self.outer, self.outer_bias]

    def pooled(self, data: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """Strongest response of each filter in each BLOCK of ``data``. Texts stop before the
        blocks ``stops`` and, like all of ``data``, end in WIDTH bytes of padding."""
        windows = (len(data) - WIDTH) // STRIDE
        per_block = BLOCK // STRIDE
        out = np.empty((windows // per_block, FILTERS), np.float32)
        total, one = np.empty((TILE, FILTERS), np.float32), np.empty((TILE, FILTERS), np.float32)
        for i in range(0, windows, TILE):
            n = min(TILE, windows - i)
            first = i * STRIDE
            for k in range(WIDTH):
                at = data[first + k:first + k + n * STRIDE:STRIDE]
                np.take(self.filters[k], at, axis=0, out=one[:n] if k else total[:n], mode="clip")
                if k:
                    total[:n] += one[:n]
            # Windows that reach into the next text count as the padding before them.
            low, high = np.searchsorted(stops * per_block, [i, i + n], side="right")
            stop = stops[low:high] * per_block - i
            for k in range(1, WIDTH // STRIDE):
                total[stop - k] = total[stop - WIDTH // STRIDE]
            block = slice(i // per_block, (i + n) // per_block)
            total[:n].reshape(-1, per_block, FILTERS).max(axis=1, out=out[block])
        return out

    def evidence(self, pooled: np.ndarray) -> np.ndarray:
        """Log-odds of each chunk from its pooled filter responses; they do not depend on other chunks."""
        active = np.maximum(pooled + self.bias, 0).astype(np.float64)
        hidden = np.maximum(product(active, self.inner) + self.inner_bias, 0)
        return (product(hidden, self.outer[:, None])[:, 0] + self.outer_bias).astype(np.float32)

    def score(self, texts: list[str | None]) -> np.ndarray:
        """Probability of each whole text; texts are padded to blocks and scored together."""
        raw = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
        blocks = np.array([-(-(len(r) + WIDTH) // BLOCK) for r in raw])
        starts = np.concatenate([[0], np.cumsum(blocks)])
        data = b"".join(r.ljust(n * BLOCK, b"\0") for r, n in zip(raw, blocks.tolist()))
        pooled = self.pooled(np.frombuffer(data + bytes(WIDTH), np.uint8), starts[1:])
        # A chunk is two neighbouring blocks of a text; a text of one block is one chunk.
        paired = np.maximum(pooled, np.concatenate([pooled[1:], pooled[-1:]]))
        last = starts[1:] - 1
        paired[last] = pooled[last]
        given = self.evidence(paired)
        given[last[blocks > 1]] = 0
        mean = np.add.reduceat(given, starts[:-1]) / np.maximum(blocks - 1, 1)
        return 1 / (1 + np.exp(-mean.astype(np.float64)))


def _gradients(net: Network, chunks: np.ndarray, owner: np.ndarray,
               label: np.ndarray) -> list[np.ndarray]:
    """Gradients of the mean log loss over documents, each a set of chunks."""
    spans = np.lib.stride_tricks.sliding_window_view(chunks, WIDTH, axis=1)[:, ::STRIDE]
    spans = spans[:, :CHUNK // STRIDE]
    response = np.zeros((*spans.shape[:2], FILTERS), np.float32)
    for k in range(WIDTH):
        response += net.filters[k][spans[:, :, k]]
    best = response.argmax(axis=1)
    pooled = np.take_along_axis(response, best[:, None], axis=1)[:, 0]
    active = np.maximum(pooled + net.bias, 0)
    hidden = np.maximum(active @ net.inner + net.inner_bias, 0)
    size = np.bincount(owner, minlength=len(label))
    logit = np.bincount(owner, hidden @ net.outer, minlength=len(label)) / size + net.outer_bias
    error = (1 / (1 + np.exp(-logit)) - label) / len(label)
    d_chunk = (error / size)[owner].astype(np.float32)
    d_hidden = np.outer(d_chunk, net.outer) * (hidden > 0)
    d_active = d_hidden @ net.inner.T * (active > 0)
    d_filters = np.zeros_like(net.filters)
    hit = spans[np.arange(len(chunks))[:, None], best]
    column = np.broadcast_to(np.arange(FILTERS), best.shape)
    for k in range(WIDTH):
        np.add.at(d_filters[k], (hit[:, :, k], column), d_active)
    return [d_filters, d_active.sum(0), active.T @ d_hidden, d_hidden.sum(0),
            hidden.T @ d_chunk, np.array([error.sum()], np.float32)]


def fit(samples: list[np.ndarray], labels: np.ndarray, epochs: int = 16, batch: int = 32,
        rate: float = 4e-3, seed: int = 1) -> Network:
    """Train on documents given as arrays (chunks, CHUNK + WIDTH) of bytes; the same input
    gives the same network. With fewer than two classes it returns their smoothed share."""
    rng = np.random.default_rng(seed)
    labels = np.asarray(labels, np.float32)
    net = Network.start(rng, float((labels.sum() + 1) / (len(labels) + 2)))
    if len(np.unique(labels)) < 2:
        net.outer[:] = 0
        return net
    mean = [np.zeros_like(p) for p in net.parts()]
    spread = [np.zeros_like(p) for p in net.parts()]
    step, steps = 0, epochs * -(-len(labels) // batch)
    for _ in range(epochs):
        order = rng.permutation(len(labels))
        for i in range(0, len(order), batch):
            step += 1
            chosen = order[i:i + batch]
            owner = np.repeat(np.arange(len(chosen)), [len(samples[j]) for j in chosen])
            found = _gradients(net, np.concatenate([samples[j] for j in chosen]), owner,
                               labels[chosen])
            pace = rate * (1 - step / (steps + 1))
            for part, g, m, v in zip(net.parts(), found, mean, spread):
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                part -= pace * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-7)
    return net


def _sampled(text: str | None, chunks: int) -> bytes:
    """Up to ``chunks`` chunks spread evenly over the whole text, each with WIDTH bytes more."""
    raw = (text or "").encode("utf-8", "surrogatepass")
    count = min(chunks, max(1, -(-len(raw) // CHUNK)))
    starts = np.linspace(0, max(0, len(raw) - CHUNK), count).astype(int)
    return b"".join(raw[i:i + CHUNK + WIDTH].ljust(CHUNK + WIDTH, b"\0") for i in starts)


def train(docs: DataFrame, labels: DataFrame, sample_rows: int = 4000,
          sample_chunks: int = 12) -> Network:
    """Fit the network to ``labels(doc_id, quality)`` of ``docs(doc_id, text)``.

    At most ``sample_rows`` labelled documents are used, picked by a hash of their ids, and
    at most ``sample_chunks`` chunks of each; rows with a NULL id or quality are ignored.
    """
    picked = (labels.where("doc_id is not null and quality is not null")
                    .select(F.col("doc_id").alias("_id"), F.col("quality").alias("_label"))
                    .orderBy(F.xxhash64("_id"), "_id", "_label").limit(sample_rows))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"id": batch.doc_id, "label": batch.quality,
                                "bytes": [_sampled(t, sample_chunks) for t in batch.text]})

    rows = (docs.join(F.broadcast(picked), docs["doc_id"] == picked["_id"])
                .select(docs["doc_id"], docs["text"], F.col("_label").cast("int").alias("quality"))
                .mapInPandas(cut, "id long, label int, bytes binary").collect())
    rows.sort(key=lambda r: (r.id, r.label, bytes(r.bytes)))
    samples = [np.frombuffer(r.bytes, np.uint8).reshape(-1, CHUNK + WIDTH) for r in rows]
    return fit(samples, np.array([r.label for r in rows], np.float32))


def score(docs: DataFrame, network: Network, text_col: str = "text",
          score_col: str = "score") -> DataFrame:
    """``docs`` with each whole text's probability of good quality.

    NULL and empty texts are scored as one chunk of padding. Rows, their number and other
    columns stay as they are; a column already called ``score_col`` is replaced.
    """
    @F.pandas_udf("double")
    def of_batch(texts: pd.Series) -> pd.Series:
        found, waiting, size = [], [], 0
        for text in texts:
            waiting.append(text)
            size += len(text or "")
            if size >= BYTES_AT_ONCE:
                found.append(network.score(waiting))
                waiting, size = [], 0
        if waiting:
            found.append(network.score(waiting))
        return pd.Series(np.concatenate(found) if found else np.zeros(0))

    return docs.withColumn(score_col, of_batch(F.col(text_col)))
