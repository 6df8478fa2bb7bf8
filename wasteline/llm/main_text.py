"""Main text of web pages by a recurrent labeller that reads all blocks of a page in both directions.

Each block is described by its tag path, its hashed words and its shape. Two LSTMs in numpy, one from the
top and one from the bottom, carry what the rest of the page tells, and every block is called article
text or not. The labeller is trained on composed pages, as those of a crawl have no labels.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wasteline.llm.page_blocks import Block, read_blocks
from wasteline.llm.practice_pages import MARK, practice_page

#: Hash buckets for names along the tag path and for words, and numbers that describe a block's shape.
PATHS, WORDS, SHAPES = 1024, 512, 8
#: Size of each LSTM's state; composed pages that it is trained on, in batches, and how often it sees each.
STATE, PAGES, BATCH, EPOCHS = 32, 3200, 16, 3
#: Steps of a sequence whose input is computed at a time, which bounds memory on pages with very many blocks.
STEPS_AT_ONCE = 1024


def describe(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Columns and weights of a block's sparse input vector."""
    path = {crc32(f"{name} {depth}".encode()) % PATHS for depth, names in enumerate(reversed(block.path)) for name in names if depth < 2}
    path |= {crc32(name.encode()) % PATHS for names in block.path for name in names}
    words = {crc32(word.encode()) % WORDS for word in block.text.lower().split()}
    n, size = block.text.count(" ") + 1, len(block.text)
    shape = [1, np.log(n) / 4, np.log(size) / 6, block.link_chars / size, block.text[-1] in ".?!…", n < 4, size / n > 12, min(1, block.text.count(",") / n * 5)]
    columns = [*path, *(PATHS + w for w in words), *range(PATHS + WORDS, PATHS + WORDS + SHAPES)]
    weights = [*[1 / np.sqrt(len(path) + 1)] * len(path), *[1 / np.sqrt(len(words) + 4)] * len(words), *shape]
    return np.array(columns), np.array(weights, np.float32)


class Inputs:
    """The sparse input vectors of the blocks of some pages, and where each page's blocks lie."""

    def __init__(self, pages: list[list[Block]]):
        described = [describe(block) for page in pages for block in page]
        self.columns = np.concatenate([c for c, _ in described])
        self.weights = np.concatenate([w for _, w in described])
        self.starts = np.cumsum([0, *(len(c) for c, _ in described)])
        self.lengths = np.array([len(page) for page in pages])
        first, steps = np.cumsum(self.lengths) - self.lengths, np.arange(self.lengths.max())[:, None]
        self.inside = steps < self.lengths
        #: Row of the block at each step of each page, read forwards and backwards: (steps, 2, pages).
        self.rows = np.stack([first + np.minimum(steps, self.lengths - 1), first + np.maximum(self.lengths - 1 - steps, 0)], 1)

    def entries(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places in `columns` of the given rows' entries, and where each row's begin among them."""
        sizes = np.diff(self.starts)[rows]
        begin = np.cumsum(sizes) - sizes
        return np.arange(sizes.sum()) + np.repeat(self.starts[rows] - begin, sizes), begin

    def times(self, matrix: np.ndarray, rows: np.ndarray) -> np.ndarray:
        places, begin = self.entries(rows)
        return np.add.reduceat(matrix[self.columns[places]] * self.weights[places, None], begin)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _practice(seeds: range) -> tuple[Inputs, np.ndarray]:
    """Composed pages, and which of their blocks are article text."""
    marked = [read_blocks(practice_page(seed)) for seed in seeds]
    labels = np.array([block.text.startswith(MARK) for page in marked for block in page])
    return Inputs([[block._replace(text=block.text.replace(MARK, "") or " ") for block in page] for page in marked]), labels


class Labeller:
    """Weights: `embed` turns inputs into vectors, `enter` and `recur` feed both LSTMs, `judge` reads their states."""

    def __init__(self, random: np.random.Generator):
        draw = lambda *shape: (random.standard_normal(shape) / np.sqrt(shape[-2])).astype(np.float32)
        self.weights = {
            "embed": draw(PATHS + WORDS + SHAPES, STATE) * 8,
            "enter": draw(2, STATE + 1, 4 * STATE),
            "recur": draw(2, STATE, 4 * STATE),
            "judge": draw(2, STATE, 1)[..., 0],
            "bias": np.zeros(1, np.float32),
        }
        self.weights["enter"][:, -1, STATE : 2 * STATE] += 1

    def read(self, inputs: Inputs, keep: bool = False) -> tuple[np.ndarray, list]:
        """Scores per block, and with `keep` what training needs of each step."""
        w, pages = self.weights, len(inputs.lengths)
        h = c = np.zeros((2, pages, STATE), np.float32)
        scores, kept = np.full(len(inputs.starts) - 1, w["bias"][0]), []
        for start in range(0, len(inputs.rows), STEPS_AT_ONCE):
            rows = inputs.rows[start : start + STEPS_AT_ONCE]
            used, place = np.unique(rows, return_inverse=True)
            x = np.tanh(inputs.times(w["embed"], used))
            x = np.concatenate([x, np.ones((len(x), 1), np.float32)], 1)[place.reshape(rows.shape)]
            entered = x @ w["enter"]
            for step, inside in enumerate(inputs.inside[start : start + STEPS_AT_ONCE]):
                gates = entered[step] + h @ w["recur"]
                i, f, o = (_sigmoid(gates[..., k * STATE : (k + 1) * STATE]) for k in range(3))
                g = np.tanh(gates[..., 3 * STATE :])
                before_h, before_c, c = h, c, f * c + i * g
                t = np.tanh(c)
                h = o * t
                for side in (0, 1):
                    scores[rows[step, side, inside]] += h[side, inside] @ w["judge"][side]
                if keep:
                    kept.append((x[step], i, f, o, g, t, before_h, before_c, h))
        return scores, kept

    def gradients(self, inputs: Inputs, wrong: np.ndarray, kept: list) -> dict[str, np.ndarray]:
        """How the loss changes with each weight; `wrong` has the derivative for each block's score."""
        w = self.weights
        grads = {name: np.zeros_like(value) for name, value in w.items()}
        grads["bias"][0] = wrong.sum()
        dh = dc = np.zeros((2, len(inputs.lengths), STATE), np.float32)
        dx = np.zeros((len(wrong), STATE), np.float32)
        for step in range(len(kept) - 1, -1, -1):
            x, i, f, o, g, t, before_h, before_c, h = kept[step]
            e = wrong[inputs.rows[step]] * inputs.inside[step]
            grads["judge"] += (e[..., None] * h).sum(1)
            dh = dh + e[..., None] * w["judge"][:, None]
            dc = dc + dh * o * (1 - t * t)
            d = np.concatenate([dc * g * i * (1 - i), dc * before_c * f * (1 - f), dh * t * o * (1 - o), dc * i * (1 - g * g)], -1)
            d *= inputs.inside[step][:, None]
            grads["enter"] += x.transpose(0, 2, 1) @ d
            grads["recur"] += before_h.transpose(0, 2, 1) @ d
            into = (d @ w["enter"].transpose(0, 2, 1))[..., :STATE] * (1 - x[..., :STATE] ** 2)
            np.add.at(dx, inputs.rows[step], into)
            dh, dc = d @ w["recur"].transpose(0, 2, 1), dc * f * inputs.inside[step][:, None]
        sizes = np.diff(inputs.starts)
        np.add.at(grads["embed"], inputs.columns, np.repeat(dx, sizes, 0) * inputs.weights[:, None])
        return grads

    @classmethod
    def train(cls, pages: int = PAGES, rate: float = 0.01) -> Labeller:
        """A labeller fitted to composed pages by Adam; always the same for the same arguments."""
        labeller = cls(np.random.default_rng(5))
        first, second = ({k: np.zeros_like(v) for k, v in labeller.weights.items()} for _ in range(2))
        batches = [_practice(range(seed, seed + BATCH)) for seed in range(0, pages, BATCH)]
        for step, (inputs, labels) in enumerate(batches * EPOCHS, 1):
            scores, kept = labeller.read(inputs, keep=True)
            wrong = ((_sigmoid(scores) - labels) / len(labels)).astype(np.float32)
            speed = rate * min(1, 2.02 - 2 * step / len(batches) / EPOCHS)
            for name, grad in labeller.gradients(inputs, wrong, kept).items():
                first[name] += 0.1 * (grad - first[name])
                second[name] += 0.01 * (grad * grad - second[name])
                labeller.weights[name] -= speed * (first[name] / (1 - 0.9**step)) / (np.sqrt(second[name] / (1 - 0.99**step)) + 1e-8)
        return labeller

    def texts(self, htmls: list[str | None]) -> list[str]:
        """The article blocks of each page, joined by line ends."""
        pages = [read_blocks(html) for html in htmls]
        out = [""] * len(pages)
        order = sorted((k for k, page in enumerate(pages) if page), key=lambda k: len(pages[k]))
        while order:
            # pages of similar length are read together, and a very long one alone
            group = [k for n, k in enumerate(order[:256]) if not n or (n + 1) * len(pages[k]) <= 1 << 14]
            order = order[len(group) :]
            scores = self.read(Inputs([pages[k] for k in group]))[0]
            at = 0
            for k in group:
                out[k] = "\n".join(b.text for b, score in zip(pages[k], scores[at : at + len(pages[k])]) if score >= 0)
                at += len(pages[k])
        return out


@lru_cache(maxsize=1)
def trained_labeller() -> Labeller:
    return Labeller.train()


def main_text(html: Column, labeller: Labeller | None = None) -> Column:
    """The article of a page without what surrounds it: its blocks in order, one per line.

    Null, empty and textless pages give the empty text. The labeller's weights, some 200 KB, are shipped
    with the code; without one, a labeller is trained where the job starts.
    """
    labeller = labeller or trained_labeller()

    @F.arrow_udf("string")
    def extract(htmls: pa.Array) -> pa.Array:
        return pa.array((text for part in _parts(htmls) for text in labeller.texts(part)), pa.string())

    return extract(html)


def _parts(htmls: pa.Array, chars: int = 1 << 23) -> Iterator[list[str | None]]:
    """The pages of a batch, some megabytes at a time."""
    part, size = [], 0
    for html in htmls:
        part.append(html.as_py())
        size += len(part[-1] or "")
        if size > chars:
            yield part
            part, size = [], 0
    yield part


def page_texts(spark: SparkSession, base: str) -> DataFrame:
    """The main text of all `pages`, with its length in characters."""
    pages = spark.read.parquet(f"{base}/pages.parquet").select("page_id", "url", main_text(F.col("html")).alias("text"))
    return pages.select("*", F.length("text").cast("long").alias("n_chars"))
