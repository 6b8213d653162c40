"""The main text of web pages, by a recurrent network over their text blocks.

A page becomes the sequence of its blocks.  Each is described by the tags, classes and
ids it lies in and by its hashed words.  A bidirectional LSTM reads the whole sequence,
so what stands around a block helps to judge it.  It learns from a sample of pages whose
markup names the article.  Copies of these with renamed containers and with inserted
comments, notices and the like teach it other layouts.
"""

from __future__ import annotations

import html
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']*+(?:"[^"]*"[^>"']*+|'[^']*'[^>"']*+)*+|[^>]*+))>|<[!?][^>]*>""", re.S)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_HIDDEN = frozenset("script style head title template noscript textarea select svg iframe object".split())
_RAW = frozenset("script style title textarea noscript iframe".split())
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
_INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span "
                    "strike strong sub sup time tt u var wbr img".split())
_ARTICLE = frozenset("article main".split())
# How pages name containers of the article and of everything else.
_CONTENT_NAMES = [["div", w] for w in "content post entry story text body main".split()] + [["article"], ["main"], ["section"], ["div"]]
_OTHER_NAMES = [["div", w] for w in ("comments", "comment", "sidebar", "menu", "navigation", "cookie notice", "notice", "banner",
                                     "ad", "ads", "advert", "promo", "sponsored", "related", "share", "social", "newsletter",
                                     "subscribe", "breadcrumb", "header", "footer", "copyright", "popup", "widget")]
_OTHER_NAMES += [["section", "comments"], ["ol", "comments"], ["aside"], ["nav"], ["footer"], ["header"], ["form"], ["dialog"], ["button"]]
_ASIDE = frozenset(" ".join(n[-1] for n in _OTHER_NAMES).split())
_PATH, _WORDS, _HIDDEN_UNITS = 256, 32, 16


def text_blocks(page: str | None) -> list[tuple[tuple[str, ...], str]]:
    """The visible text of a page as (names of the enclosing elements, text).

    Names are tags and the words of class, id and role.  References are decoded and white
    space is one space.  Unclosed tags end with the block or element around them.
    """
    page, blocks, open_, text, at = page or "", [], [], [], 0
    names: tuple[str, ...] = ()
    hidden = 0

    def close() -> None:
        if text:
            clean = " ".join(html.unescape("".join(text)).split())
            if clean:
                blocks.append((names, clean))
            text.clear()

    while True:
        tag = _TAG.search(page, at)
        between = page[at:tag.start() if tag else len(page)]
        if between and not hidden:
            if not text:
                names = tuple(n for element in open_ for n in element[1])
            text.append(between)
        if not tag:
            break
        at = tag.end()
        name = (tag[2] or "").lower()
        if not name:
            continue
        if name not in _INLINE and name != "br":
            close()
        elif name == "br":
            text.append(" ")
        if tag[1]:
            last = next((k for k in reversed(range(len(open_))) if open_[k][0] == name), None)
            if last is not None:
                hidden -= sum(element[0] in _HIDDEN for element in open_[last:])
                del open_[last:]
        elif name not in _VOID:
            if name not in _INLINE and (last := next((k for k, e in enumerate(open_) if e[0] == "p"), None)) is not None:
                del open_[last:]
            if name in _RAW:
                end = re.compile(f"</{name}", re.I).search(page, at)
                at = end.start() if end else len(page)
            words = " ".join(filter(None, (w for m in _NAMES.findall(tag[3]) for w in m))).lower()
            open_.append((name, [name, *re.findall(r"[a-z]+", words)]))
            hidden += name in _HIDDEN
    close()
    return blocks


@lru_cache(maxsize=100_000)
def _path_vector(names: tuple[str, ...]) -> np.ndarray:
    vector = np.zeros(_PATH, np.float32)
    for name in names:
        # Two places each, so that hardly any two names look alike.
        vector[[zlib.crc32(name.encode()) % _PATH, zlib.crc32(name.encode(), 1) % _PATH]] = 1
    return vector


def _vectors(blocks: list[tuple[tuple[str, ...], str]]) -> np.ndarray:
    rows = np.zeros((len(blocks), _PATH + _WORDS + 3), np.float32)
    for row, (names, text) in zip(rows, blocks):
        row[:_PATH] = _path_vector(names)
        words = text.lower().encode().split()
        hashed = np.fromiter(map(zlib.crc32, words), np.uint32, len(words)) % _WORDS
        row[_PATH:-3] = np.bincount(hashed, minlength=_WORDS) / (len(words) or 1)
        row[-3:] = np.log1p(len(words)) / 5, text[-1] in ".!?", len(text) / (len(words) or 1) / 10
    return rows


class BlockLabeller:
    """A bidirectional LSTM with one output for each block: is it main text?"""

    def __init__(self, seed: int = 3):
        rng, d, h = np.random.default_rng(seed), _PATH + _WORDS + 3, _HIDDEN_UNITS
        self.weights = {"out": rng.normal(0, 0.2, 2 * h), "bias": np.zeros(1)}
        for side in "fb":
            self.weights |= {f"{side}x": rng.normal(0, d ** -0.5, (d, 4 * h)), f"{side}h": rng.normal(0, h ** -0.5, (h, 4 * h)),
                             f"{side}b": np.repeat([0.0, 1.0, 0.0, 0.0], h)}
        self.weights = {k: v.astype(np.float32) for k, v in self.weights.items()}

    def _read(self, x: np.ndarray, mask: np.ndarray, side: str, keep: list | None) -> np.ndarray:
        w, n = self.weights, _HIDDEN_UNITS
        z = x @ w[side + "x"] + w[side + "b"]
        h = c = np.zeros((x.shape[1], n), np.float32)
        out = np.zeros((*x.shape[:2], n), np.float32)
        for t in range(len(x)) if side == "f" else reversed(range(len(x))):
            g = z[t] + h @ w[side + "h"]
            gates, new = 1 / (1 + np.exp(-g[:, :3 * n])), np.tanh(g[:, 3 * n:])
            i, f, o = gates[:, :n], gates[:, n:2 * n], gates[:, 2 * n:]
            cell = f * c + i * new
            squashed = np.tanh(cell)
            if keep is not None:
                keep.append((t, i, f, o, new, c, h, squashed))
            c, h = cell * mask[t], o * squashed * mask[t]
            out[t] = h
        return out

    def scores(self, x: np.ndarray, mask: np.ndarray, keep: dict | None = None) -> np.ndarray:
        """Probability of main text for each step and page; x is (steps, pages, inputs)."""
        states = np.concatenate([self._read(x, mask, side, None if keep is None else keep.setdefault(side, []))
                                 for side in "fb"], axis=2)
        if keep is not None:
            keep["states"] = states
        return 1 / (1 + np.exp(-(states @ self.weights["out"] + self.weights["bias"])))

    def gradients(self, x: np.ndarray, mask: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        keep, n = {}, _HIDDEN_UNITS
        error = (self.scores(x, mask, keep) - labels) * mask[..., 0] / mask.sum()
        grads = {"out": np.tensordot(error, keep["states"], 2), "bias": error.sum(keepdims=True).reshape(1)}
        for side, part in (("f", slice(0, n)), ("b", slice(n, None))):
            dz, wh = np.zeros((*x.shape[:2], 4 * n), np.float32), self.weights[side + "h"]
            dh = dc = np.zeros((x.shape[1], n), np.float32)
            grads[side + "h"] = np.zeros_like(wh)
            for t, i, f, o, new, c, h, squashed in reversed(keep[side]):
                dh = (dh + error[t][:, None] * self.weights["out"][part]) * mask[t]
                dcell = dc * mask[t] + dh * o * (1 - squashed ** 2)
                dz[t] = np.concatenate([dcell * new * i * (1 - i), dcell * c * f * (1 - f), dh * squashed * o * (1 - o),
                                        dcell * i * (1 - new ** 2)], axis=1)
                grads[side + "h"] += h.T @ dz[t]
                dh, dc = dz[t] @ wh.T, dcell * f
            grads[side + "x"] = np.tensordot(x, dz, ((0, 1), (0, 1)))
            grads[side + "b"] = dz.sum(axis=(0, 1))
        return grads

    def fit(self, pages: list[tuple[np.ndarray, np.ndarray]], steps: int = 500, batch: int = 32, rate: float = 0.01) -> None:
        """Adam over random pages, each given as (vectors, labels)."""
        rng = np.random.default_rng(11)
        first = {k: np.zeros_like(v) for k, v in self.weights.items()}
        second = {k: np.zeros_like(v) for k, v in self.weights.items()}
        for step in range(1, steps + 1):
            own = [pages[k] for k in rng.integers(len(pages), size=batch)]
            x, mask = padded([p[0] for p in own])
            labels = padded([p[1][:, None] for p in own])[0][..., 0]
            for k, g in self.gradients(x, mask, labels).items():
                first[k] = 0.9 * first[k] + 0.1 * g
                second[k] = 0.99 * second[k] + 0.01 * g ** 2
                self.weights[k] -= (rate * first[k] / (1 - 0.9 ** step) / (np.sqrt(second[k] / (1 - 0.99 ** step)) + 1e-8)).astype(np.float32)


def padded(rows: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    longest = max(map(len, rows))
    x, mask = np.zeros((longest, len(rows), rows[0].shape[1]), np.float32), np.zeros((longest, len(rows), 1), np.float32)
    for k, row in enumerate(rows):
        x[:len(row), k], mask[:len(row), k] = row, 1
    return x, mask


def _is_article(names: tuple[str, ...]) -> bool:
    return any(n in _ARTICLE for n in names) and not any(n in _ASIDE for n in names)


def training_pages(pages: list[str | None]) -> list[tuple[np.ndarray, np.ndarray]]:
    """Pages whose markup names the article, as they are and four times with another layout."""
    rng, out = np.random.default_rng(5), []
    for page in pages:
        blocks = text_blocks(page)[:200]
        labels = [_is_article(names) for names, _ in blocks]
        if not any(labels):
            continue
        out.append((_vectors(blocks), np.array(labels, np.float32)))
        for _ in range(4):
            box, changed = _CONTENT_NAMES[rng.integers(len(_CONTENT_NAMES))], []
            for (names, text), label in zip(blocks, labels):
                if label:
                    names = tuple(m for n in names for m in (box if n in _ARTICLE else [n]))
                changed.append((names, text, label))
            for _ in range(rng.integers(2, 6)):
                other, at = _OTHER_NAMES[rng.integers(len(_OTHER_NAMES))], int(rng.integers(1, len(changed) + 1))
                around = changed[at - 1][0] if rng.random() < 0.7 else ("html", "body")
                around = tuple(n for n in around if n not in ("p", "b", "li", "ul", "a"))
                words = " ".join(other[1:]).split()
                new = [((*around, other[0], *words, *(["p"] if rng.random() < 0.6 else [])), blocks[k][1], False)
                       for k in rng.integers(len(blocks), size=rng.integers(1, 5))]
                changed[at:at] = new
            out.append((_vectors([c[:2] for c in changed]), np.array([c[2] for c in changed], np.float32)))
    return out


def main_text(pages: DataFrame, sample_pages: int = 300) -> DataFrame:
    """Replace html by text: the page's main text, its blocks joined by an empty line.

    Other columns are kept.  The network learns from at most ``sample_pages`` pages with
    an article or main element, chosen by a hash of the html; if there are none, a block
    counts as main text unless its markup says otherwise.  A page that is null, empty or
    without main text gives an empty text.
    """
    kept = [c for c in pages.columns if c not in ("html", "text")]
    source = F.col("html").cast("string")
    sample = (pages.select(source.alias("html")).where(F.lower("html").rlike("<(article|main)[ >]"))
              .orderBy(F.xxhash64("html")).limit(sample_pages).collect())
    learnt = training_pages([row.html for row in sample])
    labeller = BlockLabeller() if learnt else None
    if labeller:
        labeller.fit(learnt)
    model = pages.sparkSession.sparkContext.broadcast(labeller)

    def judged(pages_: list[list]) -> list[np.ndarray]:
        """For each page which of its blocks are main text."""
        if model.value is None:
            return [np.array([not any(n in _ASIDE for n in names) for names, _ in blocks], bool) for blocks in pages_]
        result = [np.zeros(0, bool)] * len(pages_)
        order = sorted((k for k, blocks in enumerate(pages_) if blocks), key=lambda k: len(pages_[k]))
        while order:
            # Pages of like length together, about 20,000 blocks at once.
            own = order[-max(1, 20_000 // len(pages_[order[-1]])):]
            del order[-len(own):]
            scores = model.value.scores(*padded([_vectors(pages_[k]) for k in own]))
            for column, k in enumerate(own):
                result[k] = scores[:len(pages_[k]), column] > 0.5
        return result

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                blocks = [text_blocks(h.as_py()) for h in part.column(part.num_columns - 1)]
                texts = ["\n\n".join(text for (_, text), good in zip(own, which) if good) for own, which in zip(blocks, judged(blocks))]
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], pa.array(texts, pa.string())], [*part.schema.names[:-1], "text"])

    rows = pages.select(*kept, source.alias("html"))
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema[:-1]), "text string"])
    return rows.mapInArrow(extract, schema)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each page's main text and its length."""
    pages = spark.read.parquet(f"{tables_dir.rstrip('/')}/pages.parquet").select("page_id", "url", "html")
    return main_text(pages).withColumn("n_chars", F.length("text").cast("bigint"))
