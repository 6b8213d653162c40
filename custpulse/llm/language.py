"""Language identification with character language models.

For each language an interpolated Kneser-Ney model of character 4-grams is counted over
all documents that may be learned from.  A text gets the language whose model needs the
fewest nats per character.  It's rejected if even that model needs far more than it does
for known documents of that language and length.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from custpulse.llm.common import documents, limited_broadcast, stored

ORDER = 4
UNDETERMINED = "und"
_SLICE = 500_000  # characters handled at once; each takes about 100 bytes meanwhile
_SPACE = 32


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Symbol of each code point: itself for letters up to 0xFFFF, a shared private one
    for letters beyond, and a space for everything else."""
    table = np.full(0x110000, _SPACE, np.uint64)
    for code in range(0x110000):
        if chr(code).isalpha():
            table[code] = code if code <= 0xFFFF else 0xE000 | code & 0x7FF
    return table


def _grams(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The 4-grams of all texts, 16 bits a character, and how many each text has.

    Texts are lower-cased, and what lies between letters counts as one space.  A text
    without letters has no 4-grams.
    """
    joined = "\n".join(["", *((t or "").lower() for t in texts), ""])
    codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
    lengths = np.array([len((t or "").lower()) for t in texts], np.int64)
    symbols = _letters()[codes]
    # A line break before each text stands for its start; the last one ends all.
    owner = np.repeat(np.arange(len(texts) + 1), np.append(lengths + 1, 1))
    first = np.zeros(len(codes), bool)
    first[np.cumsum(np.append(0, lengths + 1))] = True
    space = symbols == _SPACE
    kept = first | ~space | ~np.append(True, space[:-1])
    symbols, owner, first = symbols[kept], owner[kept], first[kept]
    grams, start = symbols.copy(), np.maximum.accumulate(np.where(first, np.arange(len(first)), 0))
    for back in range(1, ORDER):
        before = np.append(np.full(back, _SPACE, np.uint64), symbols[:-back])[:len(symbols)]
        within = np.arange(len(symbols)) - start >= back
        grams |= np.where(within, before, np.uint64(_SPACE)) << np.uint64(16 * back)
    real = ~first & (owner < len(texts))
    has_letter = np.bincount(owner[real & (symbols != _SPACE)], minlength=len(texts) + 1) > 0
    real &= has_letter[owner]
    return grams[real], np.bincount(owner[real], minlength=len(texts))[:len(texts)]


def _slices(texts: list) -> Iterator[slice]:
    start = size = 0
    for k, text in enumerate(texts):
        size += len(text or "")
        if size > _SLICE:
            yield slice(start, k + 1)
            start, size = k + 1, 0
    yield slice(start, len(texts))


class KneserNey:
    """One language's model: for each order, sorted keys with their probabilities and
    sorted contexts with the weight of the next lower order."""

    def __init__(self, grams: np.ndarray, counts: np.ndarray, symbols: int):
        order = np.argsort(grams)
        grams, counts = grams[order], counts[order].astype(np.float64)
        self.floor, self.levels = 1 / symbols, []
        for n in range(ORDER, 0, -1):
            once, twice = (counts == 1).sum(), (counts == 2).sum()
            discount = once / (once + 2 * twice) if once and twice else 0.5
            contexts, first, size = np.unique(grams >> np.uint64(16), return_index=True, return_counts=True)
            total = np.add.reduceat(counts, first)
            self.levels.append((grams, (counts - discount) / np.repeat(total, size), contexts, discount * size / total))
            # Below the highest order, what counts is in how many contexts a gram occurs.
            shorter = grams & np.uint64((1 << 16 * (n - 1)) - 1)
            grams, counts = np.unique(shorter, return_counts=True)
            counts = counts.astype(np.float64)

    @staticmethod
    def _look_up(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray, otherwise: float) -> np.ndarray:
        at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
        return np.where(keys[at] == wanted, values[at], otherwise)

    def log_probability(self, grams: np.ndarray) -> np.ndarray:
        """Of each gram's last character after the others."""
        result, weight = np.zeros(len(grams)), np.ones(len(grams))
        for n, (keys, values, contexts, lower) in zip(range(ORDER, 0, -1), self.levels):
            wanted = grams & np.uint64((1 << 16 * n) - 1)
            result += weight * self._look_up(keys, values, wanted, 0.0)
            weight *= self._look_up(contexts, lower, wanted >> np.uint64(16), 1.0)
        return np.log(result + weight * self.floor)


def train(docs: DataFrame) -> dict[str, KneserNey]:
    """A model for each non-null ``lang`` of the documents, from all their texts.

    4-grams are counted over the whole corpus, and every one is in its language's model:
    the rare ones decide the discounts, and a language with few texts has no others.
    The models need about 50 bytes for each distinct 4-gram of a language, in the driver
    and in each task.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.to_pandas()
            for lang, texts in rows.groupby("lang")["text"]:
                texts = texts.tolist()
                parts = [np.unique(_grams(texts[own])[0], return_counts=True) for own in _slices(texts)]
                grams, place = np.unique(np.concatenate([part[0] for part in parts]), return_inverse=True)
                n = np.zeros(len(grams), np.int64)
                np.add.at(n, place, np.concatenate([part[1] for part in parts]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(grams), pa.string()), pa.array(grams.view(np.int64)), pa.array(n)],
                    ["lang", "gram", "n"])

    usable = docs.where("lang IS NOT NULL AND text IS NOT NULL").select(F.col("lang").cast("string").alias("lang"), "text")
    counts = stored(usable.mapInArrow(count, "lang string, gram bigint, n bigint")
                    .groupBy("lang", "gram").agg(F.sum("n").alias("n")), "language-grams")
    table = counts.toArrow()
    grams, n = table["gram"].to_numpy(), table["n"].to_numpy()
    symbols = len(np.unique(grams & 0xFFFF)) + 1
    codes = table["lang"].combine_chunks().dictionary_encode()
    owner = codes.indices.to_numpy()
    return {lang: KneserNey(grams[own := owner == k].view(np.uint64), n[own], symbols)
            for lang, k in sorted((name, k) for k, name in enumerate(codes.dictionary.to_pylist()))}


def identify(docs: DataFrame, learn_from: str = "true", tolerance: float = 3.0) -> DataFrame:
    """Add lang_pred, score (0 to 1), nats (per character) and rejected to the documents.

    ``docs`` needs text and lang; text is dropped, other columns are kept.  The models
    learn from rows for which the SQL condition ``learn_from`` holds.  A null text or one
    without letters is 'und', score 0, and rejected.  Other texts are rejected if their
    nats exceed the median of known documents by more than ``tolerance`` times the
    distance to the 99th percentile, and by 1.5 nats.  Equal scores go to the language
    first in the alphabet.  Without a language to learn every text is 'und'.
    """
    added = ["lang_pred", "score", "nats", "characters", "rejected"]
    kept = [c for c in docs.columns if c != "text" and c not in added]
    learnt = F.coalesce(F.expr(learn_from), F.lit(False))
    models = docs.sparkSession.sparkContext.broadcast(train(docs.where(learnt)))

    @F.pandas_udf("lang_pred string, score double, nats double, characters bigint")
    def predict(texts: pd.Series) -> pd.DataFrame:
        names, texts, parts = list(models.value), texts.tolist(), []
        for own in _slices(texts):
            grams, sizes = _grams(texts[own])
            unique, place = np.unique(grams, return_inverse=True)
            nats = np.zeros((len(sizes), len(names)))
            rows = np.repeat(np.arange(len(sizes)), sizes)
            for k, name in enumerate(names):
                nats[:, k] = -np.bincount(rows, models.value[name].log_probability(unique)[place], len(sizes))
            parts.append(np.column_stack([sizes, nats / np.maximum(sizes, 1)[:, None]]))
        sizes, nats = (x := np.concatenate(parts))[:, 0].astype(np.int64), x[:, 1:]
        if not names:
            return pd.DataFrame({"lang_pred": UNDETERMINED, "score": 0.0, "nats": None, "characters": sizes})
        best = nats.min(axis=1)
        score = 1 / np.exp(-(nats - best[:, None]) * np.minimum(sizes, 40)[:, None]).sum(axis=1)
        return pd.DataFrame({
            "lang_pred": np.where(sizes > 0, np.array(names, object)[nats.argmin(axis=1)], UNDETERMINED),
            "score": np.where(sizes > 0, score, 0.0), "nats": np.where(sizes > 0, best, np.nan), "characters": sizes})

    guess = predict(F.col("text").cast("string"))
    found = stored(docs.select(*kept, learnt.alias("learnt#"), guess.alias("guess#")), "language-guesses")
    found = found.select(*kept, "learnt#", "guess#.*", F.floor(F.log2(F.greatest("guess#.characters", F.lit(1)))).alias("size#"))
    # A row for each language, and for each of its doublings of length with some documents.
    known = found.where("`learnt#` AND lang = lang_pred")
    middle = F.percentile_approx("nats", F.array(F.lit(0.5), F.lit(0.99)))
    by_size = (known.groupBy("lang_pred", "size#").agg(middle.alias("sized#"), F.count(F.lit(1)).alias("n#"))
               .where("`n#` >= 20").drop("n#"))
    by_language = known.groupBy("lang_pred").agg(middle.alias("usual#"))
    usual = F.coalesce("sized#", "usual#")
    most = usual[0] + F.greatest(F.lit(1.5), tolerance * (usual[1] - usual[0]))
    return (found.join(F.broadcast(by_size), ["lang_pred", "size#"], "left").join(F.broadcast(by_language), "lang_pred", "left")
            .select(*kept, "lang_pred", "score", "nats", "characters",
                    ((F.col("lang_pred") == UNDETERMINED) | F.coalesce(F.col("nats") > most, F.lit(False))).alias("rejected")))


def in_known_languages(docs: DataFrame) -> DataFrame:
    """The documents whose language is recognised, with all their columns."""
    key = F.xxhash64(F.col("text").cast("string"))
    found = identify(docs.select("doc_id", "text", "lang", key.alias("text_key")))
    bad = limited_broadcast(stored(found.where("rejected").select("doc_id", "text_key").distinct(), "language-rejected"), 1_000_000)
    return docs.alias("d").join(bad.alias("r"), F.col("d.doc_id").eqNullSafe(F.col("r.doc_id"))
                                & (F.xxhash64(F.col("d.text").cast("string")) == F.col("r.text_key")), "left_anti")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's language, with a quarter of the documents held out of learning."""
    held_out = "crc32(CAST(doc_id AS STRING)) % 4 = 2"
    found = identify(documents(spark, tables_dir).select("doc_id", "text", "lang"), f"NOT coalesce({held_out}, false)")
    return found.select("doc_id", F.coalesce(F.expr(held_out), F.lit(False)).alias("held_out"), "lang_pred", "score", "nats", "rejected")
