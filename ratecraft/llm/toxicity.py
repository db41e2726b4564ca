"""Toxicity by compression distance.

One zstandard dictionary is trained on ordinary text, another on toxic text. A
window of a document that the toxic dictionary compresses much better than the
ordinary one holds toxic wording. The best windows of a document, with its
length, give a score calibrated on labelled documents.

Two choices make short words visible to a compressor, which gains nothing from
copying five bytes. Text is widened first: each letter, with those before it in
its word, becomes four bytes, so an inflected word shares its stem with others
wherever it stands. And the toxic dictionary holds the same ordinary text as
the other, preceded by what sets toxic documents apart, so ordinary windows
come out equally long under both.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecraft.llm.logistic import fit_logistic, sigmoid
from ratecraft.llm.tables import corpus_table

WINDOW = 64
WIDE = 4
CONTEXT = 6
LEVEL = 5
ORDINARY_BYTES = 32_768
EXCERPT = 400
SAMPLE = 3000
FOLDS = 3
LONGEST_SAMPLE = 20_000
THRESHOLD = 0.7

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_LOWER[9:14] = 32
_WORD = re.compile(rb"[^\x20\x09-\x0D]+")


def widened(text: bytes) -> bytes:
    """``WIDE`` bytes for each byte: a hash of it and up to ``CONTEXT`` bytes before it in its word, A-Z taken as a-z."""
    low = _LOWER[np.frombuffer(b" " * CONTEXT + text, np.uint8)]
    place = np.arange(len(low), dtype=np.int32)
    depth = (place - np.maximum.accumulate(np.where(low == 32, place, 0)))[CONTEXT:]
    code = np.zeros(len(text), np.uint32)
    for back in range(CONTEXT, -1, -1):
        letter = np.where(depth >= back, low[CONTEXT - back : len(low) - back], 0).astype(np.uint32)
        code = code * np.uint32(0x01000193) + letter * np.uint32(0x9E3779B1)
    code = (code ^ (code >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
    return (code ^ (code >> np.uint32(13))).tobytes()


@dataclass
class ToxicityModel:
    """Both dictionaries and the calibration."""

    toxic: bytes
    ordinary: bytes
    beta: np.ndarray | None = None

    def __getstate__(self) -> dict:
        return {"toxic": self.toxic, "ordinary": self.ordinary, "beta": self.beta}

    @cached_property
    def _compressors(self) -> list[zstandard.ZstdCompressor]:
        made = []
        for content in (self.ordinary, self.toxic):
            known = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            known.precompute_compress(level=LEVEL)
            made.append(zstandard.ZstdCompressor(level=LEVEL, dict_data=known, write_content_size=False, write_dict_id=False))
        return made

    def features(self, text: str | None) -> list[float]:
        """Bytes saved by the toxic dictionary in the best three windows, and the log of the number of windows."""
        wide = widened((text or "").encode("utf-8", "replace") + b" ")
        ordinary, toxic = (c.compress for c in self._compressors)
        step = WINDOW * WIDE
        best = [0, 0, 0]
        for i in range(0, len(wide), step):
            part = wide[i : i + step]
            saved = len(ordinary(part)) - len(toxic(part))
            if saved > best[0]:
                best = sorted([saved, *best[1:]])
        return [*map(float, best[::-1]), float(np.log1p(len(wide) / step))]

    def score(self, texts: Iterator[str | None]) -> np.ndarray:
        x = np.array([self.features(t) for t in texts], float).reshape(-1, 4)
        return sigmoid(x @ self.beta[:-1] + self.beta[-1])


def _telling_words(toxic: list[bytes], ordinary: list[bytes]) -> list[bytes]:
    """Words in at least 2 % of the toxic texts, eight times the share that they have in ordinary ones; rarest first."""
    of_toxic, of_ordinary = Counter(), Counter()
    for texts, seen in ((toxic, of_toxic), (ordinary, of_ordinary)):
        for text in texts:
            seen.update(set(_WORD.findall(text.lower())))
    least = max(3, 0.02 * len(toxic))
    found = [
        (n, word) for word, n in of_toxic.items()
        if n >= least and (n + 0.5) / len(toxic) > 8 * (of_ordinary[word] + 0.5) / max(1, len(ordinary))
    ]
    return [word for _, word in sorted(found)]


def _with_dictionaries(sample: pd.DataFrame) -> ToxicityModel:
    toxic, ordinary = ([t.encode("utf-8", "replace") for t in sample.text[sample.toxic == y]] for y in (1, 0))
    # Excerpts from different places of the ordinary texts, so that many of them share the dictionary.
    usual = b" ".join(t[k * 997 % max(1, len(t) - EXCERPT) :][:EXCERPT] for k, t in enumerate(ordinary))[:ORDINARY_BYTES]
    telling = b" ".join(_telling_words(toxic, ordinary))
    return ToxicityModel(widened(b" " + telling + b" " + usual), widened(usual))


def best_cut(scores: np.ndarray, y: np.ndarray, weight: np.ndarray) -> float | None:
    """The cut between two scores with the largest F1 of weighted rows; none where a class is missing."""
    if not 0 < y.sum() < len(y):
        return None
    order = np.argsort(-scores, kind="stable")
    ranked, caught, taken = scores[order], np.cumsum((weight * y)[order]), np.cumsum(weight[order])
    between = np.flatnonzero(ranked[:-1] > ranked[1:])
    if not len(between):
        return None
    at = between[(2 * caught / (taken + caught[-1]))[between].argmax()]
    return float(ranked[at] + ranked[at + 1]) / 2


def fit_toxicity(sample: pd.DataFrame, toxic_share: float) -> ToxicityModel:
    """Train on rows (text, toxic 0/1). ``toxic_share`` is that of all labelled documents, for the calibration.

    Each text is measured with dictionaries that haven't seen it. A logistic
    curve is fitted to that and moved so that the cut which parts the two
    classes best gets the score ``THRESHOLD``.
    """
    sample = sample.dropna(subset=["text"]).drop_duplicates("text").reset_index(drop=True)
    x, y = np.zeros((len(sample), 4)), sample.toxic.to_numpy(float)
    for fold in range(FOLDS):
        unseen = sample.index % FOLDS == fold
        if unseen.any():
            part = _with_dictionaries(sample[~unseen])
            x[unseen] = [part.features(t) for t in sample.text[unseen]]
    share = np.clip(y.mean() if len(y) else 0.5, 1e-3, 1 - 1e-3)
    toxic_share = float(np.clip(toxic_share, 1e-3, 1 - 1e-3))
    weight = np.where(y > 0, toxic_share / share, (1 - toxic_share) / (1 - share))
    beta = fit_logistic(x, y, weight)
    cut = best_cut(x @ beta[:-1] + beta[-1], y, weight)
    if cut is not None:
        beta[-1] += np.log(THRESHOLD / (1 - THRESHOLD)) - cut
    model = _with_dictionaries(sample)
    model.beta = beta
    return model


def labelled_sample(docs: DataFrame, labels: DataFrame, most: int = SAMPLE) -> tuple[pd.DataFrame, float]:
    """Up to ``most`` labelled texts of each class, picked by a hash of the id, and the toxic share of all labels.

    Texts over ``LONGEST_SAMPLE`` characters aren't used for training, so the
    sample has a fixed bound. ``labels`` has doc_id and toxic; null labels are left out.
    """
    labels = labels.where("toxic in (0, 1) and doc_id is not null").select("doc_id", "toxic")
    share = labels.agg(F.avg("toxic")).first()[0] or 0.0
    picked = None
    for y in (0, 1):
        some = labels.where(F.col("toxic") == y).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
        picked = some if picked is None else picked.union(some)
    texts = docs.select("doc_id", "text").where(F.length("text") <= LONGEST_SAMPLE).join(F.broadcast(picked), "doc_id")
    return texts.orderBy(F.xxhash64("doc_id"), "text").select("text", "toxic").toPandas(), share


def toxicity_score(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> Column:
    """A column of scores from 0 to 1. Null and empty texts get the score of a text without toxic windows."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(sent.value.score(texts))

    return score(F.col(text_col))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document. A third of the ids, by checksum, is held out: their labels are never used."""
    docs, labels = corpus_table(spark, data_dir, "documents"), corpus_table(spark, data_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = fit_toxicity(*labelled_sample(docs, labels.where(~held_out)))
    scored = docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), toxicity_score(docs, model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
