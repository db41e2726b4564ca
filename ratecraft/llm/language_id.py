"""The language of a text, from the average of its subwords' embeddings.

Every run of two to four bytes of a text has an embedding, found by its hash.
Their average goes through a linear softmax. Both are trained by stochastic
gradient descent on short excerpts of labelled texts. Texts kept out of the
training set the softmax's temperature, and the score below which a
prediction is too uncertain to accept.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StringType, StructType

from ratecraft.llm.tables import corpus_table

SAMPLE = 1000
LONGEST_SAMPLE = 20_000
BUCKET_BITS = 15
WIDTH = 16
EXCERPTS = (30, 120, 400)  # bytes
TURNS = 5
BATCH = 64
RATE = 5.0
ACCEPTED_RIGHT = 0.99
UNKNOWN = "und"
CHUNK = 1 << 18

_LETTER = re.compile(r"[^\W\d_]")
_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[65:91] += 32
_PLAIN[[*range(65), *range(91, 97), *range(123, 128)]] = 32  # digits, signs and white space divide words


def subwords(text: bytes) -> np.ndarray:
    """Hashes of all runs of two to four bytes that lie in or beside a word; A-Z count as a-z."""
    plain = _PLAIN[np.frombuffer(b" " + text + b" ", np.uint8)]
    plain = plain[np.concatenate([[True], (plain[1:] != 32) | (plain[:-1] != 32)])].astype(np.uint32)
    found, code = [], plain
    for n in (2, 3, 4):
        code = code[:-1] * np.uint32(0x01000193) + plain[n - 1 :] * np.uint32(0x9E3779B1) + np.uint32(n)
        found.append((code ^ (code >> np.uint32(15))) * np.uint32(0x2C1B3C6D) >> np.uint32(32 - BUCKET_BITS))
        if len(code) < 2:
            break
    return np.concatenate(found).astype(np.int64)


def _chunks(text: str) -> Iterator[bytes]:
    data = text.encode("utf-8", "replace")
    for i in range(0, len(data), CHUNK):
        yield data[i : i + CHUNK]


def _softmax(z: np.ndarray) -> np.ndarray:
    z = np.exp(z - z.max(-1, keepdims=True))
    return z / z.sum(-1, keepdims=True)


@dataclass
class LanguageModel:
    """``table`` holds what each subword adds to each language's sum: its embedding times the softmax's weights."""

    languages: list[str]
    table: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0
    least: float = 0.0

    def sums(self, text: str) -> np.ndarray:
        total, n = np.zeros(len(self.languages)), 0
        for part in _chunks(text):
            ids = subwords(part)
            total += self.table[ids].sum(0)
            n += len(ids)
        return total / max(n, 1) + self.bias

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its probability; ``UNKNOWN`` and 0 for a text without a letter."""
        if not self.languages or not text or not _LETTER.search(text):
            return UNKNOWN, 0.0
        chance = _softmax(self.sums(text) / self.temperature)
        return self.languages[int(chance.argmax())], float(chance.max())


def _descend(parts: list[np.ndarray], truth: np.ndarray, classes: int, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """Train on excerpts, given as their subwords, with a falling rate; returns the table and the bias."""
    embedding = rng.uniform(-1, 1, (1 << BUCKET_BITS, WIDTH)) / WIDTH
    weight, bias = np.zeros((WIDTH, classes)), np.zeros(classes)
    steps = [(turn, i) for turn in range(TURNS) for i in range(0, len(parts), BATCH)]
    for k, (_, i) in enumerate(steps):
        if i == 0:
            order = rng.permutation(len(parts))
        rows = order[i : i + BATCH]
        ids, sizes = np.concatenate([parts[r] for r in rows]), np.array([len(parts[r]) for r in rows])
        mean = np.add.reduceat(embedding[ids], np.cumsum(sizes) - sizes) / sizes[:, None]
        slope = _softmax(mean @ weight + bias)
        slope[np.arange(len(rows)), truth[rows]] -= 1
        slope *= RATE * (1 - k / len(steps)) / len(rows)
        back = np.repeat(slope @ weight.T / sizes[:, None], sizes, axis=0)
        weight -= mean.T @ slope
        bias -= slope.sum(0) / RATE
        for d in range(WIDTH):
            embedding[:, d] -= BATCH * np.bincount(ids, back[:, d], 1 << BUCKET_BITS)
    return (embedding @ weight).astype(np.float32), bias


def fit_languages(sample: pd.DataFrame) -> LanguageModel:
    """Train on rows (text, lang). Every fifth text only serves to calibrate."""
    sample = sample.dropna().drop_duplicates("text")
    sample = sample[sample["text"].str.contains(_LETTER)].reset_index(drop=True)
    languages = sorted(sample["lang"].unique())
    if len(languages) < 2:
        return LanguageModel(languages, np.zeros((1 << BUCKET_BITS, len(languages)), np.float32), np.zeros(len(languages)))
    rng, truth = np.random.default_rng(11), sample["lang"].map(languages.index).to_numpy()
    kept_out = (np.arange(len(sample)) % 5 == 4) & (len(sample) >= 50)
    parts, classes = [], []
    for text, y in zip(sample["text"][~kept_out], truth[~kept_out], strict=True):
        data = text.encode("utf-8", "replace")
        for size in EXCERPTS:
            at = int(rng.integers(max(1, len(data) - size + 1)))
            parts.append(subwords(data[at : at + size]))
            classes.append(y)
    model = LanguageModel(languages, *_descend(parts, np.array(classes), len(languages), rng))
    if kept_out.any():
        # Whole texts are easy, so their beginnings of each excerpt's size are judged as well.
        texts, y = sample["text"][kept_out], truth[kept_out]
        sums = np.array([model.sums(t[:size]) for size in (*EXCERPTS, LONGEST_SAMPLE) for t in texts])
        y = np.tile(y, len(EXCERPTS) + 1)
        heats = np.geomspace(0.05, 20, 60)
        loss = [-np.log(_softmax(sums / heat)[np.arange(len(y)), y] + 1e-12).mean() for heat in heats]
        model.temperature = float(heats[int(np.argmin(loss))])
        chance = _softmax(sums / model.temperature)
        order = np.argsort(-chance.max(1), kind="stable")
        right = np.cumsum((chance.argmax(1) == y)[order]) / np.arange(1, len(y) + 1)
        good = np.flatnonzero(right >= ACCEPTED_RIGHT)
        model.least = float(chance.max(1)[order[good[-1]]]) if len(good) else 1.0
    return model


def language_sample(docs: DataFrame, most: int = SAMPLE) -> pd.DataFrame:
    """Up to ``most`` texts (text, lang) of each language, picked by a hash of the id.

    Only texts of up to ``LONGEST_SAMPLE`` characters are taken, so the sample has a fixed bound for each language.
    """
    labelled = docs.where(F.col("lang").isNotNull() & (F.length("text") <= LONGEST_SAMPLE) & F.col("doc_id").isNotNull())
    counts = labelled.groupBy("lang").agg(F.count(F.lit(1)).alias("_n"))
    # The counts tell which share of a language's rows gives twice the sample; only these are put in order.
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 31))
    few = labelled.select("doc_id", "lang", place.alias("_place")).join(F.broadcast(counts), "lang").where(
        F.col("_place") * F.col("_n") <= (2 * most + 100) * (1 << 31))
    turn = F.row_number().over(Window.partitionBy("lang").orderBy("_place", "doc_id"))
    picked = few.withColumn("_turn", turn).where(F.col("_turn") <= most).select("doc_id").distinct()
    rows = labelled.select("doc_id", "text", "lang").join(F.broadcast(picked), "doc_id")
    return rows.orderBy(F.xxhash64("doc_id"), "text", "lang").select("text", "lang").toPandas()


def language(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> Column:
    """A struct of ``lang``, ``score`` (0 to 1) and ``accepted``, false where the score is too low to rely on.

    Null texts and texts without a letter get ``UNKNOWN``, a score of 0 and aren't accepted.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf(StructType().add("lang", StringType()).add("score", DoubleType()).add("accepted", BooleanType()))
    def predict(texts: pd.Series) -> pd.DataFrame:
        found = pd.DataFrame([sent.value.predict(t) for t in texts], columns=["lang", "score"])
        return found.assign(accepted=(found["score"] >= sent.value.least) & (found["lang"] != UNKNOWN))

    return predict(F.col(text_col))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document. A quarter of the ids, by checksum, is held out: their labels are never used."""
    docs = corpus_table(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    model = fit_languages(language_sample(docs.where(~held_out)))
    told = docs.select("doc_id", held_out.alias("held_out"), language(docs, model).alias("told"))
    return told.select("doc_id", "held_out", F.col("told.lang").alias("lang_pred"), "told.score", "told.accepted")
