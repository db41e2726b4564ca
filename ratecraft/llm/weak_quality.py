"""A quality classifier without hand-made labels.

Simple heuristics vote good, bad or nothing on every document. An
expectation-maximisation run over the counts of vote patterns estimates how
often each heuristic is right and, from that, how likely a document with given
votes is good. These probabilities train a linear scorer on hashed features,
which also judges documents on which the heuristics disagree or stay silent.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType, StringType

from ratecraft.llm.logistic import fit_logistic, sigmoid
from ratecraft.llm.tables import corpus_table

DIMENSIONS = 512
SAMPLE = 6000
THRESHOLD = 0.5
STRETCH = 50
_RUN = re.compile(r"(.)\1+", re.DOTALL)


class _Shapes(dict):
    """For str.translate: lower-case letters to a, upper-case to A, digits to 0; white space and signs stay."""

    def __missing__(self, code: int) -> str:
        c = chr(code)
        self[code] = "A" if c.isupper() else "a" if c.isalpha() else "0" if c.isdigit() else c
        return self[code]


_SHAPES = _Shapes()


def _share(part: float, whole: float) -> float:
    return part / whole if whole else 0.0


def measures(text: str) -> tuple[dict[str, float], Counter, int]:
    """Shares that the heuristics judge, the word shapes with their counts, and the number of words."""
    words = text.split()
    shapes = text.translate(_SHAPES)
    n, lines = len(words), [x for x in text.split("\n") if x]
    lower, upper, digits = shapes.count("a"), shapes.count("A"), shapes.count("0")
    printed = sum(map(len, words))
    stretches = [words[i : i + STRETCH] for i in range(0, n, STRETCH)]
    usual = sum(shapes.count(c) for c in ".,;:?'\"()-")
    return {
        "repeats": _share(sum(map(str.__eq__, words, words[1:])), n),
        "variety": _share(sum(len(set(s)) for s in stretches), n),
        "signs": _share(printed - lower - upper - digits - usual, printed),
        "capitals": _share(upper, lower + upper),
        "letters": _share(lower + upper, printed),
        "copied lines": _share(len(lines) - len(set(lines)), len(lines)),
    }, Counter(shapes.split()), n


#: Measure, then the bounds beyond which it votes bad and good; a low variety and few letters are bad, a high share of the rest.
HEURISTICS = (
    ("repeats", 0.10, 0.03), ("variety", 0.50, 0.70), ("signs", 0.03, 0.005), ("capitals", 0.40, 0.25),
    ("letters", 0.75, 0.80), ("copied lines", 0.40, 0.0),
)


def votes(found: dict[str, float], n: int) -> list[int]:
    """1 for good, -1 for bad, 0 for no vote, by heuristic. A text without words gets no votes."""
    out = []
    for name, bad, good in HEURISTICS:
        x = found[name]
        if good > bad:
            x, bad, good = -x, -bad, -good
        out.append(0 if not n else -1 if x > bad else 1 if x <= good else 0)
    return out


def hashed_features(found: dict[str, float], shapes: Counter, n: int) -> np.ndarray:
    """Square roots of the measures and of the shares of word shapes, added up in hashed places."""
    x = np.zeros(DIMENSIONS, np.float32)
    short: Counter = Counter()
    for shape, count in shapes.items():
        short[_RUN.sub(r"\1", shape)] += count
    for name, value in [*((k, abs(v)) for k, v in found.items()), *((f"shape {k}", v / n) for k, v in short.items())]:
        x[zlib.crc32(name.encode("utf-8", "replace")) % DIMENSIONS] += value**0.5
    return x


def estimate(patterns: np.ndarray, counts: np.ndarray, turns: int = 200) -> np.ndarray:
    """The probability of good for each vote pattern (rows of -1, 0, 1), from how often each pattern occurs.

    Heuristics are taken to err independently given the truth. Each looks for a
    defect of its own, so at the start a single bad vote makes a document
    probably bad; this also settles which class is which.
    """
    good = np.where((patterns < 0).any(1), 0.1, 0.95)
    for _ in range(turns):
        before = good
        log = np.zeros((2, len(patterns)))
        for k, belief in enumerate((1 - good, good)):
            weight = counts * belief
            log[k] = np.log(weight.sum() + 1)
            for vote in (-1, 0, 1):
                chance = np.log((weight[:, None] * (patterns == vote)).sum(0) + 1) - np.log(weight.sum() + 3)
                log[k] += ((patterns == vote) * chance).sum(1)
        good = sigmoid(log[1] - log[0])
        if np.abs(good - before).max() < 1e-9:
            break
    return good


@dataclass
class QualityModel:
    beta: np.ndarray

    def score(self, texts: pd.Series) -> np.ndarray:
        out = np.zeros(len(texts))
        for i, text in enumerate(texts):
            found, shapes, n = measures(text or "")
            if n:
                out[i] = sigmoid(hashed_features(found, shapes, n) @ self.beta[:-1] + self.beta[-1])
        return out


@F.pandas_udf(StringType())
def _vote_code(texts: pd.Series) -> pd.Series:
    """The votes as a string of -, 0 and +; empty for a text without words."""
    out = []
    for text in texts:
        found, _, n = measures(text or "")
        out.append("".join("-0+"[v + 1] for v in votes(found, n)) if n else "")
    return pd.Series(out)


@F.pandas_udf(ArrayType(FloatType()))
def _features(texts: pd.Series) -> pd.Series:
    return pd.Series([hashed_features(*measures(text)) for text in texts])


def fit_quality(docs: DataFrame, text_col: str = "text", sample: int = SAMPLE) -> QualityModel:
    """Estimate the heuristics over all documents and train the scorer on up to ``sample`` of them.

    What reaches the driver is bounded: one row per vote pattern (3 to the
    number of heuristics) and ``sample`` rows of features, picked by a hash of
    the text.
    """
    voted = docs.select(F.col(text_col).alias("text"), _vote_code(F.col(text_col)).alias("code"))
    counted = voted.where("code != ''").groupBy("code").count().toPandas()
    if counted.empty:
        return QualityModel(np.zeros(DIMENSIONS + 1))
    patterns = np.array([["-0+".index(c) - 1 for c in code] for code in counted["code"]])
    belief = dict(zip(counted["code"], estimate(patterns, counted["count"].to_numpy(float)), strict=True))
    some = docs.select(F.col(text_col).alias("text")).where(r"text rlike '\\S'").withColumn("h", F.xxhash64("text"))
    edge = some.select("h").distinct().orderBy("h").limit(sample).agg(F.max("h")).first()[0]
    taken = some.where(F.col("h") <= edge).dropDuplicates(["h"])
    rows = taken.select(_vote_code("text").alias("code"), _features("text").alias("x")).where("code != ''").toPandas()
    x = np.stack(rows.pop("x").to_numpy())
    return QualityModel(fit_logistic(x, rows["code"].map(belief).to_numpy(float), np.ones(len(x))))


def quality_score(docs: DataFrame, model: QualityModel, text_col: str = "text") -> Column:
    """A column with the probability that a text is good. Null, empty and blank texts score 0."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(sent.value.score(texts))

    return score(F.col(text_col))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality score of every document, and whether it is good enough to keep."""
    docs = corpus_table(spark, data_dir, "documents")
    scored = docs.select("doc_id", quality_score(docs, fit_quality(docs)).alias("score"))
    return scored.withColumn("kept", F.col("score") >= THRESHOLD)


def good_documents(docs: DataFrame) -> DataFrame:
    """``docs`` without those of low quality."""
    return docs.where(quality_score(docs, fit_quality(docs)) >= THRESHOLD)
