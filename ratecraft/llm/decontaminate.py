"""Find benchmark items inside training documents, small edits included.

An item may differ from the text by a share of its words: the error budget.
Split into one piece more than that budget, at least one piece must appear
unchanged. So each piece's opening words are looked up among the word runs of
every document, and only around such hits the true edit distance is computed,
with Myers' bit-parallel algorithm over words.

The pieces of short items are looked up whole, by their own lengths, so that
they don't shorten the openings of all others. An item too short for any edit is
one piece, and finding that piece is finding the item.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecraft.llm.tables import corpus_table, stored
from ratecraft.llm.word_hashes import sequence_hashes, text_words

BUDGET = 0.15
SHORT_WORDS = 8
BLOCK_BYTES = 16_000_000
TELLING_WORDS = 3  # ordinary text holds shorter items by chance

_MATCHES = "array<struct<item_id:bigint,start:bigint,stop:bigint,edits:int>>"


def least_edits(pattern: list, text: list) -> tuple[int, int]:
    """The smallest edit distance between ``pattern`` and any stretch of ``text``, and where the first such stretch ends.

    Myers' algorithm: the differences down one column of the distance table are
    held as bits of two integers, so each step handles the whole pattern.
    """
    m = len(pattern)
    where: dict = defaultdict(int)
    for i, word in enumerate(pattern):
        where[word] |= 1 << i
    every, top = (1 << m) - 1, 1 << (m - 1)
    up, down, distance = every, 0, m
    best = (m, 0)
    for at, word in enumerate(text, 1):
        same = where.get(word, 0)
        across = (((same & up) + up) ^ up) | same | down
        rise, fall = (down | ~(across | up)) & every, up & across
        if rise & top:
            distance += 1
        elif fall & top:
            distance -= 1
        rise, fall = rise << 1, fall << 1
        up, down = (fall | ~(across | rise)) & every, rise & across & every
        if distance < best[0]:
            best = (distance, at)
    return best


class ItemIndex:
    """The pieces of a block of benchmark items, ready to be found in documents."""

    def __init__(self, items: list[tuple[int, str | None]], budget: float = BUDGET):
        ids, texts = [i for i, _ in items], pa.array([t for _, t in items], pa.string())
        self.items, pieces = [], []
        for first, hashes, bounds in text_words(texts):
            for k in range(len(bounds) - 1):
                words = hashes[bounds[k] : bounds[k + 1]]
                if not len(words):
                    continue
                edits = int(budget * len(words))
                cuts = np.linspace(0, len(words), edits + 2).astype(int).tolist()
                pieces += [(len(self.items), a, b - a) for a, b in zip(cuts, cuts[1:], strict=False)]
                self.items.append((ids[first + k], words, edits))
        common = min((n for item, _, n in pieces if len(self.items[item][1]) >= SHORT_WORDS), default=1)
        self.openings: dict[int, dict[int, list[tuple[int, int]]]] = defaultdict(lambda: defaultdict(list))
        for item, start, n in pieces:
            words = self.items[item][1]
            length = n if len(words) < SHORT_WORDS else common
            self.openings[length][int(sequence_hashes(words[start : start + length], length)[0])].append((item, start))
        self.openings = {length: dict(openings) for length, openings in self.openings.items()}
        # Most runs of words fail a look at their first 16 bits.
        self.known, self.possible = {}, {}
        for length, openings in self.openings.items():
            self.known[length] = known = np.array(sorted(openings), np.uint64)
            self.possible[length] = np.zeros(1 << 16, bool)
            self.possible[length][(known >> np.uint64(48)).astype(np.int64)] = True

    def runs(self, words: np.ndarray) -> dict[int, np.ndarray]:
        """Hashes of the word runs of every length that is looked up."""
        return {length: sequence_hashes(words, length) for length in self.openings}

    def matches(self, words: np.ndarray, runs: dict[int, np.ndarray]) -> list[dict]:
        """Items found in a document, by place: item_id, start and stop (in words), edits."""
        found: dict[tuple[int, int], dict] = {}
        checked: dict[int, int] = {}
        for length, openings in self.openings.items():
            here = runs[length]
            near = np.flatnonzero(self.possible[length][(here >> np.uint64(48)).astype(np.int64)])
            for at in near[np.isin(here[near], self.known[length])].tolist():
                for item, start in openings[int(here[at])]:
                    item_id, pattern, edits = self.items[item]
                    if length == len(pattern) and not edits:
                        found[item, at + length] = {"item_id": item_id, "start": at, "stop": at + length, "edits": 0}
                        continue
                    begin = at - start
                    if checked.get(item, -(10**18)) == begin:  # another piece of the same stretch
                        continue
                    checked[item] = begin
                    low, high = max(0, begin - edits), min(len(words), begin + len(pattern) + edits)
                    distance, end = least_edits(pattern.tolist(), words[low:high].tolist())
                    if distance <= edits:
                        back, span = least_edits(pattern[::-1].tolist(), words[low : low + end][::-1].tolist())
                        stop = low + end
                        found[item, stop] = {"item_id": item_id, "start": stop - span, "stop": stop, "edits": min(distance, back)}
        return sorted(found.values(), key=lambda m: (m["start"], m["stop"], m["item_id"]))


def benchmark_matches(
    docs: DataFrame, items: DataFrame, text_col: str = "text", budget: float = BUDGET, into: str = "matches",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """``docs`` with one more column, named by ``into``: the benchmark items that each text holds.

    ``items`` has item_id and text. Words are compared without regard to A-Z or
    a-z and to the kind of white space. A match has at most ``budget`` times the
    item's words inserted, dropped or replaced, so items of up to 6 words match
    only word for word by default. No item is too short to be found: one of a
    word or two matches every text that happens to hold it. Null and empty texts
    match nothing. All other columns and all rows stay; a column that has the new
    one's name is replaced.

    The items are sent to the tasks in blocks of about ``block_bytes``. The result
    of each block is stored before the next one starts, so a large set of
    benchmarks needs more time, not memory.
    """
    items = items.where("text is not null").select(F.col("item_id").cast("long"), "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // block_bytes
    out = docs.withColumn(into, F.array().cast(_MATCHES))
    for block in range(blocks):
        some = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        index = docs.sparkSession.sparkContext.broadcast(ItemIndex([tuple(r) for r in some.collect()], budget))

        @F.pandas_udf(_MATCHES)
        def find(texts, index=index):
            out = []
            for _, hashes, bounds in text_words(pa.array(texts, pa.string(), from_pandas=True)):
                runs = index.value.runs(hashes)
                for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
                    own = {length: run[a : max(a, b - length + 1)] for length, run in runs.items()}
                    out.append(index.value.matches(hashes[a:b], own))
            return pd.Series(out)

        out = out.withColumn(into, F.concat(into, find(F.col(text_col))))
        if block < blocks - 1:
            out = stored(out, "benchmark-matches")
            index.unpersist()
    return out


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, whether it holds benchmark items, and which ones where."""
    docs, items = corpus_table(spark, data_dir, "documents"), corpus_table(spark, data_dir, "benchmark")
    found = benchmark_matches(docs.select("doc_id", "text"), items)
    return found.select("doc_id", (F.size("matches") > 0).alias("contaminated"), "matches")


def clean_documents(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without those that hold a benchmark item of ``TELLING_WORDS`` words or more.

    An item of a word or two says nothing about where a text comes from.
    ``benchmark_matches`` reports it, but the documents stay.
    """
    found = benchmark_matches(docs, items, into="_in_benchmark")
    telling = F.exists("_in_benchmark", lambda m: m["stop"] - m["start"] >= TELLING_WORDS)
    return found.where(~telling).select(*docs.columns)
