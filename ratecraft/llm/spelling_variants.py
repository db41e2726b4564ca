"""Spelling variants of words: rare words one letter away from a much more frequent one.

Two words that differ by one inserted, deleted or replaced letter share their
first or their last half. So each word is dealt out twice, by either half, and
all words near each other meet. Every part of the vocabulary gets an FM-index
of its words, set between delimiters: an interval of ranks among all sorted
suffixes stands for the places that a string occurs at, and one step narrows it
by the letter before. A word is looked up by matching one half exactly, from
its end of the word, and going on across the other half with one error
allowed. For the first half, the index holds the words backwards, so the same
search runs from either side.

An error is a replaced letter, or a letter left out of the longer word; the
shorter word need not look for the longer one.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratecraft.llm.tables import stored

LETTERS = "[A-Za-zÀ-ÿ]+"
SHORTEST = 7
LEAST_COUNT = 2
TIMES = 10  # a form is at least so many times as frequent as its variant
INDEX_WORDS = 20_000
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _codes(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The code points of all words in a row, and where each word starts; the end of the last comes last."""
    bounds = np.cumsum([0, *map(len, words)])
    return np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64), bounds


class WordIndex:
    """An FM-index over distinct words. ``letters`` is the sorted alphabet; the delimiter is letter 0."""

    def __init__(self, words: list[str]):
        self.order = order = np.array(sorted(range(len(words)), key=words.__getitem__))
        # The last word goes first, so that the delimiters have the order of the words after them.
        turned = [words[i] for i in (order[-1], *order[:-1])]
        points, bounds = _codes(turned)
        self.letters = np.concatenate([[-1], np.unique(points)])
        lengths = np.diff(bounds)
        ends = bounds[1:] + np.arange(len(words))
        text = np.zeros(len(points) + len(words), np.int64)
        inner = np.ones(len(text), bool)
        inner[ends] = False
        text[inner] = np.searchsorted(self.letters, points)
        left = np.repeat(ends, lengths + 1) - np.arange(len(text))  # letters up to the delimiter
        before = np.zeros(len(text), np.int64)
        before[1:] = text[:-1]
        self._index(text, left, before)

    def _index(self, text: np.ndarray, left: np.ndarray, before: np.ndarray) -> None:
        """Sort all suffixes, up to their delimiters, by doubling lengths; ties keep the order of the text."""
        n, rank, step = len(text), text, 1
        while step <= left.max():
            follower = np.zeros(n, np.int64)
            inside = np.flatnonzero(left >= step)
            follower[inside] = rank[inside + step]
            _, rank = np.unique(rank * (n + 1) + follower, return_inverse=True)
            step *= 2
        suffixes = np.argsort(rank, kind="stable")
        self.before = before[suffixes]  # the letter before each suffix, by the suffix's rank
        self.size = n
        self.slots = np.sort(self.before * n + np.arange(n))
        # The rank at which the same letter stood last, to list the letters of an interval once.
        self.last = np.full(n, -1)
        letter, place = self.slots // n, self.slots % n
        self.last[place[1:]] = np.where(letter[1:] == letter[:-1], place[:-1], -1)

    def step(self, letter: np.ndarray | int, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The intervals of the same strings with ``letter`` before them."""
        return np.searchsorted(self.slots, letter * self.size + low), np.searchsorted(self.slots, letter * self.size + high)

    def letters_before(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All different letters before the strings of each interval: number of the interval, letter."""
        wide = high - low > len(self.letters)
        rows = np.flatnonzero(~wide)
        which = np.repeat(rows, (high - low)[rows])
        place = np.arange(len(which)) - np.repeat(np.cumsum((high - low)[rows]) - (high - low)[rows], (high - low)[rows]) + low[which]
        once = self.last[place] < low[which]
        # For wide intervals trying the whole alphabet is cheaper.
        rows = np.flatnonzero(wide)
        tried, letter = np.repeat(rows, len(self.letters)), np.tile(np.arange(len(self.letters)), len(rows))
        return np.concatenate([which[once], tried]), np.concatenate([self.before[place[once]], letter])


def _search(
    index: WordIndex, words: list[str], reach: np.ndarray, replace: np.ndarray, omit: np.ndarray, backwards: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (number of the query, number of the indexed word) that differ by one error.

    The error lies among the first ``reach`` letters of a query; the others
    match as they are. ``replace`` and ``omit`` tell which queries may replace a
    letter by a later one of the alphabet, or leave one out. Of equal neighbours
    only one is left out: the last one in reading direction, which comes first
    if words are ``backwards``.
    """
    points, bounds = _codes(words)
    found = np.searchsorted(index.letters, points)
    known = index.letters[np.minimum(found, len(index.letters) - 1)] == points
    letters = np.where(known, found, -1)
    near = np.zeros(len(points), bool)  # whether the neighbour on the side that counts is equal
    if backwards:
        near[1:] = points[1:] == points[:-1]
        near[bounds[:-1]] = False
    else:
        near[:-1] = points[1:] == points[:-1]
        near[bounds[1:] - 1] = False
    query = np.arange(len(words))
    place, end = bounds[1:] - 1, bounds[:-1]  # the letter to match next; where the word begins
    low, high = np.zeros(len(words), np.int64), np.full(len(words), len(index.order))  # the delimiters come first
    wrong = np.zeros(len(words), bool)
    out = []
    while len(query):
        done = place < end[query]
        hit = np.flatnonzero(done & wrong)
        if len(hit):
            a, b = index.step(0, low[hit], high[hit])
            out.append((query[hit[b > a]], a[b > a]))
        rows = np.flatnonzero(~done)
        query, place, low, high, wrong = query[rows], place[rows], low[rows], high[rows], wrong[rows]
        free = ~wrong & (place - end[query] < reach[query])
        skip = np.flatnonzero(free & omit[query] & ~near[place])
        swap = np.flatnonzero(free & replace[query])
        which, letter = index.letters_before(low[swap], high[swap])
        swap = swap[which]
        later = index.letters[letter] > points[place[swap]]
        swap, letter = swap[later], letter[later]
        keep = np.flatnonzero(letters[place] > 0)
        moved = np.concatenate([keep, swap])
        a, b = index.step(np.concatenate([letters[place[keep]], letter]), low[moved], high[moved])
        some = b > a
        bad = np.concatenate([wrong[keep], np.ones(len(swap), bool)])
        query, place, low, high, wrong = (
            np.concatenate([query[moved][some], query[skip]]), np.concatenate([place[moved][some], place[skip]]) - 1,
            np.concatenate([a[some], low[skip]]), np.concatenate([b[some], high[skip]]),
            np.concatenate([bad[some], np.ones(len(skip), bool)]),
        )
    if not out:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    query, row = (np.concatenate(x) for x in zip(*out, strict=True))
    return query, index.order[row]


def near_pairs(words: list[str], half: np.ndarray, whole: np.ndarray, first: bool) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of the words that differ by one error and share their first (else last) ``half`` letters.

    Words that are not ``whole`` stand here for pairs with a shorter word only;
    they look for others but aren't found. A pair that shares both halves is
    left to the search by the first one.
    """
    indexed = np.flatnonzero(whole)
    if not len(indexed):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    turned = [w[::-1] for w in words] if first else words
    index = WordIndex([turned[i] for i in indexed])
    size = np.array([len(w) for w in words])
    query, found = _search(index, turned, size - half if first else half, whole, 2 * half != size, first)
    return query, indexed[found]


def _neighbours(rows: pd.DataFrame) -> pd.DataFrame:
    """For each word of one part: how many near words it has here, and the most frequent of them."""
    words, n = rows["word"].tolist(), rows["n"].to_numpy()
    a, b = near_pairs(words, rows["half"].to_numpy(), rows["whole"].to_numpy(), bool(rows["first"].iloc[0]))
    a, b = np.concatenate([a, b]), np.concatenate([b, a])
    by_word = rows["word"].rank(method="dense").to_numpy()
    order = np.lexsort((by_word[b], -n[b], a))
    a, b = a[order], b[order]
    one = np.flatnonzero(np.diff(a, prepend=-1))
    return pd.DataFrame({
        "word": rows["word"].to_numpy()[a[one]], "n_near": np.diff(one, append=len(a)),
        "best_n": n[b[one]], "best": rows["word"].to_numpy()[b[one]],
    })


def word_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The words of all texts (word, n): runs of Latin letters, A-Z as a-z, long and frequent enough to compare."""
    found = docs.select(F.explode(F.regexp_extract_all(F.col(text_col), F.lit(LETTERS), F.lit(0))).alias("found"))
    words = found.where(F.length("found") >= SHORTEST).select(F.translate("found", _UPPER, _LOWER).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= LEAST_COUNT)


def near_words(vocabulary: DataFrame, index_words: int = INDEX_WORDS) -> DataFrame:
    """For each of ``vocabulary`` (word, n; words distinct) with near words: their number and the most frequent one.

    Returns word, n_near, best and best_n. A word of 2h or 2h + 1 letters is
    dealt out by its first and last h letters; one of 2h letters also by h - 1,
    to meet the words that are a letter shorter. The halves grow with the words,
    so no half gathers a fixed share of a growing vocabulary. The number of
    parts grows with it, too.
    """
    parts = max(1, 2 * vocabulary.count() // index_words)
    size, own = F.length("word"), F.floor(F.length("word") / 2).cast("int")
    roles = F.when(size % 2 == 0, F.array(F.struct(own.alias("half"), F.lit(True).alias("whole")), F.struct((own - 1).alias("half"), F.lit(False).alias("whole"))))
    roles = roles.otherwise(F.array(F.struct(own.alias("half"), F.lit(True).alias("whole"))))
    dealt = vocabulary.select("word", "n", F.explode(roles).alias("role")).select("word", "n", "role.*", F.explode(F.array(F.lit(True), F.lit(False))).alias("first"))
    shared = F.when(F.col("first"), F.expr("left(word, half)")).otherwise(F.expr("right(word, half)"))
    dealt = dealt.where("half > 0").withColumn("part", F.pmod(F.xxhash64(shared), F.lit(parts)))
    found = dealt.groupBy("first", "part").applyInPandas(_neighbours, "word string, n_near long, best_n long, best string")
    best = F.min(F.struct((-F.col("best_n")).alias("n"), F.col("best").alias("word")))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select(
        "word", "n_near", F.col("best.word").alias("best"), (-F.col("best.n")).alias("best_n"))


def spelling_variants(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Every word of the texts with its count, form, root and number of near words.

    The form is the near word with the largest count (ties: the first in
    code-point order), if that is ``TIMES`` the word's own at least. The root is
    the end of the chain of forms. Null and empty texts add no words.
    """
    vocabulary = stored(word_counts(docs, text_col), "vocabulary")
    near = near_words(vocabulary)
    joined = vocabulary.join(near, "word", "left")
    much = F.col("best_n") >= TIMES * F.col("n")
    rows = stored(joined.select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(much, F.col("best")).alias("form"), F.when(much, F.col("best_n")).alias("form_n"),
    ), "forms")
    # Counts grow tenfold from form to form, so a chain has fewer than 20 of them; each turn doubles the stretch covered.
    roots = rows.where("form is not null").select("word", F.col("form").alias("root"))
    for _ in range(5):
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("_ahead"))
        roots = stored(roots.join(ahead, "root", "left").select("word", F.coalesce("_ahead", "root").alias("root")), "roots")
        if roots.join(ahead.select("root"), "root", "left_semi").isEmpty():
            break
    return rows.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
