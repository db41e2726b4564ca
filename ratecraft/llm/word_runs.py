"""Stretches in which a text repeats the same words over and over, found in a grammar of the text.

Re-Pair replaces pairs of symbols that occur more than once by new symbols, the
most frequent first, until no pair occurs twice. What is left is joined in
twos, so every text ends as one tree. A run lies whole in the smallest node
around it and crosses that node's middle. So each rule is searched once, for
runs across its middle, however often the rule is used; what is found is then
moved to all places where the rule stands, and runs cut off at the end of a
node give way to the longer ones of the nodes above.

All texts of a batch are worked on together, as numpy arrays.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructType

TIMES = 4  # a run holds its period at least so often,
LEAST = 6  # and at least so many words
GROUP_WORDS = 200_000
_WORD = re.compile(r"[^\x20\x09-\x0D]+")
_FIELDS = ((2147483647, 1122334477), (2147483629, 987654323))  # prime, base
_RUN = StructType().add("start", LongType()).add("length", LongType()).add("period", LongType())
_FOUND = StructType().add("runs", ArrayType(_RUN)).add("collapsed", StringType())
_powers: dict[int, np.ndarray] = {}


def _powers_up_to(base: int, prime: int, n: int) -> np.ndarray:
    out = _powers.get(prime, np.ones(1, np.int64))
    while len(out) < n:
        out = np.concatenate([out, out * (int(out[-1]) * base % prime) % prime])
    _powers[prime] = out if len(out) <= 8 * GROUP_WORDS else out[: 8 * GROUP_WORDS]
    return out


class _Prints:
    """Compares stretches of words by two polynomial hashes, modulo primes of 31 bits."""

    def __init__(self, words: np.ndarray):
        self.fields = []
        for prime, base in _FIELDS:
            powers = _powers_up_to(base, prime, len(words) + 1)
            sums = np.zeros(len(words) + 1, np.int64)
            np.cumsum((words + 1) * powers[: len(words)] % prime, out=sums[1:])
            self.fields.append((prime, powers, sums))

    def equal(self, at: np.ndarray, shift: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        """Whether ``length`` words from ``at`` on equal those ``shift`` further on."""
        ok = np.ones(len(at), bool)
        for prime, powers, sums in self.fields:
            near = (sums[at + length] - sums[at]) % prime
            far = (sums[at + shift + length] - sums[at + shift]) % prime
            ok &= near * powers[shift] % prime == far
        return ok

    def reach(self, at: np.ndarray, shift: np.ndarray, room: np.ndarray, back: bool = False) -> np.ndarray:
        """How many words from ``at`` on (before it, if ``back``) equal those ``shift`` further on; ``room`` at most."""
        got = np.zeros_like(at)
        step = 1 << int(room.max(initial=0)).bit_length()
        while step := step >> 1:
            rows = np.flatnonzero(got + step <= room)
            start = at[rows] - got[rows] - step if back else at[rows] + got[rows]
            got[rows[self.equal(start, shift[rows], step)]] += step
        return got


def _spread(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each i, ``counts[i]`` times i, and beside it the numbers from 0 on."""
    which = np.repeat(np.arange(len(counts)), counts)
    return which, np.arange(len(which)) - np.repeat(np.cumsum(counts) - counts, counts)


def _across(
    words: np.ndarray, prints: _Prints, start: np.ndarray, middle: np.ndarray, end: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Runs across the middle of each stretch, cut off at its ends: number of the stretch, start, end, period.

    A run of four periods has two of them on one side of the middle at least,
    so a period counts if the words beside the middle equal the ones next to them.
    """
    found = []
    for right in (True, False):
        most = np.minimum((end - start) // TIMES, (end - middle if right else middle - start) // 2)
        node, period = _spread(most)
        period += 1
        first = middle[node] if right else middle[node] - 2 * period
        ok = words[first] == words[first + period]
        node, period, first = node[ok], period[ok], first[ok]
        ok = prints.equal(first, period, period)
        node, period, first = node[ok], period[ok], first[ok]
        after = prints.reach(first, period, end[node] - period - first)
        before = prints.reach(first, period, first - start[node], back=True)
        found.append((node, first - before, first + after + period, period))
    node, low, high, period = (np.concatenate(x) for x in zip(*found, strict=True))
    ok = (high - low >= np.maximum(LEAST, TIMES * period)) & (low < middle[node]) & (high > middle[node])
    node, low, high, period = node[ok], low[ok], high[ok], period[ok]
    # The same stretch also has the multiples of its smallest period.
    order = np.lexsort((period, high, low, node))
    node, low, high, period = node[order], low[order], high[order], period[order]
    ok = np.ones(len(node), bool)
    ok[1:] = (node[1:] != node[:-1]) | (low[1:] != low[:-1]) | (high[1:] != high[:-1])
    return node[ok], low[ok], high[ok], period[ok]


def _rules(words: np.ndarray, closed: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """The grammar, in rounds: start, middle and end of one use of each new rule, then rule and start of every use.

    ``closed`` marks the last word of each text; texts share no words. One
    round replaces every pair that is more frequent than the pairs that overlap it.
    """
    symbol, at, fresh = words.copy(), np.arange(len(words) + 1), int(words.max(initial=0)) + 1
    closed = closed.copy()
    live = ~closed
    while True:
        here = np.arange(len(symbol))
        alike = np.zeros(len(symbol), bool)
        alike[1:] = symbol[1:] == symbol[:-1]
        # In a row of equal symbols only every other pair counts, since the others overlap it.
        odd = (here - np.maximum.accumulate(np.where(alike, 0, here))) % 2 == 1
        overlaps = np.zeros(len(symbol), bool)
        overlaps[:-1] = odd[:-1] & alike[1:]
        pair = np.flatnonzero(live & ~overlaps)
        kinds, kind, count = np.unique(symbol[pair] << 32 | symbol[np.minimum(pair + 1, len(symbol) - 1)], return_inverse=True, return_counts=True)
        live[pair[count[kind] < 2]] = False
        if not (count > 1).any():
            break
        rank = np.empty(len(kinds), np.int64)
        rank[np.lexsort((kinds * 0x9E3779B97F4A7C1 >> 20, count))] = np.arange(1, len(kinds) + 1)
        weight = np.zeros(len(symbol) + 2, np.int64)
        weight[pair + 1] = np.where(count > 1, rank, 0)[kind]
        chosen = (weight[pair + 1] > weight[pair]) & (weight[pair + 1] > weight[pair + 2])
        chosen &= np.bincount(kind[chosen], minlength=len(kinds))[kind] > 1
        left = pair[chosen]
        _, one, rule = np.unique(kind[chosen], return_index=True, return_inverse=True)
        yield at[left[one]], at[left[one] + 1], at[left[one] + 2], rule, at[left]
        symbol[left] = fresh + rule
        fresh += len(one)
        closed[left] = closed[left + 1]
        live[left] = ~closed[left]
        before = left[left > 0] - 1
        live[before] = ~closed[before]
        symbol, closed, live = (np.delete(x, left + 1) for x in (symbol, closed, live))
        at = np.delete(at, left + 1)
    while True:
        here = np.arange(len(closed))
        opening = np.ones(len(closed), bool)
        opening[1:] = closed[:-1]
        left = np.flatnonzero(~closed & ((here - np.maximum.accumulate(np.where(opening, here, 0))) % 2 == 0))
        if not len(left):
            return
        yield at[left], at[left + 1], at[left + 2], np.arange(len(left)), at[left]
        closed[left] = closed[left + 1]
        closed, at = np.delete(closed, left + 1), np.delete(at, left + 1)


def find_runs(texts: Sequence[Sequence[str]]) -> list[np.ndarray]:
    """For each text, given as its words, the rows (start, length, period) of its runs, by start and then period."""
    ids, bounds, base = [], np.cumsum([0, *map(len, texts)]), 0
    for text in texts:
        known = {word: i for i, word in enumerate(dict.fromkeys(text), base)}
        ids.append(np.fromiter(map(known.__getitem__, text), np.int64, len(text)))
        base += len(known)
    words = np.concatenate([np.zeros(0, np.int64), *ids])
    closed = np.zeros(len(words), bool)
    closed[bounds[1:][np.diff(bounds) > 0] - 1] = True
    prints, found = _Prints(words), [np.zeros((3, 0), np.int64)]
    for start, middle, end, rule, used in _rules(words, closed):
        node, low, high, period = _across(words, prints, start, middle, end)
        by_rule = np.argsort(rule, kind="stable")
        uses = np.bincount(rule, minlength=len(start))
        which, nth = _spread(uses[node])
        moved = used[by_rule][(np.cumsum(uses) - uses)[node[which]] + nth] - start[node[which]]
        found.append(np.stack([low[which] + moved, high[which] + moved, period[which]]))
    low, high, period = np.concatenate(found, axis=1)
    # Of the stretches with one period, only those stay that lie in no other.
    order = np.lexsort((-high, low, period))
    low, high, period = low[order], high[order], period[order]
    far = high + period * (len(words) + 1)
    whole = np.ones(len(far), bool)
    whole[1:] = far[1:] > np.maximum.accumulate(far)[:-1]
    order = np.lexsort((period[whole], low[whole]))
    rows = np.stack([low[whole], (high - low)[whole], period[whole]], axis=1)[order]
    cuts = np.searchsorted(rows[:, 0], bounds)
    return [rows[i:j] - [at, 0, 0] for i, j, at in zip(cuts[:-1], cuts[1:], bounds[:-1], strict=True)]


def without_repeats(words: Sequence[str], runs: np.ndarray) -> str:
    """The words joined by spaces; of each run only its first period stays."""
    keep = np.ones(len(words), bool)
    for start, length, period in runs.tolist():
        keep[start + period : start + length] = False
    return " ".join(compress(words, keep.tolist()))


def _groups(texts: pa.Array) -> Iterator[list[list[str]]]:
    group, size = [], 0
    for text in texts:
        group.append(_WORD.findall(text.as_py() or ""))
        size += len(group[-1])
        if size >= GROUP_WORDS:
            yield group
            group, size = [], 0
    yield group


@F.arrow_udf(_FOUND)
def _runs(texts: pa.Array) -> pa.Array:
    rows, counts, short = [np.zeros((0, 3), np.int64)], [0], []
    for group in _groups(texts):
        for words, runs in zip(group, find_runs(group), strict=True):
            rows.append(runs)
            counts.append(len(runs))
            short.append(without_repeats(words, runs))
    columns = [pa.array(x) for x in np.concatenate(rows).T]
    runs = pa.ListArray.from_arrays(pa.array(np.cumsum(counts), pa.int32()), pa.StructArray.from_arrays(columns, ["start", "length", "period"]))
    return pa.StructArray.from_arrays([runs, pa.array(short, pa.string())], ["runs", "collapsed"])


def word_runs(text: str | Column = "text") -> Column:
    """A struct of ``runs`` (start, length and period in words, by start) and ``collapsed``, the text without repeats.

    Words are what white space (ASCII) divides, compared exactly. A run is a
    stretch of at least ``LEAST`` words and ``TIMES`` times its smallest period
    that can't be made longer. Null, empty and blank texts have no runs and an
    empty ``collapsed``.
    """
    return _runs(F.col(text) if isinstance(text, str) else text)


def run_report(docs: DataFrame) -> DataFrame:
    """For each row of (doc_id, text): the number of runs, the longest, and digests of all runs and of the collapsed text."""
    found = docs.select("doc_id", word_runs("text").alias("found")).select("doc_id", "found.*")
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    told = found.select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), longest.alias("most"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
    length, period = F.col("most.length"), -F.col("most.period")
    return told.select(
        "doc_id", "n_runs", (-F.col("most.start")).alias("start"), length.alias("length"), period.alias("period"),
        F.floor(1000 * length / period).alias("exponent_milli"), "runs_sha256", "collapsed_sha256",
    )
