"""Token totals that follow a corpus by its changes.

Documents are counted once. From then on, totals by source, language and
tokenizer version change only by signed rows: +1 for a document that came, -1
for one that went, and both for one whose count was revised. Since totals add
up, a batch is first summed by itself and then added to the last totals.

Batches are numbered and each is committed as a folder of its own, holding all
totals after it. A batch that is sent again finds its folder and changes
nothing; an attempt that broke off left no complete folder and is repeated.
Batches may arrive in any order: the folder's name also tells its turn.
"""

from __future__ import annotations

import base64
import os
import re
import uuid
from functools import lru_cache

import pandas as pd
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

GROUP = ["source", "lang", "tokenizer"]
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


#: White space as the tokenizer sees it, in runs too long for the look-ahead of ``SPLIT``.
LONG_SPACE = re.compile(r"[^\S\x1c-\x1f]{10000,}")


@lru_cache(maxsize=4)
def _encodings(name: str):
    """The tokenizer, and one with the same vocabulary that takes white space as a single piece."""
    import tiktoken

    with open(SparkFiles.get(name), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tuple(tiktoken.Encoding(name, pat_str=p, mergeable_ranks=ranks, special_tokens={}) for p in (SPLIT, r"\s+"))


def _text_tokens(text: str, name: str) -> int:
    """Number of tokens. The tokenizer would overflow its stack on a very long run of white space.

    In front of a word such a run is one piece but for its last character, and at
    the end of a text it is one piece, so it is encoded by itself.
    """
    words, spaces = _encodings(name)
    count = at = 0
    for run in LONG_SPACE.finditer(text):
        stop = run.end() - (run.end() < len(text))
        count += len(words.encode_ordinary(text[at : run.start()])) + len(spaces.encode_ordinary(text[run.start() : stop]))
        at = stop
    return count + len(words.encode_ordinary(text[at:]))


def count_tokens(docs: DataFrame, vocabulary: str, text_col: str = "text") -> DataFrame:
    """Per row: doc_id, source, lang, tokenizer (the vocabulary file's name) and tokens.

    ``vocabulary`` is the path of a tiktoken rank file; Spark hands it to the
    executors. Null and empty texts have 0 tokens. Special tokens inside a text
    count as ordinary text.
    """
    name = os.path.basename(vocabulary)
    docs.sparkSession.sparkContext.addFile(vocabulary)

    @F.pandas_udf("long")
    def tokens(texts: pd.Series) -> pd.Series:
        return pd.Series([_text_tokens(t, name) if t else 0 for t in texts], dtype="int64")

    return docs.select("doc_id", "source", "lang", F.lit(name.rpartition(".")[0] or name).alias("tokenizer"), tokens(F.col(text_col)).alias("tokens"))


def signed_changes(before: DataFrame | None, after: DataFrame | None) -> DataFrame:
    """Signed rows that lead from the counts ``before`` to those ``after``: inserts, deletes, or revised counts."""
    gone = None if before is None else before.select(*GROUP, "tokens", F.lit(-1).alias("sign"))
    come = None if after is None else after.select(*GROUP, "tokens", F.lit(1).alias("sign"))
    if gone is None or come is None:
        return come if gone is None else gone
    return gone.unionByName(come)


class TokenRollup:
    """Totals below ``path``, a folder that all executors share. One writer at a time."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def _complete(self) -> dict[int, tuple[int, int, str]]:
        """By number, the turn, number and folder of committed batches; folders named without a turn came first, by number."""
        hadoop = self.spark.sparkContext._jvm.org.apache.hadoop.fs
        root = hadoop.Path(self.path)
        fs = root.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        found = {}
        for status in fs.listStatus(root) if fs.exists(root) else []:
            folder = status.getPath()
            if folder.getName().startswith("batch-") and fs.exists(hadoop.Path(folder, "_SUCCESS")):
                _, batch, *turn, _ = folder.getName().split("-")
                found[int(batch)] = (int(turn[0]) if turn else 0, int(batch), folder.toString())
        return found

    def totals(self) -> DataFrame:
        """source, lang, tokenizer, documents and tokens after the last batch; groups without documents are gone."""
        done = self._complete()
        schema = "source string, lang string, tokenizer string, documents long, tokens long"
        return self.spark.read.schema(schema).parquet(max(done.values())[-1]) if done else self.spark.createDataFrame([], schema)

    def commit(self, batch: int, changes: DataFrame) -> bool:
        """Add signed ``changes`` as number ``batch``. False, and no change, if that batch is in.

        ``changes`` has the grouping columns, tokens and sign; null sources and
        languages are groups of their own and a null count is 0. A batch without
        rows is committed too.
        """
        done = self._complete()
        if batch in done:
            return False
        tokens = F.coalesce("tokens", F.lit(0))
        delta = changes.groupBy(*GROUP).agg(F.sum("sign").cast("long").alias("documents"), F.sum(tokens * F.col("sign")).cast("long").alias("tokens"))
        merged = self.totals().unionByName(delta).groupBy(*GROUP).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
        merged.where("documents != 0 or tokens != 0").coalesce(1).write.parquet(f"{self.path}/batch-{batch:012d}-{len(done) + 1:012d}-{uuid.uuid4().hex}")
        return True
