"""Categorical encoders fitted on training rows and applied by joins.

A fitted encoder is a stored DataFrame (one row per category seen in
training) plus at most a few scalars. Applying it is a left equi-join on the
category. Up to ``BROADCAST_CATEGORIES`` categories are broadcast, so the rows
stay where they are; a shuffle by category would gather all rows of a frequent
one in a single task. More categories are joined by a shuffle, so the encoder
never assumes a bound on their number.

* Ordinal codes: the 0-based position of the value in the sorted distinct
  training values (binary string order); unseen values get -1.
* Smoothed target encoding: with n_c rows, mean m_c and population variance
  s_c^2 in the category and global mean m and population variance s^2,
  lambda = n_c s^2 / (n_c s^2 + s_c^2) and enc = lambda m_c + (1 - lambda) m,
  enc = m when the denominator is 0; unseen categories get m. The global
  variance comes from the per-category moments by the law of total variance,
  so no second pass over the rows is needed and no sum of squares of large
  values is formed.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratecraft.session import checkpoint_root

BROADCAST_CATEGORIES = 100_000


def lookup_table(table: DataFrame) -> DataFrame:
    """The table, computed once and kept, and marked for broadcast if it has few rows."""
    checkpoint_root(table.sparkSession)
    table = table.checkpoint()
    return F.broadcast(table) if table.count() <= BROADCAST_CATEGORIES else table


@dataclass
class OrdinalCodes:
    """Fitted ordinal codes: a (column, category, code) table."""

    table: DataFrame
    columns: list[str]

    def transform(self, df: DataFrame, suffix: str = "") -> DataFrame:
        """Replace (or add with ``suffix``) each encoded column by its code as a double."""
        out = df
        for c in self.columns:
            codes = self.table.where(F.col("column") == c).select(
                F.col("category").alias(f"_cat_{c}"), F.col("code").alias(f"_code_{c}")
            )
            out = out.join(codes, out[c].eqNullSafe(codes[f"_cat_{c}"]), how="left").drop(f"_cat_{c}")
            out = out.withColumn(f"{c}{suffix}", F.coalesce(F.col(f"_code_{c}"), F.lit(-1)).cast("double")).drop(
                f"_code_{c}"
            )
        return out


def fit_ordinal_codes(train: DataFrame, columns: Sequence[str]) -> OrdinalCodes:
    """Code each column's distinct training values 0..k-1 in sorted order."""
    columns = list(columns)
    long = train.select(
        F.explode(F.array(*[
            F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("category")) for c in columns
        ])).alias("kv")
    ).select("kv.column", "kv.category").distinct()
    w = Window.partitionBy("column").orderBy(F.col("category").asc_nulls_first())
    table = long.withColumn("code", (F.dense_rank().over(w) - 1).cast("int"))
    return OrdinalCodes(table=lookup_table(table), columns=columns)


@dataclass
class TargetEncoding:
    """Fitted smoothed target encodings: a (column, category, n, category_mean, encoding) table."""

    table: DataFrame
    columns: list[str]
    global_means: dict[str, float]

    def transform(self, df: DataFrame, suffix: str = "_te") -> DataFrame:
        out = df
        for c in self.columns:
            enc = self.table.where(F.col("column") == c).select(
                F.col("category").alias(f"_cat_{c}"), F.col("encoding").alias(f"_enc_{c}")
            )
            out = out.join(enc, out[c].eqNullSafe(enc[f"_cat_{c}"]), how="left").drop(f"_cat_{c}")
            fallback = self.global_means.get(c)
            out = out.withColumn(
                f"{c}{suffix}", F.coalesce(F.col(f"_enc_{c}"), F.lit(fallback).cast("double"))
            ).drop(f"_enc_{c}")
        return out


def target_encoding_table(train: DataFrame, columns: Sequence[str], target: str) -> DataFrame:
    """The encoding table of ``columns`` for ``target`` over the training rows (lazy)."""
    columns = list(columns)
    long = train.select(
        F.col(target).cast("double").alias("_y"),
        F.explode(F.array(*[
            F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("category")) for c in columns
        ])).alias("kv"),
    ).select("kv.column", "kv.category", "_y")
    per = long.groupBy("column", "category").agg(
        F.count(F.lit(1)).alias("n"), F.avg("_y").alias("category_mean"), F.var_pop("_y").alias("_s2c")
    )
    wc = Window.partitionBy("column")
    total = F.sum("n").over(wc)
    m = F.sum(F.col("n") * F.col("category_mean")).over(wc) / total
    per = per.withColumn("_m", m)
    s2 = F.sum(F.col("n") * (F.col("_s2c") + F.pow(F.col("category_mean") - F.col("_m"), 2))).over(wc) / total
    per = per.withColumn("_s2", s2)
    den = F.col("n") * F.col("_s2") + F.col("_s2c")
    lam = F.col("n") * F.col("_s2") / den
    encoding = F.when(den == 0, F.col("_m")).otherwise(lam * F.col("category_mean") + (F.lit(1.0) - lam) * F.col("_m"))
    return per.select(
        "column", "category", F.col("n").cast("bigint").alias("n"), "category_mean", encoding.alias("encoding"), "_m"
    )


def fit_target_encoding(train: DataFrame, columns: Sequence[str], target: str) -> TargetEncoding:
    """Fit the encoding table; the per-column global means (one scalar each) come back to the driver."""
    table = lookup_table(target_encoding_table(train, columns, target))
    means = {r["column"]: r["m"] for r in table.groupBy("column").agg(F.first("_m").alias("m")).collect()}
    return TargetEncoding(table=table.drop("_m"), columns=list(columns), global_means=means)


def cross_fitted_encoding(rows: DataFrame, columns: Sequence[str], target: str, fold: str = "fold") -> DataFrame:
    """Add ``{column}_te``: smoothed target encodings that a row's own fold has no part in.

    A row of fold k is encoded from the rows of all other folds, a row without
    a fold (a holdout row) from all rows that have one. A category that those
    rows lack gets their mean. Count, mean and spread are taken once for each
    fold and category; the encodings are combined from this small table.
    """
    out = rows
    for c in columns:
        training = rows.where(F.col(fold).isNotNull())
        parts = training.groupBy(F.col(fold).alias("_of"), F.col(c).alias("_cat")).agg(
            F.count(F.lit(1)).alias("_n"), F.avg(target).alias("_m"), F.var_pop(target).alias("_v"))
        folds = training.select(F.col(fold).alias("_for")).distinct().unionByName(
            rows.sparkSession.range(1).select(F.lit(None).cast(training.schema[fold].dataType).alias("_for")))
        seen = parts.join(F.broadcast(folds), F.col("_for").isNull() | (F.col("_for") != F.col("_of")))

        def pooled(*by: str, seen: DataFrame = seen) -> DataFrame:
            w = Window.partitionBy(*by)
            mean = F.sum(F.col("_n") * F.col("_m")).over(w) / F.sum("_n").over(w)
            return seen.withColumn("_mean", mean).groupBy(*by).agg(
                F.sum("_n").alias("_n"), F.first("_mean").alias("_m"),
                (F.sum(F.col("_n") * (F.col("_v") + F.pow(F.col("_m") - F.col("_mean"), 2))) / F.sum("_n")).alias("_v"))

        whole = pooled("_for").select(F.col("_for").alias("_whole"), F.col("_m").alias("_all_m"), F.col("_v").alias("_all_v"))
        each = pooled("_for", "_cat").join(whole, F.col("_for").eqNullSafe(F.col("_whole")))
        weight, spread = F.col("_n") * F.col("_all_v"), F.col("_v")
        share = weight / (weight + spread)
        encoded = F.when(weight + spread == 0, F.col("_all_m")).otherwise(share * F.col("_m") + (1 - share) * F.col("_all_m"))
        each = each.select("_for", "_cat", encoded.alias("_enc"))
        whole = whole.select("_whole", "_all_m")
        out = out.join(each, out[fold].eqNullSafe(each["_for"]) & out[c].eqNullSafe(each["_cat"]), "left").drop("_for", "_cat")
        out = out.join(whole, out[fold].eqNullSafe(whole["_whole"]), "left").drop("_whole")
        out = out.withColumn(f"{c}_te", F.coalesce("_enc", "_all_m")).drop("_enc", "_all_m")
    return out
