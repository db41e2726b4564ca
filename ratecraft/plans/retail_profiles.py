"""Profiles and audits of the retail sales data: family and series summaries, fill audits, daily rollups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratecraft.operators.ranking import exact_percentiles, row_positions
from ratecraft.plans.retail import (
    DENSE_PANEL_SQL,
    PERISHABLE_FAMILIES,
    SERIES,
    dense_panel,
    distinct_sales,
    regime,
    sales_span,
    store_traffic_once,
)
from ratecraft.sources.tables import Tables


def family_sales_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per family: total, mean and median daily sales over the panel, zero and promotion shares, active series."""
    panel = dense_panel(spark, data_dir)
    stats = panel.groupBy("family").agg(
        F.sum("sales").alias("total_sales"),
        F.avg("sales").alias("mean_sales"),
        F.avg((F.col("sales") == 0).cast("double")).alias("zero_share"),
        F.avg((F.col("onpromotion") > 0).cast("double")).alias("promo_share"),
        F.countDistinct(F.when(F.col("sales") != 0, F.col("store_nbr"))).alias("n_series"),
    )
    med = exact_percentiles(panel, ["family"], "sales", [0.5], ["median_sales"])
    out = stats.join(med, on="family", how="left").withColumn("regime", regime())
    w = Window.orderBy(F.col("total_sales").desc(), F.col("family"))
    return out.select("family", "total_sales", "mean_sales", "median_sales", "zero_share", "promo_share",
                      "n_series", "regime", F.row_number().over(w).alias("rank_by_total"))


def top_series_by_sales(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The k series with the largest total sales, their share of all sales and active days."""
    sales = distinct_sales(spark, data_dir)
    totals = sales.groupBy(*SERIES).agg(
        F.sum("sales").alias("total_sales"),
        F.countDistinct(F.when(F.col("sales") > 0, F.col("date"))).alias("active_days"),
    )
    grand = sales.agg(F.sum("sales")).first()[0]
    top = totals.orderBy(F.col("total_sales").desc(), "store_nbr", "family").limit(k)
    w = Window.orderBy(F.col("total_sales").desc(), "store_nbr", "family")
    return top.select(
        F.row_number().over(w).alias("rank"), *SERIES, "total_sales",
        (F.col("total_sales") / F.lit(grand)).alias("share"), "active_days",
    )


def panel_fill_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per panel day: cells, cells created by densification, raw zero rows, absent stores and raw sales."""
    panel = dense_panel(spark, data_dir)
    per_store = panel.groupBy("date", "store_nbr").agg(
        F.count(F.lit(1)).alias("_cells"),
        F.count_if(F.col("added")).alias("_added"),
        F.count_if(~F.col("added") & (F.col("sales") == 0)).alias("_zero"),
        F.sum(F.when(~F.col("added"), F.col("sales")).otherwise(0.0)).alias("_raw"),
    )
    return per_store.groupBy("date").agg(
        F.sum("_cells").cast("bigint").alias("n_cells"),
        F.sum("_added").cast("bigint").alias("n_added"),
        F.sum("_zero").cast("bigint").alias("n_raw_zero"),
        F.count_if(F.col("_added") == F.col("_cells")).alias("stores_absent"),
        F.sum("_raw").alias("raw_sales"),
    )


def holiday_daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day of the sales span: event counts, total sales and the trailing 28-day mean of total sales."""
    sales = distinct_sales(spark, data_dir)
    lo, hi = sales_span(sales)
    days = spark.range(1).select(F.explode(F.sequence(F.lit(lo), F.lit(hi), F.expr("interval 1 day"))).alias("date"))
    events = Tables(spark, data_dir).holiday_events.distinct().groupBy("date").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.count_if(F.col("locale") == "National").alias("n_national"),
        F.count_if(F.col("transferred")).alias("n_transferred"),
    )
    totals = sales.groupBy("date").agg(F.sum("sales").alias("total_sales"))
    daily = days.join(F.broadcast(events), on="date", how="left").join(totals, on="date", how="left").select(
        "date",
        F.coalesce("n_events", F.lit(0)).cast("bigint").alias("n_events"),
        F.coalesce("n_national", F.lit(0)).cast("bigint").alias("n_national"),
        F.coalesce("n_transferred", F.lit(0)).cast("bigint").alias("n_transferred"),
        F.coalesce("total_sales", F.lit(0.0)).alias("total_sales"),
    )
    frame = Window.orderBy("date").rowsBetween(-27, 0)
    return daily.withColumn(
        "trailing_28", F.when(F.count(F.lit(1)).over(frame) >= 7, F.avg("total_sales").over(frame))
    )


def monthly_sales_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly sales per store with one column per regime and the total."""
    sales = distinct_sales(spark, data_dir)
    g = sales.groupBy("store_nbr", F.trunc("date", "month").alias("month")).agg(
        F.sum(F.when(F.col("family").isin(*PERISHABLE_FAMILIES), F.col("sales")).otherwise(0.0)).alias("perishable"),
        F.sum(F.when(~F.col("family").isin(*PERISHABLE_FAMILIES), F.col("sales")).otherwise(0.0)).alias("non_perishable"),
    )
    return g.withColumn("total", F.col("perishable") + F.col("non_perishable"))


def series_profile(panel: DataFrame) -> DataFrame:
    """Per series over the panel: total, zero share, promotion share and coefficient of variation."""
    return panel.groupBy(*SERIES).agg(
        F.sum("sales").alias("total"),
        F.avg((F.col("sales") == 0).cast("double")).alias("zero_share"),
        F.avg((F.col("onpromotion") > 0).cast("double")).alias("promo_share"),
        F.when(F.avg("sales") != 0, F.stddev_samp("sales") / F.avg("sales")).alias("cv"),
        F.max("sales").alias("_max"),
    )


def representative_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """One series per condition: busiest, most intermittent, most promoted, most volatile."""
    prof = series_profile(dense_panel(spark, data_dir))
    conditions = [
        ("busiest", "total", F.lit(True)),
        ("intermittent", "zero_share", F.col("_max") > 0),
        ("promoted", "promo_share", F.lit(True)),
        ("volatile", "cv", F.col("cv").isNotNull()),
    ]
    parts = []
    for name, measure, keep in conditions:
        pick = prof.where(keep).agg(
            F.min_by(F.struct(*SERIES, F.col(measure).alias("value")),
                     F.struct((-F.col(measure)).alias("k"), *[F.col(c) for c in SERIES])).alias("p")
        )
        parts.append(pick.select(F.lit(name).alias("condition"), "p.store_nbr", "p.family",
                                 F.col("p.value").cast("double").alias("value")).where(F.col("store_nbr").isNotNull()))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def sales_series_audit(
    spark: SparkSession, data_dir: str, store_nbr: int | None = None, family: str | None = None,
    as_of: str | None = None, n_days: int = 28,
) -> DataFrame:
    """The last n_days up to as_of of one series, raw and densified values side by side.

    Without a series the busiest one (largest total, ties by store_nbr, family)
    is audited; without as_of the last sales day.
    """
    sales = distinct_sales(spark, data_dir)
    if store_nbr is None or family is None:
        best = sales.groupBy(*SERIES).agg(F.sum("sales").alias("t")).orderBy(
            F.col("t").desc(), "store_nbr", "family").first()
        store_nbr, family = best["store_nbr"], best["family"]
    end = F.lit(as_of).cast("date") if as_of else F.lit(sales_span(sales)[1])
    in_window = (F.col("date") > F.date_sub(end, n_days)) & (F.col("date") <= end)
    one = (F.col("store_nbr") == F.lit(store_nbr)) & (F.col("family") == F.lit(family))
    days = spark.range(1).select(
        F.explode(F.sequence(F.date_sub(end, n_days - 1), end, F.expr("interval 1 day"))).alias("date"))
    raw = sales.where(one & in_window).select("date", F.col("sales").alias("raw_sales"),
                                               F.col("onpromotion").alias("raw_onpromotion"))
    panel = dense_panel(spark, data_dir).where(one & in_window).select(
        "date", F.col("sales").alias("panel_sales"), F.col("onpromotion").alias("panel_onpromotion"))
    traffic = store_traffic_once(spark, data_dir).where((F.col("store_nbr") == F.lit(store_nbr)) & in_window).select(
        "date", "transactions")
    return days.join(raw, on="date", how="left").join(panel, on="date", how="left").join(
        traffic, on="date", how="left").select(
        "date", "raw_sales", "raw_onpromotion", "panel_sales", "panel_onpromotion", "transactions")


def core_slice_selection(spark: SparkSession, data_dir: str, n_series: int = 100) -> DataFrame:
    """A comparability slice of series with long non-zero history, spread round-robin across families.

    Eligible series have at least 365 non-zero days (180 when fewer than
    n_series qualify). Series are ranked inside their family (most non-zero
    days first, then store_nbr), and the slice takes rank 1 of every family,
    then rank 2, and so on, so family counts differ by at most one until a
    family runs out.
    """
    sales = distinct_sales(spark, data_dir)
    nz = sales.where(F.col("sales") > 0).groupBy(*SERIES).agg(F.countDistinct("date").alias("nonzero_days"))
    strict = nz.where(F.col("nonzero_days") >= 365).count()
    threshold = 365 if strict >= n_series else 180
    eligible = nz.where(F.col("nonzero_days") >= threshold)
    in_family = Window.partitionBy("family").orderBy(F.col("nonzero_days").desc(), "store_nbr")
    ranked = eligible.withColumn("_rf", F.row_number().over(in_family))
    ordered = row_positions(ranked, [], ["_rf", "family", "store_nbr"], name="_pos")
    return ordered.where(F.col("_pos") <= n_series).select(
        *SERIES, "nonzero_days", F.lit(threshold).alias("threshold"))


# Reference SQL (DuckDB; raw tables as views) for the jobs above.
_PERISHABLE_SQL = "(" + ", ".join(f"'{f}'" for f in PERISHABLE_FAMILIES) + ")"
_PANEL = f"WITH panel AS ({DENSE_PANEL_SQL})"

FAMILY_SALES_PROFILE_SQL = _PANEL + f""",
g AS (SELECT family, sum(sales) AS total_sales, avg(sales) AS mean_sales, quantile_cont(sales, 0.5) AS median_sales,
  avg((sales = 0)::DOUBLE) AS zero_share, avg((onpromotion > 0)::DOUBLE) AS promo_share,
  count(DISTINCT CASE WHEN sales <> 0 THEN store_nbr END) AS n_series FROM panel GROUP BY family)
SELECT *, CASE WHEN family IN {_PERISHABLE_SQL} THEN 'perishable' ELSE 'non_perishable' END AS regime,
  row_number() OVER (ORDER BY total_sales DESC, family)::INT AS rank_by_total FROM g
"""

TOP_SERIES_BY_SALES_SQL = """
WITH s AS (SELECT DISTINCT * FROM store_sales),
t AS (SELECT store_nbr, family, sum(sales) AS total_sales, count(DISTINCT CASE WHEN sales > 0 THEN date END) AS active_days FROM s GROUP BY ALL),
r AS (SELECT *, row_number() OVER (ORDER BY total_sales DESC, store_nbr, family)::INT AS rank FROM t)
SELECT rank, store_nbr, family, total_sales, total_sales / (SELECT sum(sales) FROM s) AS share, active_days FROM r WHERE rank <= 20
"""

PANEL_FILL_AUDIT_SQL = _PANEL + """,
ps AS (SELECT date, store_nbr, count(*) AS c, count(*) FILTER (WHERE added) AS a,
  count(*) FILTER (WHERE NOT added AND sales = 0) AS z, sum(CASE WHEN NOT added THEN sales ELSE 0 END) AS r FROM panel GROUP BY ALL)
SELECT date, sum(c)::BIGINT AS n_cells, sum(a)::BIGINT AS n_added, sum(z)::BIGINT AS n_raw_zero,
  count(*) FILTER (WHERE a = c) AS stores_absent, sum(r) AS raw_sales FROM ps GROUP BY date
"""

HOLIDAY_DAILY_ROLLUP_SQL = """
WITH s AS (SELECT DISTINCT * FROM store_sales),
days AS (SELECT unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date FROM s),
ev AS (SELECT date, count(*) AS n, count(*) FILTER (WHERE locale = 'National') AS nn, count(*) FILTER (WHERE transferred) AS nt
       FROM (SELECT DISTINCT * FROM holiday_events) GROUP BY date),
tot AS (SELECT date, sum(sales) AS t FROM s GROUP BY date),
d AS (SELECT days.date, coalesce(ev.n, 0) AS n_events, coalesce(ev.nn, 0) AS n_national, coalesce(ev.nt, 0) AS n_transferred,
  coalesce(tot.t, 0.0) AS total_sales FROM days LEFT JOIN ev USING (date) LEFT JOIN tot USING (date))
SELECT *, CASE WHEN count(*) OVER w >= 7 THEN avg(total_sales) OVER w END AS trailing_28
FROM d WINDOW w AS (ORDER BY date ROWS BETWEEN 27 PRECEDING AND CURRENT ROW)
"""

MONTHLY_SALES_WIDE_SQL = f"""
WITH s AS (SELECT DISTINCT * FROM store_sales)
SELECT store_nbr, date_trunc('month', date)::DATE AS month,
  coalesce(sum(sales) FILTER (WHERE family IN {_PERISHABLE_SQL}), 0) AS perishable,
  coalesce(sum(sales) FILTER (WHERE family NOT IN {_PERISHABLE_SQL}), 0) AS non_perishable,
  coalesce(sum(sales) FILTER (WHERE family IN {_PERISHABLE_SQL}), 0) + coalesce(sum(sales) FILTER (WHERE family NOT IN {_PERISHABLE_SQL}), 0) AS total
FROM s GROUP BY ALL
"""

REPRESENTATIVE_SERIES_SQL = _PANEL + """,
p AS (SELECT store_nbr, family, sum(sales) AS total, avg((sales = 0)::DOUBLE) AS zero_share,
  avg((onpromotion > 0)::DOUBLE) AS promo_share, CASE WHEN avg(sales) <> 0 THEN stddev_samp(sales) / avg(sales) END AS cv,
  max(sales) AS mx FROM panel GROUP BY ALL)
(SELECT 'busiest' AS condition, store_nbr, family, total AS value FROM p ORDER BY total DESC, store_nbr, family LIMIT 1)
UNION ALL (SELECT 'intermittent', store_nbr, family, zero_share FROM p WHERE mx > 0 ORDER BY zero_share DESC, store_nbr, family LIMIT 1)
UNION ALL (SELECT 'promoted', store_nbr, family, promo_share FROM p ORDER BY promo_share DESC, store_nbr, family LIMIT 1)
UNION ALL (SELECT 'volatile', store_nbr, family, cv FROM p WHERE cv IS NOT NULL ORDER BY cv DESC, store_nbr, family LIMIT 1)
"""

SALES_SERIES_AUDIT_SQL = _PANEL + """,
s AS (SELECT DISTINCT * FROM store_sales),
best AS (SELECT store_nbr, family FROM s GROUP BY ALL ORDER BY sum(sales) DESC, store_nbr, family LIMIT 1),
last AS (SELECT max(date) AS hi FROM s),
days AS (SELECT unnest(generate_series(hi - 27, hi, INTERVAL 1 DAY))::DATE AS date FROM last)
SELECT d.date, r.sales AS raw_sales, r.onpromotion AS raw_onpromotion, p.sales AS panel_sales,
  p.onpromotion AS panel_onpromotion, t.transactions
FROM days d
LEFT JOIN (SELECT s.* FROM s JOIN best USING (store_nbr, family)) r USING (date)
LEFT JOIN (SELECT panel.* FROM panel JOIN best USING (store_nbr, family)) p USING (date)
LEFT JOIN (SELECT DISTINCT date, store_nbr, transactions FROM store_traffic WHERE store_nbr = (SELECT store_nbr FROM best)) t USING (date)
"""
