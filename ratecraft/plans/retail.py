"""Retail demand data: the merged raw frame, the dense store x family x day panel and calendar covariates.

Scale notes
-----------
* Raw sales are de-duplicated on ``id`` (repeated rows are full copies), a
  hash aggregation on one key.
* The dense grid is filled in after sales and traffic were brought together by
  store, so it is never shuffled. Only the first and last sales day and the
  number of families pass through the driver.
* Window features run per series (store_nbr, family). On the dense panel
  every series has exactly one row per day, so no window partition can hold
  more than the number of days in the span.
* Daily calendar tables (oil, holidays, day-level rollups) have one row per
  calendar day; their date-ordered windows run over that bounded table.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratecraft.functions.calendar import calendar_columns, payday_columns
from ratecraft.operators.ranking import row_positions
from ratecraft.session import work_path
from ratecraft.sources.tables import Tables, cached_table

# Families of the perishable regime (exact names); all others are non_perishable.
PERISHABLE_FAMILIES = (
    "PRODUCE", "DAIRY", "MEATS", "DELI", "BREAD/BAKERY", "EGGS", "POULTRY", "PREPARED FOODS", "SEAFOOD",
)
# Holiday-event types that give a day off (when not transferred away).
DAY_OFF_TYPES = ("Holiday", "Transfer", "Additional", "Bridge")
GRID_PARTS = 32
SERIES = ["store_nbr", "family"]


def regime(family: str = "family") -> F.Column:
    return F.when(F.col(family).isin(*PERISHABLE_FAMILIES), F.lit("perishable")).otherwise(F.lit("non_perishable"))


def distinct_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """store_sales with repeated rows once.

    Rows equal in id are whole copies, so a plain ``distinct`` keeps the same
    rows as de-duplicating on id. It runs as a hash aggregate with map-side
    combining instead of the sort that ``first`` over string columns needs.
    """
    return Tables(spark, data_dir).store_sales.distinct()


def sales_span(sales: DataFrame) -> tuple[dt.date, dt.date]:
    """First and last sales day (a two-value aggregate)."""
    row = sales.agg(F.min("date").alias("lo"), F.max("date").alias("hi")).first()
    return row["lo"], row["hi"]


def store_families(sales: DataFrame) -> DataFrame:
    """Every store with every family: store_nbr, family.

    Each family lies in one of ``GRID_PARTS`` parts and each store in all of
    them, so the pairs come from a join on equal keys.
    """
    parts = F.explode(F.sequence(F.lit(0), F.lit(GRID_PARTS - 1))).alias("part")
    stores = sales.select("store_nbr").distinct().select("store_nbr", parts)
    families = sales.select("family").distinct().select("family", F.pmod(F.hash("family"), F.lit(GRID_PARTS)).alias("part"))
    return stores.join(families, "part").select("store_nbr", "family")


def day_sequence(lo: dt.date, hi: dt.date) -> F.Column:
    return F.explode(F.sequence(F.lit(lo), F.lit(hi), F.expr("interval 1 day")))


def filled_oil(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every day from the first to the last oil date: observed price, forward fill, then backward fill."""
    oil = Tables(spark, data_dir).oil_price
    lo, hi = sales_span(oil)
    days = spark.range(1).select(day_sequence(lo, hi).alias("date"))
    joined = days.join(F.broadcast(oil), on="date", how="left").withColumnRenamed("dcoilwtico", "observed")
    past = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    future = Window.orderBy("date").rowsBetween(0, Window.unboundedFollowing)
    filled = F.coalesce(F.last("observed", ignorenulls=True).over(past), F.first("observed", ignorenulls=True).over(future))
    return joined.select("date", "observed", filled.alias("dcoilwtico"), F.col("observed").isNull().alias("filled"))


def oil_daily_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily oil price with gaps filled forward and leading gaps backward."""
    return filled_oil(spark, data_dir)


def store_traffic_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """store_traffic with repeated (date, store_nbr) rows once."""
    return Tables(spark, data_dir).store_traffic.dropDuplicates(["date", "store_nbr"])


def national_holiday_per_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first National event per date, ordered by (type, description)."""
    h = Tables(spark, data_dir).holiday_events.where(F.col("locale") == "National")
    w = Window.partitionBy("date").orderBy("type", "description", "transferred")
    return h.withColumn("_o", F.row_number().over(w)).where(F.col("_o") == 1).select(
        "date", F.col("type").alias("holiday_type"), F.col("description").alias("holiday_desc"), "transferred"
    )


def build_retail_raw_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    sales = distinct_sales(spark, data_dir)
    stores = t.store_info.withColumnRenamed("type", "store_type")
    oil = filled_oil(spark, data_dir).select("date", "dcoilwtico")
    frame = (
        sales.join(stores, on="store_nbr", how="left")
        .join(store_traffic_once(spark, data_dir), on=["date", "store_nbr"], how="left")
        .join(F.broadcast(oil), on="date", how="left")
        .join(F.broadcast(national_holiday_per_date(spark, data_dir)), on="date", how="left")
    )
    return frame.select(
        "id", "date", "store_nbr", "family", "sales", "onpromotion", "city", "state", "store_type", "cluster",
        "transactions", "dcoilwtico",
        F.coalesce("holiday_type", F.lit("None")).alias("holiday_type"),
        F.coalesce("holiday_desc", F.lit("None")).alias("holiday_desc"),
        F.coalesce("transferred", F.lit(False)).alias("transferred"),
    )


def retail_raw_frame(spark: SparkSession, data_dir: str, force: bool = False) -> DataFrame:
    """Raw sales merged with store attributes, traffic, filled oil and one national holiday per date (cached)."""
    return cached_table(
        spark, work_path(spark, "retail_raw_frame", data_dir), lambda: build_retail_raw_frame(spark, data_dir), force
    )


def build_dense_panel(spark: SparkSession, data_dir: str, include_future: bool = False) -> DataFrame:
    """Complete day x store x family grid over the sales span, zero-filled, with attributes.

    Only sales, traffic and one row per store and day are shuffled, by store.
    The families that a store did not sell on a day are then filled in where
    they are missing, so the much larger grid itself never moves. A store's
    rows stay together, each series in date order.
    """
    t = Tables(spark, data_dir)
    lo, hi = sales_span(t.store_sales)
    families = row_positions(t.store_sales.select("family").distinct(), [], ["family"], "place").select("family", "place")
    last = families.count()
    sold = t.store_sales.join(F.broadcast(families), on="family").select(
        "store_nbr", "date", "place", "id", "sales", "onpromotion")
    # Place 0 comes before all families: it opens each day of a store and holds its traffic.
    opened = t.store_sales.select("store_nbr").distinct().select(
        "store_nbr", day_sequence(lo, hi).alias("date"), F.lit(0).cast("long").alias("place"), F.lit(True).alias("open"))
    traffic = t.store_traffic.select("store_nbr", "date", F.lit(0).cast("long").alias("place"), "transactions")
    rows = sold.unionByName(opened, allowMissingColumns=True).unionByName(traffic, allowMissingColumns=True)
    # A fixed number of parts: the grid is larger than what is shuffled, so parts must not be merged by that size.
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cells = rows.repartition(parts, "store_nbr").distinct().groupBy("store_nbr", "date", "place").agg(
        F.sum("sales").alias("_sales"), F.sum("onpromotion").alias("_promo"),
        F.max("transactions").alias("transactions"), F.max("open").alias("_open"),
    )
    day = Window.partitionBy("store_nbr", "date")
    after = F.lead("place", 1, last + 1).over(day.orderBy("place"))
    spread = cells.select(
        "store_nbr", "date", "place", "_sales", "_promo", F.max("transactions").over(day).alias("transactions"),
        F.max("_open").over(day).alias("_open"), after.alias("_after"),
    ).where("_open").withColumn("_place", F.explode(F.sequence("place", F.col("_after") - 1))).where("_place > 0")
    own = F.col("_place") == F.col("place")
    panel = spread.select(
        "date", "store_nbr", F.col("_place").alias("place"),
        F.when(own, F.coalesce("_sales", F.lit(0.0))).otherwise(0.0).alias("sales"),
        F.when(own, F.coalesce("_promo", F.lit(0))).otherwise(0).cast("int").alias("onpromotion"),
        (~own).alias("added"), "transactions",
    ).sortWithinPartitions("store_nbr", "place", "date").join(F.broadcast(families), on="place").drop("place")
    if include_future:
        future = t.store_sales_future.select(
            "date", "store_nbr", "family", F.lit(None).cast("double").alias("sales"), "onpromotion",
            F.lit(True).alias("added"),
        ).join(store_traffic_once(spark, data_dir), on=["date", "store_nbr"], how="left")
        panel = panel.unionByName(future).repartition(parts, "store_nbr").sortWithinPartitions("store_nbr", "family", "date")
    stores_dim = t.store_info.withColumnRenamed("type", "store_type")
    oil = filled_oil(spark, data_dir).select("date", "dcoilwtico")
    out = panel.join(F.broadcast(stores_dim), on="store_nbr", how="left").join(F.broadcast(oil), on="date", how="left")
    return out.select(
        "date", "store_nbr", "family", "sales", "onpromotion", "added", "city", "state", "store_type", "cluster",
        "transactions", "dcoilwtico",
    )


def dense_panel(spark: SparkSession, data_dir: str, include_future: bool = False, force: bool = False) -> DataFrame:
    """The dense panel, written once per input folder with each series' days together in date order."""
    kind = "dense_panel_future" if include_future else "dense_panel"
    return cached_table(
        spark, work_path(spark, kind, data_dir), lambda: build_dense_panel(spark, data_dir, include_future), force)


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar and payday fields for every day of the sales span."""
    lo, hi = sales_span(Tables(spark, data_dir).store_sales)
    days = spark.range(1).select(day_sequence(lo, hi).alias("date"))
    return days.select("date", *calendar_columns("date"), *payday_columns("date"))


def _store_day_grid(spark: SparkSession, data_dir: str, lo: dt.date, hi: dt.date) -> DataFrame:
    stores = Tables(spark, data_dir).store_info.select("store_nbr", "city", "state")
    return stores.select("store_nbr", "city", "state", day_sequence(lo, hi).alias("date"))


def _resolved_flags(spark: SparkSession, data_dir: str, grid: DataFrame) -> DataFrame:
    """Add is_event, is_holiday_resolved and n_events to a (date, store, city, state) grid.

    Locale resolution is three equi-joins (national on date, regional on
    date + state, local on date + city) against the small distinct day-off
    tables, never an OR join.
    """
    events = Tables(spark, data_dir).holiday_events.distinct()
    per_day = events.groupBy("date").agg(F.count(F.lit(1)).alias("n_events"))
    day_off = events.where(F.col("type").isin(*DAY_OFF_TYPES) & ~F.col("transferred"))
    national = day_off.where(F.col("locale") == "National").select("date").distinct().withColumn("_nat", F.lit(1))
    regional = day_off.where(F.col("locale") == "Regional").select(
        "date", F.trim("locale_name").alias("state")).distinct().withColumn("_reg", F.lit(1))
    local = day_off.where(F.col("locale") == "Local").select(
        "date", F.trim("locale_name").alias("city")).distinct().withColumn("_loc", F.lit(1))
    flagged = (
        grid.join(F.broadcast(per_day), on="date", how="left")
        .join(F.broadcast(national), on="date", how="left")
        .join(F.broadcast(regional), on=["date", "state"], how="left")
        .join(F.broadcast(local), on=["date", "city"], how="left")
    )
    return flagged.select(
        "date", "store_nbr",
        F.col("n_events").isNotNull().cast("int").alias("is_event"),
        (F.col("_nat").isNotNull() | F.col("_reg").isNotNull() | F.col("_loc").isNotNull()).cast("int").alias(
            "is_holiday_resolved"),
        F.coalesce("n_events", F.lit(0)).cast("bigint").alias("n_events"),
    )


def store_holiday_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per store and day: any event on the date, and a day off for that store after locale and transfer rules."""
    lo, hi = sales_span(Tables(spark, data_dir).store_sales)
    return _resolved_flags(spark, data_dir, _store_day_grid(spark, data_dir, lo, hi))


def days_to_nearest_holiday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days since the last and until the next resolved holiday of each store, both directions."""
    return holiday_distances(spark, data_dir, *sales_span(Tables(spark, data_dir).store_sales))


def holiday_distances(spark: SparkSession, data_dir: str, lo: dt.date, hi: dt.date) -> DataFrame:
    """The distances of ``days_to_nearest_holiday`` for every store and day from ``lo`` to ``hi``."""
    t = Tables(spark, data_dir)
    elo, ehi = sales_span(t.holiday_events)
    glo, ghi = min(lo, elo or lo), max(hi, ehi or hi)
    flags = _resolved_flags(spark, data_dir, _store_day_grid(spark, data_dir, glo, ghi))
    hday = F.when(F.col("is_holiday_resolved") == 1, F.col("date"))
    past = Window.partitionBy("store_nbr").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    future = Window.partitionBy("store_nbr").orderBy("date").rowsBetween(0, Window.unboundedFollowing)
    out = flags.select(
        "date", "store_nbr",
        F.datediff("date", F.max(hday).over(past)).alias("days_since"),
        F.datediff(F.min(hday).over(future), "date").alias("days_until"),
    ).where(F.col("date").between(F.lit(lo), F.lit(hi)))
    return out.select("date", "store_nbr", "days_since", "days_until",
                      F.least("days_since", "days_until").alias("nearest"))


def seasonal_naive_baseline(spark: SparkSession, data_dir: str, start: str = "2023-01-01") -> DataFrame:
    """Forecast each panel cell by the same series one year earlier; the pre-start mean where that is outside the panel."""
    panel = dense_panel(spark, data_dir).select("date", "store_nbr", "family", "sales")
    fallback = panel.where(F.col("date") < F.lit(start).cast("date")).agg(F.avg("sales")).first()[0]
    target = panel.where(F.col("date") >= F.lit(start).cast("date")).withColumn("ref_date", F.add_months("date", -12))
    past = panel.select("store_nbr", "family", F.col("date").alias("ref_date"), F.col("sales").alias("_ref"))
    j = target.join(past, on=["store_nbr", "family", "ref_date"], how="left")
    return j.select(
        "date", "store_nbr", "family", "sales", "ref_date",
        F.coalesce("_ref", F.lit(fallback).cast("double")).alias("pred"),
        F.col("_ref").isNull().alias("fallback"),
    )


def family_share_of_store_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each family's share of its store's sales on each day."""
    panel = dense_panel(spark, data_dir).select("date", "store_nbr", "family", "sales")
    total = F.sum("sales").over(Window.partitionBy("store_nbr", "date"))
    out = panel.withColumn("store_total", total)
    return out.select("date", "store_nbr", "family", "sales", "store_total",
                      F.when(F.col("store_total") != 0, F.col("sales") / F.col("store_total")).alias("share"))


def history_columns() -> list[F.Column]:
    """Sales lags, rolling mean / std and store transaction lags of a dense panel row, counting the row's own day as 1."""
    w = Window.partitionBy(*SERIES).orderBy("date")
    cols = [F.lag("sales", k - 1).over(w).alias(f"sales_lag_{k}") for k in (1, 7, 14, 28)]
    for width in (7, 28):
        frame = w.rowsBetween(-(width - 1), 0)
        full = F.count(F.lit(1)).over(frame) == width
        cols.append(F.when(full, F.avg("sales").over(frame)).alias(f"sales_ma_{width}"))
        cols.append(F.when(full, F.stddev_samp("sales").over(frame)).alias(f"sales_std_{width}"))
    return cols + [F.col("transactions").alias("transactions_lag_1"), F.lag("transactions", 6).over(w).alias("transactions_lag_7")]


def origin_frozen_history(spark: SparkSession, data_dir: str, origins: Sequence[str] | None = None) -> DataFrame:
    """Series history frozen at each origin: sales lags, rolling mean / std and store transaction lags.

    All columns come from one window pass per series over the dense panel,
    looking only backward from the row, then the origin rows are kept.
    """
    panel = dense_panel(spark, data_dir).select("date", "store_nbr", "family", "sales", "transactions")
    feats = panel.select(F.col("date").alias("origin"), "store_nbr", "family", *history_columns())
    if origins is None:
        feats = feats.where(F.weekday("origin") == 0)
    else:
        feats = feats.where(F.col("origin").isin(*[F.lit(o).cast("date") for o in origins]))
    return feats.select(
        "origin", "store_nbr", "family", "sales_lag_1", "sales_lag_7", "sales_lag_14", "sales_lag_28",
        "sales_ma_7", "sales_ma_28", "sales_std_7", "sales_std_28", "transactions_lag_1", "transactions_lag_7",
    )


def oil_origin_features(spark: SparkSession, data_dir: str, horizon: int = 28) -> DataFrame:
    """Oil covariates per origin and horizon that read no price after the origin.

    The moving average over a window reaching past the origin treats later days
    as the origin price, so it is a prefix-sum difference plus a multiple of
    the origin price.
    """
    oil = filled_oil(spark, data_dir).select("date", "dcoilwtico")
    first_day = oil.agg(F.min("date")).first()[0]
    prefix = oil.select("date", "dcoilwtico", F.sum("dcoilwtico").over(
        Window.orderBy("date").rowsBetween(Window.unboundedPreceding, 0)).alias("_cum"))
    origins = prefix.where(F.col("date") >= F.date_add(F.lit(first_day), 27)).select(
        F.col("date").alias("origin"), F.col("dcoilwtico").alias("oil_price"), F.col("_cum").alias("_cum_o")
    )
    rows = origins.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("horizon_offset"))
    out = rows
    for width in (7, 28):
        back = F.greatest(F.lit(width) - F.col("horizon_offset"), F.lit(0))
        out = out.withColumn(f"_start{width}", F.date_sub("origin", back))
        lookup = prefix.select(F.col("date").alias(f"_start{width}"), F.col("_cum").alias(f"_cum{width}"))
        out = out.join(F.broadcast(lookup), on=f"_start{width}", how="left")
        window_sum = F.when(back > 0, F.col("_cum_o") - F.col(f"_cum{width}")).otherwise(F.lit(0.0))
        out = out.withColumn(
            f"oil_ma_{width}",
            (window_sum + F.least(F.col("horizon_offset"), F.lit(width)) * F.col("oil_price")) / F.lit(float(width)),
        )
    return out.select(
        "origin", F.col("horizon_offset").cast("int").alias("horizon_offset"),
        F.date_add("origin", F.col("horizon_offset")).alias("date"), "oil_price", "oil_ma_7", "oil_ma_28",
    )


def promo_lift(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    """Mean sales on promoted days over mean sales on other days, minus one, per series up to as_of."""
    sales = distinct_sales(spark, data_dir).where(F.col("onpromotion").isNotNull())
    if as_of is not None:
        sales = sales.where(F.col("date") <= F.lit(as_of).cast("date"))
    g = sales.groupBy(*SERIES).agg(
        F.count_if(F.col("onpromotion") > 0).alias("n_promo"),
        F.count_if(F.col("onpromotion") == 0).alias("n_plain"),
        F.avg(F.when(F.col("onpromotion") > 0, F.col("sales"))).alias("_mp"),
        F.avg(F.when(F.col("onpromotion") == 0, F.col("sales"))).alias("_mn"),
    )
    lift = F.when((F.col("n_promo") > 0) & (F.col("n_plain") > 0) & (F.col("_mn") != 0), F.col("_mp") / F.col("_mn") - 1)
    return g.select(*SERIES, "n_promo", "n_plain", lift.alias("promo_lift"))


DEFAULT_ORIGIN_WINDOWS = (
    ("train", "2020-02-03", "2022-12-31"),
    ("validation", "2023-01-02", "2023-03-31"),
    ("test", "2023-04-03", None),  # None: the last sales date
)


def origin_grid(spark: SparkSession, data_dir: str, horizon: int = 28, windows=DEFAULT_ORIGIN_WINDOWS) -> DataFrame:
    """Weekly Monday origins whose horizon fits in each window, plus the last feasible origin end - H."""
    _, last = sales_span(Tables(spark, data_dir).store_sales)
    parts = []
    for role, start, end in windows:
        end_d = F.lit(end).cast("date") if end else F.lit(last)
        days = spark.range(1).select(
            F.explode(F.sequence(F.lit(start).cast("date"), end_d, F.expr("interval 1 day"))).alias("origin")
        )
        mondays = days.where((F.weekday("origin") == 0) & (F.date_add("origin", horizon) <= end_d))
        feasible = spark.range(1).select(F.date_sub(end_d, horizon).alias("origin")).where(
            F.col("origin") >= F.lit(start).cast("date"))
        both = mondays.unionByName(feasible).distinct()
        parts.append(both.select(F.lit(role).alias("role"), "origin",
                                 (F.col("origin") == F.date_sub(end_d, horizon)).alias("last_feasible")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def raw_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, columns and date range of each raw forecasting table."""
    t = Tables(spark, data_dir)
    parts = []
    for name in ("store_sales", "store_info", "store_traffic", "oil_price", "holiday_events"):
        df = getattr(t, name)
        has_date = "date" in df.columns
        parts.append(df.agg(
            F.lit(name).alias("table_name"),
            F.count(F.lit(1)).alias("n_rows"),
            F.lit(len(df.columns)).alias("n_columns"),
            (F.min("date") if has_date else F.lit(None).cast("date")).alias("min_date"),
            (F.max("date") if has_date else F.lit(None).cast("date")).alias("max_date"),
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Reference SQL (DuckDB; raw tables as views) for the jobs above.
_SPAN = """s AS (SELECT DISTINCT * FROM store_sales),
span AS (SELECT min(date) AS lo, max(date) AS hi FROM s),
days AS (SELECT unnest(generate_series(lo, hi, INTERVAL 1 DAY))::DATE AS date FROM span)"""

_OIL = """oil_span AS (SELECT min(date) AS lo, max(date) AS hi FROM oil_price),
oil_days AS (SELECT unnest(generate_series(lo, hi, INTERVAL 1 DAY))::DATE AS date FROM oil_span),
oil_f AS (SELECT d.date, o.dcoilwtico AS observed,
  coalesce(last_value(o.dcoilwtico IGNORE NULLS) OVER (ORDER BY d.date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
           first_value(o.dcoilwtico IGNORE NULLS) OVER (ORDER BY d.date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS dcoilwtico
  FROM oil_days d LEFT JOIN oil_price o USING (date))"""

OIL_DAILY_FILLED_SQL = "WITH " + _OIL + " SELECT date, observed, dcoilwtico, observed IS NULL AS filled FROM oil_f"

DENSE_PANEL_SQL = "WITH " + _SPAN + ", " + _OIL + """,
grid AS (SELECT * FROM days, (SELECT DISTINCT store_nbr FROM s), (SELECT DISTINCT family FROM s)),
cells AS (SELECT date, store_nbr, family, sum(sales) AS sales, sum(onpromotion) AS promo, count(*) AS n FROM s GROUP BY ALL),
tr AS (SELECT DISTINCT date, store_nbr, transactions FROM store_traffic)
SELECT g.date, g.store_nbr, g.family, coalesce(c.sales, 0.0) AS sales, coalesce(c.promo, 0)::INT AS onpromotion,
  c.n IS NULL AS added, si.city, si.state, si.type AS store_type, si.cluster, tr.transactions, oil_f.dcoilwtico
FROM grid g LEFT JOIN cells c USING (date, store_nbr, family) LEFT JOIN store_info si USING (store_nbr)
LEFT JOIN tr USING (date, store_nbr) LEFT JOIN oil_f USING (date)
"""

RETAIL_RAW_FRAME_SQL = "WITH s AS (SELECT DISTINCT * FROM store_sales), " + _OIL + """,
tr AS (SELECT DISTINCT date, store_nbr, transactions FROM store_traffic),
nat AS (SELECT date, type, description, transferred FROM (
  SELECT *, row_number() OVER (PARTITION BY date ORDER BY type, description, transferred) AS o
  FROM holiday_events WHERE locale = 'National') WHERE o = 1)
SELECT s.id, s.date, s.store_nbr, s.family, s.sales, s.onpromotion, si.city, si.state, si.type AS store_type, si.cluster,
  tr.transactions, oil_f.dcoilwtico, coalesce(nat.type, 'None') AS holiday_type,
  coalesce(nat.description, 'None') AS holiday_desc, coalesce(nat.transferred, false) AS transferred
FROM s LEFT JOIN store_info si USING (store_nbr) LEFT JOIN tr USING (date, store_nbr)
LEFT JOIN oil_f USING (date) LEFT JOIN nat USING (date)
"""

CALENDAR_FEATURES_SQL = "WITH " + _SPAN + """
SELECT date, isodow(date) - 1 AS day_of_week, day(date) AS day_of_month, weekofyear(date) AS week_of_year,
  month(date) AS month, year(date) AS year, dayofyear(date) AS day_of_year, (isodow(date) >= 6)::INT AS is_weekend,
  (day(date) = 1)::INT AS is_month_start, (date = last_day(date))::INT AS is_month_end,
  (day(date) = 15 OR date = last_day(date))::INT AS is_payday,
  least(abs(date - (date_trunc('month', date)::DATE - 1)), abs(date - make_date(year(date), month(date), 15)),
        abs(date - last_day(date)))::INT AS days_to_nearest_payday
FROM days
"""

_FLAGS = """ev AS (SELECT DISTINCT * FROM holiday_events),
per_day AS (SELECT date, count(*) AS n FROM ev GROUP BY date),
off AS (SELECT * FROM ev WHERE type IN ('Holiday','Transfer','Additional','Bridge') AND NOT transferred),
flags AS (SELECT g.date, g.store_nbr, (pd.n IS NOT NULL)::INT AS is_event,
  (EXISTS (SELECT 1 FROM off o WHERE o.date = g.date AND (o.locale = 'National'
     OR (o.locale = 'Regional' AND trim(o.locale_name) = g.state) OR (o.locale = 'Local' AND trim(o.locale_name) = g.city))))::INT
     AS is_holiday_resolved,
  coalesce(pd.n, 0) AS n_events
  FROM grid g LEFT JOIN per_day pd USING (date))"""

STORE_HOLIDAY_FLAGS_SQL = "WITH " + _SPAN + """,
grid AS (SELECT d.date, si.store_nbr, si.city, si.state FROM days d, store_info si), """ + _FLAGS + """
SELECT * FROM flags
"""

DAYS_TO_NEAREST_HOLIDAY_SQL = "WITH " + _SPAN + """,
gspan AS (SELECT least(lo, (SELECT min(date) FROM holiday_events)) AS lo2, greatest(hi, (SELECT max(date) FROM holiday_events)) AS hi2 FROM span),
gdays AS (SELECT unnest(generate_series(lo2, hi2, INTERVAL 1 DAY))::DATE AS date FROM gspan),
grid AS (SELECT d.date, si.store_nbr, si.city, si.state FROM gdays d, store_info si), """ + _FLAGS + """,
w AS (SELECT date, store_nbr,
  date - max(CASE WHEN is_holiday_resolved = 1 THEN date END) OVER (PARTITION BY store_nbr ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS days_since,
  min(CASE WHEN is_holiday_resolved = 1 THEN date END) OVER (PARTITION BY store_nbr ORDER BY date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) - date AS days_until
  FROM flags)
SELECT date, store_nbr, days_since::INT AS days_since, days_until::INT AS days_until, least(days_since, days_until)::INT AS nearest
FROM w WHERE date BETWEEN (SELECT lo FROM span) AND (SELECT hi FROM span)
"""

_PANEL = f"WITH panel AS ({DENSE_PANEL_SQL})"

SEASONAL_NAIVE_BASELINE_SQL = _PANEL + """,
fb AS (SELECT avg(sales) AS m FROM panel WHERE date < DATE '2023-01-01'),
t AS (SELECT date, store_nbr, family, sales, (date - INTERVAL 12 MONTH)::DATE AS ref_date FROM panel WHERE date >= DATE '2023-01-01')
SELECT t.date, t.store_nbr, t.family, t.sales, t.ref_date, coalesce(p.sales, (SELECT m FROM fb)) AS pred, p.sales IS NULL AS fallback
FROM t LEFT JOIN panel p ON p.store_nbr = t.store_nbr AND p.family = t.family AND p.date = t.ref_date
"""

FAMILY_SHARE_OF_STORE_SALES_SQL = _PANEL + """
SELECT date, store_nbr, family, sales, sum(sales) OVER (PARTITION BY store_nbr, date) AS store_total,
  CASE WHEN sum(sales) OVER (PARTITION BY store_nbr, date) <> 0 THEN sales / sum(sales) OVER (PARTITION BY store_nbr, date) END AS share
FROM panel
"""

ORIGIN_FROZEN_HISTORY_SQL = _PANEL + """,
w AS (SELECT date AS origin, store_nbr, family,
  lag(sales, 0) OVER s AS sales_lag_1, lag(sales, 6) OVER s AS sales_lag_7, lag(sales, 13) OVER s AS sales_lag_14,
  lag(sales, 27) OVER s AS sales_lag_28,
  CASE WHEN count(*) OVER w7 = 7 THEN avg(sales) OVER w7 END AS sales_ma_7,
  CASE WHEN count(*) OVER w28 = 28 THEN avg(sales) OVER w28 END AS sales_ma_28,
  CASE WHEN count(*) OVER w7 = 7 THEN stddev_samp(sales) OVER w7 END AS sales_std_7,
  CASE WHEN count(*) OVER w28 = 28 THEN stddev_samp(sales) OVER w28 END AS sales_std_28,
  transactions AS transactions_lag_1, lag(transactions, 6) OVER s AS transactions_lag_7
  FROM panel
  WINDOW s AS (PARTITION BY store_nbr, family ORDER BY date),
         w7 AS (PARTITION BY store_nbr, family ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW),
         w28 AS (PARTITION BY store_nbr, family ORDER BY date ROWS BETWEEN 27 PRECEDING AND CURRENT ROW))
SELECT * FROM w WHERE isodow(origin) = 1
"""

OIL_ORIGIN_FEATURES_SQL = "WITH " + _OIL + """,
pre AS (SELECT date, dcoilwtico, sum(dcoilwtico) OVER (ORDER BY date) AS cum FROM oil_f),
o AS (SELECT p.date AS origin, p.dcoilwtico AS oil_price, p.cum, h.h AS horizon_offset
      FROM pre p, range(1, 29) h(h) WHERE p.date >= (SELECT min(date) FROM oil_f) + 27)
SELECT origin, horizon_offset::INT AS horizon_offset, origin + horizon_offset::INT AS date, oil_price,
  ((CASE WHEN 7 - horizon_offset > 0 THEN o.cum - p7.cum ELSE 0 END) + least(horizon_offset, 7) * oil_price) / 7.0 AS oil_ma_7,
  ((CASE WHEN 28 - horizon_offset > 0 THEN o.cum - p28.cum ELSE 0 END) + least(horizon_offset, 28) * oil_price) / 28.0 AS oil_ma_28
FROM o LEFT JOIN pre p7 ON p7.date = o.origin - greatest(7 - horizon_offset, 0)::INT
LEFT JOIN pre p28 ON p28.date = o.origin - greatest(28 - horizon_offset, 0)::INT
"""

PROMO_LIFT_SQL = """
WITH s AS (SELECT DISTINCT * FROM store_sales WHERE onpromotion IS NOT NULL),
g AS (SELECT store_nbr, family, count(*) FILTER (WHERE onpromotion > 0) AS n_promo,
  count(*) FILTER (WHERE onpromotion = 0) AS n_plain, avg(sales) FILTER (WHERE onpromotion > 0) AS mp,
  avg(sales) FILTER (WHERE onpromotion = 0) AS mn FROM s GROUP BY ALL)
SELECT store_nbr, family, n_promo, n_plain,
  CASE WHEN n_promo > 0 AND n_plain > 0 AND mn <> 0 THEN mp / mn - 1 END AS promo_lift FROM g
"""

RAW_INVENTORY_SQL = """
SELECT 'store_sales' AS table_name, count(*) AS n_rows, 6 AS n_columns, min(date) AS min_date, max(date) AS max_date FROM store_sales
UNION ALL SELECT 'store_info', count(*), 5, NULL, NULL FROM store_info
UNION ALL SELECT 'store_traffic', count(*), 3, min(date), max(date) FROM store_traffic
UNION ALL SELECT 'oil_price', count(*), 2, min(date), max(date) FROM oil_price
UNION ALL SELECT 'holiday_events', count(*), 6, min(date), max(date) FROM holiday_events
"""

ORIGIN_GRID_SQL = """
WITH last AS (SELECT max(date) AS hi FROM store_sales),
w AS (SELECT 'train' AS role, DATE '2020-02-03' AS s, DATE '2022-12-31' AS e
      UNION ALL SELECT 'validation', DATE '2023-01-02', DATE '2023-03-31'
      UNION ALL SELECT 'test', DATE '2023-04-03', (SELECT hi FROM last)),
d AS (SELECT role, s, e, unnest(generate_series(s, e, INTERVAL 1 DAY))::DATE AS origin FROM w),
m AS (SELECT role, origin, e FROM d WHERE isodow(origin) = 1 AND origin + 28 <= e
      UNION SELECT role, e - 28, e FROM w WHERE e - 28 >= s)
SELECT role, origin, origin = e - 28 AS last_feasible FROM m
"""
