"""Jobs over the daily production tickets."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonnecast.functions import round_half_even
from tonnecast.operators import audits, calendars, features, flows, grid, outliers, scenarios, scoring, splits
from tonnecast.operators import series as S
from tonnecast.plans.sqlparts import AREA_SERIES_SQL, CATEGORY_SQL, TICKETS_SQL, day_sql, round_sql, zero_sql
from tonnecast.session import cut_lineage, job_folder
from tonnecast.sources import ingest, tables

KEYS = ["kategori", "area"]
log = logging.getLogger(__name__)

ALL_AREA_TOTALS_SQL = f"""
SELECT kategori, 'All Area' AS area, day AS ds, sum(coalesce(tonase, 0.0)) AS y
FROM ({TICKETS_SQL})
WHERE jenis = 'Real' AND kategori IS NOT NULL AND day BETWEEN DATE '2020-01-01' AND DATE '2024-10-21'
GROUP BY ALL HAVING sum(coalesce(tonase, 0.0)) <> 0
"""


def area_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily actual tonnage series of every category and area."""
    return S.production_area_series(tables.production_facts(spark, data_dir))


def production_area_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """One daily actual tonnage series per category and area."""
    return area_series(spark, data_dir)


PRODUCTION_AREA_SERIES_SQL = AREA_SERIES_SQL


def production_all_area_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily actual tonnage per category over all areas, null areas included."""
    return S.production_all_area_totals(tables.production_facts(spark, data_dir))


PRODUCTION_ALL_AREA_TOTALS_SQL = ALL_AREA_TOTALS_SQL


def production_plan_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan rows of the daily report: detail plus All Area totals."""
    return S.production_plan_rows(tables.production_facts(spark, data_dir))


PRODUCTION_PLAN_ROWS_SQL = f"""
WITH d AS (
  SELECT day AS tanggal, kategori, loc_src_area_name AS "loc_src_Area_Name", tonase
  FROM ({TICKETS_SQL})
  WHERE jenis = 'Plan' AND kategori IS NOT NULL AND day >= DATE '2020-01-01')
SELECT tanggal, 'Plan' AS jenis, kategori, "loc_src_Area_Name", {round_sql('tonase', 3)} AS tonase FROM d
UNION ALL
SELECT tanggal, 'Plan', kategori, 'All Area', {round_sql('sum(coalesce(tonase, 0.0))', 3)} FROM d GROUP BY tanggal, kategori
"""


def production_facts_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse and flag raw tickets, write clean and quarantined rows, return all flagged rows."""
    path = job_folder(spark, "production_facts_ingest", "current")
    flagged = ingest.flag_production_facts(tables.production_facts(spark, data_dir))
    counts = ingest.write_flagged(flagged, path)
    log.info("tickets ingested: rows per reason %s", counts)
    return ingest.read_flagged(spark, path, flagged.schema)


PRODUCTION_FACTS_INGEST_SQL = f"""
SELECT ticket_id, day, tonase, jenis, product_type_name, loc_src_area_name, loaded_at,
  CASE WHEN day IS NULL THEN 'bad_day'
       WHEN jenis IS NULL OR jenis NOT IN ('Real', 'Plan') THEN 'bad_jenis'
       WHEN product_type_name IS NULL OR product_type_name NOT IN ('Mine Brand', 'Market Brand', 'Waste') THEN 'bad_product'
       WHEN tonase IS NULL THEN 'null_tonase' END AS reason
FROM ({TICKETS_SQL})
"""


def ticket_duplicate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickets that arrived more than once."""
    return audits.ticket_duplicate_audit(tables.production_facts(spark, data_dir))


_TICKET_ORDER_SQL = ("loaded_at DESC, tanggal DESC NULLS LAST, tonase DESC NULLS LAST, jenis DESC NULLS LAST, "
                    "product_type_name DESC NULLS LAST, loc_src_area_name DESC NULLS LAST")

TICKET_DUPLICATE_AUDIT_SQL = f"""
WITH v AS (
  SELECT ticket_id, tanggal, tonase, jenis, product_type_name, loc_src_area_name, loaded_at, count(*) AS c
  FROM production_facts GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY ticket_id ORDER BY {_TICKET_ORDER_SQL}) AS rk FROM v)
SELECT ticket_id, sum(c)::bigint AS copies, count(*) AS versions, min(loaded_at) AS first_loaded,
       max(loaded_at) AS last_loaded, max(CASE WHEN rk = 1 THEN tonase END) AS last_tonase
FROM r GROUP BY ticket_id HAVING sum(c) > 1
"""


def production_ticket_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per ticket in its latest version; the table is written and read back."""
    path = job_folder(spark, "production_ticket_latest", "current")
    audits.production_ticket_latest(tables.production_facts(spark, data_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


PRODUCTION_TICKET_LATEST_SQL = f"""
WITH v AS (
  SELECT DISTINCT ticket_id, tanggal, tonase, jenis, product_type_name, loc_src_area_name, loaded_at
  FROM production_facts),
r AS (SELECT *, row_number() OVER (PARTITION BY ticket_id ORDER BY {_TICKET_ORDER_SQL}) AS rk,
             count(*) OVER (PARTITION BY ticket_id) AS versions FROM v)
SELECT ticket_id, tanggal, tonase, jenis, product_type_name, loc_src_area_name, loaded_at, versions
FROM r WHERE rk = 1
"""


def late_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late warehouse arrivals per month of production day (lag 2 days)."""
    return audits.late_load_audit(tables.production_facts(spark, data_dir), lag_days=2)


LATE_LOAD_AUDIT_SQL = f"""
WITH t AS (SELECT {day_sql('tanggal')} AS day, tonase, loaded_at FROM production_facts)
SELECT date_trunc('month', day)::date AS month, count(*) AS rows,
       count(*) FILTER (WHERE loaded_at >= (day + 3)::timestamp) AS late_rows,
       coalesce(sum(tonase) FILTER (WHERE loaded_at >= (day + 3)::timestamp), 0.0) AS late_tonase,
       max(loaded_at) AS last_loaded
FROM t WHERE day IS NOT NULL GROUP BY ALL
"""


def mixed_date_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct day text with its parsed date and row count."""
    return audits.mixed_date_parse(tables.production_facts(spark, data_dir))


MIXED_DATE_PARSE_SQL = f"""
SELECT tanggal, {day_sql('tanggal')} AS day, count(*) AS rows FROM production_facts GROUP BY tanggal
"""


def area_label_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area and product labels that differ from a known one only by case or spaces."""
    return audits.area_label_audit(tables.production_facts(spark, data_dir))


_TRIM_SQL = "lower(regexp_replace({c}, '^[ \\t\\n\\r\\f\\x0B\\x{{00A0}}]+|[ \\t\\n\\r\\f\\x0B\\x{{00A0}}]+$', '', 'g'))"

AREA_LABEL_AUDIT_SQL = f"""
WITH raw AS (
  SELECT 'loc_src_area_name' AS field, loc_src_area_name AS raw FROM production_facts
  UNION ALL SELECT 'product_type_name', product_type_name FROM production_facts),
known AS (SELECT * FROM (VALUES ('loc_src_area_name', 'MTB'), ('loc_src_area_name', 'TAL'),
    ('loc_src_area_name', 'Banko Barat'), ('loc_src_area_name', 'Banko Tengah'),
    ('product_type_name', 'Mine Brand'), ('product_type_name', 'Market Brand'),
    ('product_type_name', 'Waste')) k(kfield, canonical)),
c AS (SELECT field, raw, count(*) AS rows FROM raw WHERE raw IS NOT NULL GROUP BY ALL)
SELECT field, raw, canonical, rows FROM c JOIN known
  ON field = kfield AND raw <> canonical AND {_TRIM_SQL.format(c='raw')} = lower(canonical)
"""


def plan_attainment_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual against planned tonnage per category, area and day."""
    return scenarios.plan_attainment_daily(tables.production_facts(spark, data_dir))


PLAN_ATTAINMENT_DAILY_SQL = f"""
SELECT kategori, loc_src_area_name AS area, day AS ds,
       coalesce(sum(coalesce(tonase, 0.0)) FILTER (WHERE jenis = 'Real'), 0.0) AS actual,
       coalesce(sum(coalesce(tonase, 0.0)) FILTER (WHERE jenis = 'Plan'), 0.0) AS plan,
       CASE WHEN coalesce(sum(coalesce(tonase, 0.0)) FILTER (WHERE jenis = 'Plan'), 0.0) <> 0
            THEN coalesce(sum(coalesce(tonase, 0.0)) FILTER (WHERE jenis = 'Real'), 0.0)
                 / sum(coalesce(tonase, 0.0)) FILTER (WHERE jenis = 'Plan') END AS attainment
FROM ({TICKETS_SQL})
WHERE kategori IS NOT NULL AND loc_src_area_name IS NOT NULL AND jenis IN ('Real', 'Plan')
  AND day BETWEEN DATE '2020-01-01' AND DATE '2024-10-21'
GROUP BY ALL
"""


def strip_ratio_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overburden per tonne of coal, actual and planned, per area and month and for the whole mine."""
    return scenarios.strip_ratio_monthly(tables.production_facts(spark, data_dir))


_STRIP_AMOUNTS_SQL = ", ".join(
    round_sql(f"coalesce(sum(tonase::decimal(38, 10)) FILTER (WHERE kategori = '{category}' AND jenis = '{jenis}' AND NOT isnan(tonase)), 0)", 3)
    + f" AS {name}" for name, category, jenis in (("coal", "Coal", "Real"), ("overburden", "Overburden", "Real"),
                                                  ("coal_plan", "Coal", "Plan"), ("overburden_plan", "Overburden", "Plan")))

STRIP_RATIO_MONTHLY_SQL = f"""
WITH t AS (SELECT loc_src_area_name AS area, date_trunc('month', day)::date AS month, kategori, jenis, tonase FROM ({TICKETS_SQL})
           WHERE jenis IN ('Real', 'Plan') AND kategori IS NOT NULL AND day BETWEEN DATE '2020-01-01' AND DATE '2024-10-21'),
s AS (SELECT area, month, {_STRIP_AMOUNTS_SQL} FROM t WHERE area <> 'All Area' GROUP BY area, month
      UNION ALL SELECT 'All Area', month, {_STRIP_AMOUNTS_SQL} FROM t GROUP BY month)
SELECT *, CASE WHEN coal <> 0 THEN overburden / coal END AS ratio,
       CASE WHEN coal_plan <> 0 THEN overburden_plan / coal_plan END AS ratio_plan
FROM s
"""


def ticket_tonnage_outliers(spark: SparkSession, data_dir: str, factor: float = 10.0) -> DataFrame:
    """Loads of more than ``factor`` times their category's typical tonnage.

    The daily area series without these tickets is written as a table beside them.
    """
    facts = tables.production_facts(spark, data_dir)
    found = cut_lineage(outliers.tonnage_outliers(facts, factor))
    path = job_folder(spark, "ticket_tonnage_outliers", "area_series")
    S.production_area_series(facts.join(found, "ticket_id", "left_anti")).write.mode("overwrite").parquet(path)
    log.info("%d loads out of proportion; area series without them at %s", found.count(), path)
    return found


TICKET_TONNAGE_OUTLIERS_SQL = f"""
WITH t AS (SELECT *, {CATEGORY_SQL} AS kategori FROM ({PRODUCTION_TICKET_LATEST_SQL})),
k AS (SELECT * FROM t WHERE jenis = 'Real' AND kategori IS NOT NULL AND tonase IS NOT NULL AND NOT isnan(tonase)),
m AS (SELECT kategori, median(abs(tonase)) AS typical FROM k WHERE tonase <> 0 GROUP BY kategori)
SELECT ticket_id, kategori, loc_src_area_name AS area, tanggal, tonase, typical, abs(tonase) / typical AS ratio
FROM k JOIN m USING (kategori) WHERE abs(tonase) > 10 * typical
"""


def coal_flow_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coal from pit to customer per month: tickets against reported production, and stock between the steps."""
    return flows.coal_flow_balance(tables.production_facts(spark, data_dir), tables.kpi_facts(spark, data_dir))


COAL_FLOW_BALANCE_SQL = f"""
WITH t AS (SELECT date_trunc('month', day)::date AS month, sum({zero_sql('tonase')}) AS mined
           FROM (SELECT *, {day_sql('tanggal')} AS day FROM ({PRODUCTION_TICKET_LATEST_SQL}))
           WHERE jenis = 'Real' AND {CATEGORY_SQL} = 'Coal' AND day BETWEEN DATE '2020-01-01' AND DATE '2024-10-21' GROUP BY 1),
f AS (SELECT DISTINCT fact_id, date_trunc('month', report_date)::date AS month, breakdown, {zero_sql('amount')} AS amount
      FROM kpi_facts WHERE tipe = 'Actual' AND report_date BETWEEN DATE '2020-01-01' AND DATE '2024-10-21'),
k AS (SELECT month, sum(amount) FILTER (WHERE breakdown IN ('Total Production', 'BAP')) AS produced,
             sum(amount) FILTER (WHERE breakdown = 'Total Transport') AS transported,
             sum(amount) FILTER (WHERE breakdown = 'Total Qty of Coal Sales') AS sold
      FROM f WHERE breakdown IN ('Total Production', 'BAP', 'Total Transport', 'Total Qty of Coal Sales') GROUP BY month)
SELECT month, mined, produced, transported, sold, mined - produced AS gap,
       sum(coalesce(produced - transported, 0)) OVER (ORDER BY month) AS pit_stock,
       sum(coalesce(transported - sold, 0)) OVER (ORDER BY month) AS port_stock
FROM t FULL JOIN k USING (month)
"""


def late_load_nowcast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected final tonnage of the last 60 days per category and area."""
    return flows.late_load_nowcast(tables.production_facts(spark, data_dir))


LATE_LOAD_NOWCAST_SQL = f"""
WITH t AS (SELECT kategori, loc_src_area_name AS area, day AS ds, {zero_sql('tonase')} AS y, loaded_at::date - day AS lag
           FROM ({TICKETS_SQL})
           WHERE jenis = 'Real' AND kategori IS NOT NULL AND day BETWEEN DATE '2020-01-01' AND DATE '2024-10-21'
             AND loaded_at < TIMESTAMP '2024-10-22'),
r AS (SELECT kategori, area, ds, sum(y) AS reported FROM t WHERE ds >= DATE '2024-08-23' AND area <> 'All Area' GROUP BY ALL
      UNION ALL SELECT kategori, 'All Area', ds, sum(y) FROM t WHERE ds >= DATE '2024-08-23' GROUP BY kategori, ds),
s AS (SELECT d.kategori, d.ds, coalesce(sum(y) FILTER (WHERE lag <= DATE '2024-10-21' - d.ds), 0) / nullif(sum(y), 0) AS share
      FROM (SELECT DISTINCT kategori, ds FROM r) d JOIN t ON t.kategori = d.kategori AND t.ds < DATE '2024-08-23' GROUP BY ALL)
SELECT kategori, area, ds, reported, share, reported / nullif(share, 0) AS expected FROM r LEFT JOIN s USING (kategori, ds)
"""


def series_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length and date range of every daily area series."""
    return splits.series_extent(area_series(spark, data_dir), KEYS)


SERIES_EXTENT_SQL = f"""
SELECT kategori, area, count(*) AS n, min(ds) AS first_ds, max(ds) AS last_ds,
       count(*) FILTER (WHERE y IS NULL) AS n_null_y
FROM ({AREA_SERIES_SQL}) GROUP BY ALL
"""


def series_health_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Modelling status of every daily area series."""
    return splits.series_health_check(area_series(spark, data_dir), KEYS, min_rows=2)


SERIES_HEALTH_CHECK_SQL = f"""
SELECT kategori, area, count(*) AS n, count(DISTINCT y) AS n_distinct_y,
  CASE WHEN count(*) < 2 THEN 'too_short'
       WHEN count(*) FILTER (WHERE y IS NULL OR isnan(y) OR isinf(y)) > 0 THEN 'non_finite'
       WHEN count(*) FILTER (WHERE y <> 0) = 0 THEN 'all_zero'
       WHEN count(DISTINCT y) = 1 THEN 'constant' ELSE 'ok' END AS status
FROM ({AREA_SERIES_SQL}) GROUP BY ALL
"""


def report_rounding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily area sums rounded half to even at 3 places."""
    s = area_series(spark, data_dir)
    return s.select(*KEYS, "ds", round_half_even(F.col("y"), 3).alias("value"))


REPORT_ROUNDING_SQL = f"SELECT kategori, area, ds, {round_sql('y', 3)} AS value FROM ({AREA_SERIES_SQL})"


def future_day_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed days plus the 300 days after the last one, per daily area series."""
    return calendars.future_day_calendar(area_series(spark, data_dir), KEYS, 300)


FUTURE_DAY_CALENDAR_SQL = f"""
WITH s AS ({AREA_SERIES_SQL})
SELECT kategori, area, ds, false AS future, 0 AS step FROM s
UNION ALL
SELECT kategori, area, (max(ds) + k.step::int)::date, true, k.step::int FROM s, range(1, 301) k(step)
GROUP BY kategori, area, k.step
"""


def holiday_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indonesian holidays on every day of every area series' 300-day calendar."""
    cal = calendars.future_day_calendar(area_series(spark, data_dir), KEYS, 300).select(*KEYS, "ds")
    return calendars.holiday_flags(cal, tables.holiday_calendar(spark, data_dir), "ID")


HOLIDAY_FLAGS_SQL = f"""
WITH cal AS ({FUTURE_DAY_CALENDAR_SQL}),
h AS (SELECT ds, list_sort(list(DISTINCT holiday)) AS holidays FROM holiday_calendar WHERE country = 'ID' GROUP BY ds)
SELECT kategori, area, cal.ds, coalesce(h.holidays, []::varchar[]) AS holidays
FROM cal LEFT JOIN h ON cal.ds = h.ds
"""


def fourier_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly, weekly and monthly Fourier terms of every daily area series date."""
    cal = area_series(spark, data_dir).select(*KEYS, "ds")
    return features.fourier_features(cal, KEYS)


def _fourier_sql(period: float, order: int) -> str:
    parts = []
    for k in range(1, order + 1):
        arg = f"2 * pi() * {k} * (ds - DATE '1970-01-01') / {period}"
        parts += [f"sin({arg})", f"cos({arg})"]
    return "[" + ", ".join(parts) + "]"


FOURIER_FEATURES_SQL = f"""
WITH s AS ({AREA_SERIES_SQL})
SELECT kategori, area, ds, 'yearly' AS name, {_fourier_sql(365.25, 10)} AS terms FROM s
UNION ALL SELECT kategori, area, ds, 'weekly', {_fourier_sql(7.0, 3)} FROM s
UNION ALL SELECT kategori, area, ds, 'monthly', {_fourier_sql(30.5, 5)} FROM s
"""


def changepoint_knots(spark: SparkSession, data_dir: str) -> DataFrame:
    """25 potential changepoint dates per daily area series."""
    return features.changepoint_knots(area_series(spark, data_dir), KEYS, 25)


CHANGEPOINT_KNOTS_SQL = f"""
WITH p AS (SELECT kategori, area, ds, row_number() OVER (PARTITION BY kategori, area ORDER BY ds) - 1 AS pos,
                  count(*) OVER (PARTITION BY kategori, area) AS n FROM ({AREA_SERIES_SQL})),
c AS (SELECT kategori, area, floor(0.8 * max(n))::int AS h, least(25, floor(0.8 * max(n))::int - 1) AS c
      FROM p GROUP BY ALL),
k AS (SELECT kategori, area, min(j)::int AS knot, round_even((j * (h - 1))::double / c, 0)::int AS pos
      FROM c, range(1, 26) r(j) WHERE c >= 1 AND j <= c GROUP BY kategori, area, pos)
SELECT k.kategori, k.area, k.knot, k.pos, p.ds FROM k JOIN p USING (kategori, area, pos)
"""


def model_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spec of every daily area series and all-area total (exact area, else category default)."""
    facts = tables.production_facts(spark, data_dir)
    keys = S.daily_model_series(facts, areas=None, total_categories=None).select(*KEYS).distinct()
    return grid.route_daily_series(keys, tables.model_grid(spark, data_dir))


MODEL_ROUTING_SQL = f"""
WITH k AS (SELECT DISTINCT kategori, area FROM ({AREA_SERIES_SQL})
           UNION SELECT DISTINCT kategori, area FROM ({ALL_AREA_TOTALS_SQL})),
g AS (SELECT * FROM model_grid WHERE job = 'daily')
SELECT k.kategori, k.area, coalesce(e.spec_id, d.spec_id) AS spec_id
FROM k LEFT JOIN g e ON e.kategori = k.kategori AND e.area = k.area
LEFT JOIN (SELECT kategori, min(spec_id) AS spec_id FROM g WHERE area IS NULL GROUP BY kategori) d
  ON d.kategori = k.kategori
"""


def _drift_holdout(spark: SparkSession, data_dir: str):
    """90/10 holdout of every area series and a drift forecast of the days after training.

    The forecast covers the m consecutive days after the last training day
    (m = holdout rows), ``yhat_k = y_last + k (y_last - y_first) / (n_train - 1)``.
    """
    sp = splits.series_time_split(area_series(spark, data_dir), KEYS, 0.9)
    hold = sp.where(~F.col("train")).select(*KEYS, "ds", "y")
    tr = sp.where(F.col("train")).groupBy(*KEYS).agg(
        F.max("ds").alias("last_ds"), F.max_by("y", "ds").alias("y_last"), F.min_by("y", "ds").alias("y_first"),
        F.max("n_train").alias("n_train"), F.max(F.col("n") - F.col("n_train")).alias("m"))
    slope = F.when(F.col("n_train") > 1, (F.col("y_last") - F.col("y_first")) / (F.col("n_train") - 1)).otherwise(0.0)
    fc = (tr.where(F.col("m") > 0).withColumn("k", F.explode(F.sequence(F.lit(1), F.col("m").cast("int"))))
          .select(*KEYS, F.date_add("last_ds", F.col("k")).alias("ds"),
                  (F.col("y_last") + F.col("k") * slope).alias("yhat")))
    return hold, fc


def holdout_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout rows of every area series paired by position with a drift forecast."""
    hold, fc = _drift_holdout(spark, data_dir)
    return scoring.holdout_alignment(hold, fc, KEYS, "position")


HOLDOUT_ALIGNMENT_SQL = f"""
WITH p AS (SELECT kategori, area, ds, y, row_number() OVER (PARTITION BY kategori, area ORDER BY ds) - 1 AS pos,
                  floor(0.9 * count(*) OVER (PARTITION BY kategori, area)) AS nt,
                  count(*) OVER (PARTITION BY kategori, area) AS n FROM ({AREA_SERIES_SQL})),
tr AS (SELECT kategori, area, max(ds) AS last_ds, arg_max(y, ds) AS y_last, arg_min(y, ds) AS y_first,
              max(nt) AS nt, max(n - nt) AS m FROM p WHERE pos < nt GROUP BY ALL),
h AS (SELECT kategori, area, ds, y, pos - nt + 1 AS i FROM p WHERE pos >= nt)
SELECT h.kategori, h.area, h.ds, h.y,
       tr.y_last + h.i * CASE WHEN tr.nt > 1 THEN (tr.y_last - tr.y_first) / (tr.nt - 1) ELSE 0 END AS yhat
FROM h JOIN tr USING (kategori, area)
"""


def published_forecast_accuracy(spark: SparkSession, data_dir: str,
                                cutoff: dt.date = dt.date(2024, 6, 30)) -> DataFrame:
    """Accuracy of a last-value forecast published at the cut-off against later actuals."""
    s = area_series(spark, data_dir)
    pub = (s.where(F.col("ds") <= F.lit(cutoff)).groupBy(*KEYS).agg(F.max_by("y", "ds").alias("yhat"))
           .withColumn("ds", F.explode(F.sequence(F.lit(cutoff + dt.timedelta(days=1)), F.lit(S.DAILY_AS_OF)))))
    return scoring.published_accuracy(pub, s, KEYS, cutoff)


PUBLISHED_FORECAST_ACCURACY_SQL = f"""
WITH s AS ({AREA_SERIES_SQL}),
pub AS (SELECT kategori, area, arg_max(y, ds) AS yhat FROM s WHERE ds <= DATE '2024-06-30' GROUP BY ALL),
a AS (SELECT s.*, pub.yhat FROM s LEFT JOIN pub USING (kategori, area) WHERE s.ds > DATE '2024-06-30')
SELECT kategori, area, count(yhat) AS n,
       100.0 * avg(CASE WHEN yhat IS NOT NULL AND abs(yhat) + abs(y) <> 0 AND NOT isnan(y) AND NOT isnan(yhat)
                        THEN 2 * abs(yhat - y) / (abs(yhat) + abs(y)) END) AS smape,
       avg(yhat - y) AS bias
FROM a GROUP BY ALL
"""


STREAM_DAILY_TOTALS_SQL = f"""
WITH r AS (SELECT *, row_number() OVER (PARTITION BY ticket_id ORDER BY {_TICKET_ORDER_SQL}) AS rk
           FROM ({TICKETS_SQL}))
SELECT kategori, loc_src_area_name AS area, day AS ds, sum(coalesce(tonase, 0.0)) AS y, count(*) AS tickets
FROM r
WHERE rk = 1 AND jenis = 'Real' AND kategori IS NOT NULL AND loc_src_area_name IS NOT NULL
  AND day BETWEEN DATE '2020-01-01' AND DATE '2024-10-21'
GROUP BY ALL
"""
