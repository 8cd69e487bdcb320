"""Jobs over the monthly KPI mart."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonnecast.functions import labels as L
from tonnecast.operators import flows, naive, reshape, scenarios, scoring, splits
from tonnecast.operators import series as S
from tonnecast.operators import audits, calendars
from tonnecast.plans.sqlparts import KPI_IN, KPI_SERIES_SQL, KPI_SQL, round_sql, zero_sql
from tonnecast.session import cut_lineage, job_folder
from tonnecast.sources import ingest, tables

KEYS = ["kpi"]
log = logging.getLogger(__name__)


def kpi_monthly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """One consolidated actual series per KPI."""
    return S.kpi_monthly_series(tables.kpi_facts(spark, data_dir))


KPI_MONTHLY_SERIES_SQL = KPI_SERIES_SQL


def kpi_entity_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """One monthly actual series per entity and KPI."""
    return S.kpi_entity_series(tables.kpi_facts(spark, data_dir))


KPI_ENTITY_SERIES_SQL = f"""
SELECT entity_id, {KPI_SQL} AS kpi, report_date AS ds, sum({zero_sql('amount')}) AS y
FROM kpi_facts
WHERE breakdown IN {KPI_IN} AND tipe = 'Actual' AND report_date IS NOT NULL
GROUP BY ALL
"""


def kpi_scenario_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan and other non-actual KPI sums per date, KPI, scenario and version stamps."""
    return S.kpi_scenario_sums(tables.kpi_facts(spark, data_dir))


KPI_SCENARIO_SUMS_SQL = f"""
SELECT report_date AS "Date", {KPI_SQL} AS "BreakDown", tipe,
       {round_sql(f"sum({zero_sql('amount')})", 2)} AS amount,
       last_updated, updated_date AS "Updated_Date"
FROM kpi_facts
WHERE breakdown IN {KPI_IN} AND tipe IS DISTINCT FROM 'Actual'
  AND report_date IS NOT NULL AND tipe IS NOT NULL AND last_updated IS NOT NULL AND updated_date IS NOT NULL
GROUP BY ALL
"""


def kpi_scenario_filter_nullsafe(spark: SparkSession, data_dir: str) -> DataFrame:
    """KPI rows of every scenario except exactly Actual, null scenarios included."""
    return scenarios.kpi_scenario_filter_nullsafe(tables.kpi_facts(spark, data_dir))


KPI_SCENARIO_FILTER_NULLSAFE_SQL = "SELECT * FROM kpi_facts WHERE tipe IS DISTINCT FROM 'Actual'"


def plan_version_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest plan version's amount per KPI, month and plan scenario."""
    return scenarios.plan_version_latest(tables.kpi_facts(spark, data_dir))


PLAN_VERSION_LATEST_SQL = f"""
WITH r AS (
  SELECT {KPI_SQL} AS kpi, report_date AS ds, tipe, last_updated, amount
  FROM kpi_facts
  WHERE breakdown IN {KPI_IN} AND tipe IN ('Budget', 'Outlook')
    AND report_date IS NOT NULL AND last_updated IS NOT NULL),
v AS (SELECT kpi, ds, tipe, max(last_updated) AS version FROM r GROUP BY ALL)
SELECT v.kpi, v.ds, v.tipe, v.version, sum({zero_sql('r.amount')}) AS amount
FROM v JOIN r ON r.kpi = v.kpi AND r.ds = v.ds AND r.tipe = v.tipe AND r.last_updated = v.version
GROUP BY ALL
"""


def kpi_actual_vs_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly KPI actuals against the newest Budget version."""
    return scenarios.kpi_actual_vs_plan(tables.kpi_facts(spark, data_dir))


KPI_ACTUAL_VS_PLAN_SQL = f"""
WITH a AS ({KPI_SERIES_SQL}),
p AS ({PLAN_VERSION_LATEST_SQL.replace("IN ('Budget', 'Outlook')", "= 'Budget'")})
SELECT a.kpi, a.ds, a.y AS actual, p.amount AS budget, a.y - p.amount AS variance,
       CASE WHEN p.amount <> 0 THEN 100.0 * (a.y - p.amount) / abs(p.amount) END AS variance_pct
FROM a JOIN p ON a.kpi = p.kpi AND a.ds = p.ds
"""


def kpi_restatement_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """KPI actuals posted more than once for the same entity, month and KPI."""
    return audits.kpi_restatement_audit(tables.kpi_facts(spark, data_dir))


KPI_RESTATEMENT_AUDIT_SQL = f"""
WITH d AS (
  SELECT DISTINCT fact_id, entity_id, breakdown, report_date, amount, last_updated
  FROM kpi_facts
  WHERE tipe = 'Actual' AND report_date IS NOT NULL AND last_updated IS NOT NULL)
SELECT entity_id, breakdown, report_date, count(*) AS postings,
       arg_min(amount, (last_updated, fact_id)) AS first_amount,
       sum({zero_sql('amount')}) AS total, max(last_updated) AS last_posted
FROM d GROUP BY ALL HAVING count(*) > 1
"""


def kpi_closing_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per entity and month, which KPI labels have actuals."""
    return audits.kpi_closing_completeness(tables.kpi_facts(spark, data_dir))


KPI_CLOSING_COMPLETENESS_SQL = f"""
WITH s AS (
  SELECT entity_id, date_trunc('month', report_date)::date AS month, list(DISTINCT breakdown) AS seen
  FROM kpi_facts
  WHERE tipe = 'Actual' AND report_date IS NOT NULL AND breakdown IN {KPI_IN}
  GROUP BY ALL)
SELECT entity_id, month, len(seen)::int AS present,
       list_sort(list_filter({list(L.KPI_LABELS)}, lambda x: NOT list_contains(seen, x))) AS missing,
       len(seen) = 11 AS complete
FROM s
"""


def kpi_facts_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag invalid KPI facts, write clean and quarantined rows, and return all flagged rows."""
    path = job_folder(spark, "kpi_facts_ingest", "current")
    flagged = ingest.flag_kpi_facts(tables.kpi_facts(spark, data_dir))
    counts = ingest.write_flagged(flagged, path)
    log.info("kpi facts ingested: rows per reason %s", counts)
    return ingest.read_flagged(spark, path, flagged.schema)


KPI_FACTS_INGEST_SQL = f"""
SELECT *, CASE
  WHEN report_date IS NULL THEN 'null_date'
  WHEN day(report_date) <> 1 THEN 'not_month_start'
  WHEN breakdown NOT IN {KPI_IN[:-1]}, 'Overhead Allocation') THEN 'unknown_breakdown'
  WHEN tipe IS NULL THEN 'null_tipe'
  WHEN amount IS NULL OR isnan(amount) THEN 'bad_amount'
  WHEN last_updated IS NULL OR updated_date IS NULL THEN 'null_stamp' END AS reason
FROM kpi_facts
"""


def series_time_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position and 80/20 training flag of every consolidated KPI series row."""
    series = S.kpi_monthly_series(tables.kpi_facts(spark, data_dir))
    return splits.series_time_split(series, KEYS, 0.8).select("kpi", "ds", "y", "pos", "train")


SERIES_TIME_SPLIT_SQL = f"""
SELECT kpi, ds, y, (row_number() OVER w - 1)::int AS pos,
       (row_number() OVER w - 1) < floor(0.8 * count(*) OVER (PARTITION BY kpi)) AS train
FROM ({KPI_SERIES_SQL}) WINDOW w AS (PARTITION BY kpi ORDER BY ds)
"""


def series_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing months inside every entity KPI series."""
    series = S.kpi_entity_series(tables.kpi_facts(spark, data_dir))
    return splits.series_gap_report(series, ["entity_id", "kpi"])


SERIES_GAP_REPORT_SQL = f"""
WITH g AS (
  SELECT entity_id, kpi, count(*) AS n, min(ds) AS first_ds, max(ds) AS last_ds,
         count(DISTINCT date_trunc('month', ds)) AS months,
         count(*) FILTER (WHERE day(ds) <> 1)::int AS off_start
  FROM ({KPI_ENTITY_SERIES_SQL}) GROUP BY ALL)
SELECT entity_id, kpi, n, first_ds, last_ds,
       (datediff('month', date_trunc('month', first_ds), date_trunc('month', last_ds)) + 1)::int AS expected,
       (datediff('month', date_trunc('month', first_ds), date_trunc('month', last_ds)) + 1 - months)::int AS gaps,
       off_start
FROM g
"""


def future_month_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed dates plus the next 12 month starts of every consolidated KPI series."""
    series = S.kpi_monthly_series(tables.kpi_facts(spark, data_dir))
    return calendars.future_month_calendar(series, KEYS, 12)


FUTURE_MONTH_CALENDAR_SQL = f"""
WITH s AS ({KPI_SERIES_SQL})
SELECT kpi, ds, false AS future, 0 AS step FROM s
UNION ALL
SELECT kpi, (date_trunc('month', max(ds)) + to_months(k.step))::date AS ds, true AS future, k.step::int AS step
FROM s, range(1, 13) k(step) GROUP BY kpi, k.step
"""


def _holdout_lag_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout pairs of the 80/20 split scored against three last-value forecasts.

    Candidate c forecasts every holdout month with the training value c rows
    before the last training row.
    """
    series = S.kpi_monthly_series(tables.kpi_facts(spark, data_dir))
    sp = splits.series_time_split(series, KEYS, 0.8)
    train = sp.where(F.col("train")).select("kpi", (F.col("n_train") - 1 - F.col("pos")).alias("candidate_id"),
                                            F.col("y").alias("yhat"))
    hold = sp.where(~F.col("train")).select("kpi", "ds", "y")
    return hold.join(train.where(F.col("candidate_id") < 3), "kpi").select(
        "kpi", F.col("candidate_id").cast("int").alias("candidate_id"), "ds", "y", "yhat")


HOLDOUT_LAG_PAIRS_SQL = f"""
WITH p AS (
  SELECT kpi, ds, y, row_number() OVER (PARTITION BY kpi ORDER BY ds) - 1 AS pos,
         floor(0.8 * count(*) OVER (PARTITION BY kpi)) AS nt
  FROM ({KPI_SERIES_SQL}))
SELECT h.kpi, (t.nt - 1 - t.pos)::int AS candidate_id, h.ds, h.y, t.y AS yhat
FROM p h JOIN p t ON h.kpi = t.kpi AND h.pos >= h.nt AND t.pos < t.nt AND t.nt - 1 - t.pos < 3
"""


def smape_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout SMAPE of three last-value forecasts per consolidated KPI series."""
    return scoring.smape_score(_holdout_lag_pairs(spark, data_dir), ["kpi", "candidate_id"])


SMAPE_SCORE_SQL = f"""
SELECT kpi, candidate_id,
       100.0 * avg(CASE WHEN y IS NOT NULL AND yhat IS NOT NULL AND NOT isnan(y) AND NOT isnan(yhat)
                             AND abs(y) + abs(yhat) <> 0
                        THEN 2 * abs(yhat - y) / (abs(yhat) + abs(y)) END) AS smape,
       count(CASE WHEN y IS NOT NULL AND yhat IS NOT NULL AND NOT isnan(y) AND NOT isnan(yhat)
                       AND abs(y) + abs(yhat) <> 0 THEN 1 END) AS n_pairs
FROM ({HOLDOUT_LAG_PAIRS_SQL}) GROUP BY ALL
"""


def best_candidate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowest-scoring last-value candidate per KPI."""
    scores = scoring.smape_score(_holdout_lag_pairs(spark, data_dir), ["kpi", "candidate_id"])
    return scoring.best_candidate(scores, KEYS)


BEST_CANDIDATE_SQL = f"""
SELECT kpi, arg_min(candidate_id, (smape, candidate_id)) AS candidate_id, min(smape) AS smape
FROM ({SMAPE_SCORE_SQL}) WHERE smape IS NOT NULL AND isfinite(smape) GROUP BY kpi
"""


def _naive_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consolidated KPI series with a last-value forecast and random-walk bounds.

    Observed rows are forecast by the previous value, future months by the
    last value; bounds are ``yhat ± 1.2816 σ √step`` (80%) with σ the standard
    deviation of the month-to-month changes.
    """
    series = S.kpi_monthly_series(tables.kpi_facts(spark, data_dir))
    return naive.last_value_wide(series, KEYS, 12, z=1.2815515655446004)


def forecast_unpivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long report rows (actual, forecast, bounds) of a last-value KPI forecast."""
    return reshape.forecast_unpivot(_naive_wide(spark, data_dir), KEYS)


FORECAST_UNPIVOT_SQL = f"""
WITH s AS ({KPI_SERIES_SQL}),
o AS (SELECT kpi, ds, y, lag(y) OVER (PARTITION BY kpi ORDER BY ds) AS yhat, 1 AS step FROM s),
sd AS (SELECT kpi, stddev_samp(y - yhat) AS sigma, max(ds) AS last_ds, arg_max(y, ds) AS yn FROM o GROUP BY kpi),
f AS (SELECT kpi, (date_trunc('month', last_ds) + to_months(k.step))::date AS ds, NULL::double AS y, yn AS yhat, k.step
      FROM sd, range(1, 13) k(step)),
w AS (SELECT u.*, u.yhat - 1.2815515655446004 * sd.sigma * sqrt(u.step) AS lower,
             u.yhat + 1.2815515655446004 * sd.sigma * sqrt(u.step) AS upper
      FROM (SELECT * FROM o UNION ALL SELECT * FROM f) u JOIN sd USING (kpi))
SELECT kpi, ds, tipe, {round_sql('amount', 2)} AS amount FROM (
  SELECT kpi, ds, 'actual' AS tipe, y AS amount FROM w WHERE y IS NOT NULL
  UNION ALL SELECT kpi, ds, 'forecast', yhat FROM w
  UNION ALL SELECT kpi, ds, 'lower bound', lower FROM w
  UNION ALL SELECT kpi, ds, 'upper bound', upper FROM w)
"""


def difference_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """12-month forecasts of the three differencing-only orders for every KPI."""
    series = S.kpi_monthly_series(tables.kpi_facts(spark, data_dir))
    tails = naive.series_tails(series, KEYS).join(series.groupBy("kpi").agg(F.max("ds").alias("last_ds")), "kpi")
    fc = naive.difference_forecasts(tails.drop("last_ds"), KEYS, 12)
    return (fc.join(tails.select("kpi", "last_ds"), "kpi")
            .select("kpi", "order", "step", F.add_months(F.trunc("last_ds", "MM"), F.col("step")).alias("ds"), "yhat"))


_DIFF_TAIL_SQL = """
p AS (SELECT kpi, ds, y, row_number() OVER (PARTITION BY kpi ORDER BY ds) AS i,
             count(*) OVER (PARTITION BY kpi) AS n FROM s),
l AS (SELECT kpi, max(n) AS n, max(ds) AS last_ds, max(CASE WHEN i = n THEN y END) AS yn,
             max(CASE WHEN i = n - 12 THEN y END) AS yn12 FROM p GROUP BY kpi),
o AS (SELECT l.*, v.ord, v.cid, k.step FROM l, (VALUES ('rw', 0, 1), ('snaive', 1, 12), ('both', 2, 13)) v(ord, cid, need),
             range(1, 13) k(step) WHERE l.n >= v.need)
"""

DIFFERENCE_FORECAST_SQL = f"""
WITH s AS ({KPI_SERIES_SQL}), {_DIFF_TAIL_SQL}
SELECT o.kpi, o.ord AS "order", o.step::int AS step,
       (date_trunc('month', o.last_ds) + to_months(o.step))::date AS ds,
       CASE o.ord WHEN 'rw' THEN o.yn WHEN 'snaive' THEN sp.y
            ELSE sp.y + (o.yn - o.yn12) * (floor((o.step - 1) / 12) + 1) END AS yhat
FROM o LEFT JOIN p sp ON sp.kpi = o.kpi AND sp.i = o.n - 12 + ((o.step - 1) % 12) + 1
"""


def kpi_naive_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pick per KPI the best differencing-only order on an 80/20 holdout and forecast 12 months."""
    series = S.kpi_monthly_series(tables.kpi_facts(spark, data_dir))
    return naive.naive_backtest(series, KEYS, fraction=0.8, horizon=12)


KPI_NAIVE_BACKTEST_SQL = f"""
WITH s AS ({KPI_SERIES_SQL}),
q AS (SELECT kpi, ds, y, row_number() OVER (PARTITION BY kpi ORDER BY ds) AS i,
             count(*) OVER (PARTITION BY kpi) AS n, floor(0.8 * count(*) OVER (PARTITION BY kpi)) AS nt FROM s),
tr AS (SELECT kpi, max(nt) AS nt, max(CASE WHEN i = nt THEN y END) AS yn,
              max(CASE WHEN i = nt - 12 THEN y END) AS yn12 FROM q GROUP BY kpi),
c AS (SELECT tr.*, v.ord, v.cid, v.need FROM tr, (VALUES ('rw', 0, 1), ('snaive', 1, 12), ('both', 2, 13)) v(ord, cid, need)),
pr AS (SELECT c.kpi, c.cid, h.y,
              CASE WHEN c.nt >= c.need THEN
                CASE c.ord WHEN 'rw' THEN c.yn WHEN 'snaive' THEN sp.y
                     ELSE sp.y + (c.yn - c.yn12) * (floor((h.i - c.nt - 1) / 12) + 1) END END AS yhat
       FROM c JOIN q h ON h.kpi = c.kpi AND h.i > c.nt
       LEFT JOIN q sp ON sp.kpi = c.kpi AND sp.i = c.nt - 12 + ((h.i - c.nt - 1) % 12) + 1),
sc AS (SELECT kpi, cid, 100.0 * avg(CASE WHEN abs(y) + abs(yhat) <> 0 AND NOT isnan(y) AND NOT isnan(yhat)
                                    THEN 2 * abs(yhat - y) / (abs(yhat) + abs(y)) END) AS smape
       FROM pr GROUP BY ALL),
b AS (SELECT kpi, arg_min(cid, (smape, cid)) AS cid, min(smape) AS smape FROM sc
      WHERE smape IS NOT NULL AND isfinite(smape) GROUP BY kpi),
{_DIFF_TAIL_SQL}
SELECT o.kpi, o.cid::int AS candidate_id, b.smape,
       (date_trunc('month', o.last_ds) + to_months(o.step))::date AS ds,
       CASE o.ord WHEN 'rw' THEN o.yn WHEN 'snaive' THEN sp.y
            ELSE sp.y + (o.yn - o.yn12) * (floor((o.step - 1) / 12) + 1) END AS yhat
FROM o JOIN b ON b.kpi = o.kpi AND b.cid = o.cid
LEFT JOIN p sp ON sp.kpi = o.kpi AND sp.i = o.n - 12 + ((o.step - 1) % 12) + 1
"""



KPI_INCREMENTAL_REFRESH_SQL = f"""
WITH s AS ({KPI_SERIES_SQL}),
t AS (SELECT DISTINCT {KPI_SQL} AS kpi, report_date AS ds FROM kpi_facts
      WHERE breakdown IN {KPI_IN} AND tipe = 'Actual' AND report_date IS NOT NULL
        AND (last_updated IS NULL OR last_updated >= TIMESTAMP '2024-01-01 00:00:00'))
SELECT s.kpi, s.ds, s.y, t.kpi IS NOT NULL AS changed FROM s LEFT JOIN t ON s.kpi = t.kpi AND s.ds = t.ds
"""


def revenue_plan_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Why each entity's monthly revenue missed its budget: volume, price and the rest.

    Entity-months with actual revenue that lack another value are written as a
    table of their own.
    """
    parts = cut_lineage(flows.revenue_parts(tables.kpi_facts(spark, data_dir)))
    lacking = parts.where(F.col("revenue").isNotNull()).exceptAll(parts.dropna())
    path = job_folder(spark, "revenue_plan_bridge", "incomplete")
    lacking.write.mode("overwrite").parquet(path)
    log.info("%d entity-months with revenue lack another value; listed at %s", spark.read.parquet(path).count(), path)
    return flows.revenue_plan_bridge(parts)


REVENUE_PLAN_BRIDGE_SQL = """
WITH f AS (SELECT DISTINCT fact_id, entity_id, date_trunc('month', report_date)::date AS month, breakdown, tipe, amount, last_updated
           FROM kpi_facts WHERE report_date IS NOT NULL AND amount IS NOT NULL AND NOT isnan(amount)
             AND breakdown IN ('Total Revenue', 'Total Qty of Coal Sales', 'Average Market Price IDR')),
a AS (SELECT entity_id, month, breakdown, sum(amount) AS a FROM f WHERE tipe = 'Actual' GROUP BY ALL),
v AS (SELECT *, rank() OVER (PARTITION BY entity_id, month, breakdown ORDER BY last_updated DESC) AS age
      FROM f WHERE tipe = 'Budget' AND last_updated IS NOT NULL),
b AS (SELECT entity_id, month, breakdown, sum(amount) AS b FROM v WHERE age = 1 GROUP BY ALL),
p AS (SELECT entity_id, month, r.a AS actual, r.b AS budget, q.a AS qa, q.b AS qb, m.a AS pa, m.b AS pb
      FROM (SELECT * FROM a JOIN b USING (entity_id, month, breakdown) WHERE breakdown = 'Total Revenue') r
      JOIN (SELECT * FROM a JOIN b USING (entity_id, month, breakdown) WHERE breakdown = 'Total Qty of Coal Sales') q USING (entity_id, month)
      JOIN (SELECT * FROM a JOIN b USING (entity_id, month, breakdown) WHERE breakdown = 'Average Market Price IDR') m USING (entity_id, month))
SELECT entity_id, month, actual, budget, actual - budget AS gap, (qa - qb) * pb AS volume_effect, (pa - pb) * qa AS price_effect,
       actual - budget - (qa - qb) * pb - (pa - pb) * qa AS other_effect FROM p
"""
