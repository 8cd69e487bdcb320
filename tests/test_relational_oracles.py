"""Relational jobs against their SQL statements, on the sf0.01 tables."""

import pytest

from tests.compare import assert_same
from tonnecast.plans import kpi, production

CASES = [
    ("kpi_monthly_series", kpi.kpi_monthly_series, kpi.KPI_MONTHLY_SERIES_SQL),
    ("kpi_entity_series", kpi.kpi_entity_series, kpi.KPI_ENTITY_SERIES_SQL),
    ("kpi_scenario_sums", kpi.kpi_scenario_sums, kpi.KPI_SCENARIO_SUMS_SQL),
    ("kpi_scenario_filter_nullsafe", kpi.kpi_scenario_filter_nullsafe, kpi.KPI_SCENARIO_FILTER_NULLSAFE_SQL),
    ("plan_version_latest", kpi.plan_version_latest, kpi.PLAN_VERSION_LATEST_SQL),
    ("kpi_actual_vs_plan", kpi.kpi_actual_vs_plan, kpi.KPI_ACTUAL_VS_PLAN_SQL),
    ("kpi_restatement_audit", kpi.kpi_restatement_audit, kpi.KPI_RESTATEMENT_AUDIT_SQL),
    ("kpi_closing_completeness", kpi.kpi_closing_completeness, kpi.KPI_CLOSING_COMPLETENESS_SQL),
    ("kpi_facts_ingest", kpi.kpi_facts_ingest, kpi.KPI_FACTS_INGEST_SQL),
    ("series_time_split", kpi.series_time_split, kpi.SERIES_TIME_SPLIT_SQL),
    ("series_gap_report", kpi.series_gap_report, kpi.SERIES_GAP_REPORT_SQL),
    ("future_month_calendar", kpi.future_month_calendar, kpi.FUTURE_MONTH_CALENDAR_SQL),
    ("smape_score", kpi.smape_score, kpi.SMAPE_SCORE_SQL),
    ("best_candidate", kpi.best_candidate, kpi.BEST_CANDIDATE_SQL),
    ("forecast_unpivot", kpi.forecast_unpivot, kpi.FORECAST_UNPIVOT_SQL),
    ("difference_forecast", kpi.difference_forecast, kpi.DIFFERENCE_FORECAST_SQL),
    ("kpi_naive_backtest", kpi.kpi_naive_backtest, kpi.KPI_NAIVE_BACKTEST_SQL),
    ("production_area_series", production.production_area_series, production.PRODUCTION_AREA_SERIES_SQL),
    ("production_all_area_totals", production.production_all_area_totals, production.PRODUCTION_ALL_AREA_TOTALS_SQL),
    ("production_plan_rows", production.production_plan_rows, production.PRODUCTION_PLAN_ROWS_SQL),
    ("production_facts_ingest", production.production_facts_ingest, production.PRODUCTION_FACTS_INGEST_SQL),
    ("ticket_duplicate_audit", production.ticket_duplicate_audit, production.TICKET_DUPLICATE_AUDIT_SQL),
    ("production_ticket_latest", production.production_ticket_latest, production.PRODUCTION_TICKET_LATEST_SQL),
    ("late_load_audit", production.late_load_audit, production.LATE_LOAD_AUDIT_SQL),
    ("mixed_date_parse", production.mixed_date_parse, production.MIXED_DATE_PARSE_SQL),
    ("area_label_audit", production.area_label_audit, production.AREA_LABEL_AUDIT_SQL),
    ("plan_attainment_daily", production.plan_attainment_daily, production.PLAN_ATTAINMENT_DAILY_SQL),
    ("strip_ratio_monthly", production.strip_ratio_monthly, production.STRIP_RATIO_MONTHLY_SQL),
    ("ticket_tonnage_outliers", production.ticket_tonnage_outliers, production.TICKET_TONNAGE_OUTLIERS_SQL),
    ("coal_flow_balance", production.coal_flow_balance, production.COAL_FLOW_BALANCE_SQL),
    ("late_load_nowcast", production.late_load_nowcast, production.LATE_LOAD_NOWCAST_SQL),
    ("revenue_plan_bridge", kpi.revenue_plan_bridge, kpi.REVENUE_PLAN_BRIDGE_SQL),
    ("series_extent", production.series_extent, production.SERIES_EXTENT_SQL),
    ("series_health_check", production.series_health_check, production.SERIES_HEALTH_CHECK_SQL),
    ("report_rounding", production.report_rounding, production.REPORT_ROUNDING_SQL),
    ("future_day_calendar", production.future_day_calendar, production.FUTURE_DAY_CALENDAR_SQL),
    ("holiday_flags", production.holiday_flags, production.HOLIDAY_FLAGS_SQL),
    ("fourier_features", production.fourier_features, production.FOURIER_FEATURES_SQL),
    ("changepoint_knots", production.changepoint_knots, production.CHANGEPOINT_KNOTS_SQL),
    ("model_routing", production.model_routing, production.MODEL_ROUTING_SQL),
    ("holdout_alignment", production.holdout_alignment, production.HOLDOUT_ALIGNMENT_SQL),
    ("published_forecast_accuracy", production.published_forecast_accuracy,
     production.PUBLISHED_FORECAST_ACCURACY_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, sf001, name, job, sql):
    assert_same(job(spark, sf001), sql, sf001)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql_on_odd_rows(spark, name, job, sql):
    import os
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    assert_same(job(spark, odd), sql, odd)
