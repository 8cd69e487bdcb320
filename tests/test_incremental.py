"""The ticket stream and the incremental merges against full recomputes."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tonnecast.operators import series as S
from tonnecast.sources import schemas
from tonnecast.streaming import incremental

T0 = dt.datetime(2024, 3, 1, 8, 0)


def _tickets(spark, rows):
    """Made-up tickets: (ticket_id, tanggal, tonase, jenis, product, area, hours after T0)."""
    return spark.createDataFrame([(*r[:6], T0 + dt.timedelta(hours=r[6])) for r in rows], schemas.PRODUCTION_FACTS)


BATCHES = [
    [(1, "2024-02-28", 10.0, "Real", "Mine Brand", "MTB", 0), (2, "2024-02-28", 5.0, "Real", "Waste", "TAL", 1),
     (3, "bad day", 7.0, "Real", "Mine Brand", "MTB", 2), (4, "2024-02-29", 3.0, "Plan", "Mine Brand", "MTB", 3)],
    [(1, "2024-02-28", 10.0, "Real", "Mine Brand", "MTB", 0),      # exact re-send
     (2, "2024-02-28", 8.0, "Real", "Waste", "TAL", 30),           # correction
     (5, "02/29/2024", None, "Real", "Market Brand", "MTB", 31)],
    [(2, "2024-02-28", 6.0, "Real", "Waste", "TAL", 20),           # older version arriving late
     (6, "2024-02-29", 4.0, "Real", "Mine Brand", None, 40)],
]


def _expected(all_rows):
    latest = {}
    for r in all_rows:
        if r[0] not in latest or r[6] > latest[r[0]][6]:
            latest[r[0]] = r
    out = {}
    for r in latest.values():
        if r[3] == "Real" and r[5] is not None and r[1] != "bad day":
            day = "2024-02-28" if r[1] == "2024-02-28" else "2024-02-29"
            key = ("Coal" if r[4] != "Waste" else "Overburden", r[5], day)
            y, n = out.get(key, (0.0, 0))
            out[key] = (y + (r[2] or 0.0), n + 1)
    return out


def test_daily_upsert_equals_recompute_and_is_idempotent(spark):
    rows = [(i, f"2024-02-{10 + i % 5:02d}", float(i % 7) - 2.0, "Real", "Mine Brand", ["MTB", "TAL"][i % 2], i)
            for i in range(40)]
    facts = _tickets(spark, rows)
    cut = T0 + dt.timedelta(hours=20)
    root = os.path.join(tempfile.mkdtemp(prefix="run-"), "series")
    incremental.store_series(S.production_area_series(facts.where(F.col("loaded_at") < cut)), root, cut)
    end = T0 + dt.timedelta(hours=100)
    once = {tuple(r) for r in incremental.merge_new_tickets(facts, root, end).collect()}
    twice = {tuple(r) for r in incremental.merge_new_tickets(facts, root, end).collect()}
    full = {tuple(r) for r in S.production_area_series(facts).collect()}
    assert once == twice == full
    assert incremental.recorded_cut(spark, root) == end


def test_daily_upsert_stopped_before_its_commit_adds_nothing_twice(spark, monkeypatch):
    facts = _tickets(spark, [(1, "2024-02-28", 10.0, "Real", "Mine Brand", "MTB", 0),
                             (2, "2024-02-28", 5.0, "Real", "Mine Brand", "MTB", 30)])
    cut, end = T0 + dt.timedelta(hours=20), T0 + dt.timedelta(hours=100)
    root = os.path.join(tempfile.mkdtemp(prefix="run-"), "series")
    incremental.store_series(S.production_area_series(facts.where(F.col("loaded_at") < cut)), root, cut)

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(incremental, "_create_exclusive", stop)
        with pytest.raises(KeyboardInterrupt):
            incremental.merge_new_tickets(facts, root, end)
    assert incremental.recorded_cut(spark, root) == cut
    assert [r.y for r in incremental.read_area_series(spark, root).collect()] == [10.0]
    # A commit file that its writer left unfinished counts for nothing either.
    with open(os.path.join(root, "_commits", "000002"), "w") as f:
        f.write('{"cut": 17')
    assert [r.y for r in incremental.merge_new_tickets(facts, root, end).collect()] == [15.0]
    assert incremental.recorded_cut(spark, root) == end


def test_kpi_refresh_equals_recompute(spark):
    a, late = dt.datetime(2024, 1, 5), dt.datetime(2024, 6, 1)
    rows = [(1, 1, dt.date(2024, 1, 1), "SR", "Actual", 1.0, a, a), (2, 1, dt.date(2024, 2, 1), "SR", "Actual", 2.0, a, a),
            (3, 2, dt.date(2024, 1, 1), "SR", "Actual", 0.5, late, late),
            (4, 2, dt.date(2024, 3, 1), "SR", "Actual", 4.0, None, None)]
    facts = spark.createDataFrame(rows, schemas.KPI_FACTS)
    mark = dt.datetime(2024, 3, 1)
    root = os.path.join(tempfile.mkdtemp(prefix="run-"), "kpi")
    incremental.store_series(S.kpi_monthly_series(facts.where(F.col("last_updated") < mark)), root, mark)
    out = {(r.kpi, str(r.ds)): (r.y, r.changed) for r in incremental.refresh_kpi_series(facts, root).collect()}
    assert out == {("SR", "2024-01-01"): (1.5, True), ("SR", "2024-02-01"): (2.0, False),
                   ("SR", "2024-03-01"): (4.0, True)}
