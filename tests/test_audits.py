"""Audits of repeated and corrected tickets on small tables of made-up rows."""

import datetime as dt
import math

from tonnecast.operators import audits
from tonnecast.sources import schemas


def ticket(ticket_id, tonase, hour=0, tanggal="2024-01-02", jenis="Real", product="Waste", area="MTB"):
    return ticket_id, tanggal, tonase, jenis, product, area, dt.datetime(2024, 1, 3, hour)


# Re-sent copies, corrections, a null ticket id, null and NaN values, and versions that arrived at the same time.
ODD_TICKETS = [
    ticket(1, 5.0),
    ticket(2, 5.0), ticket(2, 5.0), ticket(2, 5.0),
    ticket(3, 9.0), ticket(3, 4.0, hour=2, area=None), ticket(3, 9.0), ticket(3, 7.0, hour=1),
    ticket(None, 1.0), ticket(None, 2.0, hour=3),
    ticket(4, 6.0), ticket(4, None, hour=1, jenis=None), ticket(4, None, hour=1, jenis=None),
    ticket(5, 6.0), ticket(5, float("nan")), ticket(5, None),
    ticket(6, 8.0, tanggal="2024-01-01"), ticket(6, 3.0), ticket(6, 3.0, area=None),
]


def shuffles(df):
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def test_latest_version_of_odd_tickets(spark):
    found = {r.ticket_id: r for r in audits.production_ticket_latest(spark.createDataFrame(ODD_TICKETS, schemas.PRODUCTION_FACTS)).collect()}
    assert math.isnan(found[5].tonase)
    assert {k: (r.tonase, r.jenis, r.loc_src_area_name, r.loaded_at.hour, r.versions) for k, r in found.items() if k != 5} == {
        1: (5.0, "Real", "MTB", 0, 1), 2: (5.0, "Real", "MTB", 0, 1), 3: (4.0, "Real", None, 2, 3), None: (2.0, "Real", "MTB", 3, 2),
        4: (None, None, "MTB", 1, 2), 6: (3.0, "Real", "MTB", 0, 3)}


def test_latest_version_alone_takes_one_shuffle(spark):
    facts = spark.createDataFrame(ODD_TICKETS, schemas.PRODUCTION_FACTS)
    counted, alone = audits.production_ticket_latest(facts), audits.production_ticket_latest(facts).drop("versions")
    assert shuffles(alone) == 1
    values = lambda df: sorted(str(tuple(r)[:7]) for r in df.collect())
    assert values(alone) == values(counted)
