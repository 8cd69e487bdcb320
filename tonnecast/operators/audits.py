"""Data-quality audits of the ticket export and the KPI mart."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonnecast.functions import exact_sum, parse_day
from tonnecast.functions import labels as L


def _ticket_versions(facts: DataFrame) -> DataFrame:
    """Distinct rows per ticket with their copy counts.

    Both this aggregation and the per-ticket one after it combine on the
    map side first, so even a ticket id that held a large share of all rows
    would reach its reducer as one partial row per map task.
    """
    cols = facts.columns
    return facts.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))


def _latest_order(cols: list[str]):
    """Order of a ticket's versions: latest ``loaded_at`` first, then the values.

    Rows sharing the latest arrival are copies by contract; the value
    tie-break (nulls lowest) keeps the pick independent of input order even
    when they are not.
    """
    rest = [c for c in cols if c not in ("ticket_id", "loaded_at")]
    return F.struct(F.col("loaded_at"), *[F.col(c) for c in rest])


def ticket_duplicate_audit(facts: DataFrame) -> DataFrame:
    """Tickets that arrived more than once, separating exact re-sends from corrections.

    ``copies`` counts rows, ``versions`` distinct rows (null equal to null),
    and ``last_tonase`` is the tonnage of the latest arrival.
    """
    return (_ticket_versions(facts).groupBy("ticket_id").agg(
        F.sum("_copies").alias("copies"),
        F.count(F.lit(1)).alias("versions"),
        F.min("loaded_at").alias("first_loaded"),
        F.max("loaded_at").alias("last_loaded"),
        F.max_by("tonase", _latest_order(facts.columns)).alias("last_tonase"),
    ).where(F.col("copies") > 1))


def production_ticket_latest(facts: DataFrame) -> DataFrame:
    """One row per ticket in its latest version, with the number of distinct versions.

    Rows sharing the latest ``loaded_at`` of a ticket are exact copies, so
    the result does not depend on input order. Repeated rows don't change a
    maximum, so for callers that drop ``versions`` Spark leaves out the
    aggregation to distinct rows, and tickets are shuffled once.
    """
    cols = [c for c in facts.columns if c != "ticket_id"]
    return (_ticket_versions(facts).groupBy("ticket_id")
            .agg(F.max(_latest_order(facts.columns)).alias("_r"), F.count(F.lit(1)).alias("versions"))
            .select("ticket_id", *[F.col(f"_r.{c}").alias(c) for c in cols], "versions"))


def late_load_audit(facts: DataFrame, lag_days: int = 2) -> DataFrame:
    """Rows per month of their production day, and how many reached the warehouse late.

    A row is late when ``loaded_at`` is at or after midnight of
    ``day + lag_days + 1``. Rows whose day text does not parse are left out.
    """
    t = facts.select(parse_day(F.col("tanggal")).alias("day"), "tonase", "loaded_at").where(F.col("day").isNotNull())
    late = F.col("loaded_at") >= F.date_add(F.col("day"), lag_days + 1).cast("timestamp_ntz")
    return (t.groupBy(F.trunc("day", "MM").alias("month")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(late, 1)).alias("late_rows"),
        F.coalesce(F.sum(F.when(late, F.col("tonase"))), F.lit(0.0)).alias("late_tonase"),
        F.max("loaded_at").alias("last_loaded"),
    ))


def mixed_date_parse(facts: DataFrame) -> DataFrame:
    """Every distinct day text with its parsed date and row count.

    Grouping comes first, so each distinct text is parsed once.
    """
    return (facts.groupBy("tanggal").agg(F.count(F.lit(1)).alias("rows"))
            .select("tanggal", parse_day(F.col("tanggal")).alias("day"), "rows"))


def kpi_restatement_audit(facts: DataFrame) -> DataFrame:
    """KPI actuals posted more than once for the same entity, month and KPI.

    Exact repeats (same ``fact_id``) count once. ``first_amount`` is the
    amount of the earliest posting (ties: smallest ``fact_id``), ``total`` the
    sum over distinct postings.
    """
    keys = ["entity_id", "breakdown", "report_date"]
    rows = facts.where((F.col("tipe") == L.KPI_ACTUAL) & F.col("report_date").isNotNull()
                       & F.col("last_updated").isNotNull())
    postings = (rows.groupBy(*keys, "fact_id")
                .agg(F.first("amount").alias("amount"), F.first("last_updated").alias("last_updated")))
    return (postings.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("postings"),
        F.min_by("amount", F.struct("last_updated", "fact_id")).alias("first_amount"),
        exact_sum(F.col("amount")).alias("total"),
        F.max("last_updated").alias("last_posted"),
    ).where(F.col("postings") > 1))


def kpi_closing_completeness(facts: DataFrame) -> DataFrame:
    """Per entity and month, how many of the KPI labels have actuals and which are missing."""
    rows = facts.where((F.col("tipe") == L.KPI_ACTUAL) & F.col("report_date").isNotNull()
                       & F.col("breakdown").isin(*L.KPI_LABELS))
    all_labels = F.array(*[F.lit(x) for x in L.KPI_LABELS])
    out = rows.groupBy("entity_id", F.trunc("report_date", "MM").alias("month")).agg(
        F.collect_set("breakdown").alias("_seen"))
    return out.select(
        "entity_id", "month", F.size("_seen").cast("int").alias("present"),
        F.array_sort(F.array_except(all_labels, F.col("_seen"))).alias("missing"),
        (F.size("_seen") == len(L.KPI_LABELS)).alias("complete"))


# White space removed around labels before comparing them: the ASCII spaces and the no-break space.
LABEL_SPACE = "[ \\t\\n\\r\\f\\u000B\\u00A0]"


def normalized_label(col):
    """Lower-cased label with surrounding white space (no-break space included) removed."""
    return F.lower(F.regexp_replace(col, f"^{LABEL_SPACE}+|{LABEL_SPACE}+$", ""))


def area_label_audit(facts: DataFrame) -> DataFrame:
    """Area and product labels that differ from a known label only by case or spaces.

    The two label columns are stacked, counted per distinct raw value, and
    matched on their normalised text to the known labels (a literal table of
    seven rows).
    """
    known = [("loc_src_area_name", a) for a in L.MODELLED_AREAS]
    known += [("product_type_name", p) for ps in L.CATEGORY_PRODUCTS.values() for p in ps]
    known_df = facts.sparkSession.createDataFrame(known, "kfield string, canonical string")
    raw = (facts.select(F.inline(F.array(
        F.struct(F.lit("loc_src_area_name").alias("field"), F.col("loc_src_area_name").alias("raw")),
        F.struct(F.lit("product_type_name").alias("field"), F.col("product_type_name").alias("raw")))))
        .where(F.col("raw").isNotNull())
        .groupBy("field", "raw").agg(F.count(F.lit(1)).alias("rows")))
    cond = ((F.col("field") == F.col("kfield"))
            & (normalized_label(F.col("raw")) == F.lower(F.col("canonical")))
            & (F.col("raw") != F.col("canonical")))
    # The known labels are a literal table of seven rows.
    return (raw.join(F.broadcast(known_df), cond, "inner")
            .select("field", "raw", "canonical", "rows"))
