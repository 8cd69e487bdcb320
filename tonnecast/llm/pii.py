"""Personal data in texts, and the words that give it away.

E-mail addresses, IP addresses, card and phone numbers are found by pattern.
Then, after Sanchez and Batet (2012), the corpus tells which terms disclose such
an entity: the pointwise mutual information of a term and an entity, as a share
of the entity's own information content, is 1 when the term never stands
anywhere else. Terms above a threshold are marked as well. Most entities stand in
too few texts to tell, so the same is asked of what an entity belongs to: the
domain of an address, the network of an IP address, the issuer of a card, the
exchange of a phone number. Only columns and SQL functions are used.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tonnecast.llm.text import ascii_lower, read_corpus
from tonnecast.session import cut_lineage

KINDS = ("email", "ip", "card", "phone")
#: \\G and the look-behind keep a long run without @ from being tried from each of its characters.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
IP_IN_RANGE = r"^(?:0*(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])(?:\.|$)){4}$"
CARD = r"[0-9][0-9 -]*[0-9]"
CARD_LIKE = r"[0-9][0-9 -]{11,}[0-9]"
#: A separator beside another one ends a card number.
DOUBLE_SEPARATOR = r"[ -](?=[ -])|(?<=[ -])[ -]"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
TERM = r"(?<![\p{L}\p{N}])\p{L}{3,}+(?![\p{L}\p{N}])"
#: The part of an entity that names what it belongs to.
BELONGS_TO = {"email": "@.+", "ip": r"^.+\.", "card": "^(?:[0-9][ -]?){6}", "phone": r"^.+?(?=(?:[^0-9]*[0-9]){4}$)"}
BROADCAST_BYTES = 32_000_000

SPANS = "array<struct<start:bigint,end:bigint,found:string>>"


def _matches(text: Column, pattern: str, possible: Column, wanted: Callable[[Column], Column] | None = None) -> Column:
    """Leftmost matches that do not overlap, with their places in code points (end exclusive); only ``wanted`` ones, if given."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.split(text, pattern, -1)
    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast(SPANS).alias("spans"))

    def step(state: Column, pair: Column) -> Column:
        begin = state["at"] + F.length(pair["gap"])
        end = begin + F.length(pair["found"])
        span = F.struct(begin.alias("start"), end.alias("end"), pair["found"].alias("found"))
        spans = F.concat(state["spans"], F.array(span))
        if wanted is not None:
            spans = F.when(wanted(pair["found"]), spans).otherwise(state["spans"])
        return F.struct(end.alias("at"), spans.alias("spans"))

    pairs = F.zip_with(F.slice(gaps, 1, F.size(found)), found, lambda gap, x: F.struct(gap.alias("gap"), x.alias("found")))
    return F.when(possible & (F.size(found) > 0), F.aggregate(pairs, start, step, lambda state: state["spans"])).otherwise(
        F.array().cast(SPANS))


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def personal_data(text: Column) -> dict[str, Column]:
    """For each kind the spans (``start``, ``end``, ``found``) in a text column that holds no nulls."""
    card_text = F.regexp_replace(text, DOUBLE_SEPARATOR, "_")
    return {
        "email": _matches(text, EMAIL, F.contains(text, F.lit("@"))),
        "ip": F.filter(_matches(text, IP, text.rlike(IP)), lambda x: x["found"].rlike(IP_IN_RANGE)),
        "card": F.filter(_matches(card_text, CARD, text.rlike(CARD_LIKE)),
                         lambda x: F.length(_digits(x["found"])).between(13, 19) & F.call_function("luhn_check", _digits(x["found"]))),
        "phone": F.filter(_matches(text, PHONE, F.contains(text, F.lit("+"))),
                          lambda x: F.length(_digits(x["found"])).between(9, 15)),
    }


def _without_addresses(text: Column) -> Column:
    """``text`` with the letters of its e-mail addresses as zeros: places stay, and no term stands inside an address."""
    hidden = F.zip_with(F.split(text, EMAIL, -1), F.regexp_extract_all(text, F.lit(EMAIL), F.lit(0)),
                        lambda gap, x: F.array(gap, F.regexp_replace(x, "[A-Za-z]", "0")))
    return F.when(F.contains(text, F.lit("@")), F.array_join(F.flatten(hidden), "")).otherwise(text)


def _terms(text: Column) -> Column:
    """The different terms of a text, lower-cased."""
    found = F.array_distinct(F.regexp_extract_all(_without_addresses(text), F.lit(TERM), F.lit(0)))
    return F.array_distinct(F.transform(found, F.lower))


def _looked_up(df: DataFrame) -> DataFrame:
    """``df`` materialised, and sent to every task unless it is too large."""
    df = cut_lineage(df)
    size = df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    return F.broadcast(df) if size <= BROADCAST_BYTES else df


def _entities(kind: str) -> Column:
    """The entities in a column of spans, lower-cased, and what they belong to."""
    return F.flatten(F.transform(kind, lambda x: F.array(
        ascii_lower(x["found"]), F.regexp_extract(ascii_lower(x["found"]), BELONGS_TO[kind], 0))))


def disclosing_terms(texts: DataFrame, threshold: float, support: int) -> DataFrame:
    """Pairs of ``entity`` and ``term`` whose term discloses the entity, with the degree (at most 1).

    An entity is an address or number, or what several of them belong to (``BELONGS_TO``).
    Counted over all texts, wherever in a text the two stand. Only pairs that share
    at least ``support`` different texts count as evidence: in a single text every
    word that stands nowhere else would disclose all entities of that text.
    """
    found = texts.select("text", *(spans.alias(kind) for kind, spans in personal_data(F.col("text")).items()))
    entities = F.array_distinct(F.concat(*map(_entities, KINDS)))
    some = F.size(F.concat(*KINDS)) > 0
    found = cut_lineage(found.select(F.when(some, F.sha2("text", 256)).alias("text_key"), F.when(some, entities).alias("entities"),
                                     F.when(some, _terms(F.col("text"))).alias("terms")))
    # Copies of a text go on as one row with their number.
    different = cut_lineage(found.where("text_key is not null").groupBy("text_key").agg(
        F.count(F.lit(1)).alias("copies"), F.first("entities").alias("entities"), F.first("terms").alias("terms")))
    counts = F.sum("copies"), F.count(F.lit(1)).alias("n_texts")
    mentions = different.select(F.explode("entities").alias("entity"), "copies", "terms")
    entities = _looked_up(mentions.groupBy("entity").agg(counts[0].alias("with_entity"), counts[1])
                          .where(F.col("n_texts") >= support).drop("n_texts"))
    pairs = cut_lineage(mentions.join(entities, "entity").select("entity", "with_entity", "copies", F.explode("terms").alias("term"))
                        .groupBy("entity", "with_entity", "term").agg(counts[0].alias("together"), counts[1])
                        .where(F.col("n_texts") >= support))
    frequency = (texts.select(F.explode(_terms(F.col("text"))).alias("term"))
                 .join(_looked_up(pairs.select("term").distinct()), "term", "left_semi")
                 .groupBy("term").agg(F.count(F.lit(1)).alias("with_term")))
    total = F.lit(texts.count())
    # An entity that stands in every text carries no information, and nothing discloses it.
    information = F.nullif(F.log2(total / F.col("with_entity")), F.lit(0.0))
    degree = F.log2(F.col("together") / F.col("with_entity") * (total / F.col("with_term"))) / information
    return pairs.join(frequency, "term").select("entity", "term", degree.alias("degree")).where(F.col("degree") >= threshold)


def private_spans(df: DataFrame, threshold: float = 0.8, support: int = 3, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """Personal data and disclosing terms of every row.

    Returns the id, one array of spans for each of ``email``, ``ip``, ``card`` and
    ``phone``, and ``term``: terms that disclose an entity of any text, wherever
    they stand. Places are in code points, end exclusive. ``sanitised`` is the text
    with the kind of each span in its place. Null texts are empty.
    Ids should be unique; rows without an id get no terms. Other columns are ignored.
    """
    texts = df.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    disclosing = _looked_up(disclosing_terms(texts, threshold, support).select("term").distinct())
    held = _looked_up(texts.where("id is not null").select("id", F.explode(_terms(F.col("text"))).alias("term"))
                      .join(disclosing, "term", "left_semi").groupBy("id").agg(F.collect_set("term").alias("held")))
    places = _matches(_without_addresses(F.col("text")), TERM, F.col("held").isNotNull(),
                      lambda x: F.array_contains("held", F.lower(x)))
    found = texts.join(held, "id", "left").select(
        "id", "text", *(spans.alias(kind) for kind, spans in personal_data(F.col("text")).items()), places.alias("term"))
    return found.select(F.col("id").alias(id_col), *KINDS, "term",
                        generalised(F.col("text"), {kind: F.col(kind) for kind in (*KINDS, "term")}).alias("sanitised"))


def generalised(text: Column, spans: dict[str, Column]) -> Column:
    """``text`` with every span replaced by its kind in brackets; spans that overlap go as one, named after the first."""
    of_kind = lambda kind: lambda x: F.struct(x["start"].alias("start"), x["end"].alias("end"), F.lit(kind).alias("kind"))
    merged = F.array_sort(F.concat(*(F.transform(places, of_kind(kind)) for kind, places in spans.items())))
    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<string>").alias("parts"))
    kept = lambda state, end: F.substring(text, (state["at"] + 1).cast("int"), (end - state["at"]).cast("int"))

    def step(state: Column, x: Column) -> Column:
        parts = F.concat(state["parts"], F.array(kept(state, x["start"]), F.concat(F.lit("["), x["kind"], F.lit("]"))))
        return F.struct(F.greatest(state["at"], x["end"]).alias("at"),
                        F.when(x["start"] >= state["at"], parts).otherwise(state["parts"]).alias("parts"))

    end = lambda state: F.array_join(F.concat(state["parts"], F.array(kept(state, F.length(text).cast("long")))), "")
    return F.aggregate(merged, start, step, end)


def document_private_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document: how much personal data it holds, and where, disclosing terms included."""
    found = private_spans(read_corpus(spark, data_dir, "documents"))

    def places(kind: str) -> Column:
        return F.transform(kind, lambda x: F.concat_ws(":", F.lit(kind), x["start"].cast("string"), x["end"].cast("string")))

    listed = lambda kinds: F.array_join(F.concat(*map(places, kinds)), ",")
    return found.select("doc_id", *(F.size(kind).cast("long").alias(f"n_{kind}") for kind in KINDS),
                        F.sha2(listed(KINDS), 256).alias("base_sha256"), listed([*KINDS, "term"]).alias("spans"))
