"""Text operators on small tables with odd rows, against plain recomputations."""

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import rows_of
from tonnecast.llm import decontamination, exact_dedup, language, licenses, near_dedup, packing, pii, toxicity
from tonnecast.llm.fm_index import FMIndex

WORD = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id string, size int"


def lower(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def prose(seed, count):
    """Invented words."""
    rng = np.random.default_rng(seed)
    return " ".join("".join(rng.choice(list("abcdeéilnorst"), rng.integers(2, 7))) for _ in range(count))


@pytest.fixture(scope="module")
def texts():
    base = prose(1, 300)
    long = prose(2, 30_000)
    return [None, "", " \n\t", "a", "Cc BY", "Cc by cc by", base, base, base.upper(), base + " end", base.replace("a", "o", 3),
            long, long + " x", "É é", "é É", prose(3, 40) + " MIT license. " + prose(4, 12), "x" * 5000, "1 2 " * 3000]


@pytest.fixture(scope="module")
def documents(spark, texts):
    return spark.createDataFrame([(i, t, "en", None, None, "clash", 1) for i, t in enumerate(texts)], SCHEMA)


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


@pytest.mark.parametrize("keep,choose", [("smallest", min), ("largest", max)])
def test_exact_groups(documents, texts, keep, choose):
    found = by_id(exact_dedup.exact_groups(documents, keep=keep))
    for i, text in enumerate(texts):
        same = [j for j, other in enumerate(texts) if lower(other) == lower(text)]
        row = found[i]
        assert (row.keep_id, row.group_size, row.kept) == (choose(same), len(same), i == choose(same))
        assert row.text_sha256 == hashlib.sha256(lower(text).encode()).hexdigest()
    kept = exact_dedup.drop_copies(documents, keep=keep)
    assert kept.columns == documents.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, r in found.items() if r.kept}


def test_document_copies_match_their_statement(spark, sf001):
    import duckdb

    found = exact_dedup.document_copies(spark, sf001).toPandas()
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{sf001}/documents.parquet')")
    expected = con.execute(exact_dedup.DOCUMENT_COPIES_SQL).df()
    assert rows_of(found, list(found.columns)) == rows_of(expected, list(found.columns))


def test_index_finds_what_a_scan_finds():
    rng = np.random.default_rng(5)
    for _ in range(60):
        text = rng.integers(0, 4, rng.integers(1, 80))
        patterns = rng.integers(1, 4, (15, 5))
        lengths = rng.integers(1, 6, 15)
        which, position = FMIndex(text, 3).locate(*FMIndex(text, 3).search(patterns, lengths))
        expected = [(p, at) for p in range(15) for at in range(len(text) - lengths[p] + 1)
                    if (text[at:at + lengths[p]] == patterns[p, :lengths[p]]).all()]
        assert sorted(zip(which.tolist(), position.tolist())) == expected


def test_benchmark_passages(spark, documents, texts, monkeypatch):
    words = texts[6].split()
    items = [("b", " ".join(words[20:45])), ("a", " ".join(words[40:60])), ("short", "CC, by!"), ("none", "?!"), ("null", None)]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    windows = {}
    for item, text in items:
        split = WORD.findall(lower(text))
        for at in range(max(1, len(split) - 9) if split else 0):
            windows.setdefault(tuple(split[at:at + 10]), set()).add(item)
    for row in decontamination.benchmark_passages(documents, benchmark).collect():
        split = WORD.findall(lower(texts[row.doc_id]))
        hit, found = set(), set()
        for width in {len(w) for w in windows}:
            for at in range(len(split) - width + 1):
                if owners := windows.get(tuple(split[at:at + width])):
                    hit |= set(range(at, at + width))
                    found |= owners
        assert row.n_words == len(split) and row.item_ids == sorted(found)
        assert {w for a, b in zip(row.span_starts, row.span_ends) for w in range(a, b)} == hit


def components(texts):
    sets = [lower(t).encode().split() for t in texts]
    sets = [{tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set() for w in sets]
    part = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 75 * len(a | b):
                old, new = max(part[i], part[j]), min(part[i], part[j])
                part = [new if p == old else p for p in part]
    return sets, part


def test_near_duplicates(documents, texts):
    sets, part = components(texts)
    found = by_id(near_dedup.near_duplicates(documents))
    assert {i: (r.n_shingles, r.component_id) for i, r in found.items()} == {
        i: (len(s), p) for i, (s, p) in enumerate(zip(sets, part))}


def test_near_duplicates_in_chains_and_a_large_group(spark, monkeypatch):
    # Each text of the chain is close to its neighbours only, so no text stands for all.
    words = prose(7, 700).split()
    chain = [" ".join(words[i * 12:i * 12 + 200]) for i in range(30)]
    rng = np.random.default_rng(8)
    group = []
    for _ in range(60):
        copy = prose(9, 150).split()
        for at in rng.integers(0, 150, 3):
            copy[at] = "changed"
        group.append(" ".join(copy))
    texts = chain + group
    monkeypatch.setattr(near_dedup, "BLOCK_ROWS", 16)
    found = by_id(near_dedup.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    assert [found[i].component_id for i in range(len(texts))] == components(texts)[1]


def test_long_words_hash_alike_in_every_text(spark):
    # Invented words of 60 and 140 bytes; three short words more bring their average length below 100.
    words = [hashlib.sha512(str(i).encode()).hexdigest()[:60] + "x" * (i % 2 * 80) for i in range(200)]
    texts = [" ".join(words), " ".join(words + ["a", "b", "c"])]
    one, other = map(near_dedup.shingle_set, texts)
    assert (len(one), len(other), len(np.intersect1d(one, other))) == (196, 199, 196)
    # The same shingles again, past the first chunk of a text and among short words only.
    again = near_dedup.shingle_set(" ".join(words + ["a"] * near_dedup.CHUNK_WORDS + words[:100]))
    assert len(again) == 196 + 5 + 4
    found = by_id(near_dedup.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    assert [found[i].component_id for i in range(2)] == [0, 0]


def test_toxicity_on_held_out_texts(spark):
    # Made up: one harmless word stands for insults.
    rows = [(i, prose(100 + i, 60) + (" grumbleface" if i % 4 == 0 else "") + " ok", int(i % 4 == 0)) for i in range(240)]
    model = toxicity.fit_toxicity(spark.createDataFrame(rows[:160], "doc_id long, text string, toxic int"))
    assert all((model.score(t) >= 0.3) == bool(label) for _, t, label in rows[160:])
    assert 0 <= model.score(None) == model.score("") <= 1
    nothing = spark.createDataFrame([], "text string, toxic int")
    assert toxicity.fit_toxicity(nothing).score("x") < 0.01


def test_languages(spark, documents):
    rows = [("de", "der hund und die katze schlafen nicht heute " * 3), ("en", "the dog and the cat will not sleep today " * 3), (None, "x"), ("en", None)]
    profiles = language.fit_profiles(spark.createDataFrame(rows, "lang string, text string"))
    guesser = language.LanguageGuesser(profiles)
    assert guesser.guess("DIE KATZE UND DER HUND")[0] == "de" and guesser.guess("the cat and the dog")[0] == "en"
    found = by_id(language.guess_languages(documents, profiles))
    assert len(found) == documents.count() and all(0 <= r.score <= 1 for r in found.values())
    assert [found[i].lang_pred for i in (0, 1, 2, 17)] == ["und"] * 4
    assert language.LanguageGuesser({}).guess("text") == ("und", 0.0)


def test_licenses(documents, texts, spark):
    places = licenses.license_places(documents).collect()
    expected = []
    for i, text in enumerate(texts):
        split = WORD.findall(lower(text))
        for phrase, label in licenses.PHRASES.items():
            expected += [(str(i), label, at) for at in range(len(split)) if split[at:at + len(phrase.split())] == phrase.split()]
    assert sorted((p.id, p.label, p.start) for p in places if p.name in licenses.PHRASES) == sorted(expected)

def test_license_variants_and_notices(spark):
    opening = licenses.NOTICES["bsd"][0].replace("binary", "any other binary")
    warranty = licenses.NOTICES["mit"][2].upper().replace("TORT", "")
    texts = [prose(5, 30) + " " + opening, "x y " + warranty, "Licensed under CC BY-NC 4.0.", "Licensed under CC BY 4.0. By-NC", None]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = sorted((p.id, p.label, p.start) for p in licenses.license_places(df).collect())
    assert found == [("0", "bsd", 30), ("1", "mit", 2), ("2", "cc-by", 2), ("2", "cc-by-nc", 2), ("3", "cc-by", 2)]
    own = [licenses.Template("house rules apply here and nowhere else", "house", False)]
    df = spark.createDataFrame([(7, "Our house rules apply here, and nowhere else! MIT license")], "doc_id long, text string")
    assert [(p.name, p.label, p.start, p.end) for p in licenses.license_places(df, own).collect()] == [(None, "house", 1, 8)]


def luhn(digits):
    doubled = [int(c) * (1 + k % 2) for k, c in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def test_personal_data(spark):
    # Invented contact data and broken variants of it.
    texts = ["x@y.com_foo@bar.com a@b", "+1 (017) 555-7713, 4111 1111 1111 1111  5500-0000-0000-0004", "1.2.3.4.5.6.7.8",
             "é😀 256.1.1.1 0001.2.3.255", "4111-1111-1111-1111 2", "4111  1111 1111 1111 1111", "", "A" * 100_000, "a@b.com " * 500]
    rng = np.random.default_rng(4)
    texts += ["".join(rng.choice(list("a1 1 1.@-+()4é5_"), rng.integers(5, 60))) for _ in range(300)]
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
                "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
    digits = lambda t: re.sub("[^0-9]", "", t)
    valid = {"email": lambda t: True, "ip": lambda t: all(int(x) < 256 for x in t.split(".")),
             "card": lambda t: 13 <= len(digits(t)) <= 19 and luhn(digits(t)), "phone": lambda t: 9 <= len(digits(t)) <= 15}
    found = by_id(pii.private_spans(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    for i, text in enumerate(texts):
        for kind, pattern in patterns.items():
            assert [(s.start, s.end) for s in found[i][kind]] == [m.span() for m in re.finditer(pattern, text) if valid[kind](m[0])]


def test_terms_that_disclose_an_entity(spark):
    # Invented: one rare name always stands next to one invented address.
    near = [(i, f"{prose(i, 8)} ask Zebulon at zeb@example.com {prose(50 + i, 8)}") for i in range(5)]
    rest = [(10 + i, f"ask {prose(200 + i, 20)}") for i in range(60)]
    df = spark.createDataFrame(near + rest, "doc_id long, text string")
    found = pii.private_spans(df).join(df, "doc_id").collect()
    assert {(r.doc_id, r.text[s.start:s.end]) for r in found for s in r.term} == {(i, "Zebulon") for i in range(5)}
    shown = df.select(pii.generalised(F.lit("call a@b.c now"), {"email": F.array(F.struct(F.lit(5).cast("long").alias("start"), F.lit(10).cast("long").alias("end")))}))
    assert shown.first()[0] == "call [email] now"


def test_degree_of_disclosure(spark):
    # Invented addresses: each stands once, their domains often. One text is there twice.
    rng = random.Random(4)
    texts = []
    for i in range(60):
        domain = rng.choice(["mill.example", "port.example", None, None])
        own = {"mill.example": "grain", "port.example": "crane"}.get(domain, "")
        texts.append(" ".join([*rng.choices(["alpha", "beta", "gamma", "delta", "crane"], k=4), own, f"p{i}@{domain}" if domain else str(i)]))
    texts.append(texts[0])
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    found = {(r.entity, r.term): r.degree for r in pii.disclosing_terms(df, -10.0, 3).collect()}
    expected = {}
    for domain in ("@mill.example", "@port.example"):
        held = [t for t in texts if domain in t]
        for term in ("alpha", "beta", "gamma", "delta", "crane", "grain"):
            both = [t for t in held if term in t]
            if len(set(both)) >= 3:
                share = len(both) / len(texts) / (len(held) / len(texts) * sum(term in t for t in texts) / len(texts))
                expected[domain, term] = math.log2(share) / math.log2(len(texts) / len(held))
    assert found.keys() == expected.keys() and all(math.isclose(found[k], expected[k], abs_tol=1e-12) for k in found)
    assert found["@mill.example", "grain"] == 1.0
    marked = pii.private_spans(df.withColumn("doc_id", F.monotonically_increasing_id())).where(F.size("term") > 0)
    assert marked.count() == sum("grain" in t for t in texts)


def test_terms_far_from_what_they_disclose(spark):
    # Invented letters: the name stands in the head, the address in a footer that is the same everywhere.
    footer = " Yours truly, all of us here at the office, write to zeb@example.com or come and see us on any day of the week"
    letters = [f"Zebulon {prose(i, 60)}{' of' * 30}{footer}" for i in range(5)]
    # One text in many copies is no evidence for its own words; one more text has the name without the address.
    copies = [f"Quillon {prose(70, 60)} ask quill@example.com"] * 6
    texts = letters + copies + ["İpek met ZEBULON, then Zebulon left"] + [f"{prose(200 + i, 20)}{footer[:60]}" for i in range(300)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {i: [texts[i][s.start:s.end] for s in r.term] for i, r in by_id(pii.private_spans(df)).items()}
    assert all("Zebulon" in found[i] for i in range(5)) and found[11] == ["ZEBULON", "Zebulon"]
    assert not any(found[i] for i in range(5, 11)) and not any("zeb" in f or "example" in f for f in found.values())
    # An address in every text tells nothing apart.
    assert not any(r.term for r in pii.private_spans(df.where("doc_id < 5")).collect())


def test_sanitised_text_of_several_kinds(spark):
    # Invented contact data; the last card number lies within a phone number.
    texts = ["é😀 +1 (017) 555-7713 or x@y.com, from 1.2.3.4 with 4111 1111 1111 1111.", "nothing here", None, "a@b.com", "+4111 1111 1111 111 +4222222222222 x"]
    found = by_id(pii.private_spans(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    assert [found[i].sanitised for i in range(4)] == ["é😀 [phone] or [email], from [ip] with [card].", "nothing here", "", "[email]"]
    assert len(found[4].card) == 1 and re.fullmatch(r"(\[phone\]|\[card\]| )+x", found[4].sanitised)


def test_packing_keeps_every_token_once(documents, texts):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(packing.default_tokenizer())
    pieces = packing.pack_texts(documents, packing.default_tokenizer(), max_tokens=256, max_segments=8).toPandas()
    for i, text in enumerate(texts):
        own = pieces[pieces.doc_id == i].sort_values("start")
        ids = np.frombuffer(b"".join(own.token_ids), "<u4").tolist()
        assert ids == plain.encode(text or "", add_special_tokens=False).ids + [packing.END_OF_TEXT]
        assert own.start.tolist() == (own.length.cumsum() - own.length).tolist()
    for _, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        assert sequence.length.sum() <= 256 and len(sequence) <= 8
        assert sequence.offset.tolist() == (sequence.length.cumsum() - sequence.length).tolist()


def test_packing_limits_loss_tokens():
    packer = packing.Packer(tokens=64, segments=4, loss_tokens=16)
    examples = [packing.Example(i, np.arange(5 + 7 * i, dtype=np.uint32), loss_from=3 * i) for i in range(20)]
    placed = [p for e in examples for p in packer.add(e)] + packer.finish()
    loss, covered = Counter(), Counter()
    for example, start, length, sequence, _ in placed:
        loss[sequence] += max(0, start + length - max(start, example.loss_from))
        covered[example.id] += length
    assert max(loss.values()) <= 16 and covered == {e.id: len(e.ids) for e in examples}


def test_word_tokens_equal_the_tokenizers():
    from tokenizers import Tokenizer

    plain, fast = Tokenizer.from_file(packing.default_tokenizer()), packing.WordTokenizer(packing.default_tokenizer())
    rng = np.random.default_rng(6)
    letters = list("abcABCéÉßΣσ' \t\n\x1c\x85\xa0́　😀12.,,<|>_!?s") + ["<|endoftext|>", "J̌", "İ", "...", ", "]
    for _ in range(4000):
        text = "".join(rng.choice(letters, rng.integers(0, 25)))
        assert fast.encode([text])[0].tolist() == plain.encode(text, add_special_tokens=False).ids


def test_empty_tables(spark, documents):
    none = documents.limit(0)
    benchmark = spark.createDataFrame([], "item_id string, text string")
    assert exact_dedup.exact_groups(none).count() == near_dedup.near_duplicates(none).count() == 0
    assert decontamination.benchmark_passages(none, benchmark).count() == pii.private_spans(none).count() == 0
    assert packing.pack_texts(none, packing.default_tokenizer()).count() == licenses.license_places(none).count() == 0
    assert all(not r.item_ids for r in decontamination.benchmark_passages(documents, benchmark).collect())


@pytest.mark.parametrize("length", [1, 5, 300])
def test_short_examples_leave_little_padding(length):
    packer = packing.Packer(2048, 2048, 2048)
    placed = [p for i in range(40_000 // length) for p in packer.add(packing.Example(i, np.zeros(length, np.uint32)))]
    placed += packer.finish()
    filled = Counter()
    for _, _, size, sequence, _ in placed:
        filled[sequence] += size
    assert sum(filled.values()) == 40_000 // length * length
    assert all(size & (size - 1) == 0 for size in filled.values())
