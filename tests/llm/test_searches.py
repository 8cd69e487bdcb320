"""Vector search, ranked search and spelling variants on small tables with odd rows, against brute force."""

import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tonnecast.llm import ranked_search, spelling, vector_search

TERM = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LETTERS = re.compile("[A-Za-zÀ-ÿ]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(ord("A"), ord("Z") + 1)})


def nearest(vectors, query_ids, k):
    """(query, rank, id, score) by comparing everything."""
    found = []
    for query in query_ids:
        for q in (v for i, v in vectors if i == query):
            scores = sorted((-sum(a * b for a, b in zip(q, v)), i) for i, v in vectors if i != query and len(v) == len(q))
            found += [(query, rank + 1, i, -s) for rank, (s, i) in enumerate(scores[:k])]
    return sorted(found)


@pytest.mark.parametrize("largest,k", [(3, 4), (30_000, 4), (2**28, 2), (5, 500)])
def test_inner_products(spark, monkeypatch, largest, k):
    monkeypatch.setattr(vector_search, "BLOCK_ROWS", 16)
    rng = np.random.default_rng(largest)
    vectors = [(i, rng.integers(-largest, largest + 1, 7).tolist()) for i in range(90)]
    vectors += [(100 + i, vectors[3][1]) for i in range(40)] + [(200, [0] * 7), (201, [1, 2]), (202, [3, 4]), (203, [])]
    rows = spark.createDataFrame([(i, v, "x") for i, v in vectors] + [(None, [1] * 7, "x"), (300, None, None)],
                                 "id long, vector array<long>, query_id string")
    found = vector_search.top_inner_products(rows.where("id % 10 = 0 or id = 201"), rows, k)
    asked = [i for i, _ in vectors if i % 10 == 0 or i == 201]
    assert sorted(map(tuple, found.collect())) == nearest(vectors, asked, k)


def test_vectors_of_integers(spark):
    rows = spark.createDataFrame([(1, [0.5, -0.01]), (2, [float("nan"), 1.0]), (3, [float("inf"), 1.0]), (4, [None, 1.0]), (5, None)],
                                 "id long, v array<float>")
    found = {r.id: r.w for r in rows.select("id", vector_search.integer_vector(F.col("v"), 64).alias("w")).collect()}
    assert found == {1: [32, -1], 2: None, 3: None, 4: None, 5: None}


def test_inner_products_of_empty_tables(spark):
    rows = spark.createDataFrame([(1, [1, 2])], "id long, vector array<long>")
    assert vector_search.top_inner_products(rows.limit(0), rows).count() == 0
    assert vector_search.top_inner_products(rows, rows.limit(0)).count() == 0


def test_embedding_neighbours(spark, sf0001):
    found = vector_search.embedding_neighbours(spark, sf0001)
    rows = spark.read.parquet(f"{sf0001}/embeddings.parquet").where("embedding is not null").collect()
    vectors = [(r.vec_id, [math.floor(64 * x) for x in r.embedding]) for r in rows]
    assert sorted(map(tuple, found.collect())) == nearest(vectors, [i for i, _ in vectors if i % 20 == 0], 20)


def terms(text):
    return TERM.findall((text or "").translate(LOWER))


def ranking(documents, items, k):
    """(item, rank, document, score) by scoring every document for every item."""
    texts = [(i, terms(t)) for i, t in documents]
    n_texts, total = sum(bool(t) for _, t in texts), sum(len(t) for _, t in texts)
    holders = Counter(w for _, t in texts for w in set(t))
    found = []
    for item, query in items:
        scores = []
        for i, text in texts:
            held, norm = Counter(text), 25 + 75 * len(text) * n_texts // total
            score = sum(math.floor(1000 * math.log((2 * n_texts + 2) / (2 * holders[w] + 1))) * (10**9 * held[w] // (1000 * held[w] + 8 * norm))
                        for w in terms(query) if held[w])
            if score and i is not None:
                scores.append((-score, i))
        found += [(item, rank + 1, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k])]
    return sorted(found)


@pytest.mark.parametrize("block_bytes,coordinates", [(250_000, 8192), (40, 8)])
def test_ranked_search(spark, monkeypatch, block_bytes, coordinates):
    monkeypatch.setattr(ranked_search, "BLOCK_BYTES", block_bytes)
    monkeypatch.setattr(ranked_search, "COORDINATES", coordinates)
    rng = np.random.default_rng(12)
    vocabulary = ["".join(rng.choice(list("abcdeéñ7"), rng.integers(1, 5))) for _ in range(150)]
    prose = lambda n: " ".join(rng.choice(vocabulary, n) if n else [])
    documents = [(i, prose(int(rng.integers(0, 60)))) for i in range(150)] + [(200 + i, documents_text) for i, documents_text in enumerate([prose(40)] * 30)]
    documents += [(400, None), (401, ""), (402, "... --"), (403, prose(20_000)), (404, "ÉÉ Éé éé"), (None, prose(30))]
    items = [(i, prose(12)) for i in range(8)] + [(20, documents[150][1]), (21, "ÉÉ zzz ÉÉ"), (22, ""), (23, "unknown words"), (24, "!")]
    docs = spark.createDataFrame([(i, t, 1) for i, t in documents], "doc_id long, text string, query int")
    asked = spark.createDataFrame(items + items[:2] + [(30, None)], "item_id int, text string")
    found = ranked_search.ranked_search(docs, asked, k=7)
    assert found.schema["item_id"].dataType.simpleString() == "int"
    assert sorted(map(tuple, found.collect())) == ranking(documents, items, 7)
    assert ranked_search.ranked_search(docs.limit(0), asked).count() == 0
    assert ranked_search.ranked_search(docs, asked.limit(0)).count() == 0


def test_documents_like_benchmark(spark, sf0001):
    read = lambda name: [tuple(r) for r in spark.read.parquet(f"{sf0001}/{name}.parquet").select(*columns[name]).collect()]
    columns = {"documents": ["doc_id", "text"], "benchmark": ["item_id", "text"]}
    found = ranked_search.documents_like_benchmark(spark, sf0001)
    assert sorted(map(tuple, found.collect())) == ranking(read("documents"), read("benchmark"), 10)


def near(a, b):
    """Whether one inserted, deleted or replaced letter makes a word of the other."""
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    short, long = sorted((a, b), key=len)
    if len(short) == len(long):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def variants(counts):
    found, forms = {}, {}
    for word, n in counts.items():
        around = [w for w in counts if near(word, w)]
        best = min(around, key=lambda w: (-counts[w], w), default=None)
        if best and counts[best] >= 2 * n:
            forms[word] = best
        found[word] = len(around)
    for word in counts:
        root = word
        while root in forms:
            root = forms[root]
        yield word, forms.get(word), root, counts[word], found[word], counts.get(forms.get(word))


def test_spelling_variants(spark):
    # Made up: misspellings of a few words, so that chains, ties and repeated letters occur.
    rng = np.random.default_rng(13)
    words = ["letter", "better", "bitter", "butter", "éclairs", "eclairs", "aaaaa", "aaaaaa", "aabaa", "Garçons", "x" * 70]
    texts = []
    for word in words:
        for copies in range(int(rng.integers(3, 40))):
            at = int(rng.integers(0, len(word)))
            texts.append(" ".join([word] * copies + [word[:at] + word[at + 1:]] * 2 + [word[:at] + "e" + word[at:]]))
    texts += [None, "", "1234 __", "BETTER,better;Bétter", "abcd " * 50, "日本語letter語"]
    counts = Counter(w for t in texts for w in LETTERS.findall((t or "").translate(LOWER)))
    counts = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    df = spark.createDataFrame([(t, "word", 3) for t in texts], "text string, word string, n int")
    found = spelling.spelling_variants(spelling.word_counts(df))
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert sorted(map(tuple, found.collect())) == sorted(variants(counts))
    assert spelling.spelling_variants(spelling.word_counts(df.limit(0))).count() == 0
