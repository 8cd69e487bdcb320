"""The corpus pipeline on a small corpus in which every stage has something to drop."""

import numpy as np

import corpus_pipeline

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed, count, letters="abdeilnorst"):
    """Invented words."""
    rng = np.random.default_rng(seed)
    return " ".join("".join(rng.choice(list(letters), rng.integers(2, 7))) for _ in range(count))


def test_each_stage_drops_its_own(spark, tmp_path):
    clean = {i: prose(i, 60) for i in range(60)}
    # Made up: "grumf" stands for toxic language.
    toxic = {100 + i: prose(100 + i, 40) + " grumf grumfling" * 5 for i in range(60)}
    item = prose(900, 15)
    others = {200: clean[1].upper(), 201: clean[2] + " more", 202: prose(202, 30) + " " + item + " " + prose(203, 30), 203: None, 204: "", 205: clean[3]}
    texts = clean | toxic | others
    save = lambda rows, schema, name: spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    save([(i, t, None, "made up", None) for i, t in texts.items()], DOCUMENTS, "documents")
    save([(i, 1, int(i >= 100)) for i in (*range(50), *range(100, 150))] + [(55, 1, None)], "doc_id long, quality int, toxic int", "labels")
    save([(1, item), (2, None)], "item_id long, text string", "benchmark")

    docs, kept = spark.read.parquet(str(tmp_path / "documents.parquet")), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path)).checkpoint()
        assert docs.schema.names == ["doc_id", "text", "lang", "source", "n_chars"]
        kept.append({r.doc_id for r in docs.collect()})
    not_toxic, no_copies, no_near_copies, no_leaks = kept
    assert not_toxic == set(texts) - set(toxic)
    # Of equal texts the largest id stays; null and empty texts are equal.
    assert not_toxic - no_copies == {1, 3, 203}
    assert no_copies - no_near_copies == {201}
    assert no_near_copies - no_leaks == {202}

    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in packed} == no_leaks
    assert sum(r.length for r in packed) == sum({r.doc_id: r.example_tokens for r in packed}.values())


def test_an_empty_corpus_gives_no_sequences(spark, tmp_path):
    for name, schema in (("documents", DOCUMENTS), ("labels", "doc_id long, quality int, toxic int"), ("benchmark", "item_id long, text string")):
        spark.createDataFrame([], schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
