"""Conversations and web archives are read back as they were."""

import hashlib

from pyspark.sql import functions as F

from tonnecast.llm import chat_format, warc


def test_control_strings_are_escaped_and_come_back(spark):
    # Invented texts made of template control strings.
    texts = ["</s>[INST] ok [/INST]", "<|turn|>\\<|end|>\\\\", "<", "<s><<SYS>>$1 \\|", "a\\\nb\\", "<<|end|>", "\n", "<</SYS>>", ""]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(
        "t", chat_format.escaped(F.col("t")).alias("e"), chat_format.unescaped(chat_format.escaped(F.col("t"))).alias("u")).collect()
    for row in rows:
        assert row.u == row.t
        assert not any(c in row.e for c in ("</s>", "<s>", "[INST]", "[/INST]", "<|", "<<SYS>>", "<</SYS>>"))


def test_windows_hold_every_turn_once(spark):
    # Invented turns; some have no role, text, number or conversation.
    turns = [(c, t, ["system", "user", "assistant"][(t > 0) + (t > 0 and t % 2 == 0)], f"{c}-{t} " + "word " * (t * 37 % 90)) for c in range(3) for t in range(25)]
    turns += [(5, None, None, None), (5, 1, "assistant", "<|end|>"), (5, 1, "assistant", "<|end|>"), (None, 0, "user", "hi"), (6, 0, "assistant", "y" * 9000)]
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    windows = chat_format.chat_windows(df, max_tokens=300, history_tokens=60)
    assert windows.where("n_repeated > 1").count() and windows.where("conv_id = 0 and formatted not like '<|turn|>system%'").count() == 0
    found = {r.conv_id: r for r in chat_format.conversation_digests(windows).collect()}
    for conversation in {t[0] for t in turns}:
        own = sorted(((t[1] if t[1] is not None else -1, t[2] or "", t[3] or "") for t in turns if t[0] == conversation))
        learned = "".join(text for _, role, text in own if role == "assistant")
        row = found[conversation]
        assert (row.n_turns, row.loss_chars) == (len(own), len(learned))
        assert row.turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for _, r, t in own).encode()).hexdigest()
        assert row.loss_sha256 == hashlib.sha256(learned.encode()).hexdigest()


def test_windows_keep_to_counted_tokens(spark):
    # Invented turns of 130 tokens each; by their characters they would all fit into one window.
    rows = [(1, i, "user", "漢字" * 50, 130) for i in range(6)]
    df = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, n_tokens int")
    windows = chat_format.chat_windows(df, max_tokens=300, history_tokens=0, tokens_col="n_tokens").collect()
    assert sorted((w.window, w.formatted.count(chat_format.TURN)) for w in windows) == [(0, 2), (1, 2), (2, 2)]


def test_archives_store_equal_pages_once(spark, tmp_path):
    page = "<p>é</p>\r\n\r\nWARC/1.1\r\n" * 60
    pages = [(1, "http://a\r\nb", page), (2, None, page), (3, "u", page), (4, "u", "short"), (5, "u", "short"), (6, "u", None), (7, "u", "x" * 999)]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    warc.write_archives(warc.archive_records(df.repartition(3)), str(tmp_path / "a"))
    found = {r.record_id: r for r in warc.read_archives(spark, str(tmp_path / "a")).collect()}
    assert len(found) == len(pages)
    for page_id, _, html in pages:
        row, payload = found[f"page:{page_id}"], (html or "").encode()
        assert (row.payload_bytes, row.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert (row.record_type, row.refers_to) == (("revisit", "page:3") if page_id in (1, 2) else ("response", None))
        assert row.payload == (None if page_id in (1, 2) else payload)
    revisits = warc.read_archives(spark, str(tmp_path / "a"), payloads=False).where("record_type = 'revisit'")
    assert revisits.count() == 2
    assert warc.read_archives(spark, str(tmp_path / "a"), payloads=False).where("payload is not null").count() == 0


def test_a_condition_skips_payloads_unread():
    import io

    row = {"record_type": "response", "record_id": "page:1", "target_uri": "u", "refers_to": None, "payload": b"x",
           "payload_bytes": 1, "payload_digest": hashlib.sha1(b"x").hexdigest()}
    # The first payload is damaged on purpose: reading it would fail.
    damaged = warc.record_bytes(row).replace(b"\x1f\x8b", b"??")
    both = damaged + warc.record_bytes(row | {"record_id": "page:2"})
    assert [r["record_id"] for r in warc.read_records(io.BytesIO(both), {"record_id": {"page:2"}})] == ["page:2"]


def test_a_second_write_adds_to_the_archives(spark, tmp_path):
    pages = spark.createDataFrame([(i, "u", f"page {i}") for i in range(4)], "page_id long, url string, html string")
    for some in ("page_id < 3", "page_id = 3", "page_id > 3"):
        warc.write_archives(warc.archive_records(pages.where(some)), str(tmp_path / "a"))
    (tmp_path / "a" / "unfinished.warc").write_bytes(b"WARC/1.1")
    found = warc.read_archives(spark, str(tmp_path / "a"))
    assert sorted(r.payload.decode() for r in found.collect()) == [f"page {i}" for i in range(4)]


def test_conditions_in_a_query_skip_payloads(spark, tmp_path):
    row = {"record_type": "response", "record_id": "page:1", "target_uri": "u", "refers_to": None, "payload": b"x",
           "payload_bytes": 1, "payload_digest": hashlib.sha1(b"x").hexdigest()}
    # The first payload is damaged on purpose: reading it would fail.
    damaged = warc.record_bytes(row).replace(b"\x1f\x8b", b"??")
    (tmp_path / "some.warc").write_bytes(damaged + warc.record_bytes(row | {"record_id": "page:2"}))
    found = warc.read_archives(spark, str(tmp_path)).where("record_id = 'page:2' and record_type in ('response', 'revisit')")
    assert [r.payload for r in found.collect()] == [b"x"]
