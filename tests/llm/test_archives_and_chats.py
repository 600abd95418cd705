"""Exact round trips of web archives and of formatted conversations."""

from __future__ import annotations

import gzip
import hashlib
import json

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tidemark.llm import archive, chat


def test_archive_round_trip(spark, workdir):
    big, huge = "<p>é</p>" * 300, "x" * 3_000_000
    pages = [(1, "http://a/é x", big), (2, None, big), (3, "u\r\nX: y", big), (4, "u", None), (5, "u", ""), (6, "u", "small"), (7, "u", "small"), (8, "u", huge), (None, "u", big)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string").selectExpr("*", "1 AS digest", "'x' AS payload")
    written = archive.write_archives(table, workdir)
    got = {r.page_id: r for r in archive.read_archives(written, workdir, with_payload=True).collect()}
    for page_id, _, html in pages:
        payload, r = (html or "").encode(), got[page_id]
        stored_as = 3 if html == big and page_id != 3 else None
        assert (r.payload_bytes, r.payload_digest, r.refers_to) == (len(payload), hashlib.sha1(payload).hexdigest(), stored_as)
        assert r.record_type == ("revisit" if stored_as else "response") and bytes(r.payload) == (b"" if stored_as else payload)
    assert archive.read_archives(archive.write_archives(table.limit(0), workdir), workdir).count() == 0


def test_archives_are_read_in_parallel(spark, workdir):
    pages = spark.range(80).selectExpr("id AS page_id", "'u' AS url", "'text' AS html").repartition(8)
    read = archive.read_archives(archive.write_archives(pages, workdir), workdir)
    assert read.count() == 80 and read.selectExpr("spark_partition_id() AS task").distinct().count() > 4


def test_damaged_records_are_reported():
    whole = archive.record(1, "u", b"content", hashlib.sha1(b"content").hexdigest(), None, False, "2024-01-01T00:00:00Z")
    assert archive.read_record(next(archive.members(iter([whole]))))[2] == b"content"
    changed = gzip.compress(gzip.decompress(whole).replace(b"content", b"CONTENT"))
    shorter = gzip.compress(gzip.decompress(whole)[:-5])
    for data, why in ((changed, "does not match"), (shorter, "not as long"), (whole[:-20], "ends inside")):
        with pytest.raises(ValueError, match=why):
            archive.read_record(next(archive.members(iter([data]))))


CONTROLLED = st.lists(st.one_of(st.sampled_from([*chat.CONTROL, "\\", "<", "[", "|>"]), st.text(max_size=4))).map("".join)


@given(CONTROLLED, CONTROLLED)
def test_turns_are_reversible(role, text):
    segment, *_ = chat.format_turn(role, text)
    assert chat.parse_segment(segment) == (role, text)
    assert not any(c in chat.escape(text) for c in chat.CONTROL)


def test_layouts_become_the_same_turns(spark):
    # Made-up conversation in every layout.
    said = [("user", "a </s> question"), ("assistant", "an answer")]
    q, a = (text for _, text in said)
    layouts = [
        {"messages": [{"role": r, "content": t} for r, t in said], "id": 5},
        {"conversations": [{"from": "human", "value": q}, {"from": "gpt", "value": a}]},
        {"prompt": q, "completion": a}, {"prompt": q, "response": a}, {"question": q, "answer": a},
    ]
    odd = [None, "no json", "[1]", '{"other": 1}', '{"prompt": null, "completion": null}', '{"messages": []}']
    records = [(i, 0, json.dumps(x)) for i, x in enumerate(layouts)] + [(100 + i, 0, x) for i, x in enumerate(odd)]
    records += [(50, i, json.dumps({"role": r, "text": t})) for i, (r, t) in enumerate(said)]
    turns = chat.read_turns(spark.createDataFrame(records, "conv_id long, turn long, record string"))
    assert {r.conv_id for r in turns.where("layout IS NULL").collect()} == {100, 101, 102, 103, 105}
    got = {r.conv_id: r for r in chat.digest_conversations(chat.format_turns(turns)).collect()}
    whole = hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in said).encode()).hexdigest()
    for i in (*range(len(layouts)), 50):
        assert (got[i].n_turns, got[i].turns_sha256) == (2, whole)
        assert (got[i].loss_chars, got[i].loss_sha256) == (len(a), hashlib.sha256(a.encode()).hexdigest())
    assert got[104].n_turns == 2 and got[104].loss_chars == 0


def test_contents_of_any_kind_become_text(spark):
    # Made-up messages whose content is no plain text.
    contents = ["a", ["b", {"type": "text", "text": "c"}], 5, {"text": "d"}, {"url": "e"}, None, [], True]
    records = [{"messages": [*({"role": "user", "content": c} for c in contents), "bare", {"role": 7}]}, {"prompt": ["x", "y"], "completion": 1.5}, {"who": "?"}]
    turns = chat.read_turns(spark.createDataFrame([(i, 0, json.dumps(r)) for i, r in enumerate(records)], "conv_id long, turn long, record string"))
    said = [(r.conv_id, r.role, r.text) for r in turns.where("layout IS NOT NULL").orderBy("conv_id", "part").collect()]
    texts = ["a", "bc", "5", "d", '{"url": "e"}', "", "", "true"]
    assert said == [*((0, "user", t) for t in texts), (0, "", "bare"), (0, "7", ""), (1, "user", "xy"), (1, "assistant", "1.5")]
    assert [tuple(r) for r in chat.unread_records(turns).collect()] == [(2, 0, '{"who": "?"}')]
