import base64
import gzip
import hashlib

import pytest

from courtside.llm.warc import read_archives, salvage, write_archives
from courtside.session import scratch_path


def archive(spark, rows, **options):
    path = scratch_path(spark, "warc-test")
    write_archives(spark.createDataFrame(rows, "page_id long, url string, html string, digest string"), path, **options)
    return path


def test_round_trip_with_repeated_and_odd_pages(spark):
    rows = [(5, "http://a/ b", "same", None), (3, "u", "same", "x"), (9, None, "same", None), (None, "u", "same", None), (1, "u", None, None), (2, "u", "", None)]
    rows += [(6, "u", "é\r\n\r\nWARC/1.1\r\n\x1f", None), (7, "u", "long " * 50_000, None), (7, "u", "long " * 50_000, None)]
    got = {(r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in read_archives(spark, archive(spark, rows)).collect()}
    digest = lambda t: base64.b32encode(hashlib.sha1((t or "").encode()).digest()).decode()
    first = {"same": 3, "": 1}
    expected = set()
    for i, _, html, _ in rows:
        source = first.get(html or "", i)
        expected.add((i, len((html or "").encode()), digest(html), "response" if source == i else "revisit", None if source == i else source))
    assert got == expected


def test_small_payloads_are_never_revisits(spark):
    path = archive(spark, [(1, "u", "ab", None), (2, "u", "ab", None), (3, "u", "abc", None), (4, "u", "abc", None)], least_bytes=3)
    assert {r.page_id: r.record_type for r in read_archives(spark, path).collect()} == {1: "response", 2: "response", 3: "response", 4: "revisit"}


@pytest.mark.parametrize("plain", [False, True])
def test_records_after_damage_are_recovered(spark, plain):
    """The damage is made for the test: a changed byte, lost bytes and foreign bytes."""
    path = archive(spark, [(i, "u", f"page {i} " * 40, None) for i in range(8)])
    whole = b"".join(r.content for r in spark.read.format("binaryFile").load(path).orderBy("path").collect())
    whole = gzip.decompress(whole) if plain else whole
    records = list(salvage(whole))
    assert len(records) == 8 and not any(r.get("problem") for r in records)
    spans = [(r["offset"], r["offset"] + r["length"]) for r in records]
    changed = bytearray(whole)
    changed[(spans[2][0] + 3 * spans[2][1]) // 4] ^= 0xFF
    damaged = bytes(changed[: spans[4][1] - 30]) + bytes(changed[spans[4][1] :]) + b"foreign bytes"
    got = list(salvage(damaged))
    assert [r["page_id"] for r in got if "page_id" in r] == [r["page_id"] for k, r in enumerate(records) if k not in (2, 4)]
    gaps = [r for r in got if r.get("problem")]
    assert len(gaps) == 3 and sum(r["length"] for r in got) + 0 <= len(damaged)
    assert gaps[0]["offset"] <= spans[2][0] + 20 and gaps[-1]["offset"] + gaps[-1]["length"] == len(damaged)


def test_records_of_a_damaged_member_are_recovered(spark):
    """Five records in one member, damaged for the test."""
    path = archive(spark, [(i, "u", f"page {i} " + "".join(chr(97 + (i * k * k) % 23) for k in range(3000)), None) for i in range(5)])
    plain = gzip.decompress(b"".join(r.content for r in spark.read.format("binaryFile").load(path).orderBy("path").collect()))
    order = [r["page_id"] for r in salvage(plain)]
    ids = lambda data: [r["page_id"] for r in salvage(data) if "page_id" in r]
    problems = lambda data: [r["problem"] for r in salvage(data) if r.get("problem")]
    for level in (0, 9):  # 0 stores the records as they are, version lines included
        whole = gzip.compress(plain, level)
        assert ids(whole) == order and not problems(whole)
        cut = whole[: len(whole) * 7 // 10]
        assert ids(cut) == order[: len(ids(cut))] and 2 <= len(ids(cut)) < 5 and problems(cut) == ["truncated member"]
        assert ids(whole[:-3]) == order
    stored = bytearray(gzip.compress(plain, 0))
    stored[len(stored) // 2] ^= 0xFF
    assert ids(bytes(stored)) == order[:2] + order[3:] and len(problems(bytes(stored))) == 1
    changed = bytearray(plain)
    changed[len(plain) // 2] ^= 0xFF  # the member is sound, a record in it is not
    both = gzip.compress(bytes(changed)) + gzip.compress(plain)
    assert ids(both) == order[:2] + order[3:] + order and problems(both) == ["wrong payload digest"]


def test_empty_table(spark):
    assert read_archives(spark, archive(spark, [])).count() == 0
