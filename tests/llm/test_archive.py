"""WARC round trips, revisit records and salvage of damaged archives."""

import gzip
import hashlib
import random
import uuid

from basketlake.llm import archive

SCHEMA = "page_id long, url string, html string, extra int, refers_to string"


def _round_trip(spark, tmp_root, rows):
    folder = f"{tmp_root}/{uuid.uuid4().hex}"
    archive.write_archive(spark.createDataFrame(rows, SCHEMA), folder)
    return folder, archive.restore_revisits(archive.read_archive(spark, folder)).collect()


def test_round_trip_with_copies_nulls_and_marker_text(spark, tmp_root):
    long = "päge " * 40
    trap = "WARC/1.1\r\nWARC-Type: response\r\n\r\n\r\n\r\nWARC/1.0\r\n" * 5
    rows = [
        (3, "http://a/\r\nX: y", long, 1, "x"), (1, None, long, 1, "x"), (2, "u", "short", 1, None),
        (4, "u", "short", None, None), (5, "u", None, None, None), (6, "", "", 1, None), (7, "u", trap, 1, None),
        (None, "u", long, 1, None), (8, "u", "x" * 2_000_000, 1, None),
    ]
    _, got = _round_trip(spark, tmp_root, rows)
    assert all(r.problem is None for r in got) and len(got) == len(rows)
    by_id = {r.record_id: r for r in got}
    for page, _, html, *_ in rows:
        payload = (html or "").encode()
        r = by_id[None if page is None else str(page)]
        assert (r.payload_bytes, r.payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        if r.record_type == "response":
            assert bytes(r.payload) == payload
    assert (by_id["3"].record_type, by_id["3"].refers_to) == ("revisit", "1")
    assert [r.record_id for r in got if r.record_type == "revisit"] == ["3"]


def test_damage_costs_only_the_records_it_hits(spark, tmp_path):
    rng = random.Random(2)
    rows = [(i, f"http://a/{i}", rng.randbytes(600).hex(), 1, None) for i in range(1000)] + [(1000, "u", "x" * 17_000_000, 1, None)]
    folder = tmp_path / "warc"
    archive.write_archive(spark.createDataFrame(rows, SCHEMA).coalesce(1), str(folder))
    (file,) = folder.glob("part-*")
    data = bytearray(file.read_bytes())
    assert gzip.decompress(data).count(b"WARC/1.1\r\n") == 1001  # other readers see plain concatenated members
    at = len(data) // 2
    data[at : at + 20] = bytes(20)  # damaged on purpose for this test
    out = list(archive.salvage(bytes(data)))
    assert sum(not r.get("problem") for r in out) in (999, 1000)
    (gap,) = [r for r in out if r.get("problem")]
    assert gap["start"] <= at and at < gap["start"] + gap["length"] < at + 3000


def test_very_long_urls_are_read_back(spark, tmp_root):
    urls = {str(i): "http://a/" + "é" * size for i, size in enumerate((40_000, 3_000_000))}
    _, got = _round_trip(spark, tmp_root, [(int(i), url, "text", 1, None) for i, url in urls.items()])
    assert {r.record_id: r.url for r in got} == urls


def test_headers_without_an_end_are_one_gap():
    got = list(archive.salvage(b"WARC/1.1\r\n" * 200_000 + _record(1, b"a")))
    assert [r.get("problem") for r in got] == ["no valid record", None]


def test_empty_table(spark, tmp_root):
    assert _round_trip(spark, tmp_root, [])[1] == []


def _record(i, body):
    head = f"WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:x:{i}>\r\nWARC-Payload-Digest: sha256:{hashlib.sha256(body).hexdigest()}\r\nContent-Length: {len(body)}\r\n\r\n"
    return head.encode() + body + b"\r\n\r\n"


def test_damaged_records_become_gaps_and_later_ones_survive():
    # The damage is made up for this test: a flipped byte, a wrong length, stray bytes and a cut end.
    good = [_record(i, b"body %d " % i * 30) for i in range(6)]
    flipped = good[1].replace(b"body", b"bodx", 1)
    wrong = good[3].replace(b"Content-Length: ", b"Content-Length: 9")
    data = good[0] + flipped + good[2] + wrong + b"stray" + good[4] + good[5][:-20]
    out = list(archive.salvage(data))
    assert [r["record_id"] for r in out if not r.get("problem")] == ["<urn:x:0>", "<urn:x:2>", "<urn:x:4>"]
    assert sum(r["length"] for r in out) == len(data)
    gaps = [(r["start"], r["length"]) for r in out if r.get("problem")]
    assert gaps[0] == (len(good[0]), len(flipped)) and len(gaps) == 3


def test_gzip_members_with_a_broken_one():
    members = [gzip.compress(_record(i, b"text %d" % i * 50)) for i in range(4)]
    broken = members[1][:40] + bytes(20) + members[1][60:]
    out = list(archive.salvage(members[0] + broken + members[2] + members[3]))
    assert [r["record_id"] for r in out if not r.get("problem")] == ["<urn:x:0>", "<urn:x:2>", "<urn:x:3>"]
    assert [r["start"] for r in out if r.get("problem")] == [len(members[0])]


def test_records_before_the_damage_in_a_member_survive():
    rng = random.Random(1)
    records = [_record(i, rng.randbytes(3000)) for i in range(20)]
    packed = gzip.compress(b"".join(records))
    broken = packed[: len(packed) // 2] + bytes(500) + packed[len(packed) // 2 + 500 :]
    out = list(archive.salvage(broken + gzip.compress(_record(99, b"later"))))
    found = [r["record_id"] for r in out if not r.get("problem")]
    assert found[:9] == [f"<urn:x:{i}>" for i in range(9)] and found[-1] == "<urn:x:99>"
    assert any(r.get("problem") and r["start"] == 0 for r in out)
