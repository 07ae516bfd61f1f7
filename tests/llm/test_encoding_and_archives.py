"""Exact round trips: tokens of any text, and web archives with and without damage."""

import hashlib
import random

import pyarrow as pa

from visitwise.llm import byte_bpe, warc


def test_parts_encode_like_the_whole_and_decode_to_the_bytes():
    encoding, pick = byte_bpe.load_encoding(byte_bpe.read_ranks()), random.Random(3)
    signs = ["a", "B", "'s", " ", "  ", "\n", "\x1c", " ", "1", "é", "!", "漢", "\x85", "🙂"]
    for _ in range(200):
        text = "".join(pick.choices(signs, k=100))
        ids = [i for part in byte_bpe.encode(encoding, text, 5) for i in part]
        assert ids == encoding.encode_ordinary(text)
        assert byte_bpe.decode(encoding, ids) == text.encode()


def test_round_trip_digests(documents):
    texts = ["hé llo", None, "", "word " * 50_000, "x" * 100_000]
    encoding = byte_bpe.load_encoding(byte_bpe.read_ranks())
    for r in byte_bpe.round_trip(documents(texts), byte_bpe.read_ranks()).collect():
        text = texts[r["id"]] or ""
        ids = encoding.encode_ordinary(text)
        assert r["n_tokens"] == len(ids) and r["decoded_sha256"] == hashlib.sha256(text.encode()).hexdigest()
        assert r["ids_sha256"] == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()


def test_archives_hold_repeated_payloads_once(spark, tmp_path):
    large, small = "é" * 600, "x" * 999
    pages = [(1, "http://a/", large), (2, "http://b/", large), (3, None, small), (4, "http://d/", small), (5, "http://e/", None), (6, "u", large)]
    table = spark.createDataFrame(pages, "page_id bigint, url string, html string")
    archives = warc.write_archives(warc.with_revisits(table), str(tmp_path / "warc"))
    rows = {r["record_id"]: r for r in warc.read_archives(archives).collect()}
    assert len(rows) == 6
    for page_id, _, html in pages:
        r, payload = rows[f"<urn:page:{page_id}>"], (html or "").encode()
        assert (r["payload_bytes"], r["payload_digest"]) == (len(payload), hashlib.sha1(payload).hexdigest())
        revisit = page_id in (1, 2)
        assert (r["type"], r["refers_to"]) == (("revisit", "<urn:page:6>") if revisit else ("response", None))


def _records(data):
    return [(x.error, x.position, x.length, x.headers.get("warc-record-id")) for x in warc.read_archive(pa.PythonFile(__import__("io").BytesIO(data), "r"))]


def test_salvage_goes_on_after_damage():
    whole = [warc.record(str(n), "u", b"payload %d" % n * 50, hashlib.sha1(b"payload %d" % n * 50).hexdigest(), None) for n in range(4)]
    a, b, c, d = whole
    assert [r[3] for r in _records(b"".join(whole))] == [f"<urn:page:{n}>" for n in range(4)]
    # Deliberately corrupted for the test: a flipped byte, junk between records, and a cut end.
    broken = bytearray(b)
    broken[len(b) // 2] ^= 0xFF
    found = _records(a + bytes(broken) + b"junk" + c + d[:-9])
    assert [r[3] for r in found if not r[0]] == ["<urn:page:0>", "<urn:page:2>"]
    assert [(r[1], r[2]) for r in found if r[0]] == [(len(a), len(b) + 4), (len(a + b + c) + 4, len(d) - 9)]
    assert _records(b"") == []


def test_salvage_of_uncompressed_records():
    import zlib

    a, b = (zlib.decompress(warc.record(str(n), "u", b"text", hashlib.sha1(b"text").hexdigest(), None), 31) for n in (1, 2))
    # Deliberately corrupted for the test: the first record's length is wrong.
    assert [r[3] for r in _records(a.replace(b"Content-Length: ", b"Content-Length: 9", 1) + b)] == [None, "<urn:page:2>"]


def test_salvage_within_a_compressed_member():
    import gzip
    import zlib

    parts = [zlib.decompress(warc.record(str(n), "u", b"text", hashlib.sha1(b"text").hexdigest(), None), 31) for n in range(4)]
    # Deliberately corrupted for the test: the payload of the second record does not match its digest.
    parts[1] = parts[1].replace(b"text\r\n\r\n", b"next\r\n\r\n")
    member, single = gzip.compress(b"".join(parts[:3])), gzip.compress(parts[3])
    place = (0, len(member))
    assert _records(member + single) == [
        (None, *place, "<urn:page:0>"), ("wrong digest", *place, None), (None, *place, "<urn:page:2>"), (None, len(member), len(single), "<urn:page:3>"),
    ]
    assert _records(gzip.compress(parts[1]) + single)[0][:2] == ("wrong digest", 0)
