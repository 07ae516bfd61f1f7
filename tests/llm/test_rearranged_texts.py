"""Fill-in-middle texts against plain Python, and back to the original."""

import hashlib

from visitwise.llm.fill_middle import digests, rearranged, restored


def _sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def _expected(doc_id, text):
    text = text or ""
    code = _sha(f"1:{'' if doc_id is None else doc_id}")
    h = [int(code[i:i + 8], 16) for i in (0, 8, 16, 24)]
    if not text or "<P>" in text or "<S>" in text or "<M>" in text or h[2] % 100 >= 90:
        return doc_id, len(text), "plain", None, None, _sha(text), _sha(text)
    low, high = sorted((h[0] % (len(text) + 1), h[1] % (len(text) + 1)))
    prefix, middle, suffix = text[:low], text[low:high], text[high:]
    form = "spm" if h[3] % 100 < 20 else "psm"
    out = f"<S>{suffix}<P>{prefix}<M>{middle}" if form == "spm" else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return doc_id, len(text), form, low, high - low, _sha(out), _sha(text)


def test_documents_are_rearranged_and_restored(spark, prose):
    texts = [prose(n, n % 40) + "é🙂<" * (n % 3) for n in range(60)] + [None, "", "a", "x <M> y", "<P", prose(1, 30_000)]
    # The last rows repeat an id with another text, a whole row three times, and rows without an id.
    rows = [(n, t, "x") for n, t in enumerate(texts)] + [(7, "other text", "x")] + [(8, "same row", "x")] * 3 + [(None, "no id", "x"), (None, None, "x")]
    found = digests(restored(rearranged(spark.createDataFrame(rows, "doc_id bigint, text string, version string"))))
    assert sorted(map(repr, map(tuple, found.collect()))) == sorted(repr(_expected(i, t)) for i, t, _ in rows)
    assert {"psm", "spm", "plain"} == {r["form"] for r in found.select("form").distinct().collect()}


def test_pieces_join_to_the_whole_text(documents):
    text = "word " * 5000
    pieces = rearranged(documents([text, ""])).where("id = 0").collect()
    assert _sha("".join(r["piece"] for r in sorted(pieces, key=lambda r: r["position"]))) == _expected(0, text)[5]
    assert len(pieces) > 5 and digests(restored(rearranged(documents([])))).count() == 0
