"""Archives against their pages, and the file format itself."""

import base64
import hashlib
import random

import zstandard

from tallyflow.llm.binary_files import read_files
from tallyflow.llm.warc import read_archives, read_records, write_archives


def test_round_trip(spark, tmp_path):
    rng = random.Random(1)
    bodies = [None, "", "\r\n\r\n", "<p>é 🙂</p>", "P*M\x18\0\0\0\0", "WARC/1.1\r\nContent-Length: 5\r\n\r\n"] + \
        ["<html>" + " ".join(rng.choice(["a", "tion", "</p>", "\n"]) for _ in range(400)) for _ in range(40)]
    rows = [(i, f"http://example.com/{i}" if i % 7 else None, rng.choice(bodies)) for i in range(200)]
    rows += [(500, "http://example.com/\r\nX: y", "z" * 3_000_000), (None, None, "no id"), (501, "u", "twice"), (501, "u", "twice")]
    folder = str(tmp_path / "archives")
    write_archives(spark.createDataFrame([(*r, 1) for r in rows], "page_id long, url string, html string, refers_to int").repartition(3), folder)
    last = {}
    for i, _, html in rows:
        last[html or ""] = max(last.get(html or "", -1), -1 if i is None else i)
    want = []
    for i, _, html in rows:
        payload, owner = (html or "").encode(), last[html or ""]
        revisit = owner != (-1 if i is None else i)
        want.append((i, len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                     "revisit" if revisit else "response", owner if revisit else None))
    assert sorted(map(tuple, read_archives(spark, folder).collect()), key=str) == sorted(want, key=str)

    content = next(r.content for r in read_files(spark, folder).toLocalIterator() if r.content)
    size = int.from_bytes(content[4:8], "little")
    assert content[:4] == b"\x5d\x2a\x4d\x18" and size > 0
    frame = content[8 + size + 8:]  # after the dictionary and the separator: one record alone
    first = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(content[8:8 + size])).decompressobj().decompress(frame)
    fields, block = next(read_records(content))
    assert first.startswith(b"WARC/1.1\r\n") and first.endswith(block + b"\r\n\r\n") and fields[b"warc-type"] in (b"response", b"revisit")


def test_empty_table(spark, tmp_path):
    write_archives(spark.createDataFrame([], "page_id long, url string, html string"), str(tmp_path / "none"))
    assert read_archives(spark, str(tmp_path / "none")).count() == 0
