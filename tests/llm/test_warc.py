import gzip
import json

from pyspark.sql import functions as F

from threadlens.llm import warc

PAGE = b"<html><title>T &amp; U</title><body><nav>Menu</nav><p>One <a href='/b?x=1&amp;y'>two</a></p></body></html>"


def response(payload, *fields):
    return b"\r\n".join([b"HTTP/1.1 200 OK", *fields, b"", payload])


def responses(spark, blocks):
    rows = [(n, f"<urn:uuid:{n}>", "http://a.example/dir/p", "2024-05-01T00:00:00Z", None if b is None else bytearray(b))
            for n, b in enumerate(blocks)]
    return spark.createDataFrame(rows, "page_id bigint, record_id string, target_uri string, warc_date string, block binary")


def test_records_lead_back_to_the_response(spark):
    plain = response(PAGE, b"Content-Type: text/html", b"Set-Cookie: a=1", b"Set-Cookie: b=2")
    packed = response(gzip.compress(PAGE, mtime=0), b"Content-Encoding: gzip")
    chunked = response(b"5\r\n" + PAGE[:5] + b"\r\n%x\r\n" % (len(PAGE) - 5) + PAGE[5:] + b"\r\n0\r\n\r\n", b"Transfer-Encoding: chunked")
    rows = warc.derive_records(responses(spark, [plain, packed, chunked]), "page_id").collect()
    for n in range(3):
        meta, text = sorted((r for r in rows if r.page_id == n), key=lambda r: r.warc_type, reverse=True)
        found = json.loads(meta.block)
        assert text.block == "Menu\nOne two" and text.block_digest == warc.digest(text.block.encode())
        assert meta.refers_to == text.refers_to == found["refers-to"] == f"<urn:uuid:{n}>"
        assert found["conversion"] == text.record_id and found["title"] == "T & U"
        assert found["links"] == ["http://a.example/b?x=1&y"] and text.refers_to_digest == warc.digest(
            gzip.compress(PAGE, mtime=0) if n == 1 else PAGE)
    assert json.loads(next(r for r in rows if r.page_id == 0 and r.warc_type == "metadata").block)["headers"] == [
        ["Content-Type", "text/html"], ["Set-Cookie", "a=1"], ["Set-Cookie", "b=2"]]


def test_digest_of_the_source_record_is_kept(spark):
    frame = responses(spark, [response(PAGE), response(PAGE)])
    frame = frame.withColumn("payload_digest", F.when(F.col("page_id") == 0, "sha256:made-up-for-this-test"))
    got = {(r.page_id, r.refers_to_digest) for r in warc.derive_records(frame, "page_id").collect()}
    assert got == {(0, "sha256:made-up-for-this-test"), (1, warc.digest(PAGE))}


def test_archive_round_trip(spark, tmp_path):
    records = warc.derive_records(responses(spark, [response(PAGE)] * 3))
    warc.write_archive(records.coalesce(1), str(tmp_path / "out"))
    packed = b"".join(p.read_bytes() for p in (tmp_path / "out").glob("part-*"))
    data = gzip.decompress(packed)
    second = packed.index(gzip.compress(b"", mtime=0)[:8], 1)  # every record can be read by itself
    assert gzip.decompress(packed[second:]).startswith(b"WARC/1.1")
    read = []
    while data:
        head, _, rest = data.partition(b"\r\n\r\n")
        version, *fields = head.decode().split("\r\n")
        named = dict(f.split(": ", 1) for f in fields)
        length = int(named["Content-Length"])
        assert version == "WARC/1.1" and rest[length:length + 4] == b"\r\n\r\n"
        read.append((named["WARC-Record-ID"], rest[:length].decode()))
        data = rest[length + 4:]
    assert sorted(read) == sorted((r.record_id, r.block) for r in records.collect())


def test_odd_rows_and_empty_table(spark):
    frame = responses(spark, [None, b"", b"no http", response(b"\xff\xfe\x00<p>x", b"Content-Type: text/html; charset=nonsense"),
                              response(b"zz\r\n", b"Transfer-Encoding: chunked", b"Content-Encoding: gzip")])
    assert warc.derive_records(frame).count() == 10
    assert warc.derive_records(frame.limit(0)).count() == 0
