import random

import pytest
from pyspark.sql import functions as F

from threadlens.llm import binary_codes


def test_equals_brute_force(spark):
    draw = random.Random(1)
    codes = [draw.getrandbits(64) - (1 << 63) for _ in range(300)]
    codes += [codes[0]] * 40 + [c ^ 5 for c in codes[:30]]
    rows = [(n, c) for n, c in enumerate(codes)]
    frame = spark.createDataFrame([*rows, (None, 1), (9999, None)], "id bigint, code bigint")
    got = {}
    for r in binary_codes.nearest_codes(frame, frame.where("id % 50 = 0"), k=7).collect():
        got.setdefault(r.query_id, {})[r.rank] = (r.distance, r.neighbour_id)
    for query, code in rows[::50]:
        want = sorted(((code ^ c) % (1 << 64)).bit_count() * 10 ** 6 + n for n, c in rows if n != query)[:7]
        assert [d * 10 ** 6 + n for _, (d, n) in sorted(got[query].items())] == want


def test_table_smaller_than_k_and_empty_table(spark):
    frame = spark.createDataFrame([(0, 5), (1, 5), (2, -1)], "id bigint, code bigint")
    got = binary_codes.nearest_codes(frame, frame.where("id = 0"), k=10).orderBy("rank").collect()
    assert [(r.neighbour_id, r.distance) for r in got] == [(1, 0), (2, 62)]
    assert binary_codes.nearest_codes(frame.limit(0), frame.limit(0)).count() == 0


def test_sign_code(spark):
    frame = spark.createDataFrame([([0.5, -1.0, 2.0],), ([],), (None,), ([-1.0] * 63 + [1.0],)], "v array<float>")
    assert [r[0] for r in frame.select(binary_codes.sign_code(F.col("v"))).collect()] == [5, None, None, -1 << 63]


def test_sign_code_refuses_longer_vectors(spark):
    frame = spark.createDataFrame([([1.0] * 65,)], "v array<float>")
    with pytest.raises(Exception, match="up to 64 elements"):
        frame.select(binary_codes.sign_code(F.col("v"))).collect()
