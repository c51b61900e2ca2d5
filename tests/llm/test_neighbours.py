import random

from pyspark.sql import functions as F

from threadlens.llm.neighbours import with_neighbours


def beside(rows, keys):
    """For each own row the keys before and after it in its range."""
    found = {}
    ranges = {}
    for r in rows:
        ranges.setdefault(r._range, []).append(r)
    for own in ranges.values():
        own.sort(key=lambda r: (r._guest, *((r[k] is not None, r[k]) for k in keys)))
        for before, row, after in zip([None, *own], own, [*own[1:], None]):
            if row._guest == 0:
                assert tuple(row[k] for k in keys) not in found
                found[tuple(row[k] for k in keys)] = tuple(other and tuple(other[k] for k in keys) for other in (before, after))
    return found


def test_equals_a_plain_sort(spark):
    draw = random.Random(9)
    rows = sorted({(draw.choice(["", "a", "b", "é"]), n) for n in draw.sample(range(10_000), 700)})
    # the further columns bear names that the operator might want for itself
    df = (spark.createDataFrame(rows, "host string, id bigint").repartition(5)
          .withColumns({c: F.lit("clash") for c in ("key", "visits", "range", "guest", "into", "side")}))
    for circular in (False, True):
        got = with_neighbours(df, ["host", "id"], circular)
        assert got.columns == [*df.columns, "_range", "_guest"]
        want = {row: (before, after) for before, row, after in zip([None, *rows], rows, [*rows[1:], rows[0] if circular else None])}
        assert beside(got.collect(), ["host", "id"]) == want


def test_few_rows_and_none(spark):
    df = spark.createDataFrame([(1,)], "id bigint")
    assert [r._guest for r in with_neighbours(df, ["id"]).collect()] == [0]
    assert sorted(r._guest for r in with_neighbours(df, ["id"], circular=True).collect()) == [0, 1]
    assert with_neighbours(df.limit(0), ["id"]).isEmpty()
