import datetime as dt

import pyarrow.parquet as pq
import pytest

from threadlens.sources import store


def test_round_trip_keeps_types_and_replaces(spark, tmp_path):
    root = str(tmp_path / "tables")
    df = spark.createDataFrame([("a", dt.date(2024, 6, 1), 3, 1.5, True), ("b", dt.date(2024, 6, 2), 0, None, False)],
                               "k string, post_date date, post_count bigint, z double, is_spike boolean")
    written = store.save_tables({"topic_volume": df}, root).collect()
    assert [(r.table_name, r.row_count) for r in written] == [("topic_volume", 2)]
    back = store.load_table(spark, root, "topic_volume")
    assert back.schema["post_date"].dataType.typeName() == "date"
    assert back.schema["is_spike"].dataType.typeName() == "boolean"
    assert sorted(back.collect()) == sorted(df.collect())
    store.write_table(df.limit(1), root, "topic_volume")
    assert store.load_table(spark, root, "topic_volume").count() == 1


def test_stored_tables_are_compressed_with_zstandard(spark, tmp_path):
    store.write_table(spark.createDataFrame([("a",)], "k string"), str(tmp_path), "t")
    files = [pq.ParquetFile(f).metadata for f in tmp_path.glob("t/*/*.parquet")]
    assert {f.row_group(0).column(0).compression for f in files if f.num_rows} == {"ZSTD"}


def test_a_run_that_stops_changes_no_table(spark, tmp_path):
    root = str(tmp_path / "tables")
    df = spark.createDataFrame([(1,), (2,)], "x int")
    store.save_tables({"a": df, "b": df}, root)
    with pytest.raises(RuntimeError, match="stopped"):
        with store.new_run(spark, root) as run:
            run.write("a", df.where("x = 2"))
            raise RuntimeError("stopped between two tables")
    a, b = store.load_tables(spark, root, "a", "b")
    assert sorted(a.collect()) == sorted(b.collect()) == [(1,), (2,)]
    store.save_tables({"a": df.where("x = 2"), "b": df.where("x = 1")}, root)
    a, b = store.load_tables(spark, root, "a", "b")
    assert (a.collect(), b.collect()) == ([(2,)], [(1,)])


def test_overlapping_runs_leave_each_other_whole(spark, tmp_path):
    root = str(tmp_path / "tables")
    first, second = store.Run(spark, root), store.Run(spark, root)
    numbers = [spark.createDataFrame([(n,)], "x int") for n in (1, 2)]
    for name in ("a", "b"):
        first.write(name, numbers[0])
        second.write(name, numbers[1])
    store.write_table(numbers[0], root, "unrelated")
    second.finish()
    seen = store.load_tables(spark, root, "a", "b")
    first.finish()
    assert [t.first().x for t in store.load_tables(spark, root, "a", "b")] == [1, 1]
    assert [t.first().x for t in seen] == [2, 2]  # a reader keeps the run it began with
    store.write_table(numbers[1], root, "a")
    assert store.load_table(spark, root, "a").first().x == 2
    assert [t.first().x for t in store.load_tables(spark, root, "a", "b")] == [1, 1]


def test_appended_rows_leave_the_others_alone(spark, tmp_path):
    root = str(tmp_path / "tables")
    df = spark.createDataFrame([(1,), (2,)], "x int")
    store.save_tables({"t": df, "u": df}, root)
    with store.new_run(spark, root) as run:
        run.extend("t")
        assert run.append("t", df.where("x = 2")) == 1
    with store.new_run(spark, root) as run:
        run.extend("t", "u")
        assert run.append("t", df.where("x = 3")) == 0
    t, u = store.load_tables(spark, root, "t", "u")
    assert sorted(r.x for r in t.collect()) == [1, 2, 2] and u.count() == 2
    assert store.finished_runs(spark, root).count() == 2
    assert store.last_run(spark, root, "t").tables["t"].row_count == 3


def test_two_runs_cannot_both_extend_a_table(spark, tmp_path):
    root = str(tmp_path / "tables")
    df = spark.createDataFrame([(1,)], "x int")
    store.write_table(df, root, "t")
    late = store.Run(spark, root)
    late.extend("t")
    late.append("t", df)
    with store.new_run(spark, root) as run:
        run.extend("t")
        run.append("t", df)
    with pytest.raises(RuntimeError, match="changed since"):
        late.finish()
    assert store.load_table(spark, root, "t").count() == 2
