import glob
import os
import time

from threadlens import schema
from threadlens.operators import cleaning, sessions, timeseries
from threadlens.sources.landing import ingest_posts
from threadlens.streaming import jobs as stream_jobs

LONG = "long enough body text " * 4


def _record(seq, pid, author="u", created=1717286400.0, body=LONG, sub="c1"):
    return (pid, sub, "title", body, author, 1, 0, created, "hot", 1, None, seq)


# made-up landed batches: copies across and within batches, an undated row,
# a bot, a short post and a later copy of a bot's post
BATCHES = [
    [_record(1, "a"), _record(2, "b", author="AutoModerator"), _record(3, "a")],
    [_record(4, "c", body="short"), _record(5, "b"), _record(6, "d", created=None)],
    [_record(7, "d"), _record(8, "e", created=1717372800.0), _record(9, "e")],
]


def _land(spark, folder, batches, first=0):
    base = time.time() - 1000
    for i, rows in enumerate(batches, start=first):
        spark.createDataFrame(rows, schema.SUBMISSIONS).coalesce(1).write.parquet(f"{folder}/b{i}")
        for path in glob.glob(f"{folder}/b{i}/*.parquet"):
            os.utime(path, (base + i, base + i))


def _blocked(spark):
    return spark.createDataFrame([("AutoModerator", "bot")], "author string, reason string")


def test_stream_equals_batch_and_resumes_without_rewrites(spark, tmp_path):
    landing = str(tmp_path / "landing")
    _land(spark, landing, BATCHES[:2])
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    outputs = ("posts", "community_volume", "spike_alerts")
    stream_jobs.run_cleaning_stream(spark, landing + "/*", _blocked(spark), out, ck, outputs)
    first = stream_jobs.read_output(spark, out, "posts").count()
    _land(spark, landing, BATCHES[2:], first=2)
    stream_jobs.run_cleaning_stream(spark, landing + "/*", _blocked(spark), out, ck, outputs)
    posts = stream_jobs.read_output(spark, out, "posts")
    all_rows = [r for b in BATCHES for r in b]
    batch = cleaning.clean_posts(ingest_posts(spark.createDataFrame(all_rows, schema.SUBMISSIONS)
                                              .where("created_utc is not null")), _blocked(spark))
    assert sorted(r.post_id for r in posts.collect()) == sorted(r.post_id for r in batch.collect()) == ["a", "d", "e"]
    assert first == 1
    assert posts.exceptAll(batch).count() == 0 and batch.exceptAll(posts).count() == 0
    volume = stream_jobs.read_output(spark, out, "community_volume")
    assert sorted(volume.collect()) == sorted(timeseries.daily_counts(batch, key="subreddit").collect())
    quarantine = spark.read.parquet(f"{out}/quarantine").collect()
    assert [r.id for r in quarantine] == ["d"]


def test_a_replayed_batch_writes_the_same_rows(spark, tmp_path):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    outputs = ("posts", "community_volume")
    _land(spark, landing, BATCHES)
    stream_jobs.run_cleaning_stream(spark, landing + "/*", _blocked(spark), out, outputs=outputs)
    before = [sorted(stream_jobs.read_output(spark, out, name).collect()) for name in outputs]
    report = sorted(spark.read.parquet(f"{out}/batch_report").collect())
    handler = stream_jobs._Batches(out, _blocked(spark), outputs, None, None, None, cleaning.MIN_DOC_CHARS)
    handler(spark.createDataFrame(BATCHES[2], schema.SUBMISSIONS), 2)
    assert [sorted(stream_jobs.read_output(spark, out, name).collect()) for name in outputs] == before
    assert sorted(spark.read.parquet(f"{out}/batch_report").collect()) == report
    assert sum(r.n_duplicate for r in report) == 3


def test_late_posts_join_stretches_as_in_batch(spark, tmp_path):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    hour, start = 3600.0, 1717286400.0
    # made-up posts: two stretches of one account until a late post joins them, and an exact gap
    batches = [[_record(1, "a", created=start), _record(2, "b", created=start + 8 * hour, sub="c2"), _record(3, "a", created=start)],
               [_record(4, "c", created=start + 4 * hour, author="u"), _record(5, "d", created=start + 14 * hour)],
               [_record(6, "e", author="AutoModerator", body=""), _record(7, "f", author=None), _record(8, "b", created=start + 8 * hour)]]
    for n, batch in enumerate(batches):
        _land(spark, landing, [batch], first=n)
        stream_jobs.run_cleaning_stream(spark, landing + "/*", _blocked(spark), out, outputs=("author_slots",))
    got = sessions.author_sessions(stream_jobs.read_output(spark, out, "author_slots"))
    assert sorted((r.author, (r.ended_at - r.started_at).total_seconds() / hour, r.n_posts, r.n_communities)
                  for r in got.collect()) == [("AutoModerator", 0, 1, 1), ("u", 0, 1, 1), ("u", 8, 3, 2)]
    everything = spark.createDataFrame([r for b in batches for r in b], schema.SUBMISSIONS)
    batch = sessions.author_sessions(sessions.author_slots(cleaning.dedup_posts(ingest_posts(everything))))
    assert got.exceptAll(batch).isEmpty() and batch.exceptAll(got).isEmpty()


def test_an_alert_that_no_longer_holds_is_retracted(spark, tmp_path):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    day = 86400.0
    # made-up volume: one post on each of two days and two on the third, then seven on the fourth
    counts = [1, 1, 2, 7]
    first = [_record(100 * d + n, f"a{d}-{n}", created=1717286400.0 + d * day) for d, c in enumerate(counts) for n in range(c)]
    late = [_record(1000 + n, f"late{n}", created=1717286400.0) for n in range(12)]
    _land(spark, landing, [first])
    stream_jobs.run_cleaning_stream(spark, landing + "/*", _blocked(spark), out, outputs=("spike_alerts",))
    assert [r.post_count for r in stream_jobs.read_output(spark, out, "spike_alerts").collect()] == [7]
    _land(spark, landing, [late], first=1)
    stream_jobs.run_cleaning_stream(spark, landing + "/*", _blocked(spark), out, outputs=("spike_alerts",))
    assert stream_jobs.read_output(spark, out, "spike_alerts").isEmpty()
