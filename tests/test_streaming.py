"""Streams over files landing in waves, stopped and restarted between waves."""

import os


from cinefactor.streaming import aggregates, ingest, monitoring, upserts

# Made-up landed files: a resent copy, a repeated line, a late line and malformed lines.
FILES = {
    "incoming/2026-11-03/ratings_000001.dat": ["1::10::4::1793750400", "1::11::3.5::1793750500", "bad line",
                                               "2::10::5::1793750600"],
    "incoming/2026-11-03/ratings_000001_resent.dat": ["1::10::4::1793750400", "1::11::3.5::1793750500",
                                                      "bad line", "2::10::5::1793750600"],
    "incoming/2026-11-04/ratings_000002.dat": ["1::10::4.0::1793750400", "1::10::2::1793836800",
                                               "3::12::1::1000000000", "3::12::1::1000000000\r"],
}


def _frame(spark, names):
    rows = [(name, i + 1, line) for name in names for i, line in enumerate(FILES[name])]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")


def _run(query):
    query.awaitTermination()
    assert query.exception() is None


def test_ingest_and_running_aggregates_across_restarts(spark, scratch):
    landing, out = os.path.join(scratch, "landing"), os.path.join(scratch, "out")
    daily_dir, users_dir = os.path.join(scratch, "daily"), os.path.join(scratch, "users")
    volume_dir, latest_dir = os.path.join(scratch, "volume"), os.path.join(scratch, "latest")
    waves = [["incoming/2026-11-04/ratings_000002.dat"],
             ["incoming/2026-11-03/ratings_000001.dat", "incoming/2026-11-03/ratings_000001_resent.dat"]]
    for wave in waves:
        _frame(spark, wave).repartition("file_name").write.mode("append").parquet(landing)
        _run(ingest.start_rating_ingest(spark, landing, out, available_now=True))
        _run(ingest.start_rating_ingest(spark, landing, out, available_now=True))
        _run(aggregates.start_daily_counts(spark, out, daily_dir, available_now=True))
        _run(aggregates.start_user_running_stats(spark, out, users_dir, available_now=True))
        _run(monitoring.start_landing_volume(spark, landing, volume_dir, available_now=True))
        _run(upserts.start_latest_ratings(spark, landing, latest_dir, available_now=True))

    got = sorted(map(tuple, ingest.ingested_ratings(spark, out).collect()))
    assert got == [(1, 10, 2.0, 1793836800), (1, 10, 4.0, 1793750400), (1, 11, 3.5, 1793750500),
                   (2, 10, 5.0, 1793750600), (3, 12, 1.0, 1000000000)]
    assert ingest.quarantined_lines(spark, out).count() == 3

    users = {r["user_id"]: r for r in aggregates.user_running_stats(spark, users_dir).collect()}
    assert (users[1]["n_ratings"], users[1]["n_movies"], users[1]["last_ts"]) == (3, 2, 1793836800)
    assert users[1]["mean_rating"] == (2 + 4 + 3.5) / 3

    days = {str(r["day"]): (r["n_ratings"], r["n_users"]) for r in aggregates.daily_counts(spark, daily_dir).collect()}
    assert days == {"2026-11-04": (3, 2), "2026-11-05": (1, 1), "2001-09-09": (1, 1)}

    volume = {str(r["landing_day"]): tuple(r)[1:] for r in monitoring.landing_volume(spark, volume_dir).collect()}
    assert volume == {"2026-11-03": (2, 8, 2, 1, 0), "2026-11-04": (1, 4, 1, 0, 1)}

    base = spark.createDataFrame([(1, 10, 5.0, 1793900000), (9, 9, 1.0, 1)],
                                 "user_id bigint, movie_id bigint, rating double, ts bigint")
    latest = {(r["user_id"], r["movie_id"]): r["rating"] for r in
              upserts.current_ratings(spark, latest_dir, base).collect()}
    assert latest == {(1, 10): 5.0, (1, 11): 3.5, (2, 10): 5.0, (3, 12): 1.0, (9, 9): 1.0}


def test_compacted_batches_are_not_read_again(spark, scratch):
    landing, out = os.path.join(scratch, "landing"), os.path.join(scratch, "latest")
    base = spark.createDataFrame([(1, 10, 5.0, 1793800000), (9, 9, 1.0, 1)], "user_id bigint, movie_id bigint, rating double, ts bigint")

    def land(name):
        _frame(spark, [name]).write.mode("append").parquet(landing)
        _run(upserts.start_latest_ratings(spark, landing, out, available_now=True))

    def current():
        rows = upserts.current_ratings(spark, out, base)
        return sorted((r["user_id"], r["movie_id"], r["rating"]) for r in rows.collect()), rows.inputFiles()

    upserts.compact_ratings(spark, out, base)  # nothing landed yet
    assert current() == ([(1, 10, 5.0), (9, 9, 1.0)], [])
    land("incoming/2026-11-03/ratings_000001.dat")
    before, _ = current()
    upserts.compact_ratings(spark, out, base)
    upserts.compact_ratings(spark, out, base)
    after, files = current()
    assert before == after == [(1, 10, 5.0), (1, 11, 3.5), (2, 10, 5.0), (9, 9, 1.0)]
    assert files and all("/base/" in f for f in files)
    land("incoming/2026-11-04/ratings_000002.dat")
    after, files = current()
    assert after == [(1, 10, 2.0), (1, 11, 3.5), (2, 10, 5.0), (3, 12, 1.0), (9, 9, 1.0)]
    assert {f.split("/updates/")[1].split("/")[0] for f in files if "/updates/" in f} == {"batch_id=000000000001"}


def test_requests_are_answered_once_across_restarts(spark, scratch):
    from cinefactor.streaming import serving
    # Made-up catalog, model, history and request log.
    catalog = spark.createDataFrame([(m, f"M{m}", "Drama") for m in (10, 20, 30)],
                                    "movie_id bigint, title string, genres string")
    mv = spark.createDataFrame([(10, [1.0, 0.0]), (20, [0.0, 1.0]), (30, [1.0, 1.0])],
                               "id bigint, features array<float>")
    uv = spark.createDataFrame([(1, [1.0, 2.0]), (2, [3.0, 1.0])], "id bigint, features array<float>")
    ratings = spark.createDataFrame([(1, 30, 4.0, 1)], "user_id bigint, movie_id bigint, rating double, ts bigint")
    landing, out = os.path.join(scratch, "requests"), os.path.join(scratch, "serving")
    schema = "request_id bigint, user_id bigint, k int, requested_at timestamp"
    import datetime as dt
    t0 = dt.datetime(2026, 11, 1)
    waves = [[(1, 1, None, t0), (2, 2, 1, t0)], [(3, 1, 0, t0), (4, 9, 5, t0), (5, 2, None, t0)]]
    for wave in waves:
        spark.createDataFrame(wave, schema).coalesce(1).write.mode("append").parquet(landing)
        for _ in range(2):
            _run(serving.start_serving(spark, landing, out, ratings, catalog, uv, mv, available_now=True,
                                       max_files_per_trigger=1))
    got = sorted((r["request_id"], r["position"], r["movie_id"]) for r in serving.served_requests(spark, out).collect())
    assert got == [(1, 1, 20), (1, 2, 10), (2, 1, 30), (5, 1, 30), (5, 2, 10), (5, 3, 20)]
