import datetime as dt
import glob
import os


from tessera.streaming import jobs

T0 = dt.datetime(2026, 1, 1)
SCHEMA = "user_id long, item_id long, rating double, rated_at timestamp, ingested_at timestamp"


def write_chunk(spark, folder, rows):
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(folder)


def test_dedupe_survives_restart_and_catches_late_copies(spark, scratch):
    h = dt.timedelta(hours=1)
    source = os.path.join(scratch, "src")
    # Made-up rating deliveries; event (1, 1, T0) is delivered three times,
    # the last copy days later, and twice inside one chunk.
    first = [(1, 1, 4.0, T0, T0 + h), (1, 1, 3.0, T0, T0 + 2 * h), (2, 1, 5.0, T0, T0 + h)]
    second = [(1, 1, 2.0, T0, T0 + 72 * h), (3, 2, None, T0, T0 + 73 * h)]
    write_chunk(spark, f"{source}/chunk0000", first)

    def stream():
        return spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).parquet(f"{source}/chunk*")

    table, checkpoint = os.path.join(scratch, "table"), os.path.join(scratch, "ckpt")
    jobs.dedupe_ratings(spark, stream(), table, checkpoint)
    write_chunk(spark, f"{source}/chunk0001", second)
    result = jobs.dedupe_ratings(spark, stream(), table, checkpoint)
    got = sorted((r.user_id, r.item_id, r.rating, r.ingested_at) for r in result.collect())
    assert got == [(1, 1, 4.0, T0 + h), (2, 1, 5.0, T0 + h), (3, 2, None, T0 + 73 * h)]
    again = jobs.dedupe_ratings(spark, stream(), table, checkpoint)
    assert again.count() == 3


def test_window_counts_leave_out_late_rows(spark, scratch):
    h = dt.timedelta(hours=1)
    source = os.path.join(scratch, "src")
    rows = [
        (1, 1, 4.0, T0, T0 + h), (5, 3, 1.0, T0 + 999 * h, T0 + h),  # dated in the future
        (2, 1, None, T0 + 0.5 * h, T0 + h), (3, 1, 2.0, T0, T0 + 25 * h),
        (1, 2, 5.0, T0 + 2 * h, T0 + 3 * h),
    ]
    write_chunk(spark, f"{source}/chunk0000", rows[:2])
    write_chunk(spark, f"{source}/chunk0001", rows[2:])
    stream = spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).parquet(f"{source}/chunk*")
    result = jobs.rating_window_counts(spark, stream, os.path.join(scratch, "t"), os.path.join(scratch, "c"))
    got = sorted((r.item_id, r.window_start, r.n_ratings, r.sum_rating) for r in result.collect())
    assert got == [(1, T0, 2, 4.0), (2, T0 + 2 * h, 1, 5.0), (3, T0 + 999 * h, 1, 1.0)]


def test_windows_are_appended_once_when_final(spark, scratch):
    h = dt.timedelta(hours=1)
    chunks = [
        [(1, 1, 4.0, T0, T0 + h), (9, 3, 1.0, T0 + 999 * h, T0 + h)],  # one dated in the future
        [(2, 1, 3.0, T0, T0 + 24 * h), (3, 2, 5.0, T0 + 20 * h, T0 + 24 * h)],
        [(4, 4, 2.0, T0 + 29 * h, T0 + 30 * h)],
        [(5, 4, 2.0, T0 + 30 * h, T0 + 31 * h)],
    ]
    for per_trigger in (1, 4):
        base = os.path.join(scratch, f"by{per_trigger}")
        for i, rows in enumerate(chunks):
            write_chunk(spark, f"{base}/src/chunk{i:04d}", rows)
        stream = spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", per_trigger).parquet(f"{base}/src/chunk*")
        jobs.rating_window_counts(spark, stream, f"{base}/t", f"{base}/c")
        final = jobs.final_rating_windows(spark, f"{base}/t").collect()
        assert [(r.item_id, r.window_start, r.n_ratings, r.sum_rating) for r in final] == [(1, T0, 2, 7.0)]


def test_frequent_pairs_count_across_batches(spark, scratch):
    source = os.path.join(scratch, "src")
    schema = "basket_id long, placed_at timestamp, items string"
    batches = [[(1, T0, "a b c"), (2, T0, "b a")], [(3, T0, " a  b "), (4, T0, None), (5, T0, "c c a")]]
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{source}/chunk{i:04d}")
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{source}/chunk*")
    result = jobs.frequent_pairs(spark, stream, os.path.join(scratch, "t"), os.path.join(scratch, "c"), min_count=2)
    assert sorted((r.item_a, r.item_b, r.n_baskets) for r in result.collect()) == [("a", "b", 3), ("a", "c", 2)]


def test_clean_articles_once_per_crawl_across_restarts(spark, scratch):
    h = dt.timedelta(hours=1)
    schema = "newsid string, site string, url string, title string, text string, category string, crawled_at timestamp, ingested_at timestamp"
    source = os.path.join(scratch, "src")
    # Made-up crawl rows: crawl a1 arrives twice in one chunk and once more
    # two days later after a restart.
    first = [
        ("a", "s", "u", "t", "<p>x</p>", None, T0, T0 + 2 * h),
        ("a", "s", "u", "t", "<p>x</p>", None, T0, T0 + h),
        ("b", "s", "u", "t", None, "1", T0, T0 + h),
    ]
    second = [("a", "s", "u", "t", "<p>x</p>", None, T0, T0 + 48 * h), ("a", "s", "u", "t2", "<b>y", None, T0 + h, T0 + 49 * h)]
    spark.createDataFrame(first, schema).coalesce(1).write.parquet(f"{source}/chunk0000")

    def stream():
        return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{source}/chunk*")

    table, checkpoint = os.path.join(scratch, "t"), os.path.join(scratch, "c")
    jobs.clean_articles(spark, stream(), table, checkpoint)
    spark.createDataFrame(second, schema).coalesce(1).write.parquet(f"{source}/chunk0001")
    result = jobs.clean_articles(spark, stream(), table, checkpoint)
    got = sorted((r.newsid, r.crawled_at, r.ingested_at, r.clean_text) for r in result.collect())
    assert got == [("a", T0, T0 + h, "x"), ("a", T0 + h, T0 + 49 * h, "y"), ("b", T0, T0 + h, None)]


def test_each_day_of_a_batch_is_written_to_one_file(spark, scratch):
    day = dt.timedelta(days=1)
    rows = [(user, 1, 4.0, T0 + n * day, T0 + 9 * day) for user in range(40) for n in range(3)]
    write_chunk(spark, f"{scratch}/src/chunk0000", rows)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        stream = spark.readStream.schema(SCHEMA).parquet(f"{scratch}/src/chunk*")
        assert jobs.dedupe_ratings(spark, stream, f"{scratch}/t", f"{scratch}/c").count() == len(rows)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(glob.glob(f"{scratch}/t/batch=*/_day=*/*.parquet")) == 3


def test_frequent_pairs_keep_no_state_and_survive_a_restart(spark, scratch):
    schema = "basket_id long, placed_at timestamp, items string"
    for i, items in enumerate(["b a c", "a b"]):
        spark.createDataFrame([(i, T0, items)], schema).coalesce(1).write.parquet(f"{scratch}/src/chunk{i:04d}")
        stream = spark.readStream.schema(schema).parquet(f"{scratch}/src/chunk*")
        result = jobs.frequent_pairs(spark, stream, f"{scratch}/t", f"{scratch}/c", min_count=1)
    assert sorted((r.item_a, r.item_b, r.n_baskets) for r in result.collect()) == [("a", "b", 2), ("a", "c", 1), ("b", "c", 1)]
    assert not os.path.exists(f"{scratch}/c/state")
