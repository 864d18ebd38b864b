import datetime as dt
import random
from collections import Counter, defaultdict

import pyarrow as pa
from pyspark.sql import functions as F

from tessera.operators import ratings as R
from tessera.plans import ratings as plans

T0 = dt.datetime(2026, 1, 1)


def rating_rows(spark, rows):
    return spark.createDataFrame(
        rows, "user_id long, item_id long, rating double, rated_at timestamp, ingested_at timestamp"
    )


def test_latest_ratings_order_and_nulls(spark):
    h = dt.timedelta(hours=1)
    rows = rating_rows(
        spark,
        [
            (1, 10, 3.0, T0, T0), (1, 10, 4.0, T0 + h, T0 + h), (1, 10, 5.0, T0 + h, T0 + 2 * h),
            (1, 10, None, T0 + 3 * h, T0 + 3 * h), (2, 10, 10.0, T0, T0), (2, 11, None, T0, T0),
        ],
    )
    got = {(r.user_id, r.item_id): r.rating for r in R.latest_ratings(rows).collect()}
    assert got == {(1, 10): 5.0, (2, 10): 10.0}


def test_first_deliveries_and_rating_problems(spark):
    h = dt.timedelta(hours=1)
    rows = rating_rows(spark, [(1, 1, 5.5, T0, T0 + h), (1, 1, 4.0, T0, T0 + 2 * h), (2, 1, None, T0, T0)])
    firsts = R.first_deliveries(rows).withColumn("reason", R.rating_problem())
    got = {r.user_id: (r.rating, r.reason) for r in firsts.collect()}
    assert got == {1: (5.5, "rating not a whole star 1-5"), 2: (None, "null rating")}


def test_cooccurring_pairs_match_brute_force_with_heavy_user(spark):
    rng = random.Random(3)
    rows = set()
    for user in range(60):
        for item in rng.sample(range(40), rng.randint(1, 8)):
            rows.add((user, item))
    for item in range(40):  # one heavy rater holding a large share of the rows
        rows.add((999, item))
    latest = spark.createDataFrame(sorted(rows), "user_id long, item_id long")
    by_user = defaultdict(set)
    for u, i in rows:
        by_user[u].add(i)
    want = Counter()
    for items in by_user.values():
        for a in items:
            for b in items:
                if a < b:
                    want[(a, b)] += 1
    want = {k: v for k, v in want.items() if v >= 3}
    for chunk in (1, 3, 256):
        got = {(r.item_a, r.item_b): r.n_users for r in R.cooccurring_pairs(latest, 3, chunk).collect()}
        assert got == want


def test_age_bands(spark):
    df = spark.createDataFrame([(a,) for a in [None, -1, 0, 9, 10, 119, 120, 121, 230]], "age long")
    got = [r[0] for r in df.select(R.age_band(F.col("age"))).collect()]
    assert got == ["unknown", "invalid", "0-9", "0-9", "10-19", "110-119", "120-129", "invalid", "invalid"]


def test_popularity_and_median(spark):
    rows = [(u, 1, float(u % 5 + 1)) for u in range(7)] + [(u, 2, 3.0) for u in range(3)] + [(9, 3, 1.0)]
    latest = spark.createDataFrame(rows, "user_id long, item_id long, rating double")
    top = [(r.rank, r.item_id, r.approx_count) for r in R.popularity_top(latest, 2).orderBy("rank").collect()]
    assert top == [(1, 1, 7), (2, 2, 3)]
    med = {r.item_id: (r.n_ratings, r.approx_median) for r in R.approx_median(latest).collect()}
    values = sorted(float(u % 5 + 1) for u in range(7))
    assert med == {1: (7, values[3]), 2: (3, 3.0), 3: (1, 1.0)}


def test_lower_median_for_even_counts(spark):
    latest = spark.createDataFrame([(u, 1, float(v)) for u, v in enumerate([4, 1, 3, 2])], "user_id long, item_id long, rating double")
    assert R.approx_median(latest).first().approx_median == 2.0


def _write_ratings(spark, folder, rows):
    schema = "user_id long, item_id long, rating double, rated_at timestamp, ingested_at timestamp"
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/ratings.parquet")


def test_user_cohorts(spark, scratch):
    def day(month):
        return dt.datetime(2026, month, 3)

    rows = [(1, 1, 3.0, day(1), day(1)), (1, 2, 3.0, day(3), day(3)), (2, 1, 1.0, day(1), day(1)), (3, 1, None, day(1), day(1)), (3, 1, 9.0, day(2), day(2))]
    _write_ratings(spark, scratch, rows + rows[:1])
    got = {(str(r.cohort_month), r.months_since): (r.n_users, r.n_active, r.retention) for r in plans.rating_user_cohorts(spark, scratch).collect()}
    assert got == {
        ("2026-01-01", 0): (2, 2, 1.0), ("2026-01-01", 1): (2, 0, 0.0), ("2026-01-01", 2): (2, 1, 0.5),
        ("2026-02-01", 0): (1, 1, 1.0), ("2026-02-01", 1): (1, 0, 0.0),
    }


def test_two_deliveries_for_one_day_keep_both(spark, scratch):
    schema = "user_id long, item_id long, rating double, rated_at timestamp, ingested_at timestamp"
    morning, evening = dt.datetime(2026, 1, 5, 8), dt.datetime(2026, 1, 5, 20)
    for n, order in enumerate([(1, 2), (2, 1)]):
        for user in order:
            rows = [(user, 1, 4.0, morning if user == 1 else evening, evening)]
            table = plans.ingest(spark, spark.createDataFrame(rows, schema), f"{scratch}/t{n}", f"{scratch}/q{n}")
        assert sorted(r.user_id for r in table.collect()) == [1, 2]


def test_ingest_does_not_depend_on_how_deliveries_are_cut(spark, scratch):
    # Made-up events: an invalid first copy with a valid later one, an event valid alone, one on another day.
    t = lambda day, hour: dt.datetime(2026, 3, day, hour)
    rows = [
        (1, 1, 9.0, t(1, 1), t(1, 2)), (1, 1, 4.0, t(1, 1), t(1, 3)),
        (2, 1, 5.0, t(2, 1), t(2, 2)), (2, 1, None, t(2, 1), t(2, 1)),
        (3, 1, 3.0, t(2, 5), t(2, 6)),
    ]
    schema = "user_id long, item_id long, rating double, rated_at timestamp, ingested_at timestamp"
    cuts = [[rows], [rows[:1], rows[1:2], rows[2:]], [rows[1:2], rows[:1], rows[2:3], rows[3:]], [[r] for r in rows[::-1]]]
    for n, deliveries in enumerate(cuts):
        for delivery in deliveries:
            table = plans.ingest(spark, spark.createDataFrame(delivery, schema), f"{scratch}/cut{n}", f"{scratch}/aside{n}")
        assert [(r.user_id, r.rating, str(r.rated_day)) for r in table.collect()] == [(3, 3.0, "2026-03-02")]


def test_similar_films_equal_brute_force(spark):
    # Made-up ratings with one heavy rater, a film that everyone rates alike and equal films.
    rng = random.Random(8)
    stars = {(u, i): float(rng.randint(1, 5)) for u in range(60) for i in rng.sample(range(14), 14 if u == 0 else 6)}
    stars |= {(u, 20): stars[u, 3] for u in range(60) if (u, 3) in stars} | {(u, 21): 3.0 for u in range(500, 530)}
    df = spark.createDataFrame([(u, i, r) for (u, i), r in stars.items()], "user_id long, item_id long, rating double")
    by_user, by_film = defaultdict(list), defaultdict(dict)
    for (u, _), r in stars.items():
        by_user[u].append(r)
    for (u, i), r in stars.items():
        by_film[i][u] = r - sum(by_user[u]) / len(by_user[u])
    norm = {i: sum(v * v for v in held.values()) ** 0.5 for i, held in by_film.items()}
    want = {}
    for i in by_film:
        pairs = []
        for j in by_film:
            common = by_film[i].keys() & by_film[j].keys()
            if i != j and len(common) >= 10 and norm[i] * norm[j]:
                value = round(sum(by_film[i][u] * by_film[j][u] for u in common) / (norm[i] * norm[j]), 6)
                if value > 0:
                    pairs.append((-value, j, len(common)))
        want |= {(i, n + 1): (j, -v, c) for n, (v, j, c) in enumerate(sorted(pairs)[:3])}
    for chunk in (256, 4):
        rows = R.similar_films(df, k=3, min_users=10, chunk=chunk).collect()
        assert {(r.item_id, r["rank"]): (r.similar_id, r.similarity, r.n_users) for r in rows} == want


def test_common_raters_are_counted_in_small_parts(monkeypatch):
    rng = random.Random(4)
    films = {i: sorted(rng.sample(range(40), rng.randint(1, 30))) for i in range(12)}
    value = lambda u, i: float(u % 5 - i % 3)
    table = lambda ids: pa.table({
        "item_id": pa.array(ids, pa.int64()), "users": pa.array([films[i] for i in ids], pa.list_(pa.int32())),
        "values": pa.array([[value(u, i) for u in films[i]] for i in ids], pa.list_(pa.float64())),
    })
    for one, other in ((range(12), range(12)), (range(5), range(5, 12))):
        common = {(a, b): set(films[a]) & set(films[b]) for a in one for b in other if a < b}
        want = {(a, b, len(c), sum(value(u, a) * value(u, b) for u in c)) for (a, b), c in common.items() if len(c) >= 5}
        for at_once in (1, 20, 4_000_000):
            monkeypatch.setattr(R, "COUNTED_PAIRS", at_once)
            got = R._common_in_groups(table(list(one)), table(list(other)), one == other, 5).to_pylist()
            assert {tuple(row.values()) for row in got} == want and len(got) == len(want)
