"""Similar films against brute force, and revenue estimates against refitting without each film."""

import math
from collections import Counter, defaultdict
from itertools import combinations
from statistics import median

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import film_model as M
from compare import assert_same, expected_rows, rows_of
from conftest import data_dir
from reelsmith.plans import audience, revenue, tables
from reelsmith.session import staged

MOVIES = ("kaggle_id long, revenue double, budget double, runtime double, vote_count long, popularity double, vote_average double, "
          "release_date date")


def brute_force(likes):
    users, likers, common = defaultdict(set), defaultdict(set), Counter()
    for user, film in likes:
        users[user].add(film)
        likers[film].add(user)
    for films in users.values():
        common.update(combinations(sorted(films), 2))
    near = defaultdict(list)
    for (a, b), n in common.items():
        share = n / len(likers[a] | likers[b])
        near[a].append((-share, b, n))
        near[b].append((-share, a, n))
    return [{"kaggle_id": film, "rank": rank, "similar_id": other, "common_users": n, "similarity": -share}
            for film, rows in near.items() for rank, (share, other, n) in enumerate(sorted(rows)[:10], 1)]


def test_similar_films(spark, odd, monkeypatch):
    monkeypatch.setattr(audience, "SHELF", 7)  # most users have several shelves
    newest = {}
    for r in M.load(odd, "film_ratings") + M.load(odd, "rating_arrivals"):
        if r["userId"] is not None and r["rating"] is not None:
            key = r["userId"], r["movieId"]
            newest[key] = max(newest.get(key, (-1, 0)), (r["timestamp"], r["rating"]))
    films = {row["kaggle_id"] for row in M.movies(odd)} - {None}
    df = tables.similar_films(spark, odd)
    want = brute_force([key for key, (_, rating) in newest.items() if rating >= 4 and key[1] in films])
    assert len(want) > 100
    assert_same(rows_of(df), expected_rows(want, df.columns), "similar_films")


def test_pairs_are_counted_alike_for_all_kinds_of_users():
    """Users who like few, many and most films of two shelves are counted in different ways."""
    draw = np.random.default_rng(0)
    liked = draw.random((60, 2, 400)) < np.repeat([0.005, 0.05, 0.6], 20)[:, None, None]
    sides = [pa.array([np.flatnonzero(row).astype(np.int16) for row in liked[:, side]], pa.list_(pa.int16())) for side in (0, 1)]
    common = np.zeros((400, 400), np.int32)
    audience.count_pairs(common, *sides)
    assert (common == liked[:, 0].T.astype(int) @ liked[:, 1].astype(int)).all()
    ids, likers = np.arange(400) * 3, np.full(400, 60)
    found = [tuple(row.values()) for batch in audience.nearest(common, (ids, likers), (ids + 1, likers), 10) for row in batch.to_pylist()]
    want = [(ids[a], ids[b] + 1, common[a, b], common[a, b] / (120 - common[a, b]))
            for a in range(400) for b in sorted(range(400), key=lambda b: (-common[a, b], b))[:10]]
    assert found == want


def test_similar_films_never_shuffle_single_pairs(spark, monkeypatch):
    """Three users who like all of 300 films make 134,550 pairs; only the nearest ten of each film leave a task."""
    written = {}

    def counted(df, name):
        table = staged(df, name)
        written[name] = table.count()
        return table

    monkeypatch.setattr(audience, "staged", counted)
    ratings = spark.range(900).selectExpr("id % 3 AS userId", "id DIV 3 AS movieId", "5D AS rating")
    rows = audience.similar_films(ratings, ratings.selectExpr("movieId AS kaggle_id")).collect()
    assert len(rows) == 3000 and max(written.values()) <= 3000
    assert {(r.similar_id, r.rank) for r in rows if r.kaggle_id == 299} == {(i, i + 1) for i in range(10)}


def test_estimates_beat_the_median(spark):
    folder = data_dir("sf0.1")
    movies = tables.movies(spark, folder).checkpoint()
    rows = revenue.revenue_estimates(movies).collect()
    assert len({r.kaggle_id for r in rows}) == len(rows) and all(r.estimated_revenue > 0 for r in rows)
    budgets = {r.kaggle_id for r in movies.where("budget > 0").select("kaggle_id").collect()}
    known = [r for r in rows if r.revenue and r.kaggle_id in budgets]
    assert len(known) >= 200
    middle = math.log(median(r.revenue for r in known))
    error = np.mean([abs(math.log(r.estimated_revenue) - math.log(r.revenue)) for r in known])
    assert error <= 0.85 * np.mean([abs(middle - math.log(r.revenue)) for r in known])


def test_an_estimate_ignores_the_films_own_revenue(spark):
    draw = np.random.default_rng(0)
    films = [(i, float(draw.lognormal(17, 1)), float(draw.lognormal(16, 1)), 100.0, i, 2.0, 6.0, None) for i in range(30)]
    other = [(0, 1e3, *films[0][2:]), *films[1:]]
    first, second = ({r.kaggle_id: r.estimated_revenue for r in revenue.revenue_estimates(spark.createDataFrame(rows, MOVIES)).collect()}
                     for rows in (films, other))
    assert first[0] == pytest.approx(second[0], rel=1e-6) and first[1] != pytest.approx(second[1], rel=1e-6)


def test_few_films_with_known_revenue(spark):
    def estimates(*revenues):
        rows = spark.createDataFrame([(i, value, None, None, None, None, None, None) for i, value in enumerate(revenues)], MOVIES)
        rows = rows.union(rows).union(rows.select(F.lit(None), *rows.columns[1:]))
        return [r.estimated_revenue for r in revenue.revenue_estimates(rows).orderBy("kaggle_id").collect()]

    assert estimates() == [] and estimates(None, 0.0) == [None, None]
    assert estimates(100.0, None) == [None, pytest.approx(100)]
    assert estimates(100.0, 400.0, None) == [pytest.approx(400), pytest.approx(100), pytest.approx(200)]
