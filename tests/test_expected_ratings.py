"""Expected ratings on made-up films: held-out error, odd fields and small inputs."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from sparkprep.plans import expected_ratings

TITLES = (
    "title_id string, year string, genre string, country string, language string, duration int, budget string, avg_vote double, votes long"
)
RATINGS = "title_id string, snapshot_at timestamp_ntz, total_votes long, weighted_average_vote double"


def made_up_films(n, seed=4):
    rng = random.Random(seed)
    genres = ["Drama", "Comedy", "War", "Crime", "Family"]
    return [
        (f"t{i}", rng.choice(["1994", "TV Movie 2003", None]), ", ".join(rng.sample(genres, rng.randint(1, 3))), rng.choice(["USA", "Peru, Chile", None]),
         rng.choice(["English", None]), rng.choice([None, 90, 130]), rng.choice([None, "$ 5"]), rng.random() * 10, 7)
        for i in range(n)
    ]


def predict(spark, films, rated):
    at = dt.datetime(2024, 1, 1)
    snapshots = [(title, at, 1, rating) for title, rating in rated]
    out = expected_ratings.expected_ratings(spark, spark.createDataFrame(films, TITLES), spark.createDataFrame(snapshots, RATINGS))
    rows = out.collect()
    assert len({r.title_id for r in rows}) == len(rows)
    return {r.title_id: r.predicted_rating for r in rows}


def test_a_genre_that_sets_the_rating_is_learned(spark):
    films = made_up_films(1500)
    rating = {f[0]: 9.0 if "War" in f[2] else 3.0 for f in films}
    got = predict(spark, films, [(t, r) for t, r in rating.items() if int(t[1:]) % 10])
    assert sorted(got) == sorted(t for t in rating if int(t[1:]) % 10 == 0)
    assert max(abs(got[t] - rating[t]) for t in got) < 0.5


def test_ratings_that_follow_nothing_are_expected_near_their_mean(spark):
    rng = random.Random(6)
    films = made_up_films(2000)
    rating = {f[0]: rng.uniform(1, 10) for f in films}
    shown = {t: r for t, r in rating.items() if int(t[1:]) % 10}
    got, mean = predict(spark, films, list(shown.items())), sum(shown.values()) / len(shown)
    assert sum(abs(got[t] - rating[t]) for t in got) <= 1.05 * sum(abs(mean - rating[t]) for t in got)


def test_odd_films_get_a_rating_within_the_scale(spark):
    odd = [("empty", *[None] * 8), ("odd", "x", ", ,", "", " ", -5, "", None, None), ("far", "9999", "New", "New", "New", 10**9, "?", None, None)]
    films = made_up_films(300)
    got = predict(spark, films + odd + odd[:1], [(f[0], 10.0 if "War" in f[2] else 1.0) for f in films] + [("odd", None), ("unknown", 2.0)])
    assert sorted(got) == ["empty", "far", "odd"]
    assert all(1 <= r <= 10 for r in got.values())


@pytest.mark.parametrize("rated,want", [([], 5.5), ([("t0", 4.0), ("t1", 5.0)], 4.5)])
def test_few_ratings_give_their_mean(spark, rated, want):
    got = predict(spark, made_up_films(5), rated)
    assert len(got) == 5 - len(rated) and set(got.values()) == {want}


def test_no_titles_give_no_ratings(spark):
    assert predict(spark, [], [("t1", 4.0)]) == {}
