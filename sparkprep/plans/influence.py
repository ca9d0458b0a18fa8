"""How central people are in the network of films that they share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkprep.plans.credits import well_formed_credits
from sparkprep.session import new_run_dir
from sparkprep.sources.files import write_then_read

#: Share of a person's score that comes through films; the rest is dealt out evenly.
THROUGH_FILMS = 0.85


def influence(spark: SparkSession, credits: DataFrame, tolerance: float = 1e-5) -> DataFrame:
    """``name_id, score`` for every credited person; scores add up to 1.

    People split their score among their films, and films split what they get among
    their people.  Scores pass through the film, so no pairs of people are formed.

    Passing scores on until they settle takes about 80 steps.  This walk is
    symmetric, with eigenvalues from 0 to ``THROUGH_FILMS``, so Chebyshev's
    iteration reaches the same scores in about 20.  It ends when no score can be off
    by more than ``tolerance`` of itself.  Each step is written, so a lost executor
    costs no more than one.
    """
    root = new_run_dir(spark, "influence")
    pairs = credits.select(F.col("id_title").alias("film"), F.col("imdb_name_id").alias("name_id")).dropna().distinct()
    pairs = write_then_read(pairs, f"{root}/pairs")
    films = pairs.groupBy("film").agg(F.count(F.lit(1)).alias("n_people"))
    people = pairs.groupBy("name_id").agg(F.count(F.lit(1)).alias("n_films"))
    links = write_then_read(pairs.join(films, "film"), f"{root}/links")
    people = write_then_read(people, f"{root}/people")
    n = people.count()
    if not n:
        return people.select("name_id", F.lit(None).cast("double").alias("score"))

    def passed_on(given: DataFrame) -> DataFrame:
        """What each person gets back of everyone's ``step``."""
        shares = given.select("name_id", (F.col("step") / F.col("n_films")).alias("share"))
        of_film = links.join(shares, "name_id").groupBy("film").agg((F.sum("share") / F.first("n_people")).alias("gift"))
        return links.select("film", "name_id").join(of_film, "film").groupBy("name_id").agg(F.sum("gift").alias("got"))

    # Score, the next step, and what the equation still lacks; scores start as zero.
    middle, reach = 1 - THROUGH_FILMS / 2, THROUGH_FILMS / 2
    base, ratio, turn = (1 - THROUGH_FILMS) / n, middle / reach, reach / middle
    state = people.select("*", F.lit(0.0).alias("score"), F.lit(base / middle).alias("step"), F.lit(base).alias("lack"))
    turns = 0
    while True:
        lack = F.col("lack") - F.col("step") + THROUGH_FILMS * F.col("got")
        moved = state.join(passed_on(state), "name_id").select(
            "name_id", "n_films", (F.col("score") + F.col("step")).alias("score"), "step", lack.alias("lack")
        )
        after = 1 / (2 * ratio - turn)
        step = after * turn * F.col("step") + 2 * after / reach * F.col("lack")
        turns, turn = turns + 1, after
        state = write_then_read(moved.withColumn("step", step), f"{root}/scores-{turns}")
        # A film's worth of error is at most that of the lack, over the share dealt out evenly.
        off, weight = state.agg(F.max(F.abs("lack") / F.col("n_films")), F.max(F.col("n_films") / F.abs("score"))).first()
        if off * weight <= tolerance * (1 - THROUGH_FILMS):
            return state.select("name_id", "score")


def people_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """The influence of every credited person."""
    return influence(spark, well_formed_credits(spark, data_dir))
