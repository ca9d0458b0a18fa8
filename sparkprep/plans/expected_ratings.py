"""The rating to expect for films that nobody has rated yet."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkprep.functions.temporal import strip_space
from sparkprep.plans.films import current_ratings
from sparkprep.plans.titles import comma_items
from sparkprep.session import new_run_dir, prepare, read_table
from sparkprep.sources.files import write_then_read

LOWEST, HIGHEST = 1.0, 10.0
#: The most frequent traits get a weight of their own, if so many rated films share them.
MAX_TRAITS = 1000
MIN_FILMS = 20
#: Pull towards the mean rating; keeps rare traits from following chance.
SHRINKAGE = 0.02


def film_traits() -> Column:
    """What is known about a film besides its ratings, as labels; missing fields give none."""
    def labels(prefix: str, items: Column) -> Column:
        present = F.filter(F.coalesce(items, F.array().cast("array<string>")), lambda i: i.isNotNull() & (i != ""))
        return F.transform(present, lambda i: F.concat(F.lit(f"{prefix}="), F.lower(i)))

    year = F.regexp_extract("year", r"(\d{3})\d", 1)
    length = F.when(F.col("duration") > 0, F.least(F.floor(F.col("duration") / 20), F.lit(12)).cast("string"))
    return F.array_distinct(F.concat(
        labels("genre", comma_items("genre")),
        labels("country", comma_items("country")),
        labels("language", comma_items("language")),
        labels("decade", F.array(year)),
        labels("length", F.array(length)),
        labels("budget", F.array(F.when(strip_space("budget") != "", F.lit("known")))),
    ))


def expected_ratings(spark: SparkSession, titles: DataFrame, ratings: DataFrame) -> DataFrame:
    """``title_id, predicted_rating`` for each title without a current rating.

    A linear model over the films' traits, learned from all rated titles by Spark ML;
    only sums over the traits reach the driver, however many films there are.
    Repeated rows of an unrated title give one prediction, their mean.  With no rated
    title at all, the middle of the scale is expected.
    """
    rated = current_ratings(ratings).select("title_id", "rating")
    films = titles.select("title_id", film_traits().alias("traits")).join(rated, "title_id", "left")
    films = write_then_read(films, new_run_dir(spark, "film_traits"))
    known = films.where(F.col("rating").isNotNull() & ~F.isnan("rating"))
    unrated = films.where(F.col("rating").isNull() | F.isnan("rating"))

    traits = known.select(F.explode("traits").alias("trait")).groupBy("trait").count().where(F.col("count") >= MIN_FILMS)
    if traits.isEmpty():
        middle = F.lit((LOWEST + HIGHEST) / 2)
        predicted = F.lit(known.agg(F.coalesce(F.avg("rating"), middle)).first()[0])
    else:
        model = Pipeline(stages=[
            CountVectorizer(inputCol="traits", outputCol="features", vocabSize=MAX_TRAITS, minDF=MIN_FILMS, binary=True),
            LinearRegression(labelCol="rating", predictionCol="predicted", regParam=SHRINKAGE, solver="normal"),
        ]).fit(known)
        unrated, predicted = model.transform(unrated), F.col("predicted")
    return unrated.groupBy("title_id").agg(
        F.greatest(F.lit(LOWEST), F.least(F.lit(HIGHEST), F.avg(predicted))).alias("predicted_rating")
    )


def ratings_predict_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rating to expect for every film that has none."""
    prepare(spark)
    return expected_ratings(spark, read_table(spark, data_dir, "titles"), read_table(spark, data_dir, "title_ratings"))
