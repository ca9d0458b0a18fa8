"""The film catalogue, genre rankings, credit tables and links between people."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkprep.functions.temporal import strip_space
from sparkprep.operators.reshape import pivot_found
from sparkprep.plans.credits import CAST_CATEGORIES, parse_credit_lines, well_formed_credits
from sparkprep.plans.titles import clean_titles, comma_items
from sparkprep.session import new_run_dir, prepare, read_table
from sparkprep.sources.files import write_then_read
from sparkprep.sources.versioned import latest_per_key

MAX_CATEGORIES = 200


def current_ratings(ratings: DataFrame) -> DataFrame:
    """Each title's latest rating; of several, the one with most votes, then the best."""
    columns = ratings.select("title_id", "snapshot_at", "total_votes", "weighted_average_vote")
    latest = latest_per_key(columns, ["title_id"], [F.col("snapshot_at"), F.col("total_votes"), F.col("weighted_average_vote")])
    return latest.select("title_id", F.col("weighted_average_vote").alias("rating"), F.col("total_votes").alias("votes"))


def top_titles(titles: DataFrame, ratings: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` best-rated titles of every genre.

    Each task keeps its own best ``n`` of a genre before the shuffle, so a genre
    that holds most titles is no heavier than another.
    """
    genres = F.array_distinct(comma_items("genre")).alias("genres")
    named = titles.select("title_id", strip_space("title").alias("title"), genres)
    rated = named.join(current_ratings(ratings).where(F.col("rating").isNotNull()), "title_id")
    listed = rated.select(F.explode("genres").alias("genre"), "title_id", "title", "rating", "votes")
    best = Window.partitionBy("genre").orderBy(F.desc("rating"), F.desc_nulls_last("votes"), "title_id")
    ranked = listed.withColumn("place", F.row_number().over(best)).where(F.col("place") <= n)
    return ranked.select("genre", "place", "title_id", "title", "rating", "votes")


def credited_people(credits: DataFrame, titles: DataFrame) -> DataFrame:
    """Distinct people per known title and category, as rows."""
    c = credits.select(F.col("id_title").alias("title_id"), "imdb_name_id", F.lower(strip_space("category")).alias("category"))
    c = c.where(F.col("imdb_name_id").isNotNull() & (F.col("category") != ""))
    known = c.join(titles.select("title_id"), "title_id", "left_semi")
    return known.groupBy("title_id", "category").agg(F.count_distinct("imdb_name_id").alias("n_people"))


def credits_category_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credited people per title, one column for each category that occurs.

    The counts are written before the categories are read from them, so the
    credit lines are parsed once.  More than ``MAX_CATEGORIES`` is an error.
    """
    counts = credited_people(well_formed_credits(spark, data_dir), read_table(spark, data_dir, "titles"))
    counts = write_then_read(counts, new_run_dir(spark, "credited_people"))
    return pivot_found(counts, ["title_id"], "category", "n_people", MAX_CATEGORIES)


# --- catalogue ----------------------------------------------------------------


def _names(role: Column) -> Column:
    """Names of a title's people in one role, in the order of their ids."""
    people = F.array_sort(F.collect_set(F.when(role, F.struct("name_id", "name"))))
    return F.transform(people, lambda p: p["name"])


def build_catalogue(
    spark: SparkSession, titles: DataFrame, lines: DataFrame, people: DataFrame, ratings: DataFrame, root: str
) -> DataFrame:
    """Write the film catalogue and what fits nowhere below ``root``; return the catalogue.

    * ``films``: one row per title with its rating, directors and performers;
    * ``malformed_lines``: credit lines without exactly six fields;
    * ``unknown_credits``: credits whose title or person is not known;
    * ``unknown_ratings``: rating rows of unknown titles.
    """
    records = write_then_read(parse_credit_lines(lines), f"{root}/credit_records")
    records.where(~F.col("well_formed")).select("file_name", "line_no", "line").write.parquet(f"{root}/malformed_lines")

    known_title = titles.select(F.col("title_id").alias("id_title"), F.lit(True).alias("known_title"))
    known_person = people.select(F.col("name_id").alias("imdb_name_id"), strip_space("name").alias("name"))
    credits = records.where("well_formed").select("file_name", "line_no", "id_title", "imdb_name_id", "category")
    matched = credits.join(known_title, "id_title", "left").join(known_person, "imdb_name_id", "left")
    matched = write_then_read(matched, f"{root}/matched_credits")
    fits = F.col("known_title").isNotNull() & F.col("name").isNotNull()
    matched.where(~fits).select(
        "file_name", "line_no", "id_title", "imdb_name_id",
        F.col("known_title").isNull().alias("title_unknown"), F.col("name").isNull().alias("person_unknown"),
    ).write.parquet(f"{root}/unknown_credits")
    ratings.join(titles.select("title_id"), "title_id", "left_anti").write.parquet(f"{root}/unknown_ratings")

    category = F.lower(strip_space("category"))
    roles = matched.where(fits & category.isin("director", *CAST_CATEGORIES)).select(
        F.col("id_title").alias("title_id"), F.col("imdb_name_id").alias("name_id"), "name", (category == "director").alias("directs")
    )
    crews = roles.groupBy("title_id").agg(
        _names(F.col("directs")).alias("directors"), _names(~F.col("directs")).alias("performers")
    )
    nobody = F.array().cast("array<string>")
    films = clean_titles(titles).select("title_id", "title", "year_num")
    films = films.join(current_ratings(ratings), "title_id", "left").join(crews, "title_id", "left")
    films = films.withColumns({c: F.coalesce(c, nobody) for c in ("directors", "performers")})
    return write_then_read(films, f"{root}/films")


def film_catalogue_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """One clean row per film with its rating, directors and performers."""
    prepare(spark)
    tables = [read_table(spark, data_dir, t) for t in ("titles", "credit_lines", "people", "title_ratings")]
    return build_catalogue(spark, *tables, new_run_dir(spark, "film_catalogue"))


# --- links between people -----------------------------------------------------


def separation(spark: SparkSession, credits: DataFrame, root: str) -> DataFrame:
    """Steps of shared titles from the person with most titles to everyone reachable.

    A breadth-first search: each step goes from the people found last to their
    titles and on to people not found before.  People meet through the title,
    so no pairs of people are formed.  Every step is written below ``root``
    and the search ends when a step finds nobody.
    """
    pairs = credits.select(F.col("id_title").alias("title_id"), F.col("imdb_name_id").alias("name_id"))
    pairs = write_then_read(pairs.dropna().distinct(), f"{root}/credited")
    n_titles = pairs.groupBy("name_id").agg(F.count(F.lit(1)).alias("n"))
    start = n_titles.orderBy(F.desc("n"), "name_id").limit(1).select("name_id")
    found, degree = f"{root}/found", 0
    latest = write_then_read(start, f"{found}/degree=0")
    while not latest.isEmpty():
        degree += 1
        titles = pairs.join(latest, "name_id", "left_semi").select("title_id").distinct()
        reached = pairs.join(titles, "title_id", "left_semi").select("name_id").distinct()
        before = spark.read.schema("name_id string").parquet(found)
        latest = write_then_read(reached.join(before, "name_id", "left_anti"), f"{found}/degree={degree}")
    return spark.read.schema("name_id string, degree int").parquet(found)


def people_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many shared films lie between every person and the most credited one."""
    return separation(spark, well_formed_credits(spark, data_dir), new_run_dir(spark, "people_separation"))


def genre_top_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best-rated films of every genre."""
    prepare(spark)
    return top_titles(read_table(spark, data_dir, "titles"), read_table(spark, data_dir, "title_ratings"))


# DuckDB statement of the same job, used by the tests.
GENRE_TOP_TITLES_SQL = r"""
WITH current AS (
  SELECT title_id, weighted_average_vote AS rating, total_votes AS votes FROM title_ratings
  QUALIFY row_number() OVER (PARTITION BY title_id ORDER BY snapshot_at DESC, total_votes DESC NULLS LAST,
    weighted_average_vote DESC NULLS LAST) = 1
), listed AS (
  SELECT DISTINCT trim(g) AS genre, title_id, regexp_replace(title, '^\s+|\s+$', '', 'g') AS title
  FROM titles, unnest(string_split(genre, ',')) u(g) WHERE trim(g) <> ''
)
SELECT genre, CAST(row_number() OVER (PARTITION BY genre ORDER BY rating DESC, votes DESC NULLS LAST, title_id) AS INT) AS place,
  title_id, title, rating, votes
FROM listed JOIN current USING (title_id) WHERE rating IS NOT NULL QUALIFY place <= 10
"""
