"""Jobs over films, people, rating snapshots and stations.

Mostly projections (casts, derived columns, parsing), plus a per-genre
count, ordered top-k previews, a keyed left join, catalog table round
trips, and a merge of rating snapshots into a current-ratings table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkprep.functions.temporal import (
    parse_day,
    parse_month_label,
    strip_space,
    whole_years_between,
)
from sparkprep.session import new_run_dir, prepare, read_table
from sparkprep.sources import catalog, versioned
from sparkprep.sources.files import write_then_read


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, data_dir, name)


def comma_items(c) -> F.Column:
    """Items of a comma-separated list, trimmed, empty ones dropped."""
    col = F.col(c) if isinstance(c, str) else c
    items = F.transform(F.split(col, ","), lambda x: F.regexp_replace(x, r"^\s+|\s+$", ""))
    return F.filter(items, lambda x: x != F.lit(""))


# --- projections --------------------------------------------------------------


def title_label_concat(spark: SparkSession, data_dir: str) -> DataFrame:
    """'title: <title> (<year>)', null when title or year is null."""
    t = _t(spark, data_dir, "titles")
    return t.select("title_id", F.concat(F.lit("title: "), "title", F.lit(" ("), "year", F.lit(")")).alias("label"))


def scale_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minutes to hours, votes per hundred, vote on a 0-1 scale."""
    t = _t(spark, data_dir, "titles")
    return t.select(
        "title_id",
        (F.col("duration") / 60).alias("hours"),
        (F.col("votes") * 100).cast("bigint").alias("votes_x100"),
        (F.col("avg_vote") / 10).alias("vote_share"),
    )


def duration_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten-minute marks 10, 20, ... up to each title's duration."""
    t = _t(spark, data_dir, "titles").where(F.col("duration").isNotNull())
    top = (F.floor(F.col("duration") / 10) * 10).cast("int")
    marks = F.when(F.col("duration") >= 10, F.sequence(F.lit(10), top, F.lit(10))).otherwise(
        F.array().cast("array<int>")
    )
    return t.select("title_id", marks.alias("marks"))


def genres_explode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles and mean vote per genre, splitting the genre lists."""
    t = _t(spark, data_dir, "titles")
    pairs = t.select("title_id", "avg_vote", F.explode(F.array_distinct(comma_items("genre"))).alias("genre"))
    return pairs.groupBy("genre").agg(F.count(F.lit(1)).alias("n_titles"), F.avg("avg_vote").alias("avg_vote"))


def clean_titles(titles: DataFrame) -> DataFrame:
    """Typed, cleaned title fields: year, publication date, budget."""
    year_digits = F.regexp_extract("year", r"(\d{4})$", 1)
    budget = F.col("budget")
    usd = F.regexp_extract(budget, r"^\$ (\d+)$", 1)
    eur = F.regexp_extract(budget, r"^EUR (\d+)$", 1)
    currency = F.when(usd != "", F.lit("USD")).when(eur != "", F.lit("EUR"))
    amount = F.when(usd != "", usd).when(eur != "", eur).cast("bigint")
    return titles.select(
        "title_id",
        strip_space("title").alias("title"),
        F.when(year_digits != "", year_digits.cast("int")).alias("year_num"),
        parse_day("date_published").alias("published"),
        currency.alias("budget_currency"),
        amount.alias("budget_amount"),
    )


def titles_clean_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean titles, written once as Parquet and read back."""
    out = clean_titles(_t(spark, data_dir, "titles"))
    return write_then_read(out, new_run_dir(spark, "titles_clean"), "parquet")


def titles_derive_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """All title columns plus a clean title, a genre count and vote points."""
    t = _t(spark, data_dir, "titles")
    return t.withColumns(
        {
            "title_clean": strip_space("title"),
            "n_genres": F.coalesce(F.size(comma_items("genre")), F.lit(0)).cast("int"),
            "vote_points": F.col("avg_vote") * F.col("votes"),
        }
    )


def titles_limit_rows(spark: SparkSession, data_dir: str, n: int = 1000) -> DataFrame:
    """The first ``n`` titles by id (a top-k: each task keeps only its best n)."""
    return _t(spark, data_dir, "titles").orderBy("title_id").limit(n)


def titles_head_rows(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """Preview of the first ``n`` titles by id, flagging the lowest id."""
    head = _t(spark, data_dir, "titles").select("title_id", "title", "year").orderBy("title_id").limit(n)
    return head.withColumn("is_first", F.row_number().over(Window.orderBy("title_id")) == 1)


def ratings_cast_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Votes as text, averages truncated toward zero, snapshot date."""
    r = _t(spark, data_dir, "title_ratings")
    return r.select(
        "title_id",
        F.col("total_votes").cast("string").alias("total_votes_text"),
        F.col("weighted_average_vote").cast("int").alias("weighted_int"),
        F.col("median_vote").cast("int").alias("median_int"),
        F.to_date("snapshot_at").alias("snapshot_date"),
    )


def titles_ratings_left_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every title with each of its rating snapshots (nulls when unrated)."""
    t = _t(spark, data_dir, "titles").select("title_id", "title", "avg_vote", "votes")
    r = _t(spark, data_dir, "title_ratings").select("title_id", "snapshot_at", "total_votes", "weighted_average_vote")
    return t.join(r, "title_id", "left")


# --- people -------------------------------------------------------------------


def birth_dates(people: DataFrame) -> DataFrame:
    """Mixed-format birth dates as dates with a precision tag."""
    b = F.col("birth_date")
    day = parse_day(b)
    month = parse_month_label(b)
    year = F.when(b.rlike(r"^\d{4}$"), F.try_to_date(b, "yyyy"))
    birth = F.coalesce(day, month, year)
    precision = F.when(day.isNotNull(), "day").when(month.isNotNull(), "month").when(year.isNotNull(), "year")
    death = parse_day("death_date")
    return people.select(
        "name_id",
        birth.alias("birth"),
        precision.alias("precision"),
        F.when(birth.isNotNull() & death.isNotNull(), whole_years_between(birth, death)).alias("age_at_death"),
    )


def people_birth_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse people's birth dates, tagging their precision."""
    return birth_dates(_t(spark, data_dir, "people"))


def sanitize_identifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """People's names made safe as identifiers."""
    p = _t(spark, data_dir, "people")
    return p.select("name_id", catalog.sanitize_identifier("name").alias("safe_name"))


def named_table_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save people under a run-time name and count them per birth place through it."""
    people = _t(spark, data_dir, "people")
    name = f"{catalog.session_user_safe(spark)}_people"
    catalog.drop_table(spark, name)
    catalog.save_table(people, name)
    return catalog.query_table(
        spark,
        "SELECT birth_place, count(*) AS n_people FROM IDENTIFIER(:t) GROUP BY birth_place",
        name,
    )


def session_user_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Table and checkpoint names for the event ingestion, from the session user."""
    lines = _t(spark, data_dir, "event_lines")
    safe = F.regexp_replace(F.current_user(), catalog.IDENT_PATTERN, "_")
    one = lines.agg(F.count(F.lit(1)).alias("n_lines"))
    return one.select(
        F.current_user().alias("user_name"),
        F.concat(safe, F.lit("_etl_quickstart")).alias("table_name"),
        F.concat(F.lit("/tmp/"), safe, F.lit("/_checkpoint/etl_quickstart")).alias("checkpoint_path"),
    )


def drop_and_recreate_table(spark: SparkSession, data_dir: str, min_docks: int = 20) -> DataFrame:
    """Create, drop (twice), and recreate a stations table; read it back."""
    stations = _t(spark, data_dir, "stations")
    name = f"{catalog.session_user_safe(spark)}_stations"
    catalog.drop_table(spark, name)
    catalog.save_table(stations, name)
    catalog.drop_table(spark, name)
    catalog.drop_table(spark, name)
    catalog.save_table(stations.where(F.col("dockcount") >= min_docks), name)
    return spark.table(name)


RAW_TABLES = [
    "credit_lines", "titles", "people", "title_ratings", "event_lines",
    "client_readings", "time_samples", "stations", "dataset_manifest",
]


def table_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count of every raw table, as one table."""
    prepare(spark)
    parts = [
        read_table(spark, data_dir, n).agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(n).alias("table_name"), "n_rows"
        )
        for n in RAW_TABLES
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# --- merge of rating snapshots ---------------------------------------------------

SNAPSHOT_WAVES = [dt.datetime(2024, 2, 1), dt.datetime(2024, 3, 1)]


def waves(df: DataFrame, column: str, cuts: list[dt.datetime]) -> list[DataFrame]:
    """Split rows into consecutive batches at the given cut points."""
    bounds = [None, *cuts, None]
    out = []
    for lo, hi in zip(bounds[:-1], bounds[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col(column) >= F.lit(lo))
        if hi is not None:
            cond = cond & (F.col(column) < F.lit(hi))
        out.append(df.where(cond))
    return out


def latest_rating_order(df: DataFrame) -> list:
    """Later snapshot wins; then more votes (null lowest)."""
    return [F.col("snapshot_at"), F.col("total_votes")]


def ratings_latest_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge rating snapshots batch by batch into a current-ratings table."""
    ratings = _t(spark, data_dir, "title_ratings").select(
        "title_id", F.col("snapshot_at").cast("timestamp_ntz").alias("snapshot_at"),
        "total_votes", "weighted_average_vote", "mean_vote", "median_vote",
    )
    root = new_run_dir(spark, "current_ratings")
    for batch in waves(ratings, "snapshot_at", SNAPSHOT_WAVES):
        versioned.merge_latest(spark, root, batch, ["title_id"], latest_rating_order(batch))
    return versioned.read_current(spark, root, ratings.schema)


# DuckDB statements of the same jobs, used by the tests.
TITLE_LABEL_CONCAT_SQL = "SELECT title_id, 'title: ' || title || ' (' || year || ')' AS label FROM titles"
SCALE_NUMERIC_SQL = (
    "SELECT title_id, duration / 60 AS hours, CAST(votes * 100 AS BIGINT) AS votes_x100, avg_vote / 10 AS vote_share FROM titles"
)
GENRES_EXPLODE_SQL = r"""
SELECT genre, count(*) AS n_titles, avg(avg_vote) AS avg_vote FROM (
  SELECT DISTINCT title_id, avg_vote, trim(g) AS genre FROM titles, unnest(string_split(genre, ',')) u(g)
) WHERE genre <> '' GROUP BY genre
"""
TITLES_LIMIT_ROWS_SQL = "SELECT * FROM titles ORDER BY title_id LIMIT 1000"
TITLES_HEAD_ROWS_SQL = (
    "SELECT title_id, title, year, row_number() OVER (ORDER BY title_id) = 1 AS is_first "
    "FROM (SELECT * FROM titles ORDER BY title_id LIMIT 20)"
)
RATINGS_CAST_COLUMNS_SQL = (
    "SELECT title_id, CAST(total_votes AS VARCHAR) AS total_votes_text, CAST(trunc(weighted_average_vote) AS INT) AS weighted_int, "
    "CAST(trunc(median_vote) AS INT) AS median_int, CAST(snapshot_at AS DATE) AS snapshot_date FROM title_ratings"
)
TITLES_RATINGS_LEFT_JOIN_SQL = (
    "SELECT t.title_id, t.title, t.avg_vote, t.votes, r.snapshot_at, r.total_votes, r.weighted_average_vote "
    "FROM titles t LEFT JOIN title_ratings r ON t.title_id = r.title_id"
)
SANITIZE_IDENTIFIER_SQL = "SELECT name_id, regexp_replace(name, '[^A-Za-z0-9]', '_', 'g') AS safe_name FROM people"
NAMED_TABLE_QUERY_SQL = "SELECT birth_place, count(*) AS n_people FROM people GROUP BY birth_place"
DROP_AND_RECREATE_TABLE_SQL = "SELECT * FROM stations WHERE dockcount >= 20"
TABLE_ROW_COUNT_SQL = " UNION ALL ".join(f"SELECT '{n}' AS table_name, count(*) AS n_rows FROM {n}" for n in RAW_TABLES)
RATINGS_LATEST_UPSERT_SQL = """
SELECT title_id, snapshot_at, total_votes, weighted_average_vote, mean_vote, median_vote FROM (
  SELECT *, row_number() OVER (PARTITION BY title_id ORDER BY snapshot_at DESC, total_votes DESC NULLS LAST,
     weighted_average_vote DESC NULLS LAST, mean_vote DESC NULLS LAST, median_vote DESC NULLS LAST) AS rn
  FROM title_ratings) WHERE rn = 1
"""
DURATION_SEQUENCE_SQL = (
    "SELECT title_id, CASE WHEN duration >= 10 THEN CAST(range(10, (duration // 10) * 10 + 1, 10) AS INT[]) "
    "ELSE CAST([] AS INT[]) END AS marks FROM titles WHERE duration IS NOT NULL"
)
