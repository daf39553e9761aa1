"""Ingest jobs. Each reads the feeds from `source`; output tables go to the `target` store."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from reelyard.edits.counters import init_counters
from reelyard.functions.times import DEFAULT_NOW
from reelyard.ingest import credits, refresh, titles
from reelyard.ingest.titles import MAX_MOVIES, MIN_VOTES
from reelyard.operators.frames import union_all
from reelyard.operators.lineage import checkpoint
from reelyard.sources.feeds import FEED_FIELDS, open_feeds
from reelyard.sources.store import Store, open_tables

_STAGED_COLUMNS = (
    "feed tconst nconst title_type primary_title start_year runtime_minutes genres num_votes"
    " category primary_name birth_year"
).split()


def stage_feeds(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Stage the used fields of each feed as string columns, and quarantine malformed lines."""
    feeds = open_feeds(spark, source)
    table_names = {feed: feed.replace(".", "_") for feed in FEED_FIELDS}
    draft = Store(spark, target).draft()
    staged = {name: feeds.rows(feed) for feed, name in table_names.items()}
    draft.replace_all({**staged, "rejected_feed_lines": feeds.malformed()})
    committed = draft.commit()
    staged_rows = union_all(
        committed[name].withColumn("feed", lit(feed))
        for feed, name in table_names.items()
    )
    return staged_rows.select(*_STAGED_COLUMNS)


def ingest_movies(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    min_votes: int = MIN_VOTES,
    max_movies: int = MAX_MOVIES,
) -> DataFrame:
    """Write the most-voted feature films in the feeds to `ranked_movies`, numbered by rank."""
    top_titles = titles.select_top_titles(
        open_feeds(spark, source), min_votes, max_movies
    )
    columns = ("movie_id", "imdb_id", "title", "release_year", "runtime_min", "votes")
    return Store(spark, target).put("ranked_movies", top_titles.rows.select(*columns))


def ingest_movie_genres(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    min_votes: int = MIN_VOTES,
    max_movies: int = MAX_MOVIES,
) -> DataFrame:
    """Write the selected movies' `genres` and `movie_genres`; return the links with genre names."""
    top_titles = titles.select_top_titles(
        open_feeds(spark, source), min_votes, max_movies
    )
    genres, links = titles.build_genre_tables(top_titles.rows)
    draft = Store(spark, target).draft()
    draft.replace_all({"genres": genres, "movie_genres": links})
    committed = draft.commit()
    links_with_names = committed["movie_genres"].join(committed["genres"], "genre_id")
    return links_with_names.selectExpr("movie_id", "genre_id", "name AS genre_name")


def ingest_people(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    min_votes: int = MIN_VOTES,
    max_movies: int = MAX_MOVIES,
) -> DataFrame:
    """Clean, assign ids to and write the `people` credited on the selected movies."""
    feeds = open_feeds(spark, source)
    distinct_credits = credits.get_distinct_credits(
        feeds, titles.select_top_titles(feeds, min_votes, max_movies)
    )
    return Store(spark, target).put(
        "people", credits.build_people(feeds, distinct_credits)
    )


def ingest_movie_cast(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    min_votes: int = MIN_VOTES,
    max_movies: int = MAX_MOVIES,
) -> DataFrame:
    """Deduplicate the raw credits and write them to `movie_cast` using the newly assigned ids."""
    feeds = open_feeds(spark, source)
    _, cast = credits.build_people_tables(
        feeds, titles.select_top_titles(feeds, min_votes, max_movies)
    )
    return Store(spark, target).put("movie_cast", cast)


def ingest_drop_reasons(
    spark: SparkSession,
    source: str,
    min_votes: int = MIN_VOTES,
    max_movies: int = MAX_MOVIES,
) -> DataFrame:
    """Report whether each title feed line was kept, or why it was dropped."""
    return titles.drop_reasons(open_feeds(spark, source), min_votes, max_movies)


def ingest_credit_drop_reasons(
    spark: SparkSession,
    source: str,
    min_votes: int = MIN_VOTES,
    max_movies: int = MAX_MOVIES,
) -> DataFrame:
    """Report whether each credit feed line was kept as a cast link, or why it was dropped."""
    feeds = open_feeds(spark, source)
    return credits.get_drop_reasons(
        feeds, titles.select_top_titles(feeds, min_votes, max_movies)
    )


def refresh_movies_from_feeds(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    min_votes: int = MIN_VOTES,
    max_movies: int = MAX_MOVIES,
    now: datetime = DEFAULT_NOW,
) -> DataFrame:
    """Upsert newer feeds into the stored movies, preserving their ids, and report the changes."""
    top_titles = titles.select_top_titles(
        open_feeds(spark, source), min_votes, max_movies
    )
    draft = Store(spark, target).draft(seed=open_tables(spark, source))
    next_id = init_counters(draft, ["movies"])["movies"]
    merged = checkpoint(titles.merge_titles(draft["movies"], top_titles, next_id, now))
    draft.replace("movies", merged)
    draft.commit()
    return merged


def refresh_catalogue(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    min_votes: int = MIN_VOTES,
    max_movies: int = MAX_MOVIES,
    now: datetime = DEFAULT_NOW,
) -> DataFrame:
    """Merge newer feeds into all five catalogue tables and return the outcome for each link."""
    feeds = open_feeds(spark, source)
    top_titles = titles.select_top_titles(feeds, min_votes, max_movies)
    draft = Store(spark, target).draft(seed=open_tables(spark, source))
    outcomes = refresh.refresh_catalogue(draft, feeds, top_titles, now)
    draft.commit()
    return outcomes
