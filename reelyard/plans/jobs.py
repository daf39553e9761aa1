"""Jobs that build the ten tables in the store at `target` from the inputs at `source`."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from reelyard.catalogue.views import get_movie_overview
from reelyard.edits.counters import init_counters
from reelyard.edits.enforced import replay_with_constraints
from reelyard.edits.statements import EDIT_KINDS, consume_unapplied_edits
from reelyard.functions.times import DEFAULT_NOW, resolve_load_time
from reelyard.ingest.titles import MAX_MOVIES, MIN_VOTES, select_top_titles
from reelyard.plans import full_load, loading, rebuild
from reelyard.plans.full_load import AudienceSize
from reelyard.sources.feeds import open_feeds
from reelyard.sources.store import Store, open_tables
from reelyard.synthetic.generator import DEFAULT_SEED, AudienceGenerator


def create_schema(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Create the ten empty tables with column metadata, and return their data dictionary.

    Tables at `source`, the input to a later load, must have all declared columns.
    """
    loading.require_declared_columns(open_tables(spark, source))
    draft = Store(spark, target).draft()
    loading.create_tables(draft)
    return loading.build_data_dictionary(draft.commit())


def reload_tables(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Overwrite the ten tables with the rows that satisfy all constraints, and quarantine the rest."""
    source_tables = open_tables(spark, source)
    draft = Store(spark, target).draft()
    loading.load_with_validation(draft, source_tables)
    return loading.build_load_report(source_tables, draft.commit())


def load_database(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    min_votes: int = MIN_VOTES,
    max_movies: int = MAX_MOVIES,
    users: int = AudienceSize.users,
    friendships: int = AudienceSize.friendships,
    comments: int = AudienceSize.comments,
    ratings: int = AudienceSize.ratings,
    viewings: int = AudienceSize.viewings,
    seed: int = DEFAULT_SEED,
    now: datetime = DEFAULT_NOW,
    strict: bool = False,
) -> DataFrame:
    """Build the catalogue from the feeds, add synthetic audience data, and overwrite all ten tables.

    If any row violates a constraint, nothing is overwritten. Violations appear in the returned
    report, or raise an error if `strict` is set.
    """
    feeds = open_feeds(spark, source)
    new_tables = full_load.build_tables(
        feeds,
        select_top_titles(feeds, min_votes, max_movies),
        AudienceGenerator(spark, seed, now),
        AudienceSize(users, friendships, comments, ratings, viewings),
    )
    return full_load.load_if_valid(Store(spark, target), new_tables, strict)


def replay_change_log(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    now: datetime | None = None,
) -> DataFrame:
    """Replay committed statements in order with constraints enforced, and return each outcome.

    Enforcement requires a valid initial state, so a target without the ten tables is first loaded
    as in `reload_tables`. Later runs are incremental and apply only newly committed statements.
    """
    source_tables = open_tables(spark, source)
    draft = Store(spark, target).draft()
    if not loading.is_loaded(draft):
        loading.load_with_validation(draft, source_tables)
    edits = consume_unapplied_edits(source_tables["change_log"], draft, EDIT_KINDS).rows
    next_ids = init_counters(draft, ["genres", "people", "movies", "movie_comments"])
    result = replay_with_constraints(draft, edits, next_ids, resolve_load_time(now))
    result.write_to(draft)
    draft.commit()
    return result.report


def rebuild_database(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    stage: str | None = None,
    now: datetime | None = None,
) -> DataFrame:
    """Create, load, edit and publish the tables, and return the overview with each movie's status.

    An interrupted run resumes at its first unfinished stage. Pass `stage` to run a single stage:
    schema, load, edit or publish.
    """
    store = Store(spark, target)
    source_tables = open_tables(spark, source)
    if stage is None:
        target_tables = rebuild.rebuild(store, source_tables, resolve_load_time(now))
    else:
        target_tables = rebuild.run_stage(
            store, source_tables, stage, resolve_load_time(now)
        )
    return get_movie_overview(target_tables).join(
        target_tables["movies"].select("movie_id", "status"), "movie_id"
    )
