"""Tests that token-indexed URL matching agrees with evaluating every rule against every URL."""

from pyspark.sql.functions import explode, lit

from reelyard.llm import jobs
from reelyard.llm.sql import URL_VERDICTS_SQL
from reelyard.llm.url_rules import RULE_SCHEMA, index_rules, apply_url_rules
from reelyard.operators.frames import literal_frame
from tests.llm.corpus import add_conflicting_columns, write
from tests.support import assert_matches_sql


def _pages(spark, rows):
    return add_conflicting_columns(
        literal_frame(spark, rows, "page_id bigint, url string")
    )


def test_edge_case_urls_match_reference_sql(spark, tmp_path):
    urls = [
        None,
        "",
        "example.com/en/",
        "://",
        "HTTP://WWW.Example.COM/en/x?y#z",
        "http://www.example.com/EN/",
        "http://notexample.com/en/",
        "http://example.com",
        "http://example.com:80/en/",
        "http://a.org/b.net/es/",
        "http://a.org?u=http://b.net/es/",
        "http://É.net/fr/\n",
        "x://net/es/" + "a/" * 50_000,
        "http://" + "a." * 50_000 + "com/",
    ]
    rows = [*enumerate(urls), (4, urls[4]), (None, urls[4])]
    source = write(tmp_path, pages=_pages(spark, rows))
    assert_matches_sql(jobs.url_verdicts(spark, source), tmp_path, URL_VERDICTS_SQL)


def test_handles_wildcards_special_characters_ties_and_rules_without_complete_token(
    spark,
):
    rules = [
        ("ads*.test", "/", "block"),
        ("*", "/*.exe", "block"),
        ("a.test", "/c++(", "allow"),
        ("Tie.test", None, "allow"),
        ("tie.test", "", "block"),
        ("b.test", "art", "allow"),
        (None, "/", "block"),
    ]
    expected = {
        "http://x.ads77.test/": ("ads*.test/", "block"),
        "http://ads.org/x.test/": (None, "review"),
        "http://any.org/setup.exe": ("*/*.exe", "block"),
        "http://a.test/c++(1)": ("a.test/c++(", "allow"),
        "http://tie.test": ("tie.test", "block"),
        "http://tie.testing/": (None, "review"),
        "http://b.test/articles": ("b.test/art", "allow"),
    }
    pages_df = _pages(spark, enumerate(expected))
    verdicts_df = apply_url_rules(
        pages_df, literal_frame(spark, rules * 2, RULE_SCHEMA), default="review"
    )
    assert [row[3:] for row in sorted(verdicts_df.collect())] == list(expected.values())


def test_rule_is_indexed_by_rarest_complete_token(spark):
    rules_df = literal_frame(spark, [("common.com", "/rare/par", "block")], RULE_SCHEMA)
    url_tokens = ["", "common", "com"] * 3 + ["rare"]
    tokens_df = spark.range(1).select(explode(lit(url_tokens)).alias("token"))
    assert [row.token for row in index_rules(rules_df, tokens_df).rows.collect()] == [
        "rare"
    ]
