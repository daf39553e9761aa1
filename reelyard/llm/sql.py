"""DuckDB SQL reference implementations of some corpus jobs, used by tests to verify job output."""

from string import ascii_lowercase, ascii_uppercase


def _ascii_lower_sql(expr: str) -> str:
    return f"translate(coalesce({expr}, ''), '{ascii_uppercase}', '{ascii_lowercase}')"


URL_VERDICTS_SQL = f"""
WITH rules(rule_host, rule_path, verdict) AS (
    VALUES ('com', '/', 'allow'), ('example.com', '/en/', 'block'),
           ('www.example.com', '/en/', 'allow'), ('net', '/es/', 'block'), ('net', '/fr/', 'block')
), parts AS (
    SELECT page_id, {_ascii_lower_sql("regexp_extract(url, '://([^/?#]*)', 1)")} AS host,
           coalesce(regexp_extract(url, '://[^/?#]*([^?#]*)', 1), '') AS path
    FROM pages)
SELECT page_id, host, path, rule, coalesce(verdict, 'allow') AS verdict
FROM parts LEFT JOIN LATERAL (
    SELECT rule_host || rule_path AS rule, verdict FROM rules
    WHERE ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
    ORDER BY length(rule) DESC LIMIT 1) ON true
"""

_ALPHANUMERIC_WORDS_SQL = rf"regexp_extract_all({_ascii_lower_sql('text')}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"

BENCHMARK_OVERLAP_SQL = f"""
WITH items AS (SELECT item_id, {_ALPHANUMERIC_WORDS_SQL} AS w, least(len(w), 10) AS n FROM benchmark),
docs AS (SELECT doc_id, {_ALPHANUMERIC_WORDS_SQL} AS w FROM documents),
windows AS (
    SELECT item_id, n, unnest([w[i : i + n - 1] FOR i IN range(1, len(w) - n + 2)]) AS words
    FROM items WHERE n > 0
), places AS (
    SELECT doc_id, unnest(range(1, len(w) - n + 2)) AS first_word,
           unnest([w[i : i + n - 1] FOR i IN range(1, len(w) - n + 2)]) AS words
    FROM docs, (SELECT DISTINCT n FROM windows)
), hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM (SELECT doc_id, item_id::TEXT AS item, unnest(range(first_word, first_word + n)) AS word
          FROM places JOIN windows USING (words))
    GROUP BY doc_id)
SELECT doc_id, len(w) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)
"""

DUPLICATE_GROUPS_SQL = rf"""
WITH RECURSIVE docs AS (
    SELECT doc_id, regexp_extract_all({_ascii_lower_sql("text")}, '[^\x20\x09-\x0D]+') AS w FROM documents
), sets AS (
    SELECT DISTINCT doc_id, unnest([w[i : i + 4] FOR i IN range(1, greatest(len(w) - 3, 2))]) AS s
    FROM docs WHERE len(w) > 0
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS n FROM sets
), links AS (
    SELECT a.doc_id AS one, b.doc_id AS other FROM sized a JOIN sized b USING (s)
    GROUP BY one, other, a.n, b.n HAVING 100 * count(*) >= 75 * (a.n + b.n - count(*))
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM docs
    UNION
    SELECT doc_id, links.other FROM reached JOIN links ON reached.other = links.one)
SELECT doc_id, (SELECT count(*) FROM sets WHERE doc_id = docs.doc_id) AS n_shingles,
       component_id, doc_id = component_id AS kept
FROM docs JOIN (SELECT doc_id, min(other) AS component_id FROM reached GROUP BY 1) USING (doc_id)
"""

NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT DISTINCT vec_id, [floor(1024 * x::DOUBLE) FOR x IN embedding] AS v FROM embeddings
    WHERE len(embedding) = len([x FOR x IN embedding IF isfinite(x)])
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.v, c.v)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id WHERE q.vec_id % 100 = 0)
SELECT query_id,
       (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank,
       vec_id, score
FROM scores QUALIFY rank <= 10
"""


def _build_lloyd_sql(iterations: int) -> str:
    """Build the CTEs for Lloyd's k-means algorithm.

    They read `points` and `centres_0`, and define `final` (centres) and `assigned` (assignments).
    """
    ctes = []
    for n in range(iterations + 1):
        ctes.append(f"""
assigned_{n} AS MATERIALIZED (
    SELECT vec_id, part, v, centre,
           (list_dot_product(v, v) - 2 * list_dot_product(v, c) + list_dot_product(c, c))::BIGINT
               AS distance
    FROM points JOIN centres_{n} USING (part)
    QUALIFY row_number() OVER (PARTITION BY vec_id, part ORDER BY distance, centre) = 1
), centres_{n + 1} AS MATERIALIZED (
    SELECT part, centre, coalesce(means, c) AS c
    FROM centres_{n} LEFT JOIN (
        SELECT part, centre, list(mean ORDER BY i) AS means
        FROM (SELECT part, centre, i, floor(sum(x) / count(*)) AS mean
              FROM (SELECT part, centre, unnest(v) AS x, generate_subscripts(v, 1) AS i
                    FROM assigned_{n})
              GROUP BY ALL)
        GROUP BY ALL) USING (part, centre))""")
    final_ctes = f"assigned AS (FROM assigned_{iterations}), final AS (FROM centres_{iterations})"
    return ", ".join([*ctes, final_ctes])


_IS_FINITE_SQL = "len(embedding) = len([x FOR x IN embedding IF isfinite(x)])"
_COMPONENTS_SQL = "array_to_string(c::BIGINT[], ',')"

COMPRESSED_VECTORS_SQL = f"""
WITH kept AS (
    SELECT vec_id, label, [floor(1024 * x::DOUBLE) FOR x IN embedding] AS whole
    FROM embeddings WHERE {_IS_FINITE_SQL}
), points AS (
    SELECT vec_id, part, whole[part * len(whole) // 4 + 1 : (part + 1) * len(whole) // 4] AS v
    FROM kept, range(4) AS parts(part)
), centres_0 AS (
    SELECT part, row_number() OVER (PARTITION BY part ORDER BY vec_id) - 1 AS centre, v AS c
    FROM points QUALIFY centre < 256
), {_build_lloyd_sql(4)}
SELECT vec_id, code, error, (sum(error) OVER (PARTITION BY label))::BIGINT AS label_error,
       (SELECT sha256(string_agg({_COMPONENTS_SQL}, ',' ORDER BY part, centre)) FROM final)
           AS codebooks_sha256
FROM (SELECT vec_id, string_agg(printf('%02x', centre), '' ORDER BY part) AS code,
             sum(distance)::BIGINT AS error
      FROM assigned GROUP BY vec_id)
JOIN kept USING (vec_id)
"""

VECTOR_CLUSTERS_SQL = f"""
WITH points AS (
    SELECT vec_id, 0 AS part, [floor(256 * x::DOUBLE) FOR x IN embedding] AS v
    FROM embeddings WHERE len(embedding) = 64 AND {_IS_FINITE_SQL}
), centres_0 AS (
    SELECT part, row_number() OVER (ORDER BY sha256('2:' || vec_id)) - 1 AS centre, v AS c
    FROM points QUALIFY centre < 40
), {_build_lloyd_sql(5)}
SELECT vec_id, centre::INT AS cluster, distance,
       (sum(distance) OVER (PARTITION BY centre))::BIGINT AS cluster_inertia,
       (sum(distance) OVER ())::BIGINT AS inertia, sha256({_COMPONENTS_SQL}) AS centroid_sha256
FROM assigned JOIN final USING (part, centre)
"""
