"""DuckDB reference queries for the search jobs. They scan the raw text instead of using an index."""

from deskmill.functions.sql import STOP_LIST, json_object, standard_tokens


def _tokenize_sql(texts: str) -> str:
    return f"""(
    SELECT * FROM (
        SELECT * EXCLUDE (tokens), unnest(tokens) AS term, (generate_subscripts(tokens, 1) - 1)::INT AS position
        FROM (SELECT * EXCLUDE (text), {standard_tokens("text")} AS tokens FROM {texts}))
    WHERE term NOT IN {STOP_LIST})"""


def occurrences(articles: str = "articles") -> str:
    """Build a subquery returning (article_id, field, term, position) for every term occurrence in ``articles``."""
    return _tokenize_sql(
        f"(SELECT article_id, unnest(['title', 'content']) AS field, unnest([title, content]) AS text FROM {articles})"
    )


SEARCH_INDEX_BUILD = f"""
SELECT field, term, article_id, count(*)::INT AS tf, list(position ORDER BY position) AS positions,
       (sum(count(*)) OVER (PARTITION BY field, article_id))::INT AS field_len,
       count(*) OVER (PARTITION BY field, term) AS df
FROM {occurrences()} GROUP BY field, term, article_id"""


def _ranking_sql(queries: str) -> str:
    return f"""(
    WITH postings AS MATERIALIZED ({SEARCH_INDEX_BUILD}), wanted AS (
        SELECT query, field, term,
               1 + ln((SELECT nullif(count(*), 0) FROM articles) / (coalesce(max(df), 0) + 1)) AS idf
        FROM {_tokenize_sql(f"(SELECT query, field, query AS text FROM {queries})")} LEFT JOIN postings USING (field, term)
        GROUP BY query, field, term
    ), norms AS (
        SELECT query, count(*) AS size, sqrt(sum(idf * idf)) AS norm FROM wanted GROUP BY query
    ), scores AS (
        SELECT query, article_id, count(*) / size * sum(sqrt(tf) * idf * idf / sqrt(field_len)) / norm AS score
        FROM wanted JOIN postings USING (field, term) JOIN norms USING (query) GROUP BY query, article_id, size, norm
    )
    SELECT *, count(*) OVER (PARTITION BY query) AS total_hits,
           row_number() OVER (PARTITION BY query ORDER BY round(score, 9) DESC, article_id)::INT AS rank
    FROM scores QUALIFY rank <= 25)"""


_TEXT_QUERIES = """(VALUES
    ('Search query', 'title'), ('the budget invoice audit', 'content'), ('hotel qqqq', 'content')) q(query, field)"""

SEARCH_RANKED = f"""
SELECT query, rank, article_id, score, total_hits, title
FROM {_ranking_sql(_TEXT_QUERIES)} JOIN articles USING (article_id)"""

_LOGGED_SEARCHES = r"""(
    SELECT replace(regexp_extract(line, '/search\?q=([^& ]*)[& ]', 1), '+', ' ') AS query, 'content' AS field,
           count(*) AS asked
    FROM access_log GROUP BY ALL)"""

SEARCH_LOG_REPLAY = f"SELECT query, rank, article_id, score, asked FROM {_ranking_sql(_LOGGED_SEARCHES)} JOIN {_LOGGED_SEARCHES} USING (query)"

SEARCH_BOOLEAN = f"""
WITH held AS (SELECT article_id, list(DISTINCT field || ':' || term) AS terms FROM {occurrences()} GROUP BY article_id)
SELECT query, article_id, len(list_intersect(terms, wanted))::INT AS matched
FROM held, (VALUES
    ('term', ['title:search'], 1, []),
    ('upper', ['title:Search'], 1, []),
    ('either', ['title:query', 'title:search'], 1, []),
    ('both_not', ['content:budget', 'content:invoice'], 2, ['content:tax'])) q(query, wanted, needed, unwanted)
WHERE matched >= needed AND NOT list_has_any(terms, unwanted)"""

SEARCH_PHRASE = f"""
WITH terms AS MATERIALIZED {occurrences()}, runs AS (
    SELECT a.article_id, a.field, a.position,
           unnest([a.term || ' ' || b.term, a.term || ' ' || b.term || ' ' || c.term]) AS phrase
    FROM terms a
    JOIN terms b ON b.article_id = a.article_id AND b.field = a.field AND b.position = a.position + 1
    LEFT JOIN terms c ON c.article_id = a.article_id AND c.field = a.field AND c.position = a.position + 2
)
SELECT phrase, field, article_id, count(*)::INT AS occurrences, min(position) AS first_position
FROM runs WHERE phrase IN ('search query', 'search index', 'budget invoice expense') GROUP BY ALL"""

SEARCH_WILDCARD = rf"""
SELECT pattern, field, article_id, count(DISTINCT term)::INT AS terms
FROM {occurrences()},
     (VALUES ('*.java', '.*\.java'), ('se?rch*', 'se.rch.*'), ('*_*', '.*_.*'), ('?.?', '.\..')) p(pattern, expression)
WHERE regexp_full_match(term, expression) GROUP BY ALL"""

SEARCH_RANGE = """
SELECT *, count(*) OVER (PARTITION BY query) AS total_hits FROM (
    SELECT 'all' AS query, article_id, title FROM articles
    UNION ALL SELECT 'closed', article_id, title FROM articles WHERE view_count BETWEEN 1 AND 5
    UNION ALL SELECT 'open', article_id, title FROM articles WHERE view_count > 1 AND view_count < 5)"""

_BOTH_INDEXES = """(
    SELECT * FROM articles WHERE published_at IS NULL OR published_at < '2024-03-18'
    UNION ALL SELECT * FROM articles WHERE published_at >= '2024-03-11')"""

SEARCH_INDEX_MERGE = f"""
SELECT field, term, sum(copies)::BIGINT AS df, sum(n)::BIGINT AS total_tf, count(*) AS articles
FROM (
    SELECT field, term, article_id, count(*) AS n, count(*) // count(DISTINCT position) AS copies
    FROM {occurrences(_BOTH_INDEXES)} GROUP BY ALL)
GROUP BY ALL"""

_CHAT_TEXTS = f"""(
    SELECT tenant_id, message_id, doc ->> '$.text' AS text
    FROM (SELECT *, {json_object("content")} AS doc FROM messages WHERE content_type = 0)
    WHERE json_type(doc, '$.text') = 'VARCHAR')"""

MESSAGE_TEXT_INDEX_STREAM = f"""
SELECT tenant_id, term, count(DISTINCT message_id) AS df, count(*) AS total_tf, max(message_id) AS last_message_id
FROM {_tokenize_sql(_CHAT_TEXTS)} GROUP BY ALL"""
