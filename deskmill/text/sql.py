"""DuckDB SQL equivalents of the text jobs."""

from deskmill.functions.sql import STOP_LIST, WORD_PATTERN

ARTICLE_LINES = "(SELECT unnest(string_split(content, chr(10))) AS line FROM articles)"

_TEXT_SEGMENTS = rf"""(
    SELECT *, regexp_matches(piece, '^\p{{Han}}') AS han FROM (
        SELECT article_id, unnest(list) AS piece, generate_subscripts(list, 1) AS piece_no
        FROM (SELECT article_id, regexp_extract_all(lower(content), '\p{{Han}}+|{WORD_PATTERN}') AS list FROM articles)))"""

LINE_FREQUENCY = f"SELECT line, count(*) AS n FROM {ARTICLE_LINES} GROUP BY line"

TEXT_TOTALS = f"""
SELECT needle, count(*) FILTER (contains(line, needle)) AS matching_lines, count(line) AS total_lines,
       coalesce(sum(length(line)), 0)::BIGINT AS total_chars
FROM (VALUES ('a'), ('b')) needles(needle) LEFT JOIN {ARTICLE_LINES} ON true GROUP BY needle"""

WORD_BIGRAMS = f"""
WITH tokens AS (
    SELECT article_id,
           list_filter(regexp_extract_all(lower(content), '[a-z0-9_]+'), lambda w: w NOT IN {STOP_LIST}) AS t
    FROM articles
)
SELECT bigram, count(*) AS occurrences, count(DISTINCT article_id) AS articles
FROM (SELECT article_id, unnest(list_transform(range(1, len(t)), lambda i: t[i] || ' ' || t[i + 1])) AS bigram
      FROM tokens)
GROUP BY bigram"""

HAN_BIGRAM_TOKENS = f"""
SELECT article_id, (row_number() OVER (PARTITION BY article_id ORDER BY piece_no, start) - 1)::INT AS position,
       CASE WHEN han THEN substr(piece, start, 2) ELSE piece END AS token
FROM (SELECT *, unnest(range(1, CASE WHEN han THEN greatest(length(piece), 2) ELSE 2 END)) AS start FROM {_TEXT_SEGMENTS})"""

HAN_DICTIONARY_TOKENS = f"""
WITH RECURSIVE words AS MATERIALIZED (
    SELECT DISTINCT trim(line, ' ') AS word FROM data_files WHERE kind = 'dict_zh'
), starts AS MATERIALIZED (
    SELECT *, unnest(range(1, CASE WHEN han THEN length(piece) + 1 ELSE 2 END)) AS start FROM {_TEXT_SEGMENTS}
), longest AS MATERIALIZED (
    SELECT article_id, piece_no, start,
           CASE WHEN han THEN substr(piece, start, coalesce(max(length(word)), 1)) ELSE piece END AS token
    FROM starts LEFT JOIN words ON word[1] = piece[start] AND word = substr(piece, start, length(word))
    GROUP BY article_id, piece_no, start, piece, han
), walk AS (
    SELECT * FROM longest WHERE start = 1
    UNION ALL
    SELECT l.* FROM walk w JOIN longest l
      ON l.article_id = w.article_id AND l.piece_no = w.piece_no AND l.start = w.start + length(w.token)
)
SELECT * FROM (
    SELECT article_id, (row_number() OVER (PARTITION BY article_id ORDER BY piece_no, start) - 1)::INT AS position,
           token
    FROM walk)
WHERE token NOT IN (SELECT trim(line, ' ') FROM data_files WHERE kind = 'dict_stop')"""

SPELLING_CHECK = r"""
WITH words AS (
    SELECT article_id, word, (word, 'dict_' || lang) IN (SELECT (lower(trim(line, ' ')), kind) FROM data_files) AS known
    FROM (SELECT article_id, lang, unnest(regexp_extract_all(lower(content), '\p{L}+')) AS word FROM articles)
)
SELECT article_id, lang, count(word) AS words, count(word) FILTER (NOT known) AS unknown,
       count(DISTINCT word) FILTER (NOT known) AS distinct_unknown
FROM articles LEFT JOIN words USING (article_id) WHERE lang IN ('en', 'fr') GROUP BY ALL"""
