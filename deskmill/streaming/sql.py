"""DuckDB batch SQL that reproduces the final output of each streaming query."""

from deskmill.functions.sql import words

_WORDS = f"""(
    SELECT produced_at, unnest({words("body")}) AS word
    FROM queue_records WHERE topic = 'lines' AND body IS NOT NULL)"""

STREAM_WORD_COUNT = f"""
SELECT date_trunc('second', produced_at) AS second_start, word, count(*) AS n FROM {_WORDS} GROUP BY ALL"""

STREAM_RECOVERABLE_WORD_COUNT = f"SELECT word, count(*) AS n FROM {_WORDS} GROUP BY ALL"

STREAM_SQL_WORD_COUNT = f"""
SELECT date_trunc('week', produced_at)::DATE AS week_start, word, count(*) AS total FROM {_WORDS} GROUP BY ALL"""

STREAM_RUNNING_WORD_COUNT = (
    f"SELECT word, row_number() OVER (PARTITION BY word) AS running_count FROM {_WORDS}"
)

STREAM_KEY_COUNT = """
SELECT date_trunc('week', rated_at)::DATE AS week_start, ((item_id % 10 + 10) % 10)::INT AS bucket, count(*) AS n
FROM ratings GROUP BY ALL"""

STREAM_EVENT_COUNT = """
SELECT time_bucket(INTERVAL 2 SECOND, received_at) AS window_start, count(*) AS n FROM access_log GROUP BY ALL"""

STREAM_MESSAGE_DEDUP = """
WITH RECURSIVE copies AS (
    SELECT message_id, uuid, created_at, row_number() OVER (PARTITION BY uuid ORDER BY created_at, message_id) AS n
    FROM messages WHERE uuid IS NOT NULL
), walk AS (
    SELECT message_id, uuid, n, created_at AS last_kept, true AS kept FROM copies WHERE n = 1
    UNION ALL
    SELECT c.message_id, c.uuid, c.n,
           CASE WHEN c.created_at >= w.last_kept + INTERVAL 24 HOUR THEN c.created_at ELSE w.last_kept END,
           c.created_at >= w.last_kept + INTERVAL 24 HOUR
    FROM walk w JOIN copies c ON c.uuid = w.uuid AND c.n = w.n + 1
)
SELECT message_id, uuid, source_id, target_id, created_at FROM messages
WHERE uuid IS NULL OR message_id IN (SELECT message_id FROM walk WHERE kept)"""
