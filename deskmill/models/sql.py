"""DuckDB reference queries for the model jobs that have a closed-form solution."""

from deskmill.functions.sql import COMPLETE_POINTS

CUSTOM_LINEAR_CLASSIFIER = f"""
SELECT model, point_id, -margin AS raw_0, margin AS raw_1, (margin > 0)::INT AS prediction
FROM (
    SELECT point_id, unnest(['zero', 'given']) AS model,
           unnest([0, 2 * features[1] - 0.125 * features[2] + 1.25 * features[12]]) AS margin
    FROM {COMPLETE_POINTS})"""

MESSAGE_VOLUME_FORECAST = """
WITH days AS (
    SELECT unnest(generate_series(min(created_at)::DATE, max(created_at)::DATE, INTERVAL 1 DAY))::DATE AS day
    FROM messages
), daily AS (
    SELECT t.tenant_id, day, count(message_id) AS messages
    FROM (SELECT DISTINCT tenant_id FROM messages) t CROSS JOIN days
    LEFT JOIN messages m ON m.tenant_id IS NOT DISTINCT FROM t.tenant_id AND m.created_at::DATE = day
    GROUP BY ALL
), line AS (
    SELECT regr_slope(b.messages, a.messages) AS slope, regr_intercept(b.messages, a.messages) AS intercept
    FROM daily a JOIN daily b ON a.tenant_id IS NOT DISTINCT FROM b.tenant_id AND b.day = a.day + 1
)
SELECT daily.*, intercept + slope * messages AS next_value FROM daily, line"""
