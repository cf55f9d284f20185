"""DuckDB reference queries that define the expected results of the feature jobs."""

from deskmill.functions.sql import COMPLETE_POINTS

_SLOTS = f"""(
    SELECT point_id, clicked, (generate_subscripts(features, 1) - 1)::INT AS slot, unnest(features) + 0.0 AS x
    FROM {COMPLETE_POINTS})"""


def _labels(table: str) -> str:
    return f"""(
    SELECT country, place::INT AS category_index,
           list_transform(range(kinds - 1), lambda i: (i = place)::DOUBLE) AS one_hot
    FROM (
        SELECT country, row_number() OVER (ORDER BY count(*) DESC, country) - 1 AS place, count(*) OVER () AS kinds
        FROM {table} WHERE country IS NOT NULL GROUP BY country))"""


FEATURE_SCALING = f"""
SELECT point_id, slot,
       coalesce(x / nullif(stddev_samp(x) OVER down, 0), 0) AS standard,
       coalesce((x - min(x) OVER down) / nullif(max(x) OVER down - min(x) OVER down, 0), 0.5) AS min_max,
       coalesce(x / nullif(sum(abs(x)) OVER along, 0), 0) AS unit_l1,
       coalesce(x / nullif(max(abs(x)) OVER along, 0), 0) AS unit_max, x * slot AS weighted
FROM {_SLOTS} WINDOW down AS (PARTITION BY slot), along AS (PARTITION BY point_id)"""

FEATURE_BUCKETS = """
SELECT point_id, CASE WHEN NOT isnan(features[1]) THEN features[1] END AS x, (x > 0.5)::INT AS flag,
       CASE WHEN x < -0.5 THEN 0 WHEN x < 0 THEN 1 WHEN x < 0.5 THEN 2 WHEN x >= 0.5 THEN 3 END AS bucket
FROM labelled_points"""

CATEGORY_ENCODING = f"""
SELECT point_id, category_index, one_hot, country AS decoded
FROM labelled_points LEFT JOIN {_labels("labelled_points")} USING (country)"""

CATEGORICAL_SLOTS = f"""
SELECT point_id, slot, CASE WHEN kinds <= 10 THEN kinds::INT END AS categories,
       CASE WHEN kinds <= 10 THEN place ELSE x END AS indexed
FROM (
    SELECT *, count(DISTINCT x) OVER (PARTITION BY slot) AS kinds,
           dense_rank() OVER (PARTITION BY slot ORDER BY x <> 0, x) - 1 AS place
    FROM {_SLOTS})"""

FORMULA_FEATURES = f"""
WITH used AS (SELECT * FROM labelled_points WHERE clicked IS NOT NULL AND hour_of_day IS NOT NULL)
SELECT point_id, clicked::DOUBLE AS label, list_append(one_hot, hour_of_day::DOUBLE) AS vector
FROM used JOIN {_labels("used")} USING (country)"""

ASSEMBLED_FEATURES = f"""
SELECT point_id,
       [hour_of_day::DOUBLE] || features || [features[1] + features[2], features[1] * features[2]] AS assembled,
       [features[1], features[1] * features[2], hour_of_day] AS sliced
FROM {COMPLETE_POINTS} WHERE hour_of_day IS NOT NULL"""

POLYNOMIAL_FEATURES = f"""
SELECT point_id, [x, x * x, x * x * x, y, x * y, x * x * y, y * y, x * y * y, y * y * y] AS expanded
FROM (SELECT point_id, features[1] AS x, features[2] AS y FROM {COMPLETE_POINTS})"""

COSINE_TRANSFORM = f"""
SELECT point_id, k::INT AS k,
       sqrt(if(k = 0, 1, 2) / 12) * sum(x * cos(pi() * (2 * slot + 1) * k / 24)) AS coefficient
FROM {_SLOTS}, range(12) frequencies(k) GROUP BY point_id, k"""

CHI_SQUARE_SELECTION = f"""
WITH cells AS (
    SELECT slot, x, clicked, count(*) AS n FROM {_SLOTS} WHERE slot >= 8 AND clicked IN (0, 1) GROUP BY ALL
), grid AS (
    SELECT slot, x, clicked, with_value * with_label / total AS expected
    FROM (SELECT slot, x, sum(n) AS with_value FROM cells GROUP BY ALL)
    JOIN (SELECT slot, clicked, sum(n) AS with_label FROM cells GROUP BY ALL) USING (slot)
    JOIN (SELECT slot, sum(n) AS total FROM cells GROUP BY ALL) USING (slot)
)
SELECT *, row_number() OVER (ORDER BY round(statistic, 9) DESC, slot) = 1 AS selected FROM (
    SELECT slot, sum(pow(coalesce(n, 0) - expected, 2) / expected) AS statistic,
           ((count(DISTINCT x) - 1) * (count(DISTINCT clicked) - 1))::INT AS degrees
    FROM grid LEFT JOIN cells USING (slot, x, clicked) GROUP BY slot)"""

TF_IDF_WEIGHTS = r"""
WITH counts AS (
    SELECT article_id, term, count(*)::INT AS tf
    FROM (SELECT article_id, unnest(regexp_extract_all(lower(content), '[^ \t\n\v\f\r]+')) AS term FROM articles)
    GROUP BY ALL
), vocabulary AS (
    SELECT term, count(*) AS df, (row_number() OVER (ORDER BY sum(tf) DESC, term) - 1)::INT AS term_index
    FROM counts GROUP BY term HAVING count(*) >= 2
)
SELECT article_id, term, term_index, tf, tf * ln((SELECT count(content) + 1 FROM articles) / (df + 1)) AS weight
FROM counts JOIN vocabulary USING (term)"""

RATINGS_SUBTRACT = """
SELECT user_id, item_id, rating FROM ratings n
WHERE rated_at >= '2024-03-15' AND NOT EXISTS (
    SELECT 1 FROM ratings o WHERE o.rated_at < '2024-03-15' AND o.user_id = n.user_id AND o.item_id = n.item_id
      AND o.rating IS NOT DISTINCT FROM n.rating)"""
