"""DuckDB reference queries for the itemset jobs, using a recursive CTE that extends itemsets one item at a time."""


def _itemsets_cte(min_support: str) -> str:
    return f"""
WITH RECURSIVE threshold AS MATERIALIZED (
    SELECT ceil({min_support} * count(DISTINCT user_id)) AS needed FROM ratings
), singles AS MATERIALIZED (
    SELECT item_id, list(DISTINCT user_id) AS users, needed FROM ratings, threshold
    GROUP BY item_id, needed HAVING count(DISTINCT user_id) >= needed
), grown AS (
    SELECT [item_id] AS items, users FROM singles
    UNION ALL
    SELECT list_append(items, item_id), list_intersect(g.users, s.users)
    FROM grown g JOIN singles s ON item_id > items[-1] WHERE len(list_intersect(g.users, s.users)) >= needed
), itemsets AS (SELECT items, len(users) AS freq FROM grown)"""


FREQUENT_ITEMSETS = f"""{_itemsets_cte("0.3")}
SELECT array_to_string(items, ',') AS itemset, len(items)::INT AS size, freq FROM itemsets"""

ASSOCIATION_RULES = f"""{_itemsets_cte("0.2")}
SELECT array_to_string(a.items, ',') AS antecedent,
       list_filter(b.items, lambda i: NOT list_contains(a.items, i))[1] AS consequent,
       b.freq, b.freq / a.freq AS confidence
FROM itemsets a JOIN itemsets b ON len(b.items) = len(a.items) + 1 AND list_has_all(b.items, a.items)
WHERE 5 * b.freq >= 4 * a.freq"""
