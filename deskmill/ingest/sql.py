"""DuckDB reference queries for the ingestion jobs."""

from deskmill.functions.sql import json_object, try_cast_integer

PEOPLE_NESTED_JSON = f"""
SELECT *, 'Name: ' || coalesce(name, 'null') || ', City: ' || coalesce(city, 'null') AS caption
FROM (
    SELECT doc ->> '$.name' AS name, {try_cast_integer("(doc ->> '$.age')")} AS age,
           doc ->> '$.address.city' AS city, doc ->> '$.address.state' AS state
    FROM (SELECT {json_object("line")} AS doc FROM data_files WHERE kind = 'people_json') WHERE doc IS NOT NULL)"""

DATABASE_GROUP_COUNT = """
SELECT principal_type, count(*) AS n, coalesce(sum(length(fullname)), 0)::BIGINT AS name_chars,
       date_trunc('millisecond', max(created_at)) AS newest
FROM principals GROUP BY principal_type"""

POLL_NEW_ROWS = """
SELECT o_orderkey, 1 AS poll, row_number() OVER (ORDER BY o_orderdate NULLS LAST, o_orderkey) AS position,
       'F' AS status_after
FROM orders WHERE o_orderstatus = 'O'"""
