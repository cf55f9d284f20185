"""DuckDB reference queries for the directory jobs."""

_TREE_CTE = """
WITH RECURSIVE departments AS MATERIALIZED (
    SELECT *, principal_id AS id, coalesce(fullname, '') AS name FROM principals WHERE principal_type = 11
), edges AS MATERIALIZED (
    SELECT c.id AS child, c.name, p.id AS parent
    FROM departments c JOIN departments p ON p.id = c.parent_id AND p.tenant_id = c.tenant_id
)"""

DEPARTMENT_PATHS = f"""{_TREE_CTE}, paths AS (
    SELECT id, 0 AS depth, id::VARCHAR AS id_path, name AS name_path FROM departments WHERE parent_id IS NULL
    UNION ALL
    SELECT child, depth + 1, id_path || '/' || child, name_path || '/' || name FROM paths JOIN edges ON parent = id
)
SELECT id AS department_id, tenant_id, depth, id_path, name_path,
       coalesce((SELECT list(child ORDER BY child) FROM edges WHERE parent = id AND child <> id), []) AS child_ids
FROM departments LEFT JOIN paths USING (id)"""

DEPARTMENT_MEMBERS = f"""{_TREE_CTE}, climbs AS (
    SELECT id AS home, id AS reached, [id] AS seen FROM departments
    UNION ALL
    SELECT home, parent, list_append(seen, parent) FROM climbs JOIN edges ON child = reached
    WHERE NOT list_contains(seen, parent)
)
SELECT reached AS department_id, principal_id AS member_id, (len(seen) - 1)::INT AS distance
FROM principals JOIN climbs ON home = parent_id WHERE principal_type IN (2, 13)"""

MEMBERSHIP_DIFF = """
SELECT department_id, member_id,
       CASE WHEN in_chat AND in_directory THEN 'kept' WHEN in_chat THEN 'removed' ELSE 'added' END AS change
FROM (SELECT target_id AS department_id, source_id AS member_id, true AS in_chat FROM chats WHERE status <> 3)
FULL JOIN (
    SELECT parent_id AS department_id, principal_id AS member_id, true AS in_directory
    FROM principals WHERE principal_type IN (2, 13)) USING (department_id, member_id)
WHERE department_id IN (SELECT principal_id FROM principals WHERE principal_type = 11)"""

DIRECTORY_VALIDATE = """
WITH checked AS (
    SELECT principal_id, 'fullname' AS field, fullname AS value, 20 AS longest FROM principals WHERE principal_type = 11
    UNION ALL SELECT principal_id, 'fullname', fullname, 255 FROM principals WHERE principal_type IN (2, 13)
    UNION ALL SELECT principal_id, 'mobile', mobile, 11 FROM principals WHERE principal_type IN (2, 13)
)
SELECT principal_id, field, 'empty' AS rule, length(value)::INT AS length
FROM checked WHERE value IS NULL OR trim(value, ' ') = ''
UNION ALL SELECT principal_id, field, 'too_long', length(value)::INT FROM checked WHERE length(value) > longest"""
