"""DuckDB reference queries for the workflow jobs."""

from deskmill.functions.sql import number

_TASKS = "(SELECT *, activity_id AS task_id FROM activities WHERE kind = 'userTask')"
_DURATION = "epoch_ms(date_trunc('millisecond', end_time)) - epoch_ms(date_trunc('millisecond', start_time))"


def _links(changes_table: str = "workflow_changes") -> str:
    return f"""(
    SELECT task_id, user_id, group_id FROM {changes_table} WHERE change_type IN ('add_candidate', 'remove_candidate')
    GROUP BY ALL HAVING arg_max(change_type, change_id) = 'add_candidate')"""


TASK_INBOX = f"""
SELECT task_id, assignee_id, row_number() OVER (PARTITION BY assignee_id ORDER BY start_time, task_id) AS position,
       count(*) OVER (PARTITION BY assignee_id) AS open_tasks, instance_id, activity_name, start_time
FROM {_TASKS} WHERE end_time IS NULL AND assignee_id IS NOT NULL"""

CANDIDATE_TASKS = f"""
SELECT user_id, task_id, bool_or(named) AS direct,
       row_number() OVER (PARTITION BY user_id ORDER BY start_time, task_id) AS position
FROM (
    SELECT task_id, user_id, true AS named FROM {_links()}
    UNION ALL SELECT task_id, source_id, false FROM {_links()} JOIN chats ON target_id = group_id WHERE status <> 3
) JOIN {_TASKS} USING (task_id)
WHERE end_time IS NULL AND assignee_id IS NULL AND user_id IS NOT NULL GROUP BY user_id, task_id, start_time"""

WORKFLOW_PARTICIPANTS = f"""
WITH roles AS (
    SELECT instance_id, task_id, unnest(['assignee', 'candidate_user', 'candidate_group']) AS role,
           unnest([assignee_id, user_id, group_id]) AS principal_id
    FROM {_TASKS} LEFT JOIN {_links()} USING (task_id)
)
SELECT * FROM roles WHERE principal_id IS NOT NULL
UNION
SELECT instance_id, NULL, 'participant', principal_id FROM roles
WHERE principal_id IS NOT NULL AND role <> 'candidate_group'"""

TASK_CHANGES_MERGE = f"""
WITH applied AS (
    SELECT * FROM workflow_changes c
    WHERE task_id IN (SELECT task_id FROM {_TASKS} WHERE end_time IS NULL) AND NOT EXISTS (
        SELECT 1 FROM workflow_changes e
        WHERE e.task_id = c.task_id AND e.change_type = 'complete' AND e.change_id < c.change_id)
), handovers AS (
    SELECT task_id, change_type, user_id FROM applied WHERE change_type IN ('claim', 'release')
    QUALIFY row_number() OVER (PARTITION BY task_id ORDER BY change_id DESC) = 1
)
SELECT task_id, instance_id,
       CASE change_type WHEN 'claim' THEN user_id WHEN 'release' THEN NULL ELSE assignee_id END AS assignee_id,
       coalesce(end_time, changed_at) AS end_time,
       CASE WHEN changed_at IS NULL THEN coalesce(links, 0) ELSE 0 END::INT AS candidates
FROM {_TASKS} LEFT JOIN handovers USING (task_id)
LEFT JOIN (SELECT DISTINCT task_id, changed_at FROM applied WHERE change_type = 'complete') USING (task_id)
LEFT JOIN (SELECT task_id, count(*) AS links FROM {_links("applied")} GROUP BY task_id) USING (task_id)"""

INSTANCE_STATUS = f"""
SELECT *, {_DURATION} AS duration_ms FROM (
    SELECT instance_id, arg_min(definition_key, activity_id) AS definition_key,
           arg_min(definition_version, activity_id) AS definition_version,
           count(*) = count(a.end_time) AS ended, count(*) - count(a.end_time) AS open_steps,
           min(start_time) AS start_time, CASE WHEN ended THEN max(a.end_time) END AS end_time
    FROM activities a GROUP BY instance_id)"""

ACTIVITY_HISTORY = f"""
SELECT activity_id, instance_id, kind, assignee_id,
       row_number() OVER (PARTITION BY instance_id ORDER BY start_time, activity_id)::INT AS step_no,
       CASE WHEN kind = 'userTask'
            THEN row_number() OVER (PARTITION BY instance_id, kind ORDER BY start_time, activity_id)::INT
       END AS task_no,
       {_DURATION} AS duration_ms
FROM activities"""

LATEST_DEFINITIONS = """
SELECT definition_key, latest_version, count(DISTINCT definition_version)::INT AS versions,
       min(start_time) FILTER (definition_version = latest_version) AS first_used,
       count(DISTINCT instance_id) FILTER (definition_version = latest_version) AS latest_instances,
       count(DISTINCT instance_id) FILTER (definition_version < latest_version) AS older_instances
FROM (SELECT *, max(definition_version) OVER (PARTITION BY definition_key) AS latest_version FROM activities)
GROUP BY definition_key, latest_version"""

DEFINITION_CASCADE_DELETE = """
SELECT * FROM (
    SELECT 'activities' AS table_name, activity_id AS row_id, instance_id FROM activities
    UNION ALL SELECT 'workflow_changes', change_id, instance_id FROM workflow_changes)
WHERE instance_id NOT IN (SELECT instance_id FROM activities WHERE definition_key = 'expense')"""

VARIABLE_VALUES = """
SELECT instance_id, var_name, var_type, var_value, changed_at, count(DISTINCT change_id) OVER same AS writes
FROM workflow_changes WHERE change_type = 'set_variable' AND var_name IS NOT NULL
WINDOW same AS (PARTITION BY instance_id, var_name)
QUALIFY row_number() OVER (same ORDER BY change_id DESC) = 1"""

EXPENSE_ROUTING = f"""
SELECT instance_id, {number("trim(var_value, ' ')")} AS money,
       CASE WHEN money < 500 THEN 'finance' WHEN money <= 1000 THEN 'department_manager'
            WHEN money > 1000 THEN 'general_manager' END AS branch
FROM ({VARIABLE_VALUES}) WHERE var_name = 'money'"""

WORKFLOW_LOOKUP = f"""
WITH steps AS (
    SELECT *, kind = 'userTask' AND end_time IS NULL AS is_open,
           unnest(['assignee', 'instance']) AS lookup, unnest([assignee_id, instance_id]) AS subject_id
    FROM activities
), subjects AS (
    SELECT lookup, subject_id FROM steps WHERE is_open AND subject_id IS NOT NULL GROUP BY lookup, subject_id
    QUALIFY row_number() OVER (PARTITION BY lookup ORDER BY count(*) DESC, subject_id) = 1
)
SELECT lookup, subject_id, section,
       row_number() OVER (PARTITION BY lookup, section ORDER BY start_time, activity_id) AS position,
       instance_id, activity_id, activity_name AS name, kind AS item_type, NULL::VARCHAR AS var_value, start_time,
       {_DURATION} AS duration_ms
FROM steps JOIN subjects USING (lookup, subject_id)
JOIN (VALUES ('open'), ('history')) sections(section) ON is_open OR section = 'history'
UNION ALL
SELECT lookup, subject_id, 'variable', row_number() OVER (ORDER BY var_name),
       instance_id, NULL, var_name, var_type, var_value, NULL, NULL
FROM ({VARIABLE_VALUES}) JOIN subjects ON lookup = 'instance' AND instance_id = subject_id"""
