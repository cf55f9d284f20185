"""DuckDB SQL for the expected results of the messaging jobs."""

from deskmill.functions.sql import json_object, topic_records, try_cast_integer


def _id(field: str, data_type: str = "BIGINT") -> str:
    return try_cast_integer(f"(doc ->> '$.content.{field}')", data_type)


_LIVE_CHATS = "(SELECT * FROM chats WHERE status <> 3)"
_NEXT_VERSION = "(SELECT coalesce(max(sync_version), 0) + 1 FROM chats)"
_CREATED_MS = "epoch_ms(date_trunc('millisecond', created_at))"
_VALID_PRINCIPALS = (
    "(SELECT * FROM principals WHERE principal_id <> 0 AND principal_type IS NOT NULL)"
)

REQUESTS = f"""(
    SELECT r.*, s.fullname AS sender_name, t.fullname AS target_name, t.principal_type AS target_type,
           CASE WHEN json_type(doc, '$.content') IS DISTINCT FROM 'OBJECT' THEN 'no_content'
                WHEN s.principal_id IS NULL THEN 'unknown_sender'
                WHEN s.principal_type = 7 THEN 'assistant_sender'
                WHEN t.principal_id IS NULL THEN 'unknown_target'
                WHEN t.principal_type IN (1, 11) THEN 'group'
                WHEN t.principal_type IN (2, 13) THEN 'single'
                WHEN t.principal_type = 7 THEN 'assistant' ELSE 'no_route' END AS outcome
    FROM (
        SELECT record_id, produced_at, doc, doc ->> '$.content.uuid' AS uuid,
               {_id("sourceId")} AS source_id, {_id("targetId")} AS target_id
        FROM {topic_records("messages/add")}) r
    LEFT JOIN {_VALID_PRINCIPALS} s ON s.principal_id = source_id
    LEFT JOIN {_VALID_PRINCIPALS} t ON t.principal_id = target_id)"""

MESSAGE_ADMIT = f"""
SELECT record_id, source_id, target_id, sender_name, target_name, target_type, outcome FROM {REQUESTS}"""

MESSAGE_STORE_ACK = f"""
WITH admitted AS MATERIALIZED (
    SELECT *, uuid IS NULL OR (record_id = min(record_id) OVER (PARTITION BY uuid)
                               AND uuid NOT IN (SELECT uuid FROM messages WHERE uuid IS NOT NULL)) AS is_new
    FROM {REQUESTS} WHERE outcome IN ('group', 'single', 'assistant')
), added AS (
    SELECT record_id, uuid, produced_at AS created_at,
           (SELECT coalesce(max(message_id), 0) FROM messages) + row_number() OVER (ORDER BY record_id) AS message_id
    FROM admitted WHERE is_new
), originals AS (
    SELECT uuid, min(message_id) AS message_id, arg_min(created_at, message_id) AS created_at
    FROM (SELECT uuid, message_id, created_at FROM messages UNION ALL SELECT uuid, message_id, created_at FROM added)
    GROUP BY uuid
)
SELECT a.record_id, 'u/' || source_id AS ack_topic, a.uuid, is_new,
       coalesce(n.message_id, o.message_id) AS message_id, coalesce(n.created_at, o.created_at) AS created_at
FROM admitted a LEFT JOIN added n USING (record_id) LEFT JOIN originals o ON o.uuid = a.uuid"""

DIRECT_CHATS_MERGE = f"""
WITH direct AS (
    SELECT * FROM messages WHERE target_type IN (2, 13) AND source_id <> 0 AND target_id <> 0
), touched AS (
    SELECT source_id, target_id, sum(gain) AS gain, max(created_at) AS latest
    FROM (SELECT source_id, target_id, 0 AS gain, created_at FROM direct
          UNION ALL SELECT target_id, source_id, 1, created_at FROM direct)
    GROUP BY ALL
)
SELECT source_id, target_id, tenant_id, target_type, pinned, notify, blocked, status, unread::BIGINT AS unread,
       update_time, sync_version, NULL::VARCHAR AS event
FROM chats ANTI JOIN touched USING (source_id, target_id)
UNION ALL
SELECT source_id, target_id, tenant_id, target_type, pinned, notify, blocked, 0, (unread + gain)::BIGINT,
       latest, {_NEXT_VERSION}, NULL
FROM {_LIVE_CHATS} JOIN touched USING (source_id, target_id)
UNION ALL
SELECT source_id, target_id, tenant_id, principal_type, false, true, false, 0, gain::BIGINT,
       latest, {_NEXT_VERSION}, 'chats/add'
FROM touched ANTI JOIN {_LIVE_CHATS} USING (source_id, target_id) LEFT JOIN principals ON principal_id = target_id"""

_GROUP_MESSAGES = f"(SELECT * FROM messages m SEMI JOIN {_LIVE_CHATS} USING (source_id, target_id) WHERE m.target_type IN (1, 11))"

GROUP_CHATS_MERGE = f"""
SELECT c.source_id, c.target_id, CASE WHEN count(message_id) > 0 THEN 0 ELSE status END AS status,
       unread + count(*) FILTER (m.source_id <> c.source_id) AS unread,
       coalesce(max(created_at), update_time) AS update_time,
       CASE WHEN count(message_id) > 0 THEN {_NEXT_VERSION} ELSE sync_version END AS sync_version,
       CASE WHEN status = 1 AND arg_min(m.source_id, message_id) = c.source_id THEN 'chats/update' END AS event
FROM chats c LEFT JOIN {_GROUP_MESSAGES} m ON m.target_id = CASE WHEN status <> 3 THEN c.target_id END
GROUP BY c.source_id, c.target_id, status, unread, update_time, sync_version"""

MESSAGE_FAN_OUT = f"""
SELECT message_id, 'u/' || user_id AS topic, role FROM (
    SELECT message_id, source_id AS user_id, 'sender' AS role FROM messages WHERE target_type IN (2, 7, 13)
    UNION ALL SELECT message_id, target_id, 'recipient' FROM messages WHERE target_type IN (2, 13)
    UNION ALL
    SELECT message_id, c.source_id, CASE WHEN c.source_id = m.source_id THEN 'sender' ELSE 'recipient' END
    FROM {_GROUP_MESSAGES} m JOIN {_LIVE_CHATS} c USING (target_id))
WHERE user_id <> 0"""

MESSAGE_ALERTS = f"""
WITH worded AS (
    SELECT message_id,
           concat(s.fullname, CASE WHEN in_group THEN concat('(', t.fullname, ')') END, '：') || CASE content_type
               WHEN 0 THEN concat(left(text, 30), CASE WHEN length(text) > 30 THEN '...' END)
               WHEN 1 THEN '[图片]' WHEN 2 THEN '[语音]' WHEN 4 THEN '[文件]' WHEN 8 THEN '[位置]'
               WHEN 7 THEN concat(doc ->> '$.title')
               WHEN 11 THEN CASE WHEN NOT in_group THEN concat(doc ->> '$.title') END
               WHEN 9 THEN concat('“', doc ->> '$.groupName', '”群组邀请')
               WHEN 10 THEN concat(doc ->> '$.applicantName', doc ->> '$.content') END AS alert
    FROM (SELECT *, target_type IN (1, 11) AS in_group, doc ->> '$.text' AS text
          FROM (SELECT *, {json_object("content")} AS doc FROM messages))
    LEFT JOIN principals s ON s.principal_id = source_id LEFT JOIN principals t ON t.principal_id = target_id
), alerted AS (
    SELECT message_id, m.target_id AS user_id, notify
    FROM messages m LEFT JOIN {_LIVE_CHATS} c ON c.source_id = m.target_id AND c.target_id = m.source_id
    WHERE m.target_type IN (2, 13)
    UNION ALL
    SELECT message_id, c.source_id, notify FROM {_GROUP_MESSAGES} m JOIN {_LIVE_CHATS} c USING (target_id)
    WHERE c.source_id <> m.source_id OR NOT notify
)
SELECT message_id, user_id, CASE WHEN NOT notify THEN '' ELSE alert END AS alert
FROM alerted JOIN worded USING (message_id)"""

ALERT_PUSH_REQUESTS = f"""
SELECT message_id, muted, part, string_agg(user_id, ',' ORDER BY user_id) AS user_ids, alert,
       CASE WHEN muted THEN NULL WHEN target_type IN (1, 11) THEN target_id ELSE source_id END AS notify_id,
       '{{"type":"0","id":"' || notify_id || '"}}' AS properties
FROM (
    SELECT *, alert IS NOT DISTINCT FROM '' AS muted,
           (row_number() OVER (PARTITION BY message_id, alert ORDER BY user_id) - 1) // 1000 AS part
    FROM ({MESSAGE_ALERTS})) JOIN messages USING (message_id)
GROUP BY ALL"""

ATTACHMENTS_EXTRACT = rf"""
SELECT message_id AS carrier_id, 0 AS carrier_type, tenant_id, source_id, target_id, target_type, 0 AS status,
       {_CREATED_MS} AS created_ms,
       regexp_replace(trim(content, ' '), '\}}(\s*)$',
           if(len(json_keys(doc)) > 0, ',', '') || '"createdAt":"' || created_ms || '"}}\1') AS file_meta
FROM (SELECT *, {json_object("content")} AS doc FROM messages WHERE content_type = 4) WHERE doc IS NOT NULL"""

ASSISTANT_FEEDBACK = f"""
SELECT message_id, m.tenant_id, source_id AS created_by_id, created_at, content, 2 AS feedback_type,
       c.status IS NULL AND message_id = min(message_id) OVER (PARTITION BY source_id, target_id) AS chat_added
FROM messages m LEFT JOIN {_LIVE_CHATS} c USING (source_id, target_id)
WHERE m.target_type = 7 AND source_id <> 0 AND target_id <> 0"""

MESSAGE_RECALL = f"""
WITH recalls AS (
    SELECT {_id("id")} AS id, {_id("userId")} AS user_id, produced_at
    FROM {topic_records("messages/service")} WHERE (doc ->> '$.action') = 'messages/cancel'
)
SELECT message_id, recalled, CASE WHEN recalled THEN 5 ELSE content_type END AS content_type,
       CASE WHEN NOT recalled THEN content END AS content,
       CASE WHEN m.content_type = 4 THEN recalled::INT END AS attachment_status
FROM (
    SELECT *, EXISTS (
        SELECT 1 FROM recalls WHERE id = message_id AND user_id = source_id
          AND produced_at BETWEEN created_at AND created_at + INTERVAL 300 SECOND) AS recalled
    FROM messages) m"""

CHAT_SETTINGS_PATCH = f"""
WITH patches AS (
    SELECT record_id, {_id("sourceId")} AS source_id, {_id("targetId")} AS target_id, {_id("status", "INT")} AS status,
           try_cast(doc ->> '$.content.pinned' AS BOOLEAN) AS pinned,
           try_cast(doc ->> '$.content.notify' AS BOOLEAN) AS notify,
           try_cast(doc ->> '$.content.blocked' AS BOOLEAN) AS blocked
    FROM {topic_records("chats/update")}
), applied AS (
    SELECT * FROM patches p SEMI JOIN {_LIVE_CHATS} USING (source_id, target_id)
    WHERE NOT EXISTS (SELECT 1 FROM patches q WHERE q.source_id = p.source_id AND q.target_id = p.target_id
                        AND q.status = 3 AND q.record_id < p.record_id)
)
SELECT source_id, target_id, coalesce(arg_max(p.pinned, record_id), c.pinned) AS pinned,
       coalesce(arg_max(p.notify, record_id), c.notify) AS notify,
       coalesce(arg_max(p.blocked, record_id), c.blocked) AS blocked,
       coalesce(arg_max(p.status, record_id), c.status) AS status, unread
FROM chats c LEFT JOIN applied p USING (source_id, target_id)
GROUP BY source_id, target_id, c.pinned, c.notify, c.blocked, c.status, unread"""

UNREAD_SUMMARY = f"""
SELECT source_id AS user_id, target_type, count(*) AS chats, sum(c.unread)::BIGINT AS unread,
       (sum(sum(c.unread)) OVER (PARTITION BY source_id))::BIGINT AS user_unread
FROM {_LIVE_CHATS} c WHERE c.unread > 0 GROUP BY source_id, target_type"""

CHATS_IN_USE = (
    f"SELECT * FROM {_LIVE_CHATS} SEMI JOIN messages USING (source_id, target_id)"
)

MESSAGE_STORE_PAGE = "SELECT *, count(*) OVER () AS total FROM messages ORDER BY message_id LIMIT 100 OFFSET 100"

MESSAGE_OWNER_PAGES = """
SELECT owner_id, position::INT AS position, ((position - 1) // 10 * 10)::INT AS page_offset,
       message_id, created_at, total
FROM (
    SELECT *, target_id AS owner_id, count(*) OVER (PARTITION BY target_id) AS total,
           row_number() OVER (PARTITION BY target_id ORDER BY created_at DESC, message_id DESC) AS position
    FROM messages WHERE created_at >= '2024-03-04' AND created_at < '2024-03-25')
WHERE position <= 20"""

MESSAGE_EVENTS_EXPORT = f"""
SELECT message_id,
       '{{"action":"messages/add","content":{{' || concat_ws(',',
           '"uuid":' || to_json(uuid), '"id":"' || message_id || '"', '"tenantId":"' || tenant_id || '"',
           '"createdAt":"' || {_CREATED_MS} || '"', '"sourceId":"' || source_id || '"',
           '"targetId":"' || target_id || '"', '"targetType":"' || target_type || '"',
           '"contentType":"' || content_type || '"', '"content":' || to_json(content)) || '}}}}' AS payload,
       rtrim(rtrim(strftime(created_at, '%Y-%m-%d %H:%M:%S.%g'), '0'), '.') AS created_text
FROM messages"""
