"""DuckDB reference queries for the broker jobs."""

from deskmill.functions.sql import topic_records, try_cast_integer


def _json_int(path: str) -> str:
    return try_cast_integer(f"(doc ->> '$.{path}')", "INT")


QUEUE_ARCHIVE_STREAM = "SELECT * FROM queue_records"

DIRECTORY_RECORDS_ENCODE = """
SELECT principal_id AS record_id, created_at AS produced_at, 'directory' AS topic, tenant_id::VARCHAR AS msg_key,
       '{' || concat_ws(',', '"sys_timestamp":"' || epoch_ms(date_trunc('millisecond', created_at)) || '"',
                        '"principal_id":' || principal_id, '"tenant_id":' || tenant_id,
                        '"principal_type":' || principal_type, '"status":' || status,
                        '"fullname":' || to_json(fullname), '"mobile":' || to_json(mobile),
                        '"parent_id":' || parent_id) || '}' AS body
FROM principals"""

EXCHANGE_ROUTING = """
WITH RECURSIVE records AS (
    SELECT DISTINCT record_id, exchange_name, coalesce(routing_key, '') AS routing_key FROM queue_records
), walk AS (
    SELECT DISTINCT binding_key, routing_key,
           CASE WHEN binding_key = '' THEN [] ELSE string_split(binding_key, '.') END AS wanted,
           CASE WHEN routing_key = '' THEN [] ELSE string_split(routing_key, '.') END AS given
    FROM records JOIN queue_bindings USING (exchange_name) WHERE exchange_type = 'topic'
    UNION
    SELECT binding_key, routing_key, wanted[1 + used_wanted:], given[1 + used_given:]
    FROM walk, (VALUES (1, 1), (1, 0), (0, 1)) moves(used_wanted, used_given)
    WHERE len(given) >= used_given
      AND (wanted[1] = '#' OR (used_wanted = used_given AND wanted[1] IN ('*', given[1])))
)
SELECT record_id, queue_name, exchange_name, count(*)::INT AS bindings
FROM records JOIN queue_bindings USING (exchange_name)
WHERE exchange_type = 'fanout' OR (exchange_type = 'direct' AND binding_key = routing_key)
   OR (exchange_type = 'topic' AND (binding_key, routing_key) IN (
       SELECT (binding_key, routing_key) FROM walk WHERE len(wanted) = 0 AND len(given) = 0))
GROUP BY ALL"""

TYPED_PAYLOADS_SPLIT = f"""
SELECT record_id, family, doc ->> '$.id' AS payload_id, doc ->> '$.tenantId' AS tenant,
       {_json_int("type")} AS payload_type, {_json_int("status")} AS status,
       CASE WHEN family = 'view' THEN doc ->> '$.sourceTableId' END AS source_table,
       CASE WHEN family = 'view' THEN doc ->> '$.targetTableId' END AS target_table,
       CASE WHEN family = 'view' THEN try_cast(json_extract(doc, '$.dataIds') AS VARCHAR[]) END AS data_ids,
       CASE WHEN family = 'view' THEN {_json_int("op")} END AS op,
       CASE WHEN family = 'trigger' THEN doc ->> '$.triggerId' END AS trigger_id,
       CASE WHEN family = 'trigger' THEN {_json_int("triggerEvent")} END AS trigger_event,
       CASE WHEN family IN ('trigger', 'sync') THEN doc ->> '$.formId' END AS form_id,
       CASE WHEN family = 'sync' THEN {_json_int("syncType")} END AS sync_type
FROM (
    SELECT *, CASE WHEN {_json_int("type")} BETWEEN 103 AND 105 THEN 'view' WHEN {_json_int("type")} = 200 THEN 'trigger'
                   WHEN {_json_int("type")} = 300 THEN 'sync' ELSE 'other' END AS family
    FROM {topic_records("forms")} WHERE doc IS NOT NULL)"""

SERVICE_LOGS_NORMALIZE = rf"""
SELECT record_id,
       array_to_string(list_transform(
           [coalesce(nullif(doc ->> '$.group', ''), 'unKnowGroup'),
            coalesce(nullif(doc ->> '$.artifact', ''), 'unKnowArtifact'),
            coalesce(nullif(doc ->> '$.version', ''), 'unKnowVersion')],
           lambda part: regexp_replace(part, '[ _-]', '.', 'g')), '_') AS service_key,
       doc ->> '$.level' AS level, coalesce(doc ->> '$.host', 'unKnow') AS host,
       replace(regexp_replace(coalesce(doc ->> '$.message', ''), '[ \t\n]', '', 'g'), '/', '-') AS message
FROM {topic_records("logs")} WHERE doc IS NOT NULL"""

BATCH_REQUESTS_EXPLODE = f"""
SELECT record_id, call_name, upper(spec ->> '$.method') AS method,
       regexp_replace(spec ->> '$.path', '^/?', '/') AS path,
       CASE WHEN json_type(spec, '$.body') = 'VARCHAR' THEN spec ->> '$.body' END AS call_body
FROM (
    SELECT record_id, call_name, arg_max(coalesce(spec, 'null'), place) AS spec
    FROM (
        SELECT record_id, unnest(json_keys(doc)) AS call_name, unnest(json_extract(doc, '$.*')) AS spec,
               generate_subscripts(json_keys(doc), 1) AS place
        FROM {topic_records("dispatch")})
    GROUP BY ALL)
WHERE (spec ->> '$.method') IS NOT NULL AND (spec ->> '$.path') IS NOT NULL"""

PUSH_REQUESTS_BUILD = f"""
SELECT * FROM (
    SELECT record_id, queue_name, type_header, doc ->> '$.type' AS push_type, target_header,
           array_to_string(list_sort(list_distinct(
               list_filter(doc ->> '$.targets[*]', lambda target: target <> ''))), ',') AS recipients,
           CASE WHEN channel IN ('app', 'assistant') THEN coalesce(doc ->> '$.text', '') END AS payload
    FROM {topic_records("push")} JOIN (VALUES
        ('sms', 'ha.msg.sms', 'TemplateCode', 'phones'),
        ('voice', 'ha.msg.sms', 'voiceCode', 'phones'),
        ('app', 'ha.msg.distributor', 'NotificationType', 'userIds'),
        ('assistant', 'ha.msg.secretary', NULL, 'userId')
    ) channels(channel, queue_name, type_header, target_header) ON channel = (doc ->> '$.channel'))
WHERE recipients <> '' AND push_type <> ''"""
