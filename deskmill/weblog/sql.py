"""DuckDB SQL equivalents of the web log jobs."""

from deskmill.functions.sql import try_cast_integer
from deskmill.weblog.parsing import FIELDS, LINE_PATTERN

PARSED_LINES = f"""(
    SELECT line_id, regexp_matches(line, '{LINE_PATTERN}') AS parses,
           unnest(regexp_extract(line, '{LINE_PATTERN}', {list(FIELDS)}))
    FROM access_log)"""

ACCESS_LOG_PARSE = f"""
SELECT line_id, ip, ident, user_name,
       make_timestamp(epoch_us(try_strptime(logged_at, '%d/%b/%Y:%H:%M:%S %z'))) AS logged_at,
       request, try_cast(status AS INT) AS status, {try_cast_integer("bytes")} AS bytes, referrer, agent
FROM {PARSED_LINES} WHERE parses"""

CLIENT_PROFILES = f"""
SELECT part[2] AS app_version,
       CASE WHEN lower(part[3]) IN ('iphone', 'ipad', 'ios') THEN 'IOS'
            WHEN lower(part[3]) = 'android' THEN 'ANDROID' ELSE 'WEB' END AS os,
       part[4] AS os_version,
       coalesce(list_position(['appstore', '5tt', '4tt', '6rt', '3rt'], lower(part[5])), 0) AS channel,
       count(*) AS requests, count(DISTINCT {try_cast_integer("part[6]")}) AS devices
FROM (SELECT string_split(rtrim(agent, ';'), ';') AS part FROM {PARSED_LINES} WHERE starts_with(agent, 'officeapp;'))
WHERE len(part) >= 5 GROUP BY ALL"""
