"""Traffic reports from raw web server log lines."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskmill.functions.columns import translate_values
from deskmill.functions.numbers import sum_or_zero, whole_number
from deskmill.operators.relational import group_count
from deskmill.plans.execution import with_column_once
from deskmill.sources.text import read_lines
from deskmill.weblog.parsing import parse_requests

ANONYMOUS = "-"
SEARCH_PATTERN = r"/search\?q=([^& ]*)[& ]"

# The app's user agent is "app;version;os;osVersion;channel[;device]". These are its known values.
APP_NAME = "officeapp"
OPERATING_SYSTEMS = {"iphone": "IOS", "ipad": "IOS", "ios": "IOS", "android": "ANDROID"}
CHANNELS = {"appstore": 1, "5tt": 2, "4tt": 3, "6rt": 4, "3rt": 5}
OTHER_OPERATING_SYSTEM = "WEB"
OTHER_CHANNEL = 0


def request_stats(lines: DataFrame) -> DataFrame:
    """Return the line count ``n`` and total ``bytes`` per (ip, user_name, request).

    Anonymous and malformed lines are grouped into one row with null keys, so the counts sum to the total line count.
    """
    is_authenticated = F.col("user_name") != ANONYMOUS
    group_keys = (
        F.when(is_authenticated, F.col(name)).alias(name)
        for name in ("ip", "user_name", "request")
    )
    return (
        parse_requests(lines)
        .groupBy(*group_keys)
        .agg(F.count("*").alias("n"), sum_or_zero("bytes").alias("bytes"))
    )


def log_file_stats(
    spark: SparkSession, log_path: str, line_end: str | None = None
) -> DataFrame:
    """Count requests and bytes per client IP, user and request in a directory of log files."""
    return request_stats(read_lines(spark, log_path, line_end))


def profile_clients(
    lines: DataFrame, app_name: str = APP_NAME, channels: Mapping[str, int] = CHANNELS
) -> DataFrame:
    """Count the app's requests and distinct devices per version, operating system and distribution channel."""
    prefix = f"{app_name};"
    app_requests = parse_requests(lines.filter(F.col("line").contains(prefix))).filter(
        F.col("agent").startswith(prefix)
    )
    user_agents = with_column_once(
        app_requests, "parts", F.split(F.rtrim("agent", F.lit(";")), ";")
    )
    app_version, os_name, os_version, channel, device = (
        F.get("parts", index) for index in range(1, 6)
    )
    return (
        user_agents.filter(channel.isNotNull())
        .groupBy(
            app_version.alias("app_version"),
            translate_values(
                F.lower(os_name), OPERATING_SYSTEMS, OTHER_OPERATING_SYSTEM
            ).alias("os"),
            os_version.alias("os_version"),
            translate_values(F.lower(channel), channels, OTHER_CHANNEL).alias(
                "channel"
            ),
        )
        .agg(
            F.count("*").alias("requests"),
            F.count_distinct(whole_number(device)).alias("devices"),
        )
    )


def count_search_queries(lines: DataFrame) -> DataFrame:
    """Return each distinct search ``query`` in the log with its count in ``asked``."""
    query_text = F.translate(F.regexp_extract("line", SEARCH_PATTERN, 1), "+", " ")
    return group_count(
        lines.filter(F.col("line").rlike(SEARCH_PATTERN)),
        query_text.alias("query"),
        name="asked",
    )
