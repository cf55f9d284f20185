"""Prepare notification requests for their queues. This module does not send them."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskmill.functions.columns import first_match, translate_values
from deskmill.operators.json_fields import Field, with_json_fields
from deskmill.operators.numbering import with_row_numbers
from deskmill.sources.tables import write_validated, write_table
from deskmill.sources.text import parse_delimited, read_ordered_lines


class Channel(NamedTuple):
    """Notification channel settings: queue, type and recipient header names, and whether free text is supported."""

    queue_name: str
    type_header: str | None
    target_header: str
    takes_text: bool


# Queue and header names expected by each channel's sender.
CHANNELS = {
    "sms": Channel("ha.msg.sms", "TemplateCode", "phones", takes_text=False),
    "voice": Channel("ha.msg.sms", "voiceCode", "phones", takes_text=False),
    "app": Channel(
        "ha.msg.distributor", "NotificationType", "userIds", takes_text=True
    ),
    "assistant": Channel("ha.msg.secretary", None, "userId", takes_text=True),
}

REQUEST_FIELDS = {
    "channel": Field("channel"),
    "push_type": Field("type"),
    "targets": Field("targets", "array<string>"),
    "text": Field("text"),
}
RECIPIENT_SCHEMA = "user_id bigint, tenant_id bigint"


def route_push_requests(records: DataFrame) -> DataFrame:
    """Resolve the queue, headers, recipients and payload of (record_id, body) rows. Invalid rows get a ``drop_reason``."""

    def get_channel_setting(setting: str) -> Column:
        values = {name: getattr(channel, setting) for name, channel in CHANNELS.items()}
        return translate_values(F.col("channel"), values)

    targets = F.sort_array(
        F.array_distinct(F.filter("targets", lambda target: target != ""))
    )
    drop_reason = first_match(
        [
            (~F.col("decoded"), "unreadable"),
            (F.coalesce("recipients", F.lit("")) == "", "no_recipients"),
            (F.coalesce("push_type", F.lit("")) == "", "no_type"),
            (get_channel_setting("queue_name").isNull(), "unknown_channel"),
        ]
    )
    requests = with_json_fields(records, "body", REQUEST_FIELDS).withColumn(
        "recipients", F.array_join(targets, ",")
    )
    return requests.select(
        "record_id",
        get_channel_setting("queue_name").alias("queue_name"),
        get_channel_setting("type_header").alias("type_header"),
        "push_type",
        get_channel_setting("target_header").alias("target_header"),
        "recipients",
        F.when(get_channel_setting("takes_text"), F.coalesce("text", F.lit(""))).alias(
            "payload"
        ),
        drop_reason.alias("drop_reason"),
    )


def batch_recipient_lists(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    batch_size: int = 1000,
    line_end: str | None = None,
) -> DataFrame:
    """Convert files of ``user,tenant`` lines into numbered assistant requests.

    Writes one row per ``batch_size`` requests to the ``batches`` table, in file and line order. Malformed
    lines are retained in the ``lines`` table. Returns (seq, batch_no, user_id, tenant_id).
    """
    lines = parse_delimited(
        read_ordered_lines(spark, input_path, line_end), RECIPIENT_SCHEMA
    )
    recipients = write_validated(lines, F.col("valid"), f"{output_dir}/lines").accepted
    batches = (
        with_row_numbers(recipients, ["file_path", "line_order"], name="seq")
        .groupBy(F.floor((F.col("seq") - 1) / batch_size).alias("batch_no"))
        .agg(
            F.sort_array(F.collect_list(F.struct("seq", "user_id", "tenant_id"))).alias(
                "requests"
            )
        )
        .withColumn("queue_name", F.lit(CHANNELS["assistant"].queue_name))
    )
    requests = write_table(batches, f"{output_dir}/batches").select(
        "batch_no", F.inline("requests")
    )
    return requests.select("seq", "batch_no", "user_id", "tenant_id")
