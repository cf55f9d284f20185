"""Validate and route send requests to determine which become messages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskmill.directory.principals import ASSISTANT, NO_PRINCIPAL
from deskmill.functions.columns import first_match
from deskmill.messaging.model import (
    is_assistant_message,
    is_group_message,
    is_direct_message,
)
from deskmill.operators.joins import lookup
from deskmill.operators.json_fields import HAS_OBJECT, Field, with_json_fields

REQUEST_FIELDS = {
    "has_content": Field("content", HAS_OBJECT),
    "uuid": Field("content.uuid"),
    "tenant_id": Field("content.tenantId", "bigint"),
    "source_id": Field("content.sourceId", "bigint"),
    "target_id": Field("content.targetId", "bigint"),
    "content_type": Field("content.contentType", "int"),
    "content": Field("content.content"),
}
ROUTES = ["group", "single", "assistant"]


def is_admitted() -> Column:
    """Return whether a request's ``outcome`` is a route rather than a rejection reason."""
    return F.col("outcome").isin(ROUTES)


def validate_requests(records: DataFrame, principals: DataFrame) -> DataFrame:
    """Parse each request's JSON ``body``, look up its sender and target, and assign an ``outcome``.

    Only rejected requests keep their raw body.
    """
    valid_principals = principals.filter(
        (F.col("principal_id") != NO_PRINCIPAL) & F.col("principal_type").isNotNull()
    )
    principal_lookup = valid_principals.select(
        "principal_id", "fullname", "principal_type"
    )
    requests = with_json_fields(records, "body", REQUEST_FIELDS)
    requests = lookup(
        requests,
        principal_lookup.toDF("source_id", "sender_name", "sender_type"),
        ["source_id"],
    )
    requests = lookup(
        requests,
        principal_lookup.toDF("target_id", "target_name", "target_type"),
        ["target_id"],
    )
    outcome = first_match(
        [
            (~F.col("has_content"), "no_content"),
            (F.col("sender_type").isNull(), "unknown_sender"),
            (F.col("sender_type") == ASSISTANT, "assistant_sender"),
            (F.col("target_type").isNull(), "unknown_target"),
            (is_group_message(), "group"),
            (is_direct_message(), "single"),
            (is_assistant_message(), "assistant"),
        ],
        "no_route",
    )
    return (
        requests.withColumn("outcome", outcome)
        .withColumn("body", F.when(~is_admitted(), F.col("body")))
        .drop("decoded", "has_content")
    )
