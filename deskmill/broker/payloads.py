"""Parsers for inter-service JSON payloads. Each function takes (record_id, body) rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskmill.functions.columns import first_match
from deskmill.functions.json_values import object_members
from deskmill.operators.json_fields import STRICT_STRING, Field, with_json_fields
from deskmill.plans.execution import with_column_once

ACCOUNT_FIELDS = {
    "event": Field("event"),
    "sent_ms": Field("sys_timestamp", "bigint"),
    "user_id": Field("user.id", "bigint"),
    "user_name": Field("user.name"),
    "city": Field("user.address.city"),
}

# Form payloads: common header fields, type codes per family, and family-specific fields.
FORM_HEADER = {
    "payload_id": Field("id"),
    "tenant": Field("tenantId"),
    "payload_type": Field("type", "int"),
    "status": Field("status", "int"),
}
FORM_FAMILIES = {"view": [103, 104, 105], "trigger": [200], "sync": [300]}
FORM_DETAILS = {
    "source_table": (Field("sourceTableId"), ["view"]),
    "target_table": (Field("targetTableId"), ["view"]),
    "data_ids": (Field("dataIds", "array<string>"), ["view"]),
    "op": (Field("op", "int"), ["view"]),
    "trigger_id": (Field("triggerId"), ["trigger"]),
    "trigger_event": (Field("triggerEvent", "int"), ["trigger"]),
    "form_id": (Field("formId"), ["trigger", "sync"]),
    "sync_type": (Field("syncType", "int"), ["sync"]),
}

# Placeholders the central log uses for missing service key components and a missing host.
SERVICE_KEY_DEFAULTS = {
    "group": "unKnowGroup",
    "artifact": "unKnowArtifact",
    "version": "unKnowVersion",
}
DEFAULT_HOST = "unKnow"

CALL_FIELDS = {
    "method": Field("method"),
    "path": Field("path"),
    "call_body": Field("body", STRICT_STRING),
}


def decode_forms(records: DataFrame) -> DataFrame:
    """Decode view, trigger and sync payloads into one schema. Columns not used by a row's ``family`` are null.

    Undecodable records have a null family and keep their raw ``body``.
    """
    fields = FORM_HEADER | {name: field for name, (field, _) in FORM_DETAILS.items()}
    family = first_match(
        (
            (F.col("payload_type").isin(codes), name)
            for name, codes in FORM_FAMILIES.items()
        ),
        "other",
    )
    detail_cols = (
        F.when(F.col("family").isin(families), F.col(name)).alias(name)
        for name, (_, families) in FORM_DETAILS.items()
    )
    return (
        with_json_fields(records, "body", fields)
        .withColumn("family", F.when(F.col("decoded"), family))
        .select(
            "record_id",
            "family",
            *FORM_HEADER,
            *detail_cols,
            F.when(~F.col("decoded"), F.col("body")).alias("body"),
        )
    )


def normalize_logs(records: DataFrame) -> DataFrame:
    """Key log entries by ``group_artifact_version`` and flatten each message to a single line."""
    fields = {
        name: Field(name)
        for name in (*SERVICE_KEY_DEFAULTS, "level", "host", "message")
    }
    key_parts = (
        F.translate(
            F.when(F.col(name) != "", F.col(name)).otherwise(default), " -_", "..."
        )
        for name, default in SERVICE_KEY_DEFAULTS.items()
    )
    entries = with_json_fields(records, "body", fields).filter("decoded")
    return entries.select(
        "record_id",
        F.concat_ws("_", *key_parts).alias("service_key"),
        "level",
        F.coalesce("host", F.lit(DEFAULT_HOST)).alias("host"),
        F.translate(F.coalesce("message", F.lit("")), "/ \t\n", "-").alias("message"),
    )


def explode_calls(records: DataFrame) -> DataFrame:
    """Explode ``{name: {method, path, body}}`` into one row per complete call. Duplicate names use the last entry."""
    reversed_calls = F.reverse(object_members("body"))
    batches = with_column_once(records, "calls", reversed_calls).withColumn(
        "names", F.col("calls.key")
    )
    deduped_calls = F.filter(
        "calls", lambda call, index: F.array_position("names", call["key"]) == index + 1
    )
    calls = with_json_fields(
        batches.select("record_id", F.inline(deduped_calls)), "value", CALL_FIELDS
    )
    path = F.col("path")
    return calls.filter(F.col("method").isNotNull() & path.isNotNull()).select(
        "record_id",
        F.col("key").alias("call_name"),
        F.upper("method").alias("method"),
        F.when(path.startswith("/"), path)
        .otherwise(F.concat(F.lit("/"), path))
        .alias("path"),
        "call_body",
    )
