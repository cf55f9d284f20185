"""Capture the executed plans and row metrics for a block of test code from the Spark event log."""

from __future__ import annotations

import json
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from pathlib import Path
from uuid import uuid4

from pyspark.sql import SparkSession

ROWS_READ = "internal.metrics.input.recordsRead"
ROWS_SHUFFLED = "internal.metrics.shuffle.write.recordsWritten"


def event_log_settings(log_dir: Path) -> dict[str, str]:
    """Return the Spark event log configuration required by `recorded`."""
    return {
        "spark.eventLog.enabled": "true",
        "spark.eventLog.dir": str(log_dir),
        "spark.eventLog.compress": "false",
        "spark.eventLog.rolling.enabled": "false",
        "spark.eventLog.excludedPatterns": (
            "SparkListenerTaskStart,SparkListenerTaskEnd,SparkListenerStageSubmitted,"
            "org.apache.spark.sql.execution.ui.SparkListenerSQLAdaptiveExecutionUpdate"
        ),
        "spark.sql.ui.explainMode": "simple",
    }


@dataclass
class Recording:
    """Physical plans of all actions and writes, with their total input and shuffle-write row counts."""

    plans: list[str] = field(default_factory=list)
    rows_read: int = 0
    rows_shuffled: int = 0


@contextmanager
def recorded(spark: SparkSession) -> Iterator[Recording]:
    """Record Spark jobs run by this thread and its child threads. The recording is populated when the block exits."""
    sc = spark.sparkContext
    job_tag = uuid4().hex
    recording = Recording()
    with next(Path(spark.conf.get("spark.eventLog.dir")).glob("local-*")).open(
        "rb"
    ) as event_log:
        event_log.seek(0, 2)
        sc.addJobTag(job_tag)
        try:
            yield recording
        finally:
            sc.removeJobTag(job_tag)
        sc._jsc.sc().listenerBus().waitUntilEmpty(120_000)
        stage_ids = set()
        complete_lines = (
            line
            for line in event_log
            if line.startswith(b'{"Event"') and line.endswith(b"\n")
        )
        for event in (
            json.loads(line)
            for line in complete_lines
            if job_tag.encode() in line or b"StageCompleted" in line
        ):
            match event:
                case {"physicalPlanDescription": plan}:
                    recording.plans.append(plan)
                case {"Stage IDs": ids}:
                    stage_ids.update(ids)
                case {"Stage Info": {"Stage ID": stage, "Accumulables": metrics}} if (
                    stage in stage_ids
                ):
                    recording.rows_read += sum(
                        metric["Value"]
                        for metric in metrics
                        if metric["Name"] == ROWS_READ
                    )
                    recording.rows_shuffled += sum(
                        metric["Value"]
                        for metric in metrics
                        if metric["Name"] == ROWS_SHUFFLED
                    )
