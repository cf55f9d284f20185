"""Small tables with known patterns for the models to learn, plus edge-case rows to test robustness.

All rows are synthetic test data.
"""

from __future__ import annotations

import math
import random
from collections.abc import Iterator
from datetime import datetime, timedelta
from pathlib import Path

from pyspark.sql import SparkSession

from deskmill.sources.tables import SCHEMAS
from tests.support import table

START = datetime(2024, 3, 1)
FIRST_ID = 2**40


def write_synthetic_tables(spark: SparkSession, output_dir: Path) -> str:
    """Write the input tables for the model jobs to a directory and return its path."""
    generators = {
        "labelled_points": _generate_points,
        "articles": _generate_articles,
        "activities": _generate_tasks,
    }
    tables = {
        name: [
            (FIRST_ID + i, *row) for i, row in enumerate(generate(random.Random(name)))
        ]
        for name, generate in generators.items()
    }
    for name, rows in (
        tables | {"ratings": list(_generate_ratings(random.Random(1)))}
    ).items():
        table(spark, rows, SCHEMAS[name]).coalesce(1).write.parquet(
            f"{output_dir}/{name}.parquet"
        )
    return str(output_dir)


def _generate_points(chance: random.Random) -> Iterator[tuple]:
    """Yield points where feature 0 predicts clicks, features 2 to 4 the segment, and features 2 and 6 the amount."""
    for i in range(600):
        segment = i % 3
        x = [
            chance.gauss(4 * (feature_idx - 2 == segment), 0.7)
            for feature_idx in range(6)
        ]
        x += [
            chance.random(),
            0.0,
            chance.randrange(3),
            chance.randrange(7),
            chance.randrange(2),
            1.0,
        ]
        clicked = int(x[0] + chance.gauss(0, 0.1) > 0)
        amount = 2 * x[2] + 12 * x[6] + chance.gauss(0, 0.5)
        yield x, chance.choice(["XA", "xa", "", None]), i % 24, clicked, segment, amount
    for invalid_features in (
        None,
        [],
        x[:5],
        [*x, 1.0],
        [None] * 12,
        [math.nan] * 12,
        [math.inf] * 12,
    ):
        yield invalid_features, "XB", 1, 1, 1, 1.0
    for invalid_labels in ((None, None, None), (7, -1, math.nan), (-1, 9, math.inf)):
        yield x, None, None, *invalid_labels


def _generate_articles(chance: random.Random) -> Iterator[tuple]:
    """Yield articles on ten topics with distinct vocabularies. Odd-numbered topics are labelled technical."""
    for i in range(200):
        topic = i % 10
        words = [f"theme{topic}word{chance.randrange(8)}" for _ in range(12)]
        words += [f"filler{chance.randrange(20)}" for _ in range(30)]
        yield "The title", " ".join(words), "en", [], topic % 2, 0, START
    for content, label in (
        (None, 0),
        ("", 0),
        ("of the", 0),
        ("汉字 😀", None),
        ("theme1word1", 5),
    ):
        yield None, content, None, None, label, None, None


def _generate_tasks(chance: random.Random) -> Iterator[tuple]:
    """Yield tasks with exponentially distributed durations whose mean depends on the task name."""
    mean_hours = {"quick": 2, "slow": 20, None: 8}
    durations = [
        (name, timedelta(hours=chance.expovariate(1 / mean)))
        for name, mean in [*mean_hours.items()] * 150
    ]
    for name, duration in [
        *durations,
        ("quick", timedelta(0)),
        ("quick", -timedelta(hours=1)),
        ("slow", None),
    ]:
        yield 1, "expense", 1, "userTask", name, None, START, (
            None if duration is None else START + duration
        )


def _generate_ratings(chance: random.Random) -> Iterator[tuple]:
    """Yield ratings for two user segments that each prefer five items and rate the rest of a large catalogue low."""
    for user in range(80):
        for item in [*chance.sample(range(10), 8), *chance.sample(range(10, 150), 8)]:
            is_preferred = item < 10 and item % 2 == user % 2
            yield FIRST_ID + user, -FIRST_ID - item, (
                5.0 if is_preferred else chance.choice([1.0, 1.5, 2.0])
            ), START
    for rating in (None, math.nan, 1.0, 1.0):
        yield FIRST_ID, -FIRST_ID, rating, START - timedelta(days=1)
