"""Replace PII and secrets with synthetic surrogates, consistently across a corpus.

Only documents with mentions are staged and joined; all others pass straight through.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from deskmill.llm.batches import split_batches
from deskmill.llm.corpus import select_texts
from deskmill.llm.entities import PII_PREFILTER_PATTERN, find_mentions
from deskmill.llm.staging import join_stage_table, write_stage_table
from deskmill.llm.surrogates import generate_candidate, format_surrogate
from deskmill.operators.relational import union_all
from deskmill.plans.workspace import scoped_scratch_dir

ENTITY_KEY = ["kind", "value"]
MENTIONS_SCHEMA = (
    "array<struct<start bigint, end bigint, kind string, value string, gender string>>"
)
REPLACEMENTS_SCHEMA = "array<struct<start bigint, end bigint, kind string>>"
FIRST_ATTEMPTS, LATER_ATTEMPTS = 2, 16


def replace_personal_data(docs: DataFrame, key: bytes | None = None) -> DataFrame:
    """Return ``doc_id``, pseudonymized ``text``, ``n_replaced`` and ``replacements`` (output spans) for each row.

    Detects email and IP addresses; phone, card, account and social security numbers; credentials; and names that
    start with a title or a common given name. An entity maps to the same surrogate in every document, regardless of
    formatting. Surrogates never collide with each other or with a real entity in the corpus. Null texts become empty
    strings, texts without mentions are unchanged, and duplicate rows are preserved.

    The same ``key`` yields the same surrogates across corpora, barring collisions. If no key is given, one is
    derived from all texts with mentions, so reproducing it requires access to all of them.
    """
    annotated = _detect_mentions(select_texts(docs))
    with scoped_scratch_dir(docs.sparkSession) as scratch_dir:
        pii_docs = annotated.where("size(mentions) > 0")
        pii_docs = write_stage_table(
            pii_docs.withColumn("row", F.monotonically_increasing_id()), scratch_dir
        )
        mentions = pii_docs.select("row", F.inline("mentions"))
        entities = write_stage_table(
            mentions.groupBy(*ENTITY_KEY).agg(F.max("gender").alias("gender")),
            scratch_dir,
        )
        surrogates = write_stage_table(
            assign_surrogates(
                entities, key or _derive_corpus_key(pii_docs), scratch_dir
            ),
            scratch_dir,
        )
        edits = (
            join_stage_table(mentions, surrogates, ENTITY_KEY, "inner")
            .groupBy("row")
            .agg(
                F.sort_array(
                    F.collect_list(F.struct("start", "end", "kind", "surrogate"))
                ).alias("edits")
            )
        )
        rewritten_docs = write_stage_table(
            _rewrite_texts(
                pii_docs.join(edits, "row").select("doc_id", "text", "edits")
            )
        )
    clean_docs = annotated.where("size(mentions) = 0").select(
        "doc_id", "text", F.array().cast(REPLACEMENTS_SCHEMA)
    )
    n_replaced = F.size("replacements").cast("bigint").alias("n_replaced")
    return rewritten_docs.union(clean_docs).select(
        "doc_id", "text", n_replaced, "replacements"
    )


def assign_surrogates(
    entities: DataFrame, key: bytes, scratch_dir: str | None = None
) -> DataFrame:
    """Assign each distinct entity (``kind``, ``value``, ``gender``) a ``surrogate`` that is unique within its kind.

    Each round generates several candidates per entity and rejects those that match a real entity or an assigned
    surrogate. Collisions are resolved by earliest attempt, then smallest value. Unassigned entities are retried.
    """
    pending = entities
    assignments = []
    attempts = range(FIRST_ATTEMPTS)
    reserved = entities.select("kind", F.col("value").alias("surrogate"))
    for start in count(FIRST_ATTEMPTS, LATER_ATTEMPTS):
        candidates = _generate_candidates(pending, key, attempts).unionByName(
            reserved.withColumn("attempt", F.lit(-1)), allowMissingColumns=True
        )
        winners = candidates.groupBy("kind", "surrogate").agg(
            F.min(F.struct("attempt", "value")).alias("winner")
        )
        accepted_by_entity = winners.where("winner.attempt >= 0").groupBy(
            "kind", "winner.value"
        )
        assignments.append(
            write_stage_table(
                accepted_by_entity.agg(
                    F.min_by("surrogate", "winner.attempt").alias("surrogate")
                ),
                scratch_dir,
            )
        )
        pending = write_stage_table(
            join_stage_table(pending, assignments[-1], ENTITY_KEY, "left_anti"),
            scratch_dir,
        )
        if pending.isEmpty():
            return union_all(assignments)
        reserved = reserved.union(assignments[-1].select("kind", "surrogate"))
        attempts = range(start, start + LATER_ATTEMPTS)


def _detect_mentions(texts: DataFrame) -> DataFrame:
    mentions_type = to_arrow_type(DataType.fromDDL(MENTIONS_SCHEMA))

    def detect_batch_mentions(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            mentions = [[]] * len(batch)
            for row_index in np.flatnonzero(
                pc.match_substring_regex(batch["text"], PII_PREFILTER_PATTERN)
            ).tolist():
                mentions[row_index] = find_mentions(batch["text"][row_index].as_py())
            yield batch.append_column("mentions", pa.array(mentions, mentions_type))

    return texts.mapInArrow(
        detect_batch_mentions, f"doc_id bigint, text string, mentions {MENTIONS_SCHEMA}"
    )


def _derive_corpus_key(pii_docs: DataFrame) -> bytes:
    hex_chunks = (
        F.substring(F.sha2("text", 256), start, 15) for start in (1, 16, 31, 46)
    )
    decimal_chunks = (F.conv(chunk, 16, 10).cast("decimal(38)") for chunk in hex_chunks)
    return repr(tuple(pii_docs.agg(*map(F.sum, decimal_chunks)).first())).encode()


def _generate_candidates(entities: DataFrame, key: bytes, attempts: range) -> DataFrame:
    def generate_batch_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            surrogates = pa.array(
                [generate_candidate(key, **row) for row in batch.to_pylist()],
                pa.string(),
            )
            yield batch.drop_columns("gender").append_column("surrogate", surrogates)

    entity_attempts = entities.select(
        *ENTITY_KEY, "gender", F.explode(F.lit(list(attempts))).alias("attempt")
    )
    return entity_attempts.mapInArrow(
        generate_batch_candidates,
        "kind string, value string, attempt int, surrogate string",
    )


def _rewrite_texts(docs: DataFrame) -> DataFrame:
    replacements_type = to_arrow_type(DataType.fromDDL(REPLACEMENTS_SCHEMA))

    def rewrite_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            texts, spans = zip(
                *map(
                    _apply_edits, batch["text"].to_pylist(), batch["edits"].to_pylist()
                )
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "text": texts,
                    "replacements": pa.array(spans, replacements_type),
                }
            )

    return docs.mapInArrow(
        rewrite_batches,
        f"doc_id bigint, text string, replacements {REPLACEMENTS_SCHEMA}",
    )


def _apply_edits(
    text: str, edits: list[dict]
) -> tuple[str, list[tuple[int, int, str]]]:
    parts, spans, cursor, offset = [], [], 0, 0
    for start, end, kind, surrogate in map(dict.values, edits):
        replacement = format_surrogate(kind, surrogate, text[start:end])
        parts += [text[cursor:start], replacement]
        spans.append((start + offset, start + offset + len(replacement), kind))
        cursor = end
        offset = offset + len(replacement) - (end - start)
    return "".join([*parts, text[cursor:]]), spans
