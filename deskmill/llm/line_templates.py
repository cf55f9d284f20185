"""Remove boilerplate lines by mining templates that recur across documents.

Lines are parsed like log messages, using a fixed-depth tree keyed first by token count and then by each leading
token (He et al., "Drain", 2017). Tokens that look like variables are masked with wildcards up front.
Within a leaf, positions where a line differs from the other lines also become wildcards.

A sequential parser would produce order-dependent templates and would need an entire leaf in a single task. This
implementation counts token support instead, so a leaf of any size is an ordinary aggregation.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskmill.functions.columns import bind, indices
from deskmill.llm.corpus import digest, text_key, unique_column_name, sanitized_text
from deskmill.llm.staging import join_stage_table, write_stage_table
from deskmill.plans.execution import with_column_once
from deskmill.plans.workspace import scoped_scratch_dir

WILDCARD = "<*>"
# Tokens containing this pattern are treated as variables: numbers, dates, IDs, addresses or URLs.
VARIABLE_TOKEN_PATTERN = r"[0-9@]|://"


@dataclass(frozen=True)
class TemplateConfig:
    """Template mining settings, including how many distinct texts must contain a template for it to be boilerplate.

    A token's support is the number of lines in its leaf with that token at that position. A line's support is the
    highest support reached by at least a ``similarity`` fraction of its tokens. Tokens with at most half the line's
    support are treated as variables.
    """

    min_documents: int = 5
    leading_tokens: int = 3
    similarity: float = 0.7


def dedup_lines(
    docs: DataFrame, config: TemplateConfig = TemplateConfig()
) -> DataFrame:
    """Return ``doc_id``, ``text`` without boilerplate, ``n_lines``, ``n_removed`` and ``removed_lines`` for each row.

    Lines are split on line feeds and numbered from 0. Every occurrence of a recurring template is removed, including
    the first. Blank lines are kept. Identical texts and duplicate rows count as one document, since a duplicated
    document is not boilerplate; a line repeated within a text also counts once. A null or empty text yields an empty
    string with zero lines.
    """
    rows = docs.select(
        F.col("doc_id").cast("bigint"),
        text_key().alias("text_key"),
        sanitized_text().alias("text"),
    )
    removed_lines = F.coalesce("removed", F.array().cast("array<int>"))
    return join_stage_table(
        rows, _find_boilerplate_lines(docs, config), ["text_key"]
    ).select(
        "doc_id",
        _remove_lines(F.col("removed")).alias("text"),
        F.when(F.col("text") != "", F.size(F.split("text", "\n")))
        .otherwise(0)
        .cast("bigint")
        .alias("n_lines"),
        F.size(removed_lines).cast("bigint").alias("n_removed"),
        removed_lines.alias("removed_lines"),
    )


def drop_boilerplate(
    docs: DataFrame, config: TemplateConfig = TemplateConfig()
) -> DataFrame:
    """Remove boilerplate from ``text`` as `dedup_lines` does, preserving all input columns.

    Rows left blank by the removal are dropped. All other rows are kept, including those with null text.
    """
    key_col = unique_column_name(docs, "text_key")
    removed_col = unique_column_name(docs, "removed")
    annotated = join_stage_table(
        docs.withColumn(key_col, text_key()),
        _find_boilerplate_lines(docs, config).toDF(key_col, removed_col),
        [key_col],
    )
    cleaned = with_column_once(annotated, "text", _remove_lines(F.col(removed_col)))
    return cleaned.filter(
        F.col(removed_col).isNull() | F.col("text").rlike(r"\S")
    ).drop(key_col, removed_col)


def find_recurring_templates(
    docs: DataFrame, config: TemplateConfig = TemplateConfig()
) -> DataFrame:
    """Return each ``template`` whose lines `dedup_lines` removes, with its document frequency ``n_documents``."""
    with scoped_scratch_dir(docs.sparkSession) as scratch_dir:
        return write_stage_table(
            _filter_recurring(_assign_templates(docs, config, scratch_dir), config)
        )


def _remove_lines(line_numbers: Column) -> Column:
    def filter_lines(lines: Column) -> Column:
        return F.transform(
            F.array_except(indices(F.size(lines)), line_numbers), lambda i: lines[i]
        )

    cleaned = F.array_join(bind(F.split(sanitized_text(), "\n"), filter_lines), "\n")
    return F.when(line_numbers.isNull(), F.col("text")).otherwise(cleaned)


def _find_boilerplate_lines(docs: DataFrame, config: TemplateConfig) -> DataFrame:
    """Return a staged table of boilerplate line numbers (``removed``) for each ``text_key`` that has any."""
    with scoped_scratch_dir(docs.sparkSession) as scratch_dir:
        lines = _assign_templates(docs, config, scratch_dir)
        boilerplate = join_stage_table(
            lines,
            write_stage_table(_filter_recurring(lines, config), scratch_dir),
            ["template"],
            "left_semi",
        )
        line_numbers = F.sort_array(F.flatten(F.collect_list("numbers")))
        return write_stage_table(
            boilerplate.groupBy("text_key").agg(line_numbers.alias("removed"))
        )


def _filter_recurring(lines: DataFrame, config: TemplateConfig) -> DataFrame:
    template_counts = lines.groupBy("template").agg(
        F.count_distinct("text_key").alias("n_documents")
    )
    return template_counts.filter(F.col("n_documents") >= config.min_documents)


def _parse_lines(docs: DataFrame, config: TemplateConfig) -> DataFrame:
    """Return the ``text_key``, line ``number``, masked ``tokens`` and parse tree ``leaf`` of each non-blank line."""
    lines = docs.select(text_key().alias("text_key"), "text").select(
        "text_key",
        F.posexplode(F.split(sanitized_text(), "\n")).alias("number", "line"),
    )
    line = F.col("line")
    masked = F.regexp_replace(
        F.regexp_replace(line, r"\s", " "),
        rf"(?<![^ ])[^ ]*?(?:{VARIABLE_TOKEN_PATTERN})[^ ]*",
        WILDCARD,
    )
    # Fast path: most lines have no variables or non-space whitespace, so they skip both replacements.
    normalized = F.when(line.rlike(r"[0-9@/\t-\r]"), masked).otherwise(line)
    tokens = F.col("tokens")
    leaf = F.xxhash64(F.size(tokens), F.slice(tokens, 1, config.leading_tokens))
    return (
        with_column_once(lines, "tokens", F.array_remove(F.split(normalized, " "), ""))
        .filter(F.size(tokens) > 0)
        .select("text_key", "number", tokens, leaf.alias("leaf"))
    )


def _assign_templates(
    docs: DataFrame, config: TemplateConfig, scratch_dir: str
) -> DataFrame:
    """Stage the ``template`` and ``numbers`` of each text's lines, skipping lines too rare for a recurring template."""
    lines = write_stage_table(
        _select_frequent_leaf_lines(docs, config, scratch_dir), scratch_dir
    ).withColumn("line_key", digest(F.col("line")))
    line_counts = write_stage_table(
        lines.groupBy("line_key", "leaf", "line").count(), scratch_dir
    )
    with_templates = join_stage_table(
        lines,
        write_stage_table(
            _infer_templates(line_counts, config, scratch_dir), scratch_dir
        ),
        ["line_key"],
        "inner",
    )
    return write_stage_table(
        with_templates.select("text_key", "numbers", "template"), scratch_dir
    )


def _select_frequent_leaf_lines(
    docs: DataFrame, config: TemplateConfig, scratch_dir: str
) -> DataFrame:
    """Return each text's masked lines and ``numbers``, for leaves with at least ``min_documents`` distinct texts."""
    lines = _parse_lines(docs, config)
    leaves = lines.groupBy("leaf").agg(
        (F.count_distinct("text_key") >= config.min_documents).alias("is_busy")
    )
    return (
        join_stage_table(
            lines,
            write_stage_table(leaves.filter("is_busy").select("leaf"), scratch_dir),
            ["leaf"],
            "left_semi",
        )
        .groupBy("text_key", "leaf", F.array_join("tokens", " ").alias("line"))
        .agg(F.collect_set("number").alias("numbers"))
    )


def _infer_templates(
    line_counts: DataFrame, config: TemplateConfig, scratch_dir: str
) -> DataFrame:
    """Infer a ``template`` for each distinct line with enough support, given the ``count`` of texts containing it."""
    tokens = (
        line_counts.select(
            "line_key", "leaf", "count", F.split("line", " ").alias("tokens")
        )
        .select(
            "*",
            F.size("tokens").alias("n_tokens"),
            F.posexplode("tokens").alias("position", "token"),
        )
        .drop("tokens")
    )
    token_keys = ["leaf", "position", "token"]
    token_support = tokens.groupBy(*token_keys).agg(F.sum("count").alias("support"))
    # Tokens that fail this filter would be wildcards in every line that meets the minimum support.
    frequent_tokens = token_support.filter(2 * F.col("support") > config.min_documents)
    min_matching_tokens = F.ceil(F.col("n_tokens") * config.similarity - 1e-9).cast(
        "int"
    )
    return (
        join_stage_table(
            tokens, write_stage_table(frequent_tokens, scratch_dir), token_keys, "inner"
        )
        .groupBy("line_key", "n_tokens")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("support", "position", "token")), asc=False
            ).alias("agreed")
        )
        .withColumn("support", F.get("agreed", min_matching_tokens - 1).support)
        .filter(F.col("support") >= config.min_documents)
        .select(
            "line_key",
            _build_template(F.col("agreed"), F.col("support"), F.col("n_tokens")).alias(
                "template"
            ),
        )
    )


def _build_template(
    frequent_tokens: Column, line_support: Column, n_tokens: Column
) -> Column:
    def render_template(constants: Column) -> Column:
        literals = F.transform(constants, lambda token: token.dropFields("support"))
        wildcards = F.transform(
            F.array_except(indices(n_tokens), constants.position),
            lambda position: F.struct(
                position.alias("position"), F.lit(WILDCARD).alias("token")
            ),
        )
        return F.array_join(F.sort_array(F.concat(literals, wildcards)).token, " ")

    return bind(
        F.filter(frequent_tokens, lambda token: 2 * token.support > line_support),
        render_template,
    )
