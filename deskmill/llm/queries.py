"""Corpus jobs that read the ``documents``, ``labels`` and ``benchmark`` tables from a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskmill.llm import bpe, decontamination, line_templates, quality, search, toxicity
from deskmill.llm.corpus import (
    is_held_out,
    read_corpus,
    tokenizer_file,
    read_training_labels,
)
from deskmill.llm.jaccard import jaccard_components
from deskmill.llm.pii import replace_personal_data
from deskmill.llm.segments import SimilarityConfig
from deskmill.llm.suffix_dedup import dedup_substrings
from deskmill.llm.token_counts import UnigramModel, count_tokens

BPE_TOKENIZER = "word_bpe_49k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"


def bpe_digests(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Round-trip each document through BPE; return its token count and digests of the token IDs and decoded text."""
    model = bpe.BpeModel.load(tokenizer_path or tokenizer_file(BPE_TOKENIZER))
    return bpe.decode(bpe.encode(read_corpus(spark, data_dir), model), model).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def similar_documents(
    spark: SparkSession, data_dir: str, k: int = 10, query_every: int = 100
) -> DataFrame:
    """Return the top-k BM25 hits, including self-matches, for each document whose ID is a multiple of ``query_every``."""
    docs = read_corpus(spark, data_dir)
    queries = docs.filter(F.col("doc_id") % query_every == 0).select(
        F.col("doc_id").alias("query_id"), "text"
    )
    return search.search(search.build_shards(docs), queries, k)


def benchmark_contamination(
    spark: SparkSession, data_dir: str, similarity: float = 0.8
) -> DataFrame:
    """Return the documents that contain a benchmark item, with the matched item and its position."""
    docs = read_corpus(spark, data_dir)
    benchmark = read_corpus(spark, data_dir, "benchmark")
    return decontamination.find_contamination(
        docs, benchmark, decontamination.MatchConfig(similarity)
    )


def repeated_substrings(
    spark: SparkSession, data_dir: str, min_bytes: int = 400, passage_words: int = 51
) -> DataFrame:
    """Remove repeated substrings from each document; return removal counts and a digest of the remaining text.

    ``n_repeated_words`` counts the words in repeated passages of at least ``passage_words`` words, removed or not.
    This requires a second sort; set ``passage_words`` to 0 to skip it and omit the column.
    """
    n_words = F.aggregate(
        "passages",
        F.lit(0).cast("bigint"),
        lambda acc, span: acc + span.end - span.start,
    )
    return dedup_substrings(
        read_corpus(spark, data_dir), min_bytes, passage_words=passage_words
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
        *([n_words.alias("n_repeated_words")] if passage_words else []),
    )


def unigram_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Count the tokens in each document using a unigram model built from a SentencePiece vocabulary."""
    model = UnigramModel.load(tokenizer_path or tokenizer_file(PIECE_TOKENIZER))
    return count_tokens(read_corpus(spark, data_dir), model)


def quality_scores(
    spark: SparkSession, data_dir: str, threshold: float = 0.5
) -> DataFrame:
    """Score each document's quality with a model trained on the labels that are not held out."""
    docs = read_corpus(spark, data_dir)
    model = quality.fit_quality_model(
        docs, read_training_labels(spark, data_dir, "quality")
    )
    return _with_predictions(quality.score_quality(docs, model), threshold)


def personal_data_surrogates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the PII in each document with surrogate values, keyed by ``spark.deskmill.llm.secret`` if set."""
    return replace_personal_data(
        read_corpus(spark, data_dir),
        spark.conf.get("spark.deskmill.llm.secret", "").encode(),
    )


def near_duplicate_groups(
    spark: SparkSession, data_dir: str, shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Assign each document to a near-duplicate group by exact Jaccard similarity of word shingles."""
    return jaccard_components(
        read_corpus(spark, data_dir), SimilarityConfig(shingle_words, percent)
    )


def toxicity_scores(
    spark: SparkSession, data_dir: str, threshold: float = 0.7
) -> DataFrame:
    """Score each document's toxicity with a model trained on the labels that are not held out."""
    docs = read_corpus(spark, data_dir)
    model = toxicity.fit_toxicity_model(
        docs, read_training_labels(spark, data_dir, "toxic")
    )
    return _with_predictions(toxicity.score_toxicity(docs, model), threshold)


def boilerplate_removal(
    spark: SparkSession, data_dir: str, min_documents: int = 5
) -> DataFrame:
    """Remove the lines whose template recurs across documents."""
    return line_templates.dedup_lines(
        read_corpus(spark, data_dir), line_templates.TemplateConfig(min_documents)
    )


def _with_predictions(scored_docs: DataFrame, threshold: float) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    detail_columns = (
        name for name in scored_docs.columns if name not in ("doc_id", "score")
    )
    return scored_docs.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted, *detail_columns
    )
