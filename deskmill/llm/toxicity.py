"""Score toxicity using fuzzy lexicon matching and the context around each match.

Each task matches its distinct words against the lexicon (`fuzzy`), so scoring needs no shuffle. A match is weighted
by how well its spelling separates toxic from clean documents, times a context multiplier: lower in quotes or
reported speech, higher in direct address. A logistic curve maps the weighted sum and the text length to a score.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskmill.llm.batches import (
    TERM_SEPARATOR,
    EncodedWords,
    to_list_array,
    sizes_to_offsets,
    split_batches,
)
from deskmill.llm.corpus import sample_labelled_docs, select_texts
from deskmill.llm.fitting import minimize, sigmoid
from deskmill.llm.fuzzy import LexiconTrie, Term
from deskmill.llm.lexicon import COMMON_INSULTS, learn_terms
from deskmill.llm.staging import write_stage_table
from deskmill.plans.workspace import scoped_scratch_dir

# Words that address the reader, and words that introduce reported speech, in English, French, German and Spanish.
SECOND_PERSON_WORDS = (
    "you your yourself tu toi vous dich dir dein bist eres tú usted".split()
)
REPORTED_SPEECH_WORDS = (
    "said says called calling wrote writes quote quoted shouted word term insult slur "
    "dit appelé mot sagte nannte wort dijo llamó palabra"
).split()
# Quotation marks become separate tokens, normalised to the last character of each string.
OPENING_QUOTES = "\"'‘„«“"
CLOSING_QUOTES = "\"'’“»”"
WINDOW_WORDS = 8
ADDRESSED, REPORTED, QUOTED = 2.0, 0.35, 0.2

# Priors used before fitting: the fraction of a term's weight retained per edit, and the logistic coefficients.
WEIGHT_PER_EDIT = 0.85
PRIOR_COEFFICIENTS = (-2.0, 8.0, -1.0)
MAX_EDITS = 2
SLICE_BYTES = 12 * 1024 * 1024


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon, its ``weights`` by term and edit distance, and the coefficients of the calibration ``curve``.

    ``innocent`` is an allowlist of legitimate words that would otherwise match as misspelled terms.
    """

    terms: Sequence[Term]
    weights: np.ndarray
    innocent: Sequence[str] = ()
    curve: Sequence[float] = PRIOR_COEFFICIENTS

    @classmethod
    def of_terms(cls, terms: Sequence[Term]) -> ToxicityModel:
        """Build a model from a lexicon with default weights, for use without labels."""
        return cls(
            terms,
            np.ones((len(terms), 1)) * WEIGHT_PER_EDIT ** np.arange(MAX_EDITS + 1),
        )


class LexiconMatches(NamedTuple):
    """Lexicon matches in a batch of texts. Each word maps to its closest term, with ties broken by highest weight."""

    rows: np.ndarray
    words: pa.Array
    terms: np.ndarray
    edits: np.ndarray
    contexts: np.ndarray
    text_words: np.ndarray

    @classmethod
    def find(
        cls, texts: pa.Array, model: ToxicityModel, trie: LexiconTrie
    ) -> LexiconMatches:
        """Match the distinct words against the lexicon and score the context window of each occurrence."""
        words = _tokenize_with_quotes(texts)
        matches = trie.match(words.vocabulary.to_numpy(zero_copy_only=False))
        weights = model.weights[matches.terms, matches.edits]
        # A misspelled stem often has zero weight, and must not shadow a more distant term with positive weight.
        order = np.lexsort([matches.terms, -weights, matches.edits, weights == 0])
        matched_codes, first_indices = np.unique(
            matches.words[order], return_index=True
        )
        best_match = np.full(len(words.vocabulary), -1)
        best_match[matched_codes] = order[first_indices]
        best_match[_vocabulary_mask(words, model.innocent)] = -1
        positions = np.flatnonzero((best_match >= 0)[words.codes])
        rows = np.searchsorted(words.offsets, positions, "right") - 1
        codes = words.codes[positions]
        context_scores = _context_scores(words, positions, rows)
        selected = best_match[codes]
        matched_words = words.vocabulary.take(codes)
        return cls(
            rows,
            matched_words,
            matches.terms[selected],
            matches.edits[selected],
            context_scores,
            words.sizes,
        )


def _tokenize_with_quotes(texts: pa.Array) -> EncodedWords:
    words = EncodedWords.between_spaces(texts)
    opening = OPENING_QUOTES[-1]
    closing = CLOSING_QUOTES[-1]
    tokens = pc.utf8_lower(words.vocabulary)
    opens = pc.match_substring_regex(tokens, rf"^[(\[]?[{OPENING_QUOTES}]")
    closes = pc.match_substring_regex(tokens, rf"[{CLOSING_QUOTES}][.,;:!?)\]]*$")
    cleaned = pc.replace_substring_regex(tokens, TERM_SEPARATOR, " ")
    marked = pc.binary_join_element_wise(
        pc.if_else(opens, opening, ""), cleaned, pc.if_else(closes, closing, ""), " "
    )
    return words.split(pc.split_pattern(marked, " "))


def _vocabulary_mask(words: EncodedWords, targets: Sequence[str]) -> np.ndarray:
    return np.asarray(pc.is_in(words.vocabulary, pa.array(targets, pa.string())))


def _context_scores(
    words: EncodedWords, positions: np.ndarray, rows: np.ndarray
) -> np.ndarray:
    """Compute each match's context multiplier from a window of words on either side, within the same text."""
    steps = np.arange(1, WINDOW_WORDS + 1)

    def distance_to(targets: Sequence[str], direction: int) -> np.ndarray:
        window = positions[:, None] + direction * steps
        valid = (window >= words.offsets[rows, None]) & (
            window < words.offsets[rows + 1, None]
        )
        return np.where(
            valid & _vocabulary_mask(words, targets)[words.codes[window * valid]],
            steps,
            math.inf,
        ).min(axis=1)

    opening = [OPENING_QUOTES[-1]]
    closing = [CLOSING_QUOTES[-1]]
    quoted = (distance_to(opening, -1) < distance_to(closing, -1)) | (
        distance_to(closing, 1) < distance_to(opening, 1)
    )
    reported = distance_to(REPORTED_SPEECH_WORDS, -1) < distance_to(
        SECOND_PERSON_WORDS, -1
    )
    addressed = (
        np.minimum(
            distance_to(SECOND_PERSON_WORDS, -1), distance_to(SECOND_PERSON_WORDS, 1)
        )
        <= WINDOW_WORDS // 2
    )
    return np.select([quoted, reported, addressed], [QUOTED, REPORTED, ADDRESSED], 1.0)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id``, toxicity ``score`` from 0 to 1, and contributing ``matches`` in text order.

    Null text, empty text and text with no matches score 0. Identical texts get the same score.
    """
    bias, evidence_coef, length_coef = model.curve
    log_odds = (
        bias + evidence_coef * F.log1p("evidence") + length_coef * F.log1p("n_words")
    )
    score = F.when(F.col("evidence") > 0, 1 / (1 + F.exp(-log_odds))).otherwise(0.0)
    return _with_evidence(select_texts(docs), model).select(
        "doc_id", score.alias("score"), "matches"
    )


def _with_evidence(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Replace the ``text`` column with ``evidence``, ``n_words`` and ``matches``."""

    def compute_evidence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = LexiconTrie(model.terms)
        term_texts = pa.array([term.text for term in model.terms], pa.string())
        for batch in split_batches(batches, SLICE_BYTES):
            hits = LexiconMatches.find(batch["text"], model, trie)
            weights = model.weights[hits.terms, hits.edits]
            fields = {
                "word": hits.words,
                "term": term_texts.take(hits.terms),
                "edits": hits.edits,
                "weight": weights,
                "context": hits.contexts,
            }
            has_weight = weights > 0
            matches = pa.record_batch(fields).filter(has_weight).to_struct_array()
            yield pa.record_batch(
                {name: batch[name] for name in batch.column_names if name != "text"}
                | {
                    "evidence": np.bincount(
                        hits.rows, weights * hits.contexts, len(batch)
                    ).astype(float),
                    "n_words": hits.text_words.astype(np.int64),
                    "matches": to_list_array(
                        matches,
                        sizes_to_offsets(
                            np.bincount(hits.rows[has_weight], None, len(batch))
                        ),
                    ),
                }
            )

    matches_ddl = "matches array<struct<word string, term string, edits bigint, weight double, context double>>"
    return docs.mapInArrow(
        compute_evidence,
        f"{docs.drop('text').schema.toDDL()}, evidence double, n_words bigint, {matches_ddl}",
    )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    known_terms: Sequence[str] = tuple(COMMON_INSULTS),
    max_documents: int = 20_000,
    max_terms: int = 2_000,
    max_spellings: int = 100_000,
) -> ToxicityModel:
    """Fit a model on at most ``max_documents`` rows from `sample_labelled_docs`, where ``label`` 1 means toxic.

    The lexicon contains ``known_terms`` plus at most ``max_terms`` learned terms. Its weights are fitted on the
    ``max_spellings`` most frequent matching words. With no examples, the known terms keep their default weights.
    """
    with scoped_scratch_dir(docs.sparkSession) as scratch_dir:
        sample = write_stage_table(
            sample_labelled_docs(docs, labels, max_documents), scratch_dir
        )
        model = ToxicityModel.of_terms(
            sorted(
                {*map(Term, known_terms), *learn_terms(sample, scratch_dir, max_terms)}
            )
        )
        model = _fit_term_weights(model, _spellings(sample, model, max_spellings))
        examples = (
            _with_evidence(sample, model).drop("matches").toArrow().sort_by("doc_id")
        )
        coefficients = _fit_calibration_curve(
            *(examples[name].to_numpy() for name in ("evidence", "n_words", "label"))
        )
        return replace(model, curve=coefficients)


def _spellings(sample: DataFrame, model: ToxicityModel, limit: int) -> pa.Table:
    """Return the most frequent matching words with ``term``, ``edits``, and ``toxic`` and ``clean`` document counts."""

    def find_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = LexiconTrie(model.terms)
        for batch in split_batches(batches, SLICE_BYTES):
            hits = LexiconMatches.find(batch["text"], model, trie)
            doc_columns = {
                name: batch[name].take(hits.rows) for name in ("doc_id", "label")
            }
            yield pa.record_batch(
                doc_columns
                | {"word": hits.words, "term": hits.terms, "edits": hits.edits}
            )

    return (
        sample.mapInArrow(
            find_matches,
            "doc_id bigint, label int, word string, term bigint, edits bigint",
        )
        .distinct()
        .groupBy("word", "term", "edits")
        .agg(
            F.count_if(F.col("label") == 1).alias("toxic"),
            F.count_if(F.col("label") == 0).alias("clean"),
        )
        .orderBy(F.desc(F.col("toxic") + F.col("clean")), "word")
        .limit(limit)
        .toArrow()
    )


def _fit_term_weights(model: ToxicityModel, spellings: pa.Table) -> ToxicityModel:
    """Weight each term by the smoothed fraction of its documents that are toxic.

    Misspellings contribute only the margin by which their toxic documents outnumber their clean ones. Edit distances
    with no observations fall back to the term's discounted weight at one edit fewer.
    """
    terms, edits, toxic, clean = (
        spellings[name].to_numpy() for name in ("term", "edits", "toxic", "clean")
    )
    is_allowlisted = (edits > 0) & (clean >= 3) & (clean > toxic)
    margins, totals = np.zeros((2, *model.weights.shape))
    # An allowlisted word no longer matches, but still lowers the weight because similar false positives may be unseen.
    np.add.at(
        margins,
        (terms, edits),
        np.where(is_allowlisted, -1, toxic - clean * (edits > 0)),
    )
    np.add.at(totals, (terms, edits), np.where(is_allowlisted, 1, toxic + clean))
    weights = np.empty_like(margins)
    prior = 1.0
    pseudocount = 8
    for distance in range(MAX_EDITS + 1):
        margin = (margins[:, distance] + pseudocount * prior) / (
            totals[:, distance] + pseudocount
        )
        weights[:, distance] = np.maximum(margin, 0)
        prior = WEIGHT_PER_EDIT * weights[:, distance]
    return replace(
        model,
        weights=weights,
        innocent=spellings["word"].filter(pa.array(is_allowlisted)).to_pylist(),
    )


def _fit_calibration_curve(
    evidence: np.ndarray,
    n_words: np.ndarray,
    labels: np.ndarray,
    l2_penalty: float = 0.2,
) -> tuple[float, ...]:
    """Fit a logistic regression on documents with positive evidence, L2-regularised towards the prior coefficients."""
    features = np.column_stack(
        [np.ones(len(labels)), np.log1p(evidence), np.log1p(n_words)]
    )[evidence > 0]
    labels = labels[evidence > 0]

    def loss_and_gradient(coefficients: np.ndarray) -> tuple[float, np.ndarray]:
        log_odds = features @ coefficients
        delta = coefficients - PRIOR_COEFFICIENTS
        loss = (
            np.logaddexp(0, (1 - 2 * labels) * log_odds).sum()
            + l2_penalty * delta @ delta / 2
        )
        return loss, (sigmoid(log_odds) - labels) @ features + l2_penalty * delta

    return tuple(minimize(loss_and_gradient, np.array(PRIOR_COEFFICIENTS)).tolist())
