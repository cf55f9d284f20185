"""Topic modeling with latent Dirichlet allocation (LDA) for documents with a key and a ``tokens`` array."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import LDA, LDAModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskmill.features.text import fit_vocabulary, weigh_terms
from deskmill.functions.vectors import sparse_vector
from deskmill.models.training import fit, repartition_and_sort
from deskmill.operators.sampling import DEFAULT_SEED
from deskmill.plans.workspace import materialize

CELLS_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class TopicModel:
    """An LDA model with DataFrames of its vocabulary, its training documents and their term ``counts``."""

    model: LDAModel
    vocabulary: DataFrame
    key: str
    documents: DataFrame
    counts: DataFrame

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        key: str,
        k: int = 10,
        max_iterations: int = 10,
        min_documents: int = 1,
        max_document_share: float = 1.0,
        optimizer: str = "online",
    ) -> TopicModel:
        """Fit a model with ``k`` topics. By default no terms are filtered out, and every iteration uses all rows."""
        vocabulary = materialize(
            fit_vocabulary(
                documents, min_documents, max_document_share=max_document_share
            )
        )
        lda = LDA(
            k=k,
            maxIter=max_iterations,
            optimizer=optimizer,
            subsamplingRate=1.0,
            seed=DEFAULT_SEED,
        )
        # Full-batch training does not need to downweight early iterations.
        lda.setLearningOffset(1.0).setTopicDistributionCol("mixture")
        counts = _count_vectors(documents, key, vocabulary)
        return cls(
            fit(lda, repartition_and_sort(counts, key)),
            vocabulary,
            key,
            documents,
            counts,
        )

    def term_weights(self, max_terms: int | None = None) -> DataFrame:
        """Return (topic, rank, term, weight) for each topic's top ``max_terms`` terms, or all terms by default."""
        topics = self.model.describeTopics(max_terms or self.model.vocabSize())
        ranked = topics.select(
            "topic", F.posexplode(F.arrays_zip("termIndices", "termWeights"))
        )
        weights = ranked.select("topic", F.col("pos") + 1, "col.*").toDF(
            "topic", "rank", "term_index", "weight"
        )
        return self.vocabulary.join(weights, "term_index").select(
            "topic", "rank", "term", "weight"
        )

    def top_terms(self, max_terms: int = 3) -> DataFrame:
        """Return (topic, terms) with each topic's top terms in descending order of weight."""
        sorted_terms = F.sort_array(F.collect_list(F.struct("rank", "term")))["term"]
        return (
            self.term_weights(max_terms)
            .groupBy("topic")
            .agg(sorted_terms.alias("terms"))
        )

    def mixtures(self, documents: DataFrame) -> DataFrame:
        """Return each document's key and topic ``mixture``, which is null if it has no in-vocabulary terms."""
        distributions = self.model.transform(self._counts_of(documents))
        distributions = distributions.select(
            self.key, vector_to_array(F.col("mixture")).alias("mixture")
        )
        return documents.select(self.key).join(distributions, self.key, "left")

    def quality(self, documents: DataFrame) -> tuple[float, float]:
        """Return variational bounds on the documents' log-likelihood and log-perplexity.

        The model's ``logLikelihood`` scans the whole topic matrix for every document, so it is used only for the
        topics' part of the bound. Each document's part is computed from its topic mixture and its own terms.
        """
        counts = self._counts_of(documents)
        prior = self.model.estimatedDocConcentration().toArray()
        log_topics = _dirichlet_expectation(
            self.model.topicsMatrix().toArray().T
        ).T.copy()
        log_topics_bc = documents.sparkSession.sparkContext.broadcast(log_topics)

        def compute_bounds(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield pa.record_batch(
                    {
                        "bound": _variational_bounds(batch, prior, log_topics_bc.value),
                        "n_tokens": batch["n_tokens"],
                    }
                )

        terms = F.unwrap_udt("features")
        mixture = vector_to_array(F.col("mixture"))
        scored = self.model.transform(counts).select(
            terms["indices"], terms["values"], "n_tokens", mixture
        )
        bounds = scored.toDF("terms", "tf", "n_tokens", "mixture").mapInArrow(
            compute_bounds, "bound double, n_tokens bigint"
        )
        corpus_bound, n_tokens = bounds.agg(F.sum("bound"), F.sum("n_tokens")).first()
        log_topics_bc.unpersist()
        log_likelihood = corpus_bound + self.model.logLikelihood(counts.limit(0))
        return log_likelihood, -log_likelihood / n_tokens

    def _counts_of(self, documents: DataFrame) -> DataFrame:
        """Return count vectors repartitioned across all tasks: they are small on disk, but inference is expensive."""
        counts = (
            self.counts
            if documents is self.documents
            else _count_vectors(documents, self.key, self.vocabulary)
        )
        return repartition_and_sort(counts, self.key)


def _count_vectors(documents: DataFrame, key: str, vocabulary: DataFrame) -> DataFrame:
    counts = F.sort_array(F.collect_list(F.struct("term_index", "tf")))
    features = sparse_vector(
        F.lit(vocabulary.count()), F.col("counts.term_index"), F.col("counts.tf")
    )
    terms = repartition_and_sort(weigh_terms(documents, key, vocabulary), key)
    grouped = terms.groupBy(key).agg(
        counts.alias("counts"), F.sum("tf").alias("n_tokens")
    )
    return materialize(grouped.select(key, features.alias("features"), "n_tokens"))


def _variational_bounds(
    batch: pa.RecordBatch, prior: np.ndarray, log_topics: np.ndarray
) -> np.ndarray:
    """Compute each document's contribution to the variational bound (Hoffman, Blei and Bach, 2010).

    ``log_topics`` has shape (terms, topics).
    """
    # A mixture is the mean of a Dirichlet posterior whose parameters sum to the prior's total plus the token count.
    totals = prior.sum() + batch["n_tokens"].to_numpy()
    posterior = (
        batch["mixture"].flatten().to_numpy().reshape(-1, len(prior)) * totals[:, None]
    )
    log_mixtures = _dirichlet_expectation(posterior)
    log_gamma = np.vectorize(math.lgamma, otypes=[float])
    bounds = (
        (prior - posterior) * log_mixtures + log_gamma(posterior) - log_gamma(prior)
    ).sum(axis=1)
    bounds += math.lgamma(prior.sum()) - log_gamma(totals)

    terms = batch["terms"].flatten().to_numpy()
    tf = batch["tf"].flatten().to_numpy()
    doc_indices = np.repeat(
        np.arange(len(batch)), batch["terms"].value_lengths().to_numpy()
    )
    chunk_size = math.ceil(CELLS_PER_BATCH / len(prior))
    for chunk in (
        slice(start, start + chunk_size) for start in range(0, len(terms), chunk_size)
    ):
        log_normalizers = np.logaddexp.reduce(
            log_mixtures[doc_indices[chunk]] + log_topics[terms[chunk]], axis=1
        )
        bounds += np.bincount(
            doc_indices[chunk], tf[chunk] * log_normalizers, len(batch)
        )
    return bounds


def _dirichlet_expectation(alpha: np.ndarray) -> np.ndarray:
    """Compute E[log(theta)] for theta ~ Dirichlet(alpha), with one distribution per row."""
    return _digamma(alpha) - _digamma(alpha.sum(axis=1, keepdims=True))


def _digamma(x: np.ndarray) -> np.ndarray:
    """Compute digamma for positive ``x`` using the asymptotic series at ``x + 10`` and the recurrence relation."""
    shifted = x + 10
    series = np.polyval(
        [-1 / 132, 1 / 240, -1 / 252, 1 / 120, -1 / 12, 0], 1 / shifted**2
    )
    return (
        np.log(shifted)
        - 0.5 / shifted
        + series
        - sum(1 / (x + shift) for shift in range(10))
    )
