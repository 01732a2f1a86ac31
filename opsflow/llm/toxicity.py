"""Toxicity classification with non-negative positive-unlabelled (PU) learning.

Moderators label toxic documents but rarely clean ones. Given the class prior, the risk on the
negative class can be estimated without negative examples: it is the risk on unlabelled text minus
the contribution of its toxic documents. Training keeps that estimate non-negative, since the model
would otherwise overfit by driving it below zero (Kiryo et al., 2017).
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opsflow.llm.arrays import HashLookup, Ragged
from opsflow.llm.words import Words, iter_text_chunks
from opsflow.sources.scratch import materialize

# Word prefixes of these byte lengths are also used as terms, so inflected forms share features.
_STEM_BYTES = (5, 7)
# Repeated terms are a stronger signal, but cap them so length alone cannot make a text score toxic.
_MAX_TERM_FREQUENCY = 3


@dataclass(frozen=True)
class PuTrainingConfig:
    """Configuration for :func:`train_toxicity_model`.

    Training uses at most ``max_confirmed`` confirmed documents, sampled by id hash. Their
    ``max_candidates`` most frequent terms are counted across the corpus, and the ``max_terms`` most
    discriminative become features. Each document is assigned as unlabelled data to exactly one
    classifier, which trains on about ``documents_per_classifier`` of them.
    """

    max_confirmed: int = 20_000
    max_candidates: int = 200_000
    max_terms: int = 2_000
    documents_per_classifier: int = 50_000
    steps: int = 300
    learning_rate: float = 0.1
    sparsity: float = 0.0005


@dataclass(frozen=True)
class ToxicityModel:
    """A logistic model over term frequencies. ``terms`` holds the sorted term hashes."""

    terms: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, text_col: Column | str) -> Column:
        """Return a score in [0, 1], where >= 0.5 is toxic. Null or empty text has no terms."""

        @F.arrow_udf("double")
        def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            lookup = HashLookup(self.terms)
            for texts in batches:
                chunks = iter_text_chunks([pa.record_batch({"text": texts})])
                chunk_features = [
                    _lookup_terms(chunk["text"], lookup) for chunk in chunks
                ]
                margins = [
                    _SparseFeatures(terms).margins(self.weights)
                    for terms in chunk_features
                ]
                yield pa.array(_sigmoid(np.concatenate([[], *margins]) + self.bias))

        return score_batches(text_col)


def train_toxicity_model(
    docs_df: DataFrame,
    confirmed_df: DataFrame,
    prior: float,
    config: PuTrainingConfig = PuTrainingConfig(),
) -> ToxicityModel:
    """Train on the ``text`` of ``docs_df``, with each ``doc_id`` in ``confirmed_df`` as a positive.

    ``prior`` is the fraction of all documents that are toxic. The classifiers are trained in
    parallel and their parameters averaged. Features are derived from the text only.

    Every row is used as unlabelled data, including duplicates and rows with a null id or text. Other
    columns and unknown confirmed ids are ignored. If either table is empty or no term occurs in
    more than one confirmed document, the model scores every text 0.
    """
    if not 0 <= prior <= 1:
        raise ValueError("the prior is a share between 0 and 1")
    texts_df = docs_df.select("doc_id", F.col("text").cast("string"))
    positive_ids_df = (
        confirmed_df.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id")
    )
    positives_df = texts_df.join(
        F.broadcast(positive_ids_df.limit(config.max_confirmed)), "doc_id", "left_semi"
    )
    positives_df = materialize(
        positives_df.groupBy("doc_id").agg(F.max("text").alias("text"))
    )
    num_docs = texts_df.count()
    terms, term_scores = _select_discriminative_terms(
        texts_df, positives_df, num_docs, config
    )
    if not len(terms) or prior == 0:
        return ToxicityModel(terms, np.zeros(len(terms)), -math.inf)

    positive_features = (
        _with_terms(positives_df, terms).toArrow().sort_by("key")["terms"]
    )
    positives_broadcast = docs_df.sparkSession.sparkContext.broadcast(positive_features)

    def fit_classifier(unlabelled: pa.Table) -> pa.Table:
        samples = map(
            Ragged.from_arrow,
            (positives_broadcast.value, unlabelled.sort_by("key")["terms"]),
        )
        params = fit_non_negative_pu(*samples, prior, term_scores, config)
        return pa.table({"position": np.arange(len(params)), "value": params})

    num_classifiers = math.ceil(num_docs / config.documents_per_classifier)
    params_df = (
        _with_terms(texts_df, terms)
        .withColumn("classifier", F.pmod("key", F.lit(num_classifiers)))
        .groupBy("classifier")
        .applyInArrow(fit_classifier, "position long, value double")
        .groupBy("position")
        .agg(F.avg("value").alias("value"))
    )
    mean_params = params_df.toArrow().sort_by("position")["value"].to_numpy()
    positives_broadcast.destroy()
    return ToxicityModel(terms, mean_params[:-1], float(mean_params[-1]))


def fit_non_negative_pu(
    positives: Ragged,
    unlabelled: Ragged,
    prior: float,
    term_scores: np.ndarray,
    config: PuTrainingConfig,
) -> np.ndarray:
    """Minimize the non-negative PU risk with Adam and return the weights followed by the bias.

    With the sigmoid loss and ``p`` the predicted probability of being toxic, the risk is
    ``prior * E_positive[1 - p] + max(0, E_unlabelled[p] - prior * E_positive[p])``. While the
    difference inside ``max`` is negative, gradient ascent is applied to it instead. Weights are
    clipped at zero so benign text cannot mask toxic terms, and the L1 penalty is stronger for terms
    with lower ``term_scores``.
    """
    positives = _SparseFeatures(positives)
    unlabelled = _SparseFeatures(unlabelled)
    lr_scale = np.append(np.sqrt(term_scores / term_scores.max()), 1)
    params = np.append(
        np.zeros(len(term_scores)), math.log(prior / max(1 - prior, 1e-3))
    )
    first_moment = np.zeros_like(params)
    second_moment = np.zeros_like(params)
    l1_penalty = np.append(config.sparsity * prior / np.sqrt(term_scores), 0)
    for step in range(1, config.steps + 1):
        recall, recall_grad = positives.mean_chance(params)
        flag_rate, flag_rate_grad = unlabelled.mean_chance(params)
        negative_risk_grad = flag_rate_grad - prior * recall_grad
        if flag_rate - prior * recall >= 0:
            grad = negative_risk_grad - prior * recall_grad + l1_penalty
        else:
            grad = l1_penalty - negative_risk_grad
        first_moment += 0.1 * (grad - first_moment)
        second_moment += 0.01 * (grad**2 - second_moment)
        update = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-12)
        )
        params -= config.learning_rate * lr_scale * update
        params[:-1] = np.maximum(params[:-1], 0)
    return params


class _SparseFeatures:
    """A sparse document-term matrix, stored as the feature indices of each document."""

    def __init__(self, terms: Ragged):
        self._terms = terms.values
        self._owners = terms.owners()
        self._count = len(terms.sizes)

    def margins(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self._owners, weights[self._terms], self._count)

    def mean_chance(self, params: np.ndarray) -> tuple[float, np.ndarray]:
        """Return the mean predicted probability of being toxic and its gradient."""
        probs = _sigmoid(self.margins(params) + params[-1])
        margin_grad = probs * (1 - probs) / self._count
        weight_grad = np.bincount(
            self._terms, margin_grad[self._owners], len(params) - 1
        )
        return probs.mean(), np.append(weight_grad, margin_grad.sum())


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


def _terms(texts: pa.Array) -> Ragged:
    words = Words(texts, skip_punctuation=True)
    word_hashes = words.hashes()
    term_hashes = [
        word_hashes.values,
        *(words.hashes(size).values + size for size in _STEM_BYTES),
    ]
    return Ragged(
        np.column_stack(term_hashes).ravel(), word_hashes.offsets * len(term_hashes)
    )


def _lookup_terms(
    texts: pa.Array, lookup: HashLookup, uses: int = _MAX_TERM_FREQUENCY
) -> Ragged:
    """Return each text's term indices in ``lookup``, with at most ``uses`` occurrences per term."""
    terms = _terms(texts)
    indices = lookup.positions(terms.values)
    return Ragged(indices, terms.offsets).where(indices >= 0).as_sets(uses)


def _with_terms(texts_df: DataFrame, terms: np.ndarray) -> DataFrame:
    """Return each document's features with a hash ``key`` for deterministic sharding and sorting."""

    def extract_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lookup = HashLookup(terms)
        for chunk in iter_text_chunks(batches):
            term_indices = _lookup_terms(chunk["text"], lookup)
            yield pa.record_batch(
                {"key": chunk["key"], "terms": term_indices.to_arrow()}
            )

    keyed_df = texts_df.select(F.xxhash64("doc_id", "text").alias("key"), "text")
    return keyed_df.mapInArrow(extract_features, "key long, terms array<int>")


def _select_discriminative_terms(
    texts_df: DataFrame,
    positives_df: DataFrame,
    num_docs: int,
    config: PuTrainingConfig,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted terms most overrepresented in the positives and their log-likelihood ratios."""

    def count_all_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            terms, counts = np.unique(
                _terms(chunk["text"]).as_sets().values, return_counts=True
            )
            yield pa.record_batch({"term": terms, "n": counts})

    candidates = (
        _sum_term_counts(
            positives_df.select("text").mapInArrow(count_all_terms, "term long, n long")
        )
        .where(F.col("n") > 1)
        .orderBy(F.desc("n"), "term")
        .limit(config.max_candidates)
        .toArrow()
        .sort_by("term")
    )
    terms = candidates["term"].to_numpy()
    positive_counts = candidates["n"].to_numpy()
    if not len(terms):
        return terms, np.zeros(0)

    def count_candidate_terms(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        lookup = HashLookup(terms)
        counts = np.zeros(len(terms), dtype=np.int64)
        for chunk in iter_text_chunks(batches):
            term_indices = _lookup_terms(chunk["text"], lookup, uses=1)
            counts += np.bincount(term_indices.values, minlength=len(terms))
        yield pa.record_batch({"term": terms[counts > 0], "n": counts[counts > 0]})

    corpus_counts_df = _sum_term_counts(
        texts_df.select("text").mapInArrow(count_candidate_terms, "term long, n long")
    )
    corpus_counts = corpus_counts_df.toArrow().sort_by("term")["n"].to_numpy()
    term_scores = poisson_log_likelihood_ratio(
        positive_counts, corpus_counts * positives_df.count() / num_docs
    )
    top_idx = np.sort(np.argsort(-term_scores, kind="stable")[: config.max_terms])
    top_idx = top_idx[term_scores[top_idx] > 0]
    return terms[top_idx], term_scores[top_idx]


def poisson_log_likelihood_ratio(
    observed: np.ndarray, expected: np.ndarray
) -> np.ndarray:
    """Return the Poisson log-likelihood ratio where ``observed > expected``, and 0 elsewhere."""
    return np.where(
        observed > expected,
        observed * np.log(observed / expected) - observed + expected,
        0,
    )


def _sum_term_counts(counts_df: DataFrame) -> DataFrame:
    return counts_df.groupBy("term").agg(F.sum("n").alias("n"))
