"""Document toxicity scoring and toxic span detection with a sequence tagger.

1. Labels usually exist only at the document level. Words and prefixes that are strongly
   overrepresented in toxic documents are treated as cues and provide weak token-level labels.
2. A conditional random field (CRF) is trained on those token labels.
3. Spans are extracted from the CRF marginals, and logistic regression maps the marginals to a score.

Scores depend only on the text. The model is fitted on a bounded sample and then applied to every
word of every document without a shuffle.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from resow.llm.arrays import (
    lengths_to_offsets,
    to_list_array,
    batch_slices,
    iter_text_batches,
)
from resow.llm.crf import NUM_HASHED_FEATURES, Chains, Tagger
from resow.llm.documents import Documents, text_or_empty
from resow.llm.words import TokenizedTexts
from resow.sources.tables import create_local_df
from resow.storage.scratch import temporary_tables

SAMPLE_DOCUMENTS = 5000
SAMPLE_BYTES = 12 << 20
# A token's features are the full word and its prefixes of these lengths.
PREFIX_LENGTHS = (4, 5, 6, 7)
# Prior assumptions: about one feature in a thousand is a cue, and a cue is about twenty times as
# common in toxic documents as in non-toxic ones.
CUE_PRIOR = 1e-3
CUE_ODDS = 20
# Maximum number of distinct words per document that count as evidence for or against a feature.
MAX_EVIDENCE_COUNT = 3
SPAN_THRESHOLD = 0.5
L2_PENALTY = 0.05
BYTES_PER_BATCH = 1 << 19
TOKENS_PER_BATCH = 1 << 16


@dataclass(frozen=True)
class ToxicityModel:
    """A CRF tagger and the coefficients that map its marginals to document-level log odds."""

    tagger: Tagger
    coefficients: np.ndarray

    @classmethod
    def fit(
        cls, texts: Sequence[str], is_toxic: np.ndarray, weights: np.ndarray
    ) -> "ToxicityModel":
        """Fit on labelled texts, each weighted by the number of documents it represents."""
        chains = _build_chains(texts)
        tagger = Tagger.fit(chains, label_tokens(chains, is_toxic))
        batches = map(
            chains.part, batch_slices(np.diff(chains.bounds), TOKENS_PER_BATCH)
        )
        features = [
            _build_document_features(tagger.marginals(batch)[0], batch.bounds)
            for batch in batches
        ]
        # Add an empty, non-toxic document so the regression is defined even without labels.
        features.append(_build_document_features(np.zeros(0), np.zeros(2, np.int64)))
        labels = np.append(is_toxic, False)
        weights = np.append(weights, 1.0)
        return cls(
            tagger,
            _fit_logistic_regression(
                np.vstack(features), labels, weights / weights.mean()
            ),
        )

    def judge(self, texts: Sequence[str]) -> pa.StructArray:
        """Return the toxicity ``score`` and toxic ``spans`` of each text."""
        tokens = TokenizedTexts(texts)
        chains = Chains(_hash_features(tokens), tokens.bounds)
        token_probs = self.tagger.marginals(chains)[0]
        scores = _sigmoid(
            _build_document_features(token_probs, tokens.bounds) @ self.coefficients
        )

        is_toxic = token_probs >= SPAN_THRESHOLD
        continuations = np.flatnonzero(is_toxic[:-1] & is_toxic[1:] & chains.links())
        first_tokens = np.setdiff1d(np.flatnonzero(is_toxic), continuations + 1)
        last_tokens = np.setdiff1d(np.flatnonzero(is_toxic), continuations)
        offsets = (
            tokens.starts[first_tokens],
            tokens.starts[last_tokens] + tokens.lengths[last_tokens],
        )
        spans = pa.StructArray.from_arrays(
            [x.astype(np.int32) for x in offsets], ["start", "end"]
        )
        spans_by_text = to_list_array(
            spans, np.searchsorted(first_tokens, tokens.bounds)
        )
        return pa.StructArray.from_arrays([scores, spans_by_text], ["score", "spans"])


def train(
    docs: DataFrame,
    labels: DataFrame,
    sample_documents: int = SAMPLE_DOCUMENTS,
    sample_bytes: int = SAMPLE_BYTES,
) -> ToxicityModel:
    """Fit a model on ``docs`` joined by ``doc_id`` to the binary ``toxic`` column of ``labels``.

    Samples at most ``sample_documents`` distinct texts and ``sample_bytes`` bytes per class,
    selected by text hash. Null labels and ids are ignored. A text or id with multiple labels is
    toxic if any of them is positive. Without toxic examples, every text gets a low score.
    """
    doc_labels = labels.filter("toxic IS NOT NULL").groupBy("doc_id")
    doc_labels = doc_labels.agg(F.max(F.col("toxic").cast("int") > 0).alias("toxic"))
    texts_df = docs.select("doc_id", text_or_empty().alias("text")).withColumn(
        "draw", F.xxhash64("text")
    )
    deduped_df = (
        texts_df.select("doc_id", "draw", F.octet_length("text").alias("bytes"))
        .filter(F.col("bytes") <= sample_bytes)
        .join(doc_labels, "doc_id")
        .groupBy("draw")
        .agg(F.max("toxic").alias("toxic"), F.max("bytes").alias("bytes"))
    )
    with temporary_tables(docs.sparkSession) as stage:
        deduped_df = stage(deduped_df)
        sample = {}
        for label, class_count in deduped_df.groupBy("toxic").count().collect():
            candidates = (
                deduped_df.filter(F.col("toxic") == label)
                .orderBy("draw")
                .take(sample_documents)
            )
            sample_size = np.count_nonzero(
                np.cumsum([row.bytes for row in candidates]) <= sample_bytes
            )
            sample |= {
                row.draw: (label, class_count / sample_size)
                for row in candidates[:sample_size]
            }

    sample_keys_df = create_local_df(docs.sparkSession, zip(sample), "draw long")
    sample_df = (
        texts_df.join(F.broadcast(sample_keys_df), "draw")
        .select("draw", "text")
        .distinct()
    )
    # Sort by the low hash bits to interleave the classes; sampling skews the high bits by class.
    rows = sorted(sample_df.collect(), key=lambda row: (row.draw % (1 << 32), row.text))
    label, weights = np.array([sample[row.draw] for row in rows]).reshape(-1, 2).T
    return ToxicityModel.fit([row.text for row in rows], label > 0, weights)


def score_documents(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add the ``score`` (toxicity probability) and ``spans`` columns.

    Each span holds the ``start`` and ``end`` code point offsets of consecutive words that are more
    likely toxic than not. Null or empty texts get no spans and the baseline score. Even very long
    texts are tagged as a single sequence. Rows are scored independently; see ``documents`` for how
    other columns and empty tables are handled.
    """

    @F.arrow_udf("score double, spans array<struct<start: int, end: int>>")
    def predict_toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for texts in iter_text_batches(batch, BYTES_PER_BATCH):
                yield model.judge(texts.to_pylist())

    corpus = Documents.of(docs)
    scored_df = corpus.rows.withColumn("verdict", predict_toxicity(text_or_empty()))
    return corpus.result(
        scored_df, score=F.col("verdict.score"), spans=F.col("verdict.spans")
    )


def label_tokens(chains: Chains, is_toxic: np.ndarray) -> np.ndarray:
    """Derive token labels from document labels by marking the cues in toxic documents as toxic.

    A feature counts as a cue if its posterior log odds of being one are positive. Words are
    deduplicated within each document, so repeating a word adds no evidence.
    """
    lengths = np.diff(chains.bounds)
    classes = is_toxic.astype(np.int64)
    # Both arrays are indexed by class: 0 for non-toxic documents, 1 for toxic ones.
    word_counts = np.ones(2)
    feature_counts = np.zeros((2, NUM_HASHED_FEATURES), np.float32)
    for batch in batch_slices(lengths, TOKENS_PER_BATCH):
        doc_indices = np.repeat(np.arange(batch.start, batch.stop), lengths[batch])
        pairs = doc_indices * NUM_HASHED_FEATURES + chains.part(batch).features
        unique_indices = np.unique(pairs[0], return_index=True)[1]
        word_counts += np.bincount(classes[doc_indices[unique_indices]], minlength=2)
        unique_pairs, counts = np.unique(pairs[:, unique_indices], return_counts=True)
        pair_docs, pair_features = np.divmod(unique_pairs, NUM_HASHED_FEATURES)
        np.add.at(
            feature_counts,
            (classes[pair_docs], pair_features),
            np.minimum(counts, MAX_EVIDENCE_COUNT),
        )

    clean_log_ratio = -math.log1p((CUE_ODDS - 1) * word_counts[1] / word_counts.sum())
    log_odds = (
        clean_log_ratio * feature_counts[0]
        + (clean_log_ratio + math.log(CUE_ODDS)) * feature_counts[1]
    )
    is_cue = log_odds + math.log(CUE_PRIOR) > 0
    return np.any([is_cue[indices] for indices in chains.features], axis=0) & np.repeat(
        is_toxic, lengths
    )


def _hash_features(tokens: TokenizedTexts) -> np.ndarray:
    return (np.stack(tokens.hashes(PREFIX_LENGTHS)) % NUM_HASHED_FEATURES).astype(
        np.int32
    )


def _build_chains(texts: Sequence[str]) -> Chains:
    """Build the CRF input sequences, tokenizing twice to avoid a second copy of the features."""
    batches = list(batch_slices([len(text) for text in texts], BYTES_PER_BATCH))
    bounds = lengths_to_offsets(
        [n for batch in batches for n in np.diff(TokenizedTexts(texts[batch]).bounds)]
    )
    chains = Chains(np.empty((1 + len(PREFIX_LENGTHS), bounds[-1]), np.int32), bounds)
    for batch in batches:
        chains.part(batch).features[:] = _hash_features(TokenizedTexts(texts[batch]))
    return chains


def _build_document_features(token_probs: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return an intercept and log-scaled sum(p), sum(p**2) and token count for each document."""
    lengths = np.diff(bounds)
    doc_indices = np.repeat(np.arange(len(lengths)), lengths)
    sums, square_sums = (
        np.bincount(doc_indices, p, len(lengths)) for p in (token_probs, token_probs**2)
    )
    return np.column_stack(
        [np.ones(len(lengths)), *np.log1p([sums, square_sums, lengths / 256])]
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Fit an L2-regularized logistic regression using damped Newton steps."""
    coefficients = np.zeros(features.shape[1])
    ridge = L2_PENALTY * np.eye(features.shape[1])
    for _ in range(60):
        probs = _sigmoid(features @ coefficients)
        gradient = features.T @ (weights * (labels - probs)) - ridge @ coefficients
        hessian = (features.T * (weights * probs * (1 - probs))) @ features + ridge
        coefficients += np.linalg.solve(hessian, gradient) / 2
    return coefficients
