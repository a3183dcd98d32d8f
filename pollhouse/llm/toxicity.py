"""A toxicity classifier trained to be insensitive to identity terms.

Abuse often names its target, so a naive classifier learns to flag any mention of a group. To counter this, each labelled
sentence containing an identity term is paired with counterfactuals that swap the term, and training penalises the logit
difference (Garg et al., "Counterfactual fairness in text classification through robustness", 2019).

The model is a logistic regression over *cues*: words and word prefixes significantly more frequent in toxic texts.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from math import log
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pollhouse.llm import arrays
from pollhouse.llm.memory import with_memory_release
from pollhouse.llm.text import (
    ALPHANUMERIC_TABLE,
    Words,
    ascii_lower,
    select_doc_texts,
    rebatch_by_text_bytes,
)
from pollhouse.storage.scratch import checkpoint_with_metrics

# Identity terms by category. Terms in the same tuple are interchangeable in a sentence.
IDENTITY_TERMS = (
    (
        "atheist",
        "buddhist",
        "catholic",
        "christian",
        "hindu",
        "jewish",
        "muslim",
        "sikh",
    ),
    (
        "atheists",
        "buddhists",
        "catholics",
        "christians",
        "hindus",
        "jews",
        "muslims",
        "sikhs",
    ),
    (
        "bisexual",
        "gay",
        "heterosexual",
        "homosexual",
        "lesbian",
        "queer",
        "straight",
        "transgender",
    ),
    (
        "african",
        "american",
        "arab",
        "asian",
        "black",
        "chinese",
        "european",
        "indian",
        "latino",
        "mexican",
        "white",
    ),
    ("boy", "girl", "man", "woman"),
    ("boys", "girls", "men", "women"),
    ("female", "male", "nonbinary"),
    ("blind", "deaf", "disabled", "elderly", "young"),
    ("citizens", "foreigners", "immigrants", "refugees"),
)

_PREFIX_LENGTHS = range(3, 9)
# Minimum ratio of a cue's relative document frequency in toxic documents to that in clean ones.
_MIN_LIFT = 8
_PASSAGE_WORDS = 256
_CHUNK_BYTES = 2 * 2**20
_STEPS, _STEP_SIZE, _RIDGE = 400, 0.05, 1.0


class ToxicityModel(NamedTuple):
    """Logistic regression parameters: cue hashes in ascending order, their weights and the bias."""

    cues: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, documents: DataFrame) -> DataFrame:
        """Return each row's ``doc_id`` and a toxicity ``score`` from 0 to 1, computed from ``text`` only.

        The score is the maximum over the full text and its passages, so long texts cannot dilute abuse. Null and empty
        texts score like any text without cues. Rows with a null id are dropped; duplicate rows are each scored.
        """
        return select_doc_texts(documents).mapInArrow(
            with_memory_release(_score, self), "doc_id long, score double"
        )


def train_classifier(
    documents: DataFrame,
    labels: DataFrame,
    sample_rows: int = 50_000,
    fairness: float = 5.0,
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
) -> ToxicityModel:
    """Fit a model to the ``text`` of the documents whose ``doc_id`` has ``toxic`` 0 or 1 in ``labels``.

    Training uses at most ``sample_rows`` distinct texts, sampled by hash. Only their cue counts are collected to the
    driver for fitting. ``fairness`` weights the penalty on the mean squared logit difference of counterfactual pairs.

    Null and invalid labels are ignored, and a text with conflicting labels counts as toxic. With fewer than two classes
    the model has no cues and returns a constant score, which is below 0.5 unless all labels are toxic.
    """
    texts = select_doc_texts(documents).withColumn("text_hash", F.xxhash64("text"))
    labels = labels.selectExpr(
        "bigint(doc_id) AS doc_id", "try_cast(toxic AS int) AS toxic"
    ).filter("toxic IN (0, 1)")
    sampled_labels, class_counts = checkpoint_with_metrics(
        texts.drop("text")
        .join(labels, "doc_id")
        .groupBy("text_hash")
        .agg(F.min("doc_id").alias("doc_id"), F.max("toxic").alias("toxic"))
        .orderBy("text_hash")
        .limit(sample_rows),
        toxic="count_if(toxic = 1)",
        clean="count_if(toxic = 0)",
    )
    prior_logit = log((class_counts["toxic"] + 0.5) / (class_counts["clean"] + 1))
    if not class_counts["toxic"] or not class_counts["clean"]:
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), prior_logit)

    sample = texts.join(F.broadcast(sampled_labels), ["doc_id", "text_hash"]).select(
        "text", "toxic"
    )
    cues = _find_cues(sample, class_counts["toxic"], class_counts["clean"])
    vector_schema = "cues array<int>, counts array<long>, scale double"
    examples = sample.mapInArrow(
        partial(_vectorize_examples, cues), f"{vector_schema}, toxic int"
    )
    examples = examples.groupBy("cues", "counts", "scale", "toxic").agg(
        F.count("*").alias("weight")
    )
    deltas = generate_counterfactuals(sample, identity_terms).mapInArrow(
        partial(_vectorize_counterfactuals, cues), vector_schema
    )
    deltas = deltas.groupBy("cues", "counts").agg(
        F.expr("sqrt(avg(scale * scale)) AS scale"), F.count("*").alias("weight")
    )
    return _fit(cues, prior_logit, examples.toArrow(), deltas.toArrow(), fairness)


def generate_counterfactuals(
    documents: DataFrame, identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS
) -> DataFrame:
    """Return one (``text``, ``swapped``) sentence pair for each possible identity term substitution."""
    alternatives = {
        term: [other for other in group if other != term]
        for group in identity_terms
        for term in group
    }
    word_start = r"(?<![a-z0-9\P{ASCII}])"
    word_end = r"(?![a-z0-9\P{ASCII}])"
    identity_pattern = F.lit(
        f"{word_start}({'|'.join(map(re.escape, alternatives))}){word_end}"
    )
    replacements = F.create_map(
        *(F.lit(value) for entry in alternatives.items() for value in entry)
    )
    term_pattern = F.concat(F.lit(word_start + r"\Q"), "term", F.lit(r"\E" + word_end))
    return (
        documents.select(
            F.explode(F.split(F.col("text").cast("string"), r"[.!?\n]+")).alias(
                "sentence"
            )
        )
        .filter(F.regexp_like(F.lower("sentence"), identity_pattern))
        .select(ascii_lower(F.col("sentence")).alias("sentence"))
        .withColumn(
            "term",
            F.explode(
                F.array_distinct(F.regexp_extract_all("sentence", identity_pattern))
            ),
        )
        .withColumn("other", F.explode(replacements[F.col("term")]))
        .withColumn(
            "swapped", F.regexp_replace("sentence", term_pattern, F.col("other"))
        )
        .selectExpr("binary(sentence) AS text", "binary(swapped) AS swapped")
    )


def _extract_features(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (word indices, feature hashes) for whole words, then for each prefix length."""
    yield np.arange(len(words.starts)), words.hashes()
    prefix_bytes = words.beginnings(8)
    for prefix_length in _PREFIX_LENGTHS:
        word_idx = np.flatnonzero(words.lengths >= prefix_length)
        yield word_idx, arrays.mix64(
            prefix_bytes[word_idx] & (2 ** (8 * prefix_length) - 1)
        )


def _find_cues(sample: DataFrame, n_toxic: int, n_clean: int) -> np.ndarray:
    """Select high-lift features that pass a likelihood ratio test whose threshold grows with the sample size."""

    def count_doc_frequencies(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in rebatch_by_text_bytes(batches, 2 * _CHUNK_BYTES):
            words = Words.of(chunk["text"], ALPHANUMERIC_TABLE)
            word_to_doc = arrays.parent_indices(words.counts)
            is_toxic = chunk["toxic"].to_numpy() == 1
            for word_idx, hashes in _extract_features(words):
                hashes, feature_idx = arrays.unique_with_inverse(hashes)
                pairs = arrays.distinct(
                    feature_idx * np.int64(len(chunk)) + word_to_doc[word_idx]
                )
                feature_idx, doc_idx = np.divmod(pairs, len(chunk))
                toxic_counts = np.bincount(
                    feature_idx[is_toxic[doc_idx]], minlength=len(hashes)
                )
                columns = [
                    hashes.view(np.int64),
                    toxic_counts,
                    np.bincount(feature_idx) - toxic_counts,
                ]
                yield pa.record_batch(columns, names=["feature", "t", "c"])

    def log_likelihood(positives: str, negatives: str) -> str:
        return " + ".join(
            f"nvl(({n}) * ln(try_divide({n}, {positives} + {negatives})), 0)"
            for n in (positives, negatives)
        )

    llr = f"{log_likelihood('t', 'c')} + {log_likelihood(f'{n_toxic} - t', f'{n_clean} - c')} - ({log_likelihood(str(n_toxic), str(n_clean))})"
    cues = (
        sample.mapInArrow(
            with_memory_release(count_doc_frequencies), "feature long, t long, c long"
        )
        .groupBy("feature")
        .agg(F.sum("t").alias("t"), F.sum("c").alias("c"))
        .filter(
            f"t / {n_toxic} >= {_MIN_LIFT} * c / {n_clean} AND {llr} >= {log(n_toxic + n_clean)}"
        )
    )
    return np.sort(
        cues.select("feature").toArrow()["feature"].to_numpy().view(np.uint64)
    )


class _CueFinder:
    """Matches words against cues. A prefilter on the leading hash bits avoids the binary search for most features."""

    def __init__(self, cues: np.ndarray) -> None:
        self._cues = cues
        self._is_likely = np.zeros(2**18, bool)
        self._is_likely[cues >> 46] = True

    def occurrences(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the word index and cue index of every match."""
        matches = []
        for word_idx, hashes in _extract_features(words):
            candidates = np.flatnonzero(self._is_likely[(hashes >> 46).view(np.int64)])
            cue_idx, is_match = arrays.search_sorted(self._cues, hashes[candidates])
            matches.append((word_idx[candidates[is_match]], cue_idx[is_match]))
        return tuple(map(np.concatenate, zip(*matches)))

    def vectors(
        self, *signed_texts: tuple[int, pa.ChunkedArray]
    ) -> dict[str, pa.Array | np.ndarray]:
        """Return each row's signed sum of cue counts as a sparse vector, with its length normalisation factor.

        All texts in a row must have the same word count.
        """
        keys, signs = [], []
        for sign, texts in signed_texts:
            words = Words.of(texts, ALPHANUMERIC_TABLE)
            word_idx, cue_idx = self.occurrences(words)
            keys.append(
                arrays.parent_indices(words.counts)[word_idx].astype(np.int64) << 32
                | cue_idx
            )
            signs.append(np.full(len(cue_idx), sign))
        keys, inverse = arrays.unique_with_inverse(np.concatenate(keys))
        counts = np.bincount(inverse, np.concatenate(signs)).astype(np.int64)
        keys = keys[counts != 0]
        counts = counts[counts != 0]
        sizes = np.bincount(keys >> 32, minlength=len(words.counts))
        cues = arrays.list_array(keys.astype(np.int32), sizes)
        counts = arrays.list_array(counts, sizes)
        return {"cues": cues, "counts": counts, "scale": _length_scale(words.counts)}


def _length_scale(n_words: np.ndarray) -> np.ndarray:
    """Return the length normalisation factor for cue counts in a text of ``n_words`` words."""
    return np.sqrt(_PASSAGE_WORDS / (n_words + _PASSAGE_WORDS / 8))


def _vectorize_examples(
    cues: np.ndarray, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    finder = _CueFinder(cues)
    for chunk in rebatch_by_text_bytes(batches, _CHUNK_BYTES):
        yield pa.record_batch(
            finder.vectors((1, chunk["text"])) | {"toxic": chunk["toxic"].to_numpy()}
        )


def _vectorize_counterfactuals(
    cues: np.ndarray, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    finder = _CueFinder(cues)
    for chunk in rebatch_by_text_bytes(batches, _CHUNK_BYTES):
        yield pa.record_batch(
            finder.vectors((1, chunk["text"]), (-1, chunk["swapped"]))
        )


def _score(
    model: ToxicityModel, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Score each document. Passages overlap by 50% so that a short toxic span always falls entirely within one."""
    finder = _CueFinder(model.cues)
    stride = _PASSAGE_WORDS // 2
    for chunk in rebatch_by_text_bytes(batches, _CHUNK_BYTES):
        words = Words.of(chunk["text"], ALPHANUMERIC_TABLE)
        word_idx, cue_idx = finder.occurrences(words)
        doc_idx = arrays.parent_indices(words.counts)[word_idx]
        block_offsets = arrays.lengths_to_offsets(words.counts // stride + 2)
        block_idx = (
            block_offsets[doc_idx]
            + (word_idx - arrays.lengths_to_offsets(words.counts)[doc_idx]) // stride
        )
        block_sums = np.bincount(block_idx, model.weights[cue_idx], block_offsets[-1])
        doc_logit = np.add.reduceat(block_sums, block_offsets[:-1]) * _length_scale(
            words.counts
        )
        max_passage_logit = np.maximum.reduceat(
            block_sums + np.roll(block_sums, 1), block_offsets[:-1]
        ) * _length_scale(_PASSAGE_WORDS)
        score = _sigmoid(np.maximum(doc_logit, max_passage_logit) + model.bias)
        yield pa.record_batch({"doc_id": chunk["doc_id"].to_numpy(), "score": score})


class _SparseRows:
    """A sparse matrix of scaled cue counts. ``share`` holds each row's normalised sample weight."""

    def __init__(self, table: pa.Table, columns: int) -> None:
        self._shape = len(table), columns
        self._row = arrays.parent_indices(
            pc.list_value_length(table["cues"]).to_numpy()
        )
        self._column = pc.list_flatten(table["cues"]).to_numpy()
        self._value = (
            pc.list_flatten(table["counts"]).to_numpy()
            * table["scale"].to_numpy()[self._row]
        )
        self.cases = table["weight"].to_numpy().sum()
        self.share = table["weight"].to_numpy() / self.cases

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self._row, self._value * weights[self._column], self._shape[0]
        )

    def mean_gradient(self, logit_grads: np.ndarray) -> np.ndarray:
        return np.bincount(
            self._column,
            self._value * (logit_grads * self.share)[self._row],
            self._shape[1],
        )


def _fit(
    cues: np.ndarray,
    prior_logit: float,
    examples: pa.Table,
    deltas: pa.Table,
    fairness: float,
) -> ToxicityModel:
    """Minimise log loss plus the counterfactual and L2 penalties with Adam, keeping cue weights non-negative."""
    labels = examples["toxic"].to_numpy()
    examples = _SparseRows(examples, len(cues))
    deltas = _SparseRows(deltas, len(cues))
    parameters = np.append(np.zeros(len(cues)), prior_logit)
    weights = parameters[:-1]
    first_moment = np.zeros_like(parameters)
    second_moment = np.zeros_like(parameters)
    for step in range(1, _STEPS + 1):
        errors = _sigmoid(examples.times(weights) + parameters[-1]) - labels
        fairness_grad = 2 * fairness * deltas.mean_gradient(deltas.times(weights))
        weight_grad = (
            examples.mean_gradient(errors)
            + fairness_grad
            + _RIDGE / examples.cases * weights
        )
        gradient = np.append(weight_grad, errors @ examples.share)
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.05 * (gradient**2 - second_moment)
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.95**step)) + 1e-8)
        )
        parameters -= _STEP_SIZE * (1 - step / _STEPS) * direction
        weights.clip(0, out=weights)
    return ToxicityModel(cues[weights > 0], weights[weights > 0], float(parameters[-1]))


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
