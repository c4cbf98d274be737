"""Score text quality with logistic regression on hashed word n-grams, trained with FTRL.

Follow-the-regularised-leader (McMahan et al., "Ad click prediction", 2013) uses per-feature
learning rates and keeps the weights of weak features at exactly zero. The labelled sample is split
into shards of bounded size that are trained in parallel, and their weights are averaged. Scoring
takes one sparse dot product over the whole text.
"""

import math
import re
import zlib
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, pmod, xxhash64

from opstally.llm.columns import text_or_empty
from opstally.llm.features import SparseVector, hashed_ngrams
from opstally.llm.texts import map_values
from opstally.scratch import materialize

MIN_SCORE = 0.7

# Matches words, runs of punctuation and line breaks.
_TOKEN = re.compile(rb"[\w\x80-\xff]+|[^\w\s\x80-\xff]+|\n")

_UPPER, _LOWER, _DIGIT, _ECHO = 1, 2, 4, 8
_BYTE_SHAPES = np.zeros(256, np.uint32)
_BYTE_SHAPES[ord("A") : ord("Z") + 1] = _UPPER
_BYTE_SHAPES[ord("a") : ord("z") + 1] = _LOWER
_BYTE_SHAPES[ord("0") : ord("9") + 1] = _DIGIT


def _sigmoid(margin: float) -> float:
    return 0.5 + 0.5 * math.tanh(margin / 2)


def _word_shapes(tokens: list[bytes], hashes: np.ndarray) -> np.ndarray:
    """Encode each token as bit flags for case, digits and repetition of the previous token.

    Tokens with no flags set, such as punctuation, keep their identity as an inverted hash.
    """
    data = np.frombuffer(b"".join(tokens), np.uint8)
    ends = np.fromiter(map(len, tokens), np.intp, len(tokens)).cumsum()
    starts = np.concatenate([[0], ends])[:-1]
    shapes = np.bitwise_or.reduceat(_BYTE_SHAPES[data], starts)
    shapes[1:][hashes[1:] == hashes[:-1]] |= _ECHO
    return np.where(shapes > 0, shapes, ~hashes)


@dataclass(frozen=True)
class QualityTrainingConfig:
    """Feature settings, FTRL hyperparameters and training sample limits.

    At most ``max_examples`` labelled documents are sampled by a hash of their ids, and each task
    trains on about ``shard_examples`` of them.
    """

    max_examples: int = 24_000
    shard_examples: int = 4_000
    ngram_words: int = 2
    hash_bits: int = 18
    epochs: int = 4
    alpha: float = 2.0
    beta: float = 0.1
    l1: float = 0.01
    l2: float = 0.01

    @property
    def dimensions(self) -> int:
        return 2 * 2**self.hash_bits + 1

    def features(self, text: bytes) -> SparseVector:
        """Build a feature vector of word n-grams, word-shape n-grams and a bias term.

        Shape features let signals such as all caps or repeated words generalise to unseen words.
        """
        tokens = _TOKEN.findall(text)
        hashes = np.fromiter(map(zlib.crc32, tokens), np.uint32, len(tokens))
        word_ngrams = hashed_ngrams(hashes, self.ngram_words, self.hash_bits)
        shape_ngrams = hashed_ngrams(
            _word_shapes(tokens, hashes), self.ngram_words, self.hash_bits
        )
        buckets = [
            word_ngrams.buckets,
            shape_ngrams.buckets + 2**self.hash_bits,
            [self.dimensions - 1],
        ]
        values = [word_ngrams.values, shape_ngrams.values, [1.0]]
        return SparseVector(np.concatenate(buckets), np.concatenate(values))

    def fit(self, vectors: Sequence[SparseVector], labels: Sequence[int]) -> np.ndarray:
        """Run ``epochs`` passes of FTRL-Proximal over the examples and return the weights."""
        z_sums = np.zeros(self.dimensions)
        n_sums = np.zeros(self.dimensions)

        # As in the paper, z accumulates adjusted gradients and n accumulates squared gradients.
        def compute_weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
            soft_thresholded = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0)
            return -soft_thresholded / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)

        for (buckets, values), label in [*zip(vectors, labels)] * self.epochs:
            z, n = z_sums[buckets], n_sums[buckets]
            weights = compute_weights(z, n)
            gradient = (_sigmoid((weights * values).sum()) - label) * values
            n_sums[buckets] = updated_n = n + gradient**2
            sigma = (np.sqrt(updated_n) - np.sqrt(n)) / self.alpha
            z_sums[buckets] = z + gradient - sigma * weights
        return compute_weights(z_sums, n_sums)


@dataclass(frozen=True, eq=False)
class QualityModel:
    training: QualityTrainingConfig
    weights: np.ndarray

    def score(self, text: bytes) -> float:
        return _sigmoid(self.training.features(text).dot(self.weights))


def _sample_labels(docs: DataFrame, labels: DataFrame, max_examples: int) -> DataFrame:
    """Sample up to ``max_examples`` valid labels by a hash of ``doc_id``.

    Labels are first downsampled to about twice the limit, so no single task processes all of them.
    """
    valid_labels = labels.select("doc_id", "quality").filter(col("quality").isin(0, 1))
    valid_labels = valid_labels.groupBy("doc_id").agg(
        F.min("quality").cast("int").alias("label")
    )
    matched = valid_labels.join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
    id_hash = xxhash64("doc_id")
    downsampled = matched.filter(
        id_hash / 2.0**64 + 0.5 < 2 * max_examples / max(matched.count(), 1)
    )
    sampled_labels = (
        downsampled.withColumn("draw", id_hash).orderBy("draw").limit(max_examples)
    )
    return materialize(sampled_labels, "quality-labels")


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    config: QualityTrainingConfig = QualityTrainingConfig(),
) -> QualityModel:
    """Train a classifier on ``labels`` (``doc_id``, ``quality``), with 1 as the positive class.

    Labels that are null, are not 0 or 1, or have no matching document are ignored. Ids are
    deduplicated, keeping the lowest label. Unless both classes are present, the model is constant:
    every text scores 0 if the only class is 0, and 1 otherwise.
    """
    sampled_labels = _sample_labels(docs, labels, config.max_examples)
    label_counts = dict(sampled_labels.groupBy("label").count().collect())
    weights = np.zeros(config.dimensions, np.float32)
    if len(label_counts) < 2:
        weights[-1] = -np.inf if 0 in label_counts else np.inf
        return QualityModel(config, weights)

    def fit_shard(examples: pa.Table) -> pa.Table:
        examples = examples.sort_by("draw")
        vectors = [config.features(text.as_py()) for text in examples["text"]]
        shard_weights = config.fit(vectors, examples["label"].to_pylist())
        return pa.table(
            {
                "bucket": np.flatnonzero(shard_weights),
                "weight": shard_weights[shard_weights != 0],
            }
        )

    num_shards = math.ceil(sum(label_counts.values()) / config.shard_examples)
    mean_weights = (
        docs.select("doc_id", text_or_empty().cast("binary").alias("text"))
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy("draw", "label")
        .agg(F.max("text").alias("text"))
        .withColumn("shard", pmod("draw", lit(num_shards)).cast("int"))
        .repartitionById(num_shards, "shard")
        .groupBy("shard")
        .applyInArrow(fit_shard, "bucket bigint, weight double")
        .groupBy("bucket")
        # Use decimals so the sum does not depend on aggregation order.
        .agg(
            (
                F.sum(col("weight").cast("decimal(18,9)")).cast("double") / num_shards
            ).alias("weight")
        )
        .toArrow()
    )
    weights[mean_weights["bucket"].to_numpy()] = mean_weights["weight"].to_numpy()
    return QualityModel(config, weights)


def quality_score(model: QualityModel) -> Column:
    """Return the probability that ``text`` is high quality. A null text is scored as empty."""
    return map_values(model.score, "double", text_or_empty().cast("binary"))


def drop_low_quality(
    docs: DataFrame, model: QualityModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the rows that score at least ``min_score``, unchanged."""
    return docs.filter(quality_score(model) >= min_score)
