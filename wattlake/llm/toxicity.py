"""A toxicity classifier: logistic regression on character n-grams scaled by naive Bayes.

Each feature is an n-gram's term frequency over the full text, multiplied by its log-count ratio
between toxic and clean texts (Wang and Manning, "Baselines and bigrams", 2012). The vocabulary
holds n-grams that are frequent or significantly associated with either class; the rest share one
out-of-vocabulary (OOV) feature. Every occurrence therefore contributes, so the benign content of a
long text offsets its spurious matches.

Counting every distinct n-gram would shuffle many times the input size. N-grams are therefore first
counted in a fixed number of hash buckets, and only those in selected buckets are counted exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark import Broadcast
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import ElementwiseProduct
from pyspark.ml.linalg import SparseVector, Vectors, VectorUDT
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlake.llm.corpus import text_bytes
from wattlake.llm.tasks import BatchIterator, map_batches, make_document_udf, iter_rows
from wattlake.scratch import materialize
from wattlake.session import cached

THRESHOLD = 0.3
MAX_EXAMPLES = 200_000
MAX_FEATURES = 20_000
# A G statistic of 12 corresponds to a p-value of about 0.0005.
MIN_EVIDENCE = 12.0

_NGRAM_SIZES = range(4, 8)
_BUCKET_BITS = 22
_NUM_BUCKET_BATCHES = 32
_HASH_MULTIPLIER = np.int64(0x2545F4914F6CDD1D)
_EXAMPLES_PER_TASK = 10_000
# Per-class document frequency and total occurrence count for each bucket or n-gram.
_COUNTS_SCHEMA = "key long, clean long, toxic long, occurrences long"


@dataclass(frozen=True)
class ToxicityModel:
    """A trained classifier: sorted n-gram hashes with their log-count ratios and weights.

    The ratios and weights have an extra trailing entry for the OOV feature.
    """

    grams: np.ndarray
    log_ratios: np.ndarray
    weights: np.ndarray
    intercept: float

    def score(self, spark: SparkSession, text: Column | str) -> Column:
        """Return the toxicity probability of the full text, or the baseline if null or empty."""
        screen = _broadcast_bucket_mask(spark, _to_hash_buckets(self.grams))
        return make_document_udf(partial(self._probability, screen), "double")(
            text_bytes(text)
        )

    def _probability(self, screen: Broadcast, text: bytes) -> float:
        indices, counts = _feature_counts(screen, self.grams, text)
        margin = (
            self.intercept + (counts * self.log_ratios[indices]) @ self.weights[indices]
        )
        return math.exp(-np.logaddexp(0, -margin))


def train_classifier(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    id_col: str = "doc_id",
    text_col: str = "text",
    max_examples: int = MAX_EXAMPLES,
    max_features: int = MAX_FEATURES,
    min_evidence: float = MIN_EVIDENCE,
    l2_penalty: float = 10.0,
    l1_penalty: float = 1.0,
) -> ToxicityModel:
    """Train a classifier on the documents labelled 0 or 1 in ``labels``.

    At most ``max_examples`` labelled ids are sampled by hash. The features are the top
    ``max_features`` n-grams by G statistic (at least ``min_evidence``), the top ``max_features``
    by frequency (averaging at least one occurrence per example), and the OOV count. ``l2_penalty``
    and ``l1_penalty`` set the regularization strength relative to the summed loss. The L1 term
    zeroes out weights that would only fit noise, which a long text would amplify. Counting and
    fitting are both distributed.

    Null ids and labels other than 0 and 1 are ignored. Texts are deduplicated, and conflicting
    labels for a text or id are resolved by majority vote, with ties labelled toxic. If either class
    is missing or no n-gram is significant, the model always predicts the toxic base rate, smoothed
    towards a low prior.
    """
    examples = materialize(
        _sample_training_examples(
            docs, labels, label_col, id_col, text_col, max_examples
        )
    )
    total, toxic = examples.agg(F.count("*"), F.count_if(F.col("label") == 1)).first()
    base_odds = (toxic + 0.1) / (total - toxic + 0.9)
    baseline = ToxicityModel(
        np.zeros(0, np.int64), np.zeros(1), np.zeros(1), math.log(base_odds)
    )
    if not 0 < toxic < total:
        return baseline

    bucket_counts = materialize(
        _sum_counts(map_batches(examples, _count_buckets, _COUNTS_SCHEMA))
    )
    mass_ratio = (
        bucket_counts.selectExpr("(1 + sum(toxic)) / (1 + sum(clean))").first()[0]
        or 1.0
    )
    select_features = partial(
        _select_features, total, toxic, mass_ratio, min_evidence, max_features
    )
    buckets, _ = select_features(bucket_counts)

    screen = _broadcast_bucket_mask(docs.sparkSession, buckets)
    ngram_counts = materialize(
        _sum_counts(
            map_batches(examples, partial(_count_ngrams, screen), _COUNTS_SCHEMA)
        )
    )
    grams, log_ratios = select_features(ngram_counts)
    if not len(grams):
        return baseline

    screen = _broadcast_bucket_mask(docs.sparkSession, _to_hash_buckets(grams))
    vectorize_udf = F.udf(
        partial(_build_count_vector, screen, grams), VectorUDT(), useArrow=False
    )
    vectorized = examples.select("label", vectorize_udf("text").alias("counts"))
    estimator = LogisticRegression(
        regParam=(l2_penalty + l1_penalty) / total,
        elasticNetParam=l1_penalty / (l2_penalty + l1_penalty) if l1_penalty else 0.0,
        standardization=False,
        maxIter=40,
    )
    with cached(
        vectorized.repartition(math.ceil(total / _EXAMPLES_PER_TASK))
    ) as train_df:
        log_ratios = np.append(log_ratios, _oov_log_count_ratio(train_df))
        scaler = ElementwiseProduct(
            scalingVec=Vectors.dense(log_ratios),
            inputCol="counts",
            outputCol="features",
        )
        model = estimator.fit(scaler.transform(train_df))
    return ToxicityModel(
        grams, log_ratios, model.coefficients.toArray(), model.intercept
    )


def score_documents(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = THRESHOLD,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``score`` and ``predicted`` (1 if score >= ``threshold``) per input row.

    The score depends only on the full text, so null ids and duplicate ids or rows need no special
    handling. Other columns are ignored. An empty corpus returns no rows.
    """
    score = model.score(docs.sparkSession, text_col)
    scored = docs.select(F.col(id_col).alias("doc_id"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = THRESHOLD,
    text_col: str = "text",
) -> DataFrame:
    """Return the rows that score below ``threshold``, unchanged."""
    return docs.filter(model.score(docs.sparkSession, text_col) < threshold)


def _sample_training_examples(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    id_col: str,
    text_col: str,
    limit: int,
) -> DataFrame:
    majority_label = (F.avg("label") >= 0.5).cast("int").alias("label")
    sampled_labels = (
        labels.select(
            F.col(id_col).alias("id"),
            F.col(label_col).try_cast("double").alias("label"),
        )
        .filter("id IS NOT NULL AND label IN (0, 1)")
        .groupBy("id")
        .agg(majority_label)
        .orderBy(F.xxhash64("id"), "id")
        .limit(limit)
    )
    texts = docs.select(F.col(id_col).alias("id"), text_bytes(text_col).alias("text"))
    return (
        texts.join(F.broadcast(sampled_labels), "id")
        .groupBy("text")
        .agg(majority_label)
    )


def _sum_counts(counts: DataFrame) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in ("clean", "toxic", "occurrences"))
    return counts.groupBy("key").agg(*sums)


def _select_features(
    total: int,
    toxic: int,
    mass_ratio: float,
    min_evidence: float,
    limit: int,
    counts: DataFrame,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the most significant and most frequent keys, sorted, with their log-count ratios."""
    toxic_count = F.col("toxic")
    clean_count = F.col("clean")
    log_ratio = F.log((toxic_count + 1) / (clean_count + 1) / mass_ratio)
    g_statistic = 2 * (
        _log_likelihood(toxic_count, clean_count)
        + _log_likelihood(toxic - toxic_count, total - toxic - clean_count)
        - _log_likelihood(F.lit(toxic), F.lit(total - toxic))
    )
    scored = counts.withColumns({"log_ratio": log_ratio, "evidence": g_statistic})
    significant = scored.filter(F.col("evidence") >= min_evidence).orderBy(
        F.desc("evidence"), "key"
    )
    if significant.isEmpty():
        return np.zeros(0, np.int64), np.zeros(0)
    frequent = scored.filter(F.col("occurrences") >= total).orderBy(
        F.desc("occurrences"), "key"
    )
    selected = (
        significant.limit(limit)
        .union(frequent.limit(limit))
        .distinct()
        .toArrow()
        .sort_by("key")
    )
    return selected["key"].to_numpy(), selected["log_ratio"].to_numpy()


def _log_likelihood(toxic: Column, clean: Column) -> Column:
    """Return the Bernoulli log-likelihood of the class counts at their observed toxic rate."""

    def xlogx(count: Column) -> Column:
        return count * F.log(F.greatest(count, F.lit(1)))

    return xlogx(toxic) + xlogx(clean) - xlogx(toxic + clean)


def _hash_ngrams(text: bytes) -> np.ndarray:
    """Return a 64-bit hash per lower-cased n-gram, treating control characters as spaces."""
    padded = f" {text.decode(errors='replace').lower()} "
    code_points = (
        np.frombuffer(padded.encode("utf-32-le"), "<u4").astype(np.int64).clip(ord(" "))
    )
    hashes = code_points * _HASH_MULTIPLIER
    ngram_hashes = []
    for size in range(2, _NGRAM_SIZES.stop):
        hashes = (hashes[:-1] ^ code_points[size - 1 :]) * _HASH_MULTIPLIER
        if size in _NGRAM_SIZES:
            ngram_hashes.append(hashes)
    return np.concatenate(ngram_hashes)


def _to_hash_buckets(hashes: np.ndarray) -> np.ndarray:
    return (hashes.view(np.uint64) >> (64 - _BUCKET_BITS)).view(np.int64)


def _count_buckets(blocks: BatchIterator) -> Iterator[tuple[np.ndarray, ...]]:
    doc_counts = np.zeros((2, 1 << _BUCKET_BITS), np.int32)
    occurrences = np.zeros(1 << _BUCKET_BITS, np.int64)
    for text, label in iter_rows(blocks):
        buckets = _to_hash_buckets(_hash_ngrams(text))
        # NumPy fancy indexing increments duplicate indices only once, giving document frequency.
        doc_counts[label][buckets] += 1
        np.add.at(occurrences, buckets, 1)
    for indices in np.array_split(np.flatnonzero(occurrences), _NUM_BUCKET_BATCHES):
        yield indices, doc_counts[0, indices], doc_counts[1, indices], occurrences[
            indices
        ]


def _count_ngrams(
    screen: Broadcast, blocks: BatchIterator
) -> Iterator[tuple[np.ndarray, ...]]:
    for batch in blocks:
        candidates, counts = zip(
            *(_filter_ngrams(screen, text)[:2] for text, _ in iter_rows([batch]))
        )
        labels = np.repeat(batch["label"].to_numpy(), list(map(len, candidates)))
        grams, inverse = np.unique(np.concatenate(candidates), return_inverse=True)
        columns = 1 - labels, labels, np.concatenate(counts)
        yield grams, *(
            np.bincount(inverse, column).astype(np.int64) for column in columns
        )


def _broadcast_bucket_mask(spark: SparkSession, buckets: np.ndarray) -> Broadcast:
    """Broadcast a boolean mask of the given buckets. Its size is fixed at 4 MiB."""
    mask = np.zeros(1 << _BUCKET_BITS, bool)
    mask[buckets] = True
    return spark.sparkContext.broadcast(mask)


def _filter_ngrams(
    screen: Broadcast, text: bytes
) -> tuple[np.ndarray, np.ndarray, int]:
    """Return the n-grams matching the bucket mask, their counts, and the total n-gram count."""
    hashes = _hash_ngrams(text)
    return *np.unique(
        hashes[screen.value.take(_to_hash_buckets(hashes))], return_counts=True
    ), len(hashes)


def _feature_counts(
    screen: Broadcast, grams: np.ndarray, text: bytes
) -> tuple[np.ndarray, np.ndarray]:
    """Return the vocabulary indices and counts of a text's n-grams, with the OOV feature last."""
    candidates, counts, num_ngrams = _filter_ngrams(screen, text)
    indices = np.minimum(np.searchsorted(grams, candidates), len(grams) - 1)
    in_vocab = grams[indices] == candidates
    counts = counts[in_vocab]
    return np.append(indices[in_vocab], len(grams)), np.append(
        counts, num_ngrams - counts.sum()
    )


def _build_count_vector(
    screen: Broadcast, grams: np.ndarray, text: bytes
) -> SparseVector:
    indices, counts = _feature_counts(screen, grams, text)
    return SparseVector(len(grams) + 1, indices, counts)


def _oov_log_count_ratio(train_df: DataFrame) -> float:
    """Return the OOV log-count ratio, using term frequency because every text has this feature."""
    counts_by_label = dict(
        train_df.groupBy("label").agg(Summarizer.sum(F.col("counts"))).collect()
    )
    clean, toxic = (counts_by_label[label].toArray() + 1 for label in (0, 1))
    return math.log(toxic[-1] / toxic.sum() / (clean[-1] / clean.sum()))
