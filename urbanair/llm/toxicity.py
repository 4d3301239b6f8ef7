"""Toxicity scores from a bag of subwords.

A word is the mean of the vectors of its character n-grams, a document is the
mean of its words and a few neutral ones, and a linear softmax on that mean gives the two classes.
Vectors and softmax are trained together in numpy. A misspelling or inflection
that training never saw shares most n-grams with known words, and so their
vectors.

To score, only one number per n-gram is needed: its vector times the softmax
weights. So tasks score whole texts with one small table.

Null and empty texts have no words and get the score of the bias alone. Without
labelled rows of both classes, every text gets the share of label 1.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, functions as F

from urbanair.llm.batches import chunks, spans
from urbanair.llm.tokens import text_encoder

# Labelled documents of each class that training reads at most.
TRAINING_DOCS = 2500
# Hash buckets for n-grams; the model's size does not depend on the corpus.
BUCKETS = 1 << 17
GRAM_LENGTHS = (3, 4)
DIMENSIONS = 4
EPOCHS, MIN_STEPS, BATCH = 12, 200, 256
# Neutral words added to every text's mean, so that a few odd words alone don't decide a short text.
NEUTRAL_WORDS = 60
# Share by which the first step shrinks the vectors, later ones less: n-grams that don't matter stay near zero.
DECAY = 0.01
_MARKS = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
_START, _END = "\x02", "\x03"


@dataclass(frozen=True)
class ToxicityModel:
    """``weights``: log-odds per n-gram bucket; ``bias``: log-odds of an empty text."""

    weights: np.ndarray
    bias: float


def distinct_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Distinct words, the number of each occurrence's word, and the text that it stands in."""
    words = pc.ascii_split_whitespace(texts)
    coded = words.flatten().dictionary_encode()
    rows = np.repeat(np.arange(len(texts)), np.diff(words.offsets.to_numpy()))
    codes = coded.indices.to_numpy()
    filled = pc.not_equal(coded.dictionary, "").to_numpy(zero_copy_only=False)[codes] if len(codes) else np.zeros(0, bool)
    return coded.dictionary, codes[filled], rows[filled]


def word_grams(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash buckets of all n-grams of ``words``, and the word that each comes from.

    Words are lower-cased, and ASCII punctuation around them is ignored. A word's
    start and end count as characters.
    """
    plain = pc.utf8_trim(pc.utf8_lower(words), characters=_MARKS)
    framed = pc.binary_join_element_wise(_START, plain, _END, "")
    lengths = pc.utf8_length(framed).to_numpy().astype(np.int64)
    chars = np.frombuffer("".join(framed.to_pylist()).encode("utf-32-le"), "<u4").astype(np.uint64)
    owner = np.repeat(np.arange(len(words), dtype=np.int32), lengths)
    left = np.repeat(np.cumsum(lengths), lengths) - np.arange(len(chars))
    buckets, owners, code = [], [], np.zeros(len(chars), np.uint64)
    for n in range(1, max(GRAM_LENGTHS) + 1):
        code = code[: len(chars) - n + 1] * np.uint64(0x100000001B3) + chars[n - 1:]
        if n in GRAM_LENGTHS:
            whole = left[: len(code)] >= n
            mixed = code[whole]
            mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xD6E8FEB86659FD93)
            buckets.append((mixed >> np.uint64(47)).astype(np.int32))
            owners.append(owner[: len(code)][whole])
    return np.concatenate(buckets), np.concatenate(owners)


def text_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sparse rows (text, bucket, share). The shares of a text add up to its share of words that aren't neutral."""
    words, codes, rows = distinct_words(texts)
    if not len(codes):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
    buckets, owners = word_grams(words)
    grams = np.bincount(owners, minlength=len(words))
    buckets = buckets[np.argsort(owners, kind="stable")]
    pairs, counts = np.unique(rows * len(words) + codes, return_counts=True)
    row, word = np.divmod(pairs, len(words))
    size = grams[word]
    share = counts / (np.bincount(rows, minlength=len(texts))[row] + NEUTRAL_WORDS) / np.maximum(size, 1)
    keys = np.repeat(row, size) * BUCKETS + buckets[spans((np.cumsum(grams) - grams)[word], size)]
    keys, inverse = np.unique(keys, return_inverse=True)
    return *np.divmod(keys, BUCKETS), np.bincount(inverse, np.repeat(share, size))


def fit(rows: np.ndarray, buckets: np.ndarray, shares: np.ndarray, labels: np.ndarray,
        prior: float, seed: int = 7) -> ToxicityModel:
    """Train n-gram vectors and softmax together with Adam on sparse rows in document order.

    Documents are weighted so that label 1 has the share ``prior``, whatever its
    share in the sample; a score is then a probability.
    """
    if len(set(labels.tolist())) < 2:
        return ToxicityModel(np.zeros(BUCKETS, np.float32), float(np.log(prior / (1 - prior))))
    rng = np.random.default_rng(seed)
    weight = np.where(labels == 1, prior / labels.mean(), (1 - prior) / (1 - labels.mean()))
    known = np.bincount(buckets, minlength=BUCKETS) >= 3
    kept = known[buckets]
    rows, buckets, shares = rows[kept], buckets[kept], shares[kept] * 100
    starts = np.searchsorted(rows, np.arange(len(labels) + 1))
    params = [rng.normal(0, 0.01, (BUCKETS, DIMENSIONS)), rng.normal(0, 0.5, (DIMENSIONS, 2)), np.log([1 - prior, prior])]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in params]
    vectors, softmax, bias = params
    step, batches = 0, max(1, len(labels) // BATCH)
    epochs = max(EPOCHS, MIN_STEPS // batches)
    for _ in range(epochs):
        for batch in np.array_split(rng.permutation(len(labels)), batches):
            size = starts[batch + 1] - starts[batch]
            at, owner = spans(starts[batch], size), np.repeat(np.arange(len(batch)), size)
            bucket, share = buckets[at], shares[at]
            mean = np.stack([np.bincount(owner, vectors[bucket, d] * share, len(batch)) for d in range(DIMENSIONS)], 1)
            logits = mean @ softmax + bias
            error = np.exp(logits - logits.max(1, keepdims=True))
            error /= error.sum(1, keepdims=True)
            error[np.arange(len(batch)), labels[batch]] -= 1
            error *= (weight[batch] / len(batch))[:, None]
            back = error @ softmax.T
            slope = np.stack([np.bincount(bucket, back[owner, d] * share, BUCKETS) for d in range(DIMENSIONS)], 1)
            # Steps shrink to nothing: at full size, the last few can undo the whole training.
            size_left = 1 - step / (epochs * batches)
            step += 1
            vectors *= 1 - DECAY * size_left
            for param, gradient, (mean1, mean2) in zip(params, (slope, mean.T @ error, error.sum(0)), moments):
                mean1 += 0.1 * (gradient - mean1)
                mean2 += 0.01 * (gradient ** 2 - mean2)
                param -= 0.02 * size_left * (mean1 / (1 - 0.9 ** step)) / (np.sqrt(mean2 / (1 - 0.99 ** step)) + 1e-8)
    weights = np.where(known[:, None], vectors, 0) @ (softmax[:, 1] - softmax[:, 0]) * 100
    return ToxicityModel(weights.astype(np.float32), float(bias[1] - bias[0]))


def score_texts(texts: pa.Array, model: ToxicityModel) -> np.ndarray:
    """Probability of label 1 for each text, from its whole length."""
    odds = np.full(len(texts), model.bias)
    for first, part in chunks(texts):
        words, codes, rows = distinct_words(part)
        if len(codes):
            buckets, owners = word_grams(words)
            grams = np.maximum(np.bincount(owners, minlength=len(words)), 1)
            of_word = np.bincount(owners, model.weights[buckets], len(words)) / grams
            count = np.bincount(rows, minlength=len(part)) + NEUTRAL_WORDS
            odds[first: first + len(part)] += np.bincount(rows, of_word[codes], len(part)) / count
    return 1 / (1 + np.exp(-np.clip(odds, -50, 50)))


def train(documents: DataFrame, labels: DataFrame, training_docs: int = TRAINING_DOCS) -> ToxicityModel:
    """Fit a model to the texts of labelled documents.

    ``labels`` has doc_id and toxic (0 or 1); leave out what training must not see.
    At most ``training_docs`` documents of each class, chosen by a hash of the id,
    are read. Only their n-gram shares come to the driver.
    """
    labels = labels.filter("doc_id IS NOT NULL AND toxic IN (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    toxic, total = labels.agg(F.coalesce(F.sum("toxic"), F.lit(0)), F.count("*")).first()
    sample = [labels.filter(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(training_docs)
              for label in (0, 1)]
    chosen = documents.select("doc_id", "text").join(F.broadcast(sample[0].union(sample[1])), "doc_id")

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in chunks(batch.column(0)):
                row, bucket, share = text_features(texts)
                cuts = np.searchsorted(row, np.arange(len(texts) + 1))
                parts = [[values[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:])]
                         for values in (bucket.astype("<i4"), share.astype("<f4"))]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(1).slice(first, len(texts)), *(pa.array(p, pa.binary()) for p in parts)],
                    ["toxic", "buckets", "shares"])

    found = (chosen.select("text", "toxic").mapInArrow(features, "toxic int, buckets binary, shares binary")
             .toArrow())
    packed = [found[name].combine_chunks() for name in ("buckets", "shares")]
    sizes = pc.binary_length(packed[0]).to_numpy() // 4
    buckets, shares = (np.frombuffer(column.buffers()[2] or b"", kind, int(sizes.sum())) for column, kind in zip(packed, ("<i4", "<f4")))
    rows = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
    return fit(rows, buckets, shares, found["toxic"].to_numpy(), (toxic + 0.5) / (total + 1))


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """Column of scores from 0 to 1."""

    def score(texts: pa.Array) -> pa.Array:
        text_encoder.cache_clear()  # workers live on between jobs: free what tokenizing has kept
        return pa.array(score_texts(texts, model))

    return F.arrow_udf(score, "double")(text)
