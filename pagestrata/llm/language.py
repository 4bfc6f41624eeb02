"""Identify languages with a nearest-centroid classifier over TF-IDF vectors of byte n-grams.

Each text is lowercased and stripped of non-letters, and its n-grams of two to four bytes are hashed
into a fixed number of features. Spherical K-means fits several centroids per language, so different
registers or scripts are not averaged together. A text is rejected if it is much farther from its
nearest centroid than training texts of the same length are.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagestrata.llm.words import Texts, chunk_slices
from pagestrata.operators.costly import ensure_min_partitions
from pagestrata.operators.keyed import top_per_key
from pagestrata.workspace import (
    scratch_folder,
    create_local_dataframe,
    write_scratch_table_with_metrics,
)

UNDETERMINED = "und"
# Maximum number of training texts per language, sampled by hash.
SAMPLE_PER_LANGUAGE = 1_000
CENTROIDS_PER_LANGUAGE = 4
# Caps the model size (256 KB per centroid); more labels than this raise an error.
MAX_LANGUAGES = 256
# Reject texts below this fraction of the expected cosine similarity for their length.
MIN_RELATIVE_SIMILARITY = 0.4
_NUM_FEATURES = 1 << 16
_KMEANS_ITERATIONS = 10
_NGRAM_MASKS = np.array([[0xFFFF], [0xFFFFFF], [0xFFFFFFFF]], np.uint32)


class LanguageModel(NamedTuple):
    """Unit-norm centroids, one per column, each with its language and expected similarity.

    The expected cosine similarity for a text of n n-grams is ``sqrt(n / (n + noise))``, capped at
    ``typical``.
    """

    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    typical: np.ndarray
    noise: np.ndarray


def _count_ngrams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the hashed n-gram features and their counts for each text."""
    for rows in chunk_slices(texts):
        for text in Texts.folded(texts[rows], digits=False).each():
            padded = b" %b \0\0" % b" ".join(text.split())
            ngrams = (
                np.ndarray(len(padded) - 3, "<u4", padded, strides=1).copy()
                & _NGRAM_MASKS
            )
            ngrams *= np.uint32(0x9E3779B1)
            ngrams >>= 16
            yield np.unique(ngrams, return_counts=True)


def _tfidf_unit_vector(
    features: np.ndarray, counts: np.ndarray, idf: np.ndarray
) -> np.ndarray:
    weights = (1 + np.log(counts, dtype=np.float32)) * idf[features]
    return weights / np.sqrt(weights @ weights)


def _fit_spherical_kmeans(
    sample: pa.Table, idf: np.ndarray, num_clusters: int
) -> pa.Table:
    """Run spherical K-means on one language's sample, with round-robin initial assignments."""
    sample = sample.sort_by("draw")
    features = [row.values.to_numpy() for row in sample["features"]]
    counts = [row.values.to_numpy() for row in sample["counts"]]
    vectors = [_tfidf_unit_vector(*row, idf) for row in zip(features, counts)]
    nearest = np.arange(len(vectors)) % num_clusters
    for _ in range(_KMEANS_ITERATIONS):
        assignments = np.unique(nearest, return_inverse=True)[1]
        sums = np.zeros((_NUM_FEATURES, assignments.max() + 1), np.float32)
        for cluster, indices, vector in zip(assignments, features, vectors):
            sums[indices, cluster] += vector
        norms = np.linalg.norm(sums, axis=0)
        # Use leave-one-out similarity for a text's own cluster, or it would never be reassigned.
        dots = np.array(
            [vector @ sums[indices] for indices, vector in zip(features, vectors)]
        )
        is_member = assignments[:, None] == np.arange(len(norms))
        cosines = (dots - is_member) / np.sqrt(
            np.maximum(norms**2 + is_member * (1 - 2 * dots), 1)
        )
        nearest = cosines.argmax(axis=1)
        if np.array_equal(nearest, assignments):
            break
    max_cosines = cosines.max(axis=1).clip(1e-3, 1).astype(float)
    noise = np.median([row.sum() for row in counts] * (1 / max_cosines**2 - 1))
    stats = {
        "lang": sample["lang"][0].as_py(),
        "typical": np.median(max_cosines),
        "noise": noise,
    }
    stats = {name: [value] * len(norms) for name, value in stats.items()}
    return pa.table({**stats, "sum": [column.tobytes() for column in sums.T]})


def _sample_by_language(labelled: DataFrame, sample_size: int) -> DataFrame:
    """Return the ``sample_size`` distinct texts with the lowest hashes for each language.

    A histogram of the hashes gives a cutoff, so only slightly more texts than needed are shuffled.
    """
    text_hash = F.shiftrightunsigned(F.xxhash64("text"), 1)
    labelled = labelled.select("lang", "text").filter(
        r"lang IS NOT NULL AND text RLIKE '\\p{L}'"
    )
    labelled = labelled.withColumns(
        {"draw": text_hash, "bin": F.floor(10 * F.log1p(text_hash))}
    )
    histogram = labelled.drop("text").distinct().groupBy("lang", "bin").count()
    preceding_count = F.sum("count").over(
        Window.partitionBy("lang").orderBy("bin")
    ) - F.col("count")
    selected_bins = histogram.withColumn("before", preceding_count).filter(
        F.col("before") < sample_size
    )
    cutoffs = (
        selected_bins.groupBy("lang")
        .agg(F.max("bin").alias("limit"))
        .take(MAX_LANGUAGES + 1)
    )
    if len(cutoffs) > MAX_LANGUAGES:
        raise ValueError(f"more than {MAX_LANGUAGES} language labels")
    schema = {"lang": "string", "limit": "bigint"}
    cutoffs = create_local_dataframe(
        labelled.sparkSession, (row.asDict() for row in cutoffs), schema
    )
    candidates = labelled.join(F.broadcast(cutoffs), "lang").filter(
        F.col("bin") <= F.col("limit")
    )
    return top_per_key(
        candidates.distinct(), "lang", ["draw"], sample_size, "n"
    ).select("lang", "draw", "text")


def fit_language_model(
    labelled: DataFrame,
    sample_per_language: int = SAMPLE_PER_LANGUAGE,
    centroids_per_language: int = CENTROIDS_PER_LANGUAGE,
) -> LanguageModel:
    """Fit a model on a bounded sample of rows with a non-null ``lang`` and a letter in ``text``.

    Duplicate rows count once, and the model is independent of row order and partitioning. Centroids
    closer to another language's mean than to their own are treated as label noise and dropped. If
    there are no usable rows, the model has no languages.
    """

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            arrays = [
                pa.array(x, pa.list_(pa.int64()))
                for x in zip(*_count_ngrams(batch["text"]))
            ]
            yield pa.record_batch([batch["lang"], batch["draw"], *arrays], list(schema))

    schema = {
        "lang": "string",
        "draw": "long",
        "features": "array<long>",
        "counts": "array<long>",
    }
    num_partitions = labelled.sparkSession.sparkContext.defaultParallelism
    sample = _sample_by_language(labelled, sample_per_language).repartition(
        num_partitions, "draw"
    )
    ngrams = sample.mapInArrow(
        extract_features, ", ".join(map(" ".join, schema.items()))
    )
    with scratch_folder(labelled.sparkSession) as scratch_dir:
        ngrams, metrics = write_scratch_table_with_metrics(
            ngrams, scratch_dir, texts=F.count("*")
        )
        counts = (
            ngrams.select(F.explode("features").alias("feature"))
            .groupBy("feature")
            .count()
        )
        counts, doc_freqs = counts.toArrow(), np.zeros(_NUM_FEATURES)
        doc_freqs[counts["feature"].to_numpy()] = counts["count"].to_numpy()
        idf = (1 + np.log((1 + metrics["texts"]) / (1 + doc_freqs))).astype(np.float32)
        clusters = ngrams.groupBy("lang").applyInArrow(
            lambda group: _fit_spherical_kmeans(group, idf, centroids_per_language),
            "lang string, typical double, noise double, sum binary",
        )
        return _build_model(idf, sorted(clusters.collect()))


def _build_model(idf: np.ndarray, clusters: list) -> LanguageModel:
    if not clusters:
        return LanguageModel(
            idf, np.zeros((_NUM_FEATURES, 0), np.float32), [], *np.zeros((2, 0))
        )
    languages, median_cosines, noise, sums = zip(*clusters)
    sums = np.array([np.frombuffer(buffer, np.float32) for buffer in sums])
    codes = np.unique(np.array(languages, object), return_inverse=True)[1]
    means = np.array(
        [sums[codes == code].sum(axis=0) for code in range(codes.max() + 1)]
    )
    centroids, means = (
        x / np.linalg.norm(x, axis=1, keepdims=True) for x in (sums, means)
    )
    cosines = centroids @ means.T
    valid = np.flatnonzero(
        cosines[np.arange(len(codes)), codes] >= cosines.max(axis=1) - 1e-6
    )
    labels = [languages[i] for i in valid]
    centroid_matrix = np.ascontiguousarray(centroids[valid].T)
    return LanguageModel(
        idf,
        centroid_matrix,
        labels,
        np.array(median_cosines)[valid],
        np.array(noise)[valid],
    )


def predict_language(
    text: Column | str,
    model: LanguageModel,
    min_relative_similarity: float = MIN_RELATIVE_SIMILARITY,
) -> Column:
    """Return a struct of ``lang_pred``, its cosine similarity ``score`` and a ``rejected`` flag.

    Texts that are null or have no letters are labelled 'und' with score 0 and rejected. All other
    texts get the nearest language, even if rejected, with ties broken alphabetically. If the model
    has no languages, those texts are labelled 'und' but not rejected.
    """

    def classify(
        features: np.ndarray, counts: np.ndarray, has_letters: bool
    ) -> tuple[str, float, bool]:
        if not has_letters or not model.languages:
            return UNDETERMINED, 0.0, not has_letters
        cosines = _tfidf_unit_vector(
            features, counts, model.idf
        ) @ model.centroids.take(features, axis=0)
        nearest = cosines.argmax()
        num_ngrams = counts.sum()
        expected = min(
            model.typical[nearest],
            (num_ngrams / (num_ngrams + model.noise[nearest])) ** 0.5,
        )
        score = min(float(cosines[nearest]), 1.0)
        return (
            model.languages[nearest],
            score,
            bool(score < min_relative_similarity * expected),
        )

    @F.arrow_udf("lang_pred string, score double, rejected boolean")
    def identify(texts: pa.Array) -> pa.Array:
        letter_mask = pc.match_substring_regex(texts, r"\pL").to_pylist()
        predictions = [
            classify(*ngrams, has_letters)
            for ngrams, has_letters in zip(_count_ngrams(texts), letter_mask)
        ]
        fields = {
            "lang_pred": pa.string(),
            "score": pa.float64(),
            "rejected": pa.bool_(),
        }
        return pa.array(predictions, pa.struct(fields))

    # Mark the UDF nondeterministic so the optimiser won't inline it in a filter and run it twice.
    return identify.asNondeterministic()(text)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id`` and the fields of ``predict_language`` for each row.

    Each row is classified independently from its text, regardless of its doc_id or any duplicates.
    Other columns are ignored, and empty input produces an empty result.
    """
    texts = ensure_min_partitions(docs.select("doc_id", "text"), "doc_id")
    return texts.select("doc_id", predict_language("text", model).alias("v")).select(
        "doc_id", "v.*"
    )


def drop_unidentified(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Drop rejected rows and fill null ``lang`` with the prediction, preserving all columns."""
    prediction = predict_language("text", model).alias("verdict")
    classified = ensure_min_partitions(docs, "doc_id").select(
        F.struct("*").alias("document"), prediction
    )
    lang = F.coalesce("document.lang", "verdict.lang_pred")
    labelled_doc = F.col("document").withField("lang", lang).alias("document")
    return (
        classified.filter(~F.col("verdict.rejected"))
        .select(labelled_doc)
        .select("document.*")
    )
