"""Toxicity severity scoring using ordinal regression on word and word stem features."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linestate.llm import arrays
from linestate.llm.ordinal_regression import OrdinalModel, SparseMatrix, fit_ordinal
from linestate.llm.runtime import map_batches, map_column
from linestate.llm.texts import DROP_PUNCTUATION, find_words, sanitize_text
from linestate.llm.training import MAX_TRAINING_ROWS, training_sample
from linestate.sources.scratch import scratch_scope

MAX_FEATURES = 2000

_STEM_BYTES = (4, 5, 6, 7)
_MIN_LIKELIHOOD_RATIO_STAT = 16.0
_MIN_ODDS_RATIO = 8.0
_L2_PENALTY = 0.02
_L1_PENALTY = 0.1

# Length normalization applies only to texts with more than this many words.
_LENGTH_NORM_WORDS = 400

# Abusive terms repeat within a text and incidental words do not, so repeats count as evidence.
# Cap the count per document so that one repetitive text cannot make its words look abusive.
_SATURATION = 3


def _hash_words_and_stems(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index and hash of each lowercased word and stem, and word counts per row."""
    data, offsets = arrays.flatten_bytes(pc.utf8_lower(texts))
    words = find_words(data, offsets, DROP_PUNCTUATION)
    row_idx = arrays.offsets_to_row_indices(words.offsets)
    prefixes = arrays.sliding_uint64(data)[words.starts]
    rows = [row_idx]
    hashes = [arrays.hash_spans(data, words.starts, words.lengths)]
    for stem_bytes in _STEM_BYTES:
        word_idx = np.flatnonzero(words.lengths > stem_bytes)
        rows.append(row_idx[word_idx])
        hashes.append(
            arrays.mix64(arrays.keep_first_bytes(prefixes[word_idx], stem_bytes))
        )
    return (
        np.concatenate(rows),
        np.concatenate(hashes).view(np.int64),
        np.diff(words.offsets),
    )


def extract_text_features(texts: pa.Array, vocabulary: np.ndarray) -> SparseMatrix:
    """Count each feature in the sorted vocabulary and scale the counts to [0, 1] with tanh.

    Counts are normalized by the square root of the text length, so an isolated word in a long
    document has little weight but padding cannot easily hide abuse.
    """
    row_idx, hashes, n_words = _hash_words_and_stems(texts)
    prefilter = np.zeros(1 << 18, bool)
    prefilter[vocabulary >> 46] = True
    candidate_idx = np.flatnonzero(prefilter[hashes >> 46])
    col_idx = np.searchsorted(vocabulary, hashes[candidate_idx])
    in_vocabulary = vocabulary.take(col_idx, mode="clip") == hashes[candidate_idx]
    cell_keys = np.sort(
        row_idx[candidate_idx[in_vocabulary]] << 32 | col_idx[in_vocabulary]
    )
    run_offsets = arrays.run_offsets(cell_keys)
    row_idx = cell_keys[run_offsets[:-1]] >> 32
    col_idx = cell_keys[run_offsets[:-1]] & 0xFFFFFFFF
    length_norm = np.sqrt(np.maximum(n_words[row_idx] / _LENGTH_NORM_WORDS, 1))
    values = np.tanh(np.diff(run_offsets) / length_norm)
    return SparseMatrix(row_idx, col_idx, values, (len(texts), len(vocabulary)))


def _count_features_by_class(sample: pa.RecordBatch) -> pa.RecordBatch:
    """Count each feature in the batch's clean and toxic documents, capped per document."""
    row_idx, hashes, _ = _hash_words_and_stems(sample["text"])
    encoded = pa.array(hashes).dictionary_encode()
    cell_keys = np.sort(encoded.indices.to_numpy().astype(np.int64) << 32 | row_idx)
    run_offsets = arrays.run_offsets(cell_keys)
    cell_keys, capped_counts = cell_keys[run_offsets[:-1]], np.minimum(
        np.diff(run_offsets), _SATURATION
    )
    is_toxic = sample["label"].to_numpy()[cell_keys & 0xFFFFFFFF] > 0
    counts = {
        name: np.bincount(cell_keys >> 32, capped_counts * class_mask).astype(np.int64)
        for name, class_mask in [("clean", ~is_toxic), ("toxic", is_toxic)]
    }
    return pa.record_batch({"feature": encoded.dictionary, **counts})


def _select_features(sample: DataFrame, max_features: int) -> np.ndarray:
    """Select the features most associated with toxic documents using a likelihood-ratio test.

    Expected counts use the toxic share of all feature occurrences rather than of documents, so the
    test is not biased by length differences between toxic and clean documents.
    """
    sum_exprs = [F.sum(name).alias(name) for name in ("clean", "toxic")]
    batch_counts = map_batches(
        sample, _count_features_by_class, "feature long, clean long, toxic long"
    )
    totals = batch_counts.agg(*sum_exprs).first()
    counts = batch_counts.groupBy("feature").agg(*sum_exprs)
    if not all(totals):
        return np.empty(0, np.int64)
    clean = F.col("clean")
    toxic = F.col("toxic")
    toxic_share = totals.toxic / sum(totals)
    g_statistic = 2 * sum(
        observed
        * F.log(F.greatest(observed, F.lit(1)) / (expected_share * (clean + toxic)))
        for observed, expected_share in [(toxic, toxic_share), (clean, 1 - toxic_share)]
    )
    exceeds_min_odds = toxic / toxic_share > _MIN_ODDS_RATIO * clean / (1 - toxic_share)
    significant = counts.filter(
        exceeds_min_odds & (g_statistic >= _MIN_LIKELIHOOD_RATIO_STAT)
    )
    top_features = (
        significant.orderBy(g_statistic.desc(), "feature")
        .limit(max_features)
        .select("feature")
    )
    return np.sort(top_features.toArrow()["feature"].to_numpy())


def _build_training_set(
    sample: DataFrame, vocabulary: np.ndarray
) -> tuple[SparseMatrix, np.ndarray]:
    def featurize(batch: pa.RecordBatch) -> pa.RecordBatch:
        features = extract_text_features(batch["text"], vocabulary)
        offsets = np.searchsorted(features.row, np.arange(len(batch) + 1))
        columns = {name: batch[name] for name in ("doc_id", "label")}
        columns["columns"] = arrays.to_list_array(features.column, offsets)
        columns["values"] = arrays.to_list_array(features.value, offsets)
        return pa.record_batch(columns)

    schema = "doc_id long, label int, columns array<long>, values array<double>"
    table = map_batches(sample, featurize, schema).toArrow().sort_by("doc_id")
    features = SparseMatrix(
        pc.list_parent_indices(table["columns"]).to_numpy(),
        pc.list_flatten(table["columns"]).to_numpy(),
        pc.list_flatten(table["values"]).to_numpy(),
        (len(table), len(vocabulary)),
    )
    return features, table["label"].to_numpy()


def _bin_grades_by_intensity(
    grades: np.ndarray, intensity: np.ndarray, levels: int
) -> np.ndarray:
    """Bin the toxic rows into ``levels`` equal-frequency grades by increasing intensity."""
    bin_edges = np.quantile(intensity[grades > 0], np.arange(1, levels) / levels)
    return np.where(grades > 0, 1 + np.searchsorted(bin_edges, intensity), 0)


@dataclass(frozen=True)
class ToxicityModel:
    """An ordinal regression model for toxicity, with its vocabulary of feature hashes."""

    vocabulary: np.ndarray
    ordinal: OrdinalModel

    @classmethod
    @scratch_scope()
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        grade: str = "toxic",
        levels: int = 3,
        max_training_rows: int = MAX_TRAINING_ROWS,
        max_features: int = MAX_FEATURES,
    ) -> "ToxicityModel":
        """Train on ``labels``, which map ``doc_id`` to a ``grade`` (0 is clean, higher is worse).

        With binary labels, toxic examples are regraded from 1 to ``levels`` by their density of
        toxic terms, as weighted by an initial fit. Other grades are used as given. At most
        ``max_training_rows`` labelled documents are used; see ``training_sample`` for how they are
        sampled and how null and duplicate labels are handled. A model trained without toxic
        examples classifies nothing as toxic.
        """
        sample = training_sample(docs, labels, grade, max_training_rows)
        vocabulary = _select_features(sample, max_features)
        features, grades = _build_training_set(sample, vocabulary)
        ordinal = fit_ordinal(features, grades, _L2_PENALTY, _L1_PENALTY)
        if ordinal.grades.tolist() == [0, 1]:
            grades = _bin_grades_by_intensity(
                grades, features.times(ordinal.weights), levels
            )
            ordinal = fit_ordinal(features, grades, _L2_PENALTY, _L1_PENALTY)
        return cls(vocabulary, ordinal)

    def assess(self, texts: pa.Array) -> pa.StructArray:
        grades = self.ordinal.grades
        probabilities = self.ordinal.grade_probabilities(
            extract_text_features(texts, self.vocabulary)
        )
        columns = [
            (probabilities * grades).sum(axis=1),
            probabilities[:, grades > 0].sum(axis=1),
        ]
        return pa.StructArray.from_arrays(columns, ["expected", "above_zero"])

    def _assessment(self, docs: DataFrame) -> Column:
        schema = "expected double, above_zero double"
        return map_column(docs.sparkSession, sanitize_text(), self.assess, schema)

    def score(self, docs: DataFrame, min_probability: float = 0.5) -> DataFrame:
        """Score the full ``text`` of each row, adding or replacing the toxicity columns.

        ``severity`` is the expected grade, ``toxic_probability`` is the probability of a grade
        above 0, and ``is_toxic`` is true when that is at least ``min_probability``. Null and empty
        texts get the lowest possible severity. Every row is scored, including duplicates and rows
        with a null id, and other columns pass through.
        """
        return docs.withColumn("severity", self._assessment(docs)).withColumns(
            {
                "toxic_probability": F.col("severity.above_zero"),
                "is_toxic": F.col("severity.above_zero") >= min_probability,
                "severity": F.col("severity.expected"),
            }
        )

    def drop_toxic(self, docs: DataFrame, min_probability: float = 0.5) -> DataFrame:
        """Filter out the rows that ``score`` would flag as toxic, leaving the columns unchanged."""
        return docs.filter(self._assessment(docs)["above_zero"] < min_probability)
