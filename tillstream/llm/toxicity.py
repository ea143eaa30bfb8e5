"""Toxicity scoring with a k-nearest-neighbours classifier and exact TF-IDF cosine similarity.

The vocabulary includes every word in the training examples. Toxicity depends on only a few words,
so plain TF-IDF would just find texts on the same topic. Each term's weight therefore also increases
smoothly with its toxic rate, and is never zero. Neighbours' votes are weighted by inverse distance
and calibrated to a probability by Platt scaling, fitted on leave-one-out votes.
"""

import pickle
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, fields, replace
from functools import cached_property
from hashlib import sha256
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, count, xxhash64

from tillstream.llm.arrays import (
    count_pairs,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    to_list_array,
    to_struct_array,
)
from tillstream.llm.block_max import BlockMaxIndex, Vectors
from tillstream.llm.documents import Batches, annotate, map_batches, slice_text_batches
from tillstream.llm.words import NOT_ALPHANUMERIC, Words, lookup_vocab_indices
from tillstream.workspace import stored

# Classes are reweighted to this clean-to-toxic ratio, regardless of the observed class balance.
_CLEAN_PER_TOXIC = 8
# A high exponent lets a single insult outweigh hundreds of ordinary words in the same text.
_SHARE_POWER = 4
_NEUTRAL_WEIGHT = 1.0
_DISTANCE_FLOOR = 0.05
_EXACT_MATCH_THRESHOLD = 1 - 1e-11
_SCORES_SCHEMA = """
    score double,
    terms array<string>,
    evidence array<struct<doc_id: bigint, similarity: double, toxic: double>>
"""


@dataclass(frozen=True)
class TermWeights:
    """Training vocabulary, with each term's IDF and ``toxic`` and ``clean`` document frequencies.

    The last entry of each numeric array is for out-of-vocabulary (OOV) words.
    """

    terms: pa.Array
    idf: np.ndarray
    toxic: np.ndarray
    clean: np.ndarray
    clean_scale: float

    def __reduce__(self) -> tuple:
        """Pickle only the dataclass fields, excluding cached properties."""
        return TermWeights, tuple(getattr(self, field.name) for field in fields(self))

    @cached_property
    def _label_weights(self) -> np.ndarray:
        return self.toxic_shares(np.arange(len(self.idf))) ** _SHARE_POWER

    def toxic_shares(
        self, terms: np.ndarray, held_out: np.ndarray | None = None
    ) -> np.ndarray:
        """Return each term's smoothed toxic rate, optionally excluding one ``held_out`` label."""
        toxic = self.toxic[terms]
        clean = self.clean[terms]
        if held_out is not None:
            toxic = np.maximum(toxic - held_out, 0)
            clean = np.maximum(clean - 1 + held_out, 0)
        return (toxic + 1 / (1 + _CLEAN_PER_TOXIC)) / (
            toxic + self.clean_scale * clean + 1
        )

    def vectors(self, texts: pa.Array, held_out: np.ndarray | None = None) -> Vectors:
        """Build label-weighted sublinear TF-IDF vectors.

        For training examples, pass their labels as ``held_out`` to get leave-one-out weights.
        A neutral term is appended to every text and dominates if none of its words leans toxic.
        OOV words match nothing, so they contribute only to the vector's norm.
        """
        return self._weigh(*_count_terms(texts, self.terms), held_out)

    def vectors_of_counts(self, term_counts: pa.Table) -> Vectors:
        """Like :meth:`vectors`, but from precomputed ``terms`` and ``counts`` list columns."""
        return self._weigh(*_flatten_counts(term_counts))

    def unscaled(
        self, terms: np.ndarray, counts: np.ndarray, held_out: np.ndarray | None = None
    ) -> np.ndarray:
        """Compute term weights from the term frequencies ``counts``, before L2 normalization."""
        indices = np.minimum(terms, len(self.terms), dtype=np.int64)
        weights = (1 + np.log(counts, dtype=float)) * self.idf.take(indices)
        if held_out is None:
            weights *= self._label_weights.take(indices)
        else:
            weights *= self.toxic_shares(indices, held_out) ** _SHARE_POWER
        weights[terms == len(self.terms)] = _NEUTRAL_WEIGHT
        return weights

    def _weigh(
        self,
        rows: np.ndarray,
        terms: np.ndarray,
        counts: np.ndarray,
        held_out: np.ndarray | None = None,
    ) -> Vectors:
        weights = self.unscaled(
            terms, counts, None if held_out is None else held_out[rows]
        )
        weights /= _norms(rows, weights)[rows]
        in_vocab = terms <= len(self.terms)
        return Vectors(
            lengths_to_offsets(np.bincount(rows[in_vocab])),
            terms[in_vocab],
            weights[in_vocab],
        )


class _CountVectors(NamedTuple):
    """Sparse vectors stored as term counts (1-2 bytes each) instead of weights (8 bytes each)."""

    offsets: np.ndarray
    terms: np.ndarray
    counts: np.ndarray
    norms: np.ndarray
    weights: TermWeights

    def weights_at(self, rows: np.ndarray, entries: np.ndarray) -> np.ndarray:
        return (
            self.weights.unscaled(self.terms[entries], self.counts[entries])
            / self.norms[rows]
        )


class PackedExamples(NamedTuple):
    """Term counts serialized as Parquet ``parts``, with the ``indexed`` rows and their ``sizes``."""

    parts: list[bytes]
    indexed: np.ndarray
    sizes: np.ndarray

    def vectors(self, weights: TermWeights) -> _CountVectors:
        """Load the indexed rows in order, deserializing one part at a time to limit memory use."""
        offsets = lengths_to_offsets(self.sizes)
        norms = np.zeros(len(self.sizes))
        start = 0
        all_terms = np.zeros(offsets[-1], np.int32)
        all_counts = np.zeros(offsets[-1], np.uint8)
        for part in _from_parquet(self.parts):
            ids = np.flatnonzero(
                (self.indexed >= start) & (self.indexed < start + len(part))
            )
            rows, terms, counts = _flatten_counts(part.take(self.indexed[ids] - start))
            dtype = np.promote_types(
                all_counts.dtype, np.min_scalar_type(counts.max(initial=0))
            )
            all_counts = all_counts.astype(dtype, copy=False)
            entries = concat_ranges(offsets[ids], self.sizes[ids])
            all_terms[entries], all_counts[entries] = terms, counts
            norms[ids] = _norms(rows, weights.unscaled(terms, counts))
            start += len(part)
        return _CountVectors(offsets, all_terms, all_counts, norms, weights)


@dataclass(frozen=True)
class ToxicityModel:
    """Fitted k-NN classifier. Duplicate ``examples`` vote with their mean label, ``toxic``."""

    weights: TermWeights
    examples: PackedExamples
    doc_ids: np.ndarray
    toxic: np.ndarray
    neighbours: int
    curve: tuple[float, float] = (0.0, -np.inf)

    def __reduce__(self) -> tuple:
        """Pickle and compress the fields, excluding the much larger cached index."""
        values = [getattr(self, field.name) for field in fields(self)]
        return _unpack_model, (zlib.compress(pickle.dumps(values), 1),)

    @cached_property
    def index(self) -> BlockMaxIndex:
        return BlockMaxIndex(self.examples.vectors(self.weights), len(self.weights.idf))

    def describe(self, texts: pa.Array) -> list:
        """Return each text's score, terms with a toxic rate above 0.5, and nearest neighbours."""
        vectors = self.weights.vectors(texts)
        nearest, cosines = self.index.search(vectors, self.neighbours)
        scores = _logistic(
            _build_vote_features(cosines, self.toxic[nearest]) @ self.curve
        )
        rows = lengths_to_parent_indices(vectors.sizes)
        flagged = np.flatnonzero(self.weights.toxic_shares(vectors.terms) > 0.5)
        flagged = flagged[np.lexsort((-vectors.weights[flagged], rows[flagged]))]
        terms = self.weights.terms.take(vectors.terms[flagged])
        evidence = to_struct_array(
            doc_id=self.doc_ids[nearest].ravel(),
            similarity=cosines.ravel(),
            toxic=self.toxic[nearest].ravel(),
        )
        return [
            scores,
            to_list_array(terms, rows[flagged], len(texts)),
            to_list_array(
                evidence, np.repeat(np.arange(len(texts)), nearest.shape[1]), len(texts)
            ),
        ]


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    neighbours: int = 9,
    max_examples: int = 30_000,
) -> ToxicityModel:
    """Fit a toxicity classifier on the ``docs`` that have ``labels (doc_id, toxic)``.

    At most ``max_examples`` labels are sampled, by a hash of the id. The vocabulary is not pruned,
    so model size grows with the size of the training texts. Document frequencies are computed over
    all ``docs``. Rows with a null label, id or text are not used as examples. Duplicate texts are
    merged into one example with their mean label. With no examples, every score is 0.
    """
    labelled = labels.select("doc_id", col("toxic").cast("double")).dropna()
    labelled = labelled.groupBy("doc_id").agg(avg("toxic").alias("toxic"))
    matched = labelled.join(docs.select("doc_id"), "doc_id", "left_semi")
    sample = matched.orderBy(xxhash64("doc_id"), "doc_id").limit(max_examples)
    texts = docs.select("doc_id", "text").dropna().join(broadcast(sample), "doc_id")
    deduplicated = texts.groupBy("text").agg(F.min("doc_id"), avg("toxic"))
    with stored(deduplicated.toDF("text", "doc_id", "toxic")) as examples:
        return _fit_knn(examples, _fit_term_weights(docs, examples), neighbours)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Score each row's text independently, without a shuffle, passing through ``keep`` columns.

    ``score`` is the probability that the text is toxic, based on all its words. It is explained by
    ``terms`` (words with a toxic rate above 0.5) and ``evidence`` (the nearest examples), sorted by
    descending weight and similarity. These columns overwrite ``keep`` columns of the same name.

    Null and empty texts are scored as having no words. Texts are never truncated, ties between
    examples are broken by index position, duplicate rows are preserved, and empty input returns no
    rows.
    """
    bc_model = docs.sparkSession.sparkContext.broadcast(model)
    return annotate(
        docs, lambda batch: bc_model.value.describe(batch["text"]), _SCORES_SCHEMA, keep
    )


def _unpack_model(packed: bytes) -> ToxicityModel:
    return ToxicityModel(*pickle.loads(zlib.decompress(packed)))


def _encode(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    words = Words.split(texts, NOT_ALPHANUMERIC, at_signs=True)
    return words.owners, *words.encode(fold_case=True)


def _count_terms(
    texts: pa.Array, terms: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return rows, term ids and counts. Ids cover ``terms``, the neutral term, then OOV words."""
    rows, ids, vocabulary = _encode(texts)
    # Hash the batch vocabulary, since it is much smaller than the model's.
    vocab_indices = lookup_vocab_indices(terms, vocabulary)
    term_ids = len(terms) + 1 + np.arange(len(vocabulary))
    term_ids[vocab_indices[vocab_indices >= 0]] = np.flatnonzero(vocab_indices >= 0)
    neutral = np.full(len(texts), len(terms))
    return count_pairs(
        np.append(rows, np.arange(len(texts))), np.append(term_ids[ids], neutral)
    )


def _fit_term_weights(docs: DataFrame, examples: DataFrame) -> TermWeights:
    def count_by_class(batches: Batches) -> Batches:
        for batch in slice_text_batches(batches):
            rows, ids, vocabulary = _encode(batch["text"])
            rows, ids, _ = count_pairs(rows, ids)
            toxic = np.bincount(ids, batch["toxic"].to_numpy()[rows]).astype(float)
            columns = [vocabulary.cast(pa.string()), toxic, np.bincount(ids) - toxic]
            yield pa.record_batch(columns, ["term", "toxic", "clean"])

    partials = map_batches(
        examples, count_by_class, "term string, toxic double, clean double"
    )
    table = partials.groupBy("term").sum("toxic", "clean").toArrow().sort_by("term")
    terms, *class_counts = (column.combine_chunks() for column in table.columns)
    total, toxic = examples.agg(count("*"), F.sum("toxic")).fillna(0).first()
    return TermWeights(
        terms,
        _compute_idf(docs, terms),
        *(np.append(counts.to_numpy(), 0) for counts in class_counts),
        _CLEAN_PER_TOXIC * (toxic + 1) / (total - toxic + 1),
    )


def _compute_idf(docs: DataFrame, terms: pa.Array) -> np.ndarray:
    def count_doc_freqs(batches: Batches) -> Batches:
        totals = np.zeros(len(terms) + 1, np.int64)
        for batch in slice_text_batches(batches):
            totals += np.bincount(_count_terms(batch["text"], terms)[1])[: len(totals)]
        yield pa.record_batch(
            [np.flatnonzero(totals), totals[totals > 0]], ["term", "texts"]
        )

    partials = map_batches(
        docs.select("text"), count_doc_freqs, "term bigint, texts bigint"
    )
    term_ids, totals = partials.groupBy("term").sum("texts").toArrow().columns
    doc_freqs = np.bincount(term_ids.to_numpy(), totals.to_numpy(), len(terms) + 1)
    return 1 + np.log((1 + doc_freqs[-1]) / (1 + np.append(doc_freqs[:-1], 0)))


def _serialize_example_counts(examples: DataFrame, terms: pa.Array) -> list[bytes]:
    """Collect each example's id, label, terms and counts as small, unordered Parquet parts."""

    def serialize(batches: Batches) -> Batches:
        for batch in slice_text_batches(batches):
            rows, *entries = _count_terms(batch["text"], terms)
            lists = [
                to_list_array(values.astype(np.int32), rows, len(batch))
                for values in entries
            ]
            columns = [batch["doc_id"], batch["toxic"], *lists]
            term_counts = pa.table(columns, ["doc_id", "toxic", "terms", "counts"])
            yield pa.record_batch({"part": [_to_parquet(term_counts)]})

    return [
        bytes(row.part)
        for row in map_batches(examples, serialize, "part binary").collect()
    ]


def _flatten_counts(term_counts: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Flatten the ``terms`` and ``counts`` list columns into row indices, term ids and counts."""
    terms, counts = (term_counts[name].combine_chunks() for name in ("terms", "counts"))
    rows = lengths_to_parent_indices(terms.value_lengths().to_numpy())
    return rows, terms.flatten().to_numpy(), counts.flatten().to_numpy()


def _norms(rows: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return np.sqrt(np.bincount(rows, weights**2))


def _to_parquet(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    pq.write_table(
        table,
        sink,
        compression="zstd",
        use_dictionary=False,
        use_byte_stream_split=True,
    )
    return sink.getvalue().to_pybytes()


def _from_parquet(parts: list[bytes]) -> Iterator[pa.Table]:
    return (
        pq.ParquetFile(pa.BufferReader(part)).read(use_threads=False) for part in parts
    )


def _fit_knn(
    examples: DataFrame, weights: TermWeights, neighbours: int
) -> ToxicityModel:
    parts = _serialize_example_counts(examples, weights.terms)
    doc_ids, labels, lengths, keys = [], [], [], []
    for term_counts in _from_parquet(parts):
        vectors = weights.vectors_of_counts(term_counts)
        doc_ids += term_counts["doc_id"].to_pylist()
        labels += term_counts["toxic"].to_pylist()
        lengths += vectors.sizes.tolist()
        keys += _vector_dedup_keys(vectors)
    doc_ids = np.array(doc_ids, np.int64)
    labels = np.array(labels)
    group_ids = {key: group_id for group_id, key in enumerate(sorted(set(keys)))}
    groups = np.array([group_ids[key] for key in keys], np.int64)
    sizes = np.bincount(groups)
    toxic_counts = np.bincount(groups, labels)
    # Cap duplicates of a vector at the search limit, since any more could never be returned.
    copies = np.minimum(sizes, neighbours + 1)
    indexed = np.lexsort((doc_ids, groups))[
        concat_ranges(lengths_to_offsets(sizes)[:-1], copies)
    ]
    packed = PackedExamples(parts, indexed, np.array(lengths, np.int64)[indexed])
    mean_labels = np.repeat(toxic_counts / sizes, copies)
    indexed_groups = groups[indexed]
    model = ToxicityModel(weights, packed, doc_ids[indexed], mean_labels, neighbours)
    if not len(labels):
        return model

    bc_model = examples.sparkSession.sparkContext.broadcast(model)

    def compute_loo_votes(batch: pa.RecordBatch) -> list[np.ndarray]:
        """Compute leave-one-out votes, excluding each example from its weights and neighbours."""
        knn = bc_model.value
        texts = batch["text"]
        query_labels = batch["toxic"].to_numpy()
        group = np.array(
            [group_ids[key] for key in _vector_dedup_keys(knn.weights.vectors(texts))]
        )
        hits = knn.index.search(
            knn.weights.vectors(texts, query_labels), neighbours + 1
        )
        is_droppable = indexed_groups[hits[0]] == group[:, None]
        is_droppable[:, -1] = True
        keep_mask = (
            np.arange(is_droppable.shape[1]) != is_droppable.argmax(axis=1)[:, None]
        )
        nearest, cosines = (
            values[keep_mask].reshape(len(group), -1) for values in hits
        )
        loo_means = (toxic_counts[group] - query_labels) / np.maximum(
            sizes[group] - 1, 1
        )
        is_duplicate = indexed_groups[nearest] == group[:, None]
        votes = np.where(is_duplicate, loo_means[:, None], mean_labels[nearest])
        return list(_build_vote_features(cosines, votes).T)

    features = annotate(
        examples, compute_loo_votes, "vote double, one double", ["toxic"]
    ).toArrow()
    bc_model.destroy()
    rows = features.to_pandas().sort_values(["vote", "toxic"]).to_numpy()
    return replace(model, curve=_fit_platt_scaling(rows[:, 1:], rows[:, 0]))


def _vector_dedup_keys(vectors: Vectors) -> list[tuple]:
    """Build deduplication keys that also sort vectors by their highest-weighted term."""
    keys = []
    for start, end in pairwise(vectors.offsets):
        terms = vectors.terms[start:end].astype(np.int32)
        weights = vectors.weights[start:end]
        digest = sha256(terms.tobytes() + weights.astype(np.float32).tobytes()).digest()
        keys.append(
            (int(terms[weights.argmax()]), float(np.float32(weights.max())), digest)
        )
    return keys


def _build_vote_features(cosines: np.ndarray, votes: np.ndarray) -> np.ndarray:
    """Return the square root of the distance-weighted vote and an intercept column.

    The square root spreads out the many votes near zero. If any neighbours are exact matches, only
    they vote, since their labels apply directly to the query text.
    """
    is_exact = cosines >= _EXACT_MATCH_THRESHOLD
    weights = np.where(
        is_exact.any(axis=1)[:, None], is_exact, 1 / (1 + _DISTANCE_FLOOR - cosines)
    )
    vote = (weights * votes).sum(axis=1) / np.maximum(
        weights.sum(axis=1), _DISTANCE_FLOOR
    )
    return np.column_stack([np.sqrt(np.maximum(vote, 0)), np.ones(len(vote))])


def _logistic(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def _fit_platt_scaling(features: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit Platt scaling with damped Newton steps. Label smoothing keeps the slope finite."""
    toxic, clean = labels.sum(), (1 - labels).sum()
    targets = labels * (toxic + 1) / (toxic + 2) + (1 - labels) / (clean + 2)
    coefs = np.zeros(2)
    for _ in range(100):
        predicted = _logistic(features @ coefs)
        hessian = (features.T * predicted * (1 - predicted)) @ features + 1e-6 * np.eye(
            2
        )
        step = np.linalg.solve(hessian, features.T @ (targets - predicted))
        coefs += step / max(np.abs(step).max(), 1)
    if coefs[0] < 0:
        # Leave-one-out makes uninformative votes look anticorrelated, so use the base rate.
        return 0.0, float(np.log(targets.sum() / (1 - targets).sum()))
    return float(coefs[0]), float(coefs[1])
