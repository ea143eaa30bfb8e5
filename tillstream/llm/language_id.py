"""Language identification with unigram models that marginalise over all segmentations.

Each language assigns a probability to every subword piece in a fixed, public vocabulary. A text's
likelihood is the sum over all its segmentations. Pieces do not cross word boundaries, so the sum
factorises over words and each distinct word is scored once per batch. The model is trained with
expectation maximisation (EM) on the word counts of all labelled texts.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillstream.llm.arrays import chunk_by_weight, count_pairs
from tillstream.llm.documents import Batches, annotate, map_batches, slice_text_batches
from tillstream.llm.segmentation import Lattice, PieceTrie
from tillstream.llm.words import NOT_ALPHABETIC, Words, lookup_vocab_indices
from tillstream.session import parallelism
from tillstream.workspace import stored

UNDETERMINED = "und"
MAX_LANGUAGES = 500

_SLICE_BYTES = 12 * 2**20
_LATTICE_BYTES = 2**17
_SMOOTHING_WEIGHT = 0.01


@dataclass(frozen=True)
class LanguageModel:
    """Unigram model with a log prior per language and a piece-by-language log probability matrix."""

    trie: PieceTrie
    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray

    def log_likelihoods(self, texts: pa.Array) -> np.ndarray:
        """Return log likelihoods with one row per text and one column per language."""
        words = _split_words(texts)
        word_ids, vocabulary = words.encode(fold_case=True)
        scores = np.empty((len(self.languages), len(vocabulary)))
        for chunk, lattice in _iter_lattices(
            self.trie, vocabulary, len(self.languages)
        ):
            weights = self.log_probabilities.take(lattice.pieces, axis=0)
            scores[:, chunk] = lattice.log_likelihoods(weights).T
        text_ids = words.owners
        return np.column_stack(
            [np.bincount(text_ids, row[word_ids], len(texts)) for row in scores]
        )

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the most likely language of each text and its posterior probability."""
        if not self.languages:
            return np.full(len(texts), UNDETERMINED), np.zeros(len(texts))
        log_joint = self.log_likelihoods(texts) + self.log_priors
        posterior = 1 / np.exp(log_joint - log_joint.max(axis=1, keepdims=True)).sum(
            axis=1
        )
        has_letter = np.array(pc.match_substring_regex(texts, r"\pL").fill_null(False))
        predictions = np.array(self.languages, object)[log_joint.argmax(axis=1)]
        return np.where(has_letter, predictions, UNDETERMINED), posterior * has_letter


def fit_language_model(
    examples: DataFrame, pieces: Sequence[bytes], iterations: int = 2
) -> LanguageModel:
    """Fit a model on ``(text, lang)`` rows, skipping those in which either column is null.

    Duplicate rows are counted each time. Model size depends only on the vocabulary and the number
    of labels, which must not exceed ``MAX_LANGUAGES``.
    """
    spark = examples.sparkSession
    examples = examples.select("text", col("lang").cast("string")).dropna()
    label_counts = dict(
        sorted(examples.groupBy("lang").count().take(MAX_LANGUAGES + 1))
    )
    if len(label_counts) > MAX_LANGUAGES:
        raise ValueError(
            f"over {MAX_LANGUAGES} values of lang; it does not seem to hold languages"
        )
    trie = PieceTrie(pieces)
    languages = list(label_counts)
    trie_bc = spark.sparkContext.broadcast(trie)
    piece_counts = np.zeros((len(trie.pieces), len(languages)))
    with stored(_count_words(examples, languages)) as word_counts:
        for _ in range(iterations):
            log_probs_bc = spark.sparkContext.broadcast(
                _smoothed_log_probs(piece_counts)
            )
            piece_counts = _expected_counts(word_counts, trie_bc, log_probs_bc)
            log_probs_bc.destroy()
    trie_bc.destroy()
    priors = np.array(list(label_counts.values())) / max(sum(label_counts.values()), 1)
    return LanguageModel(
        trie, languages, np.log(priors), _smoothed_log_probs(piece_counts)
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return each row's ``keep`` columns plus ``lang_pred`` and ``score``, based on its text only.

    Null texts and texts without letters get ``und`` with score 0, as does every text if the model
    was fitted on no examples. Ties go to the first language in code point order. Texts are never
    truncated. The two output columns replace ``keep`` columns of the same name, duplicate rows are
    preserved, and empty input produces empty output.
    """
    model_bc = docs.sparkSession.sparkContext.broadcast(model)
    return annotate(
        docs,
        lambda batch: model_bc.value.predict(batch["text"]),
        "lang_pred string, score double",
        keep,
        slice_bytes=_SLICE_BYTES,
    )


def _split_words(texts: pa.Array) -> Words:
    return Words.split(texts, NOT_ALPHABETIC, at_signs=True)


def _iter_lattices(
    trie: PieceTrie, words: pa.Array, n_models: int
) -> Iterator[tuple[slice, Lattice]]:
    for chunk in chunk_by_weight(
        pc.binary_length(words).to_numpy(), max(_LATTICE_BYTES // n_models, 4096)
    ):
        yield chunk, Lattice(trie, words[chunk])


def _count_words(examples: DataFrame, languages: list[str]) -> DataFrame:
    def count_per_batch(batches: Batches) -> Batches:
        for batch in slice_text_batches(batches, _SLICE_BYTES):
            words = _split_words(batch["text"])
            word_ids, vocabulary = words.encode(fold_case=True)
            lang_ids = lookup_vocab_indices(batch["lang"], pa.array(languages))
            lang_ids, word_ids, counts = count_pairs(
                np.repeat(lang_ids, words.counts), word_ids
            )
            columns = [lang_ids, vocabulary.take(word_ids).cast(pa.string()), counts]
            yield pa.record_batch(columns, ["language", "word", "count"])

    partial_counts = map_batches(
        examples, count_per_batch, "language bigint, word string, count bigint"
    )
    by_word = partial_counts.repartition(parallelism(examples.sparkSession), "word")
    return by_word.groupBy("language", "word").agg(F.sum("count").alias("count"))


def _expected_counts(
    word_counts: DataFrame, trie_bc: Broadcast, log_probs_bc: Broadcast
) -> np.ndarray:
    """Compute expected piece counts per language under the current probabilities (the E-step)."""

    def accumulate_counts(batches: Batches) -> Batches:
        n_languages = log_probs_bc.value.shape[1]
        weights = log_probs_bc.value.ravel()
        totals = np.zeros(len(weights))
        for batch in batches:
            for chunk, lattice in _iter_lattices(trie_bc.value, batch["word"], 1):
                lang_ids, freqs = (
                    batch[name].to_numpy()[chunk] for name in ("language", "count")
                )
                flat_indices = lattice.pieces * n_languages + lang_ids[lattice.words]
                np.add.at(
                    totals,
                    flat_indices,
                    freqs[lattice.words] * lattice.posteriors(weights[flat_indices]),
                )
        nonzero = np.flatnonzero(totals)
        yield pa.record_batch([nonzero, totals[nonzero]], ["cell", "expected"])

    partial_counts = map_batches(
        word_counts, accumulate_counts, "cell bigint, expected double"
    )
    flat_indices, totals = (
        partial_counts.groupBy("cell").sum("expected").toArrow().columns
    )
    counts = np.zeros(log_probs_bc.value.shape)
    counts.ravel()[flat_indices.to_numpy()] = totals.to_numpy()
    return counts


def _smoothed_log_probs(counts: np.ndarray) -> np.ndarray:
    """Return log probabilities smoothed with pooled counts so unseen pieces favour no language."""
    pooled = counts.sum(axis=1, keepdims=True) + 1
    smoothed = counts + pooled / pooled.sum() * np.maximum(
        _SMOOTHING_WEIGHT * counts.sum(axis=0), 1e-9
    )
    return np.log(smoothed / smoothed.sum(axis=0))
