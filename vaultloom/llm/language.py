"""Language identification for texts that may mix languages.

A text is tokenized into words, defined here as runs of letters in a single script. The script
restricts a word's candidate languages, a character n-gram naive Bayes model scores each candidate,
and Viterbi decoding with a language-switch penalty turns the scores into labelled spans.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, desc, get, lit, pmod, xxhash64

from vaultloom.llm import ragged
from vaultloom.llm.running import (
    BATCH_BYTES,
    Batches,
    append_batch_columns,
    map_batches,
    sanitized_text,
    apply_preserving_columns,
)
from vaultloom.llm.words import CODE_POINTS, character_table, code_points

UNDETERMINED = "und"
# Limits the size of the broadcast model, which takes 512 KB per language.
MAX_LANGUAGES = 256

# Unicode ranges per script. Letters outside these ranges share a single fallback script.
SCRIPT_RANGES = {
    "Latin": [(0x0041, 0x036F), (0x1E00, 0x1EFF), (0xFB00, 0xFB06)],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF)],
    "Arabic": [(0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Gurmukhi": [(0x0A00, 0x0A7F)],
    "Gujarati": [(0x0A80, 0x0AFF)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Telugu": [(0x0C00, 0x0C7F)],
    "Kannada": [(0x0C80, 0x0CFF)],
    "Malayalam": [(0x0D00, 0x0D7F)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Kana": [(0x3040, 0x30FF)],
    "Han": [(0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
}

_NUM_SCRIPTS = len(SCRIPT_RANGES) + 2
_NO_SCRIPT, _OTHER_SCRIPT = 0, 1
# A script must exceed this share of a language's words to count as one of its scripts.
_MIN_SCRIPT_SHARE = 0.01
_FEATURE_BITS = 17
_NUM_FEATURES = 1 << _FEATURE_BITS
_MAX_NGRAM_LENGTH = 4
_SMOOTHING = 0.1
# Maximum per-word penalties for a language, in nats: from n-grams and from script, respectively.
_WORD_EVIDENCE = 6.0
_EXCLUSION_PENALTY = 1e4

_RESULT_SCHEMA = (
    "lang_pred string, score double, n_letters long, "
    "spans array<struct<start: long, end: long, lang: string>>"
)


@dataclass(frozen=True)
class LanguageModel:
    """A trained language identification model.

    Attributes:
        languages: Language labels, in descending order of training frequency.
        weights: Log probabilities, indexed by hashed n-gram and language.
        scripts: Whether a language uses a script, indexed by script and language.
    """

    languages: list[str]
    weights: np.ndarray
    scripts: np.ndarray


class _Alphabet:
    """Code point lookup tables: a letter flag, and the script of letters and combining marks."""

    def __init__(self):
        self.is_letter = character_table(np.strings.isalpha)
        self.script = np.full(CODE_POINTS, _OTHER_SCRIPT, np.uint8)
        for script_id, blocks in enumerate(SCRIPT_RANGES.values(), _OTHER_SCRIPT + 1):
            for first, last in blocks:
                self.script[first : last + 1] = script_id
        is_word_char = self.is_letter.copy()
        basic_plane = "".join(map(chr, range(0x10000)))
        is_word_char[
            [mark.start() for mark in regex.finditer(r"\p{M}", basic_plane)]
        ] = True
        self.script[~is_word_char] = _NO_SCRIPT


class _ScriptWords:
    """The lower-cased, single-script words in a batch of texts, dictionary-encoded."""

    def __init__(self, texts: pa.Array, alphabet: _Alphabet):
        padded_texts = pc.binary_join_element_wise(texts.cast("string"), "", " ")
        points, self.offsets = code_points(pc.utf8_lower(padded_texts))
        scripts = alphabet.script[points]
        runs = ragged.run_bounds(scripts)
        letter_counts = ragged.sums(alphabet.is_letter[points], runs, np.int32)
        word_idx = np.flatnonzero(letter_counts)
        self.starts = runs[word_idx]
        self.ends = runs[word_idx + 1]
        self.letters = letter_counts[word_idx]
        self.bounds = np.searchsorted(self.starts, self.offsets)

        encoded = ragged.to_binary(points, runs).take(word_idx).dictionary_encode()
        data, bounds = ragged.from_binary(encoded.dictionary)
        self.spelling = encoded.indices.to_numpy()
        self._points = data.view(np.uint32)
        self._bounds = bounds // 4
        self.spelling_scripts = alphabet.script[self._points[self._bounds[:-1]]]

    def grams(self):
        """Yield hashed n-grams and bounds of the space-padded distinct words, for each n."""
        lengths = np.diff(self._bounds)
        starts = ragged.bounds_from_lengths(lengths + 2)
        padded = np.full(starts[-1], ord(" "), np.uint64)
        padded[ragged.ranges(starts[:-1] + 1, lengths)] = self._points
        hashes = np.zeros_like(padded)
        for offset in range(_MAX_NGRAM_LENGTH):
            hashes = ragged.mix64(hashes + np.roll(padded, -offset))
            counts = np.maximum(lengths + 2 - offset, 0)
            features = hashes[ragged.ranges(starts[:-1], counts)] >> (
                64 - _FEATURE_BITS
            )
            yield features.view(np.int64), ragged.bounds_from_lengths(counts)


def _count_features(batches: Batches) -> Batches:
    """Count n-grams per language, appending script counts as extra features."""
    alphabet = _Alphabet()
    for batch in batches:
        for language in batch["language"].unique():
            texts = batch["text"].filter(pc.equal(batch["language"], language))
            words = _ScriptWords(texts, alphabet)
            word_counts = np.bincount(words.spelling)
            counts = np.zeros(_NUM_FEATURES + _NUM_SCRIPTS, np.int64)
            np.add.at(counts[_NUM_FEATURES:], words.spelling_scripts, word_counts)
            for features, bounds in words.grams():
                np.add.at(counts, features, np.repeat(word_counts, np.diff(bounds)))
            seen = np.flatnonzero(counts)
            yield pa.record_batch(
                {
                    "language": pa.repeat(language, len(seen)),
                    "feature": seen,
                    "uses": counts[seen],
                }
            )


def train_languages(
    labelled_df: DataFrame, docs_per_language: int = 5_000
) -> LanguageModel:
    """Train a language identification model on rows with non-null ``text`` and ``lang``.

    Languages with more than ``docs_per_language`` rows are downsampled to about that many, using
    a hash of id and text. Raises ``ValueError`` if there are more than ``MAX_LANGUAGES`` labels.
    """
    labelled_df = labelled_df.filter("lang IS NOT NULL AND text IS NOT NULL").select(
        col("lang").cast("string"),
        sanitized_text(),
        xxhash64("doc_id", "text").alias("ticket"),
    )
    doc_counts_df = labelled_df.groupBy("lang").count().orderBy(desc("count"), "lang")
    doc_counts = doc_counts_df.head(MAX_LANGUAGES + 1)
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(
            f"The column lang has more than {MAX_LANGUAGES} different values."
        )

    languages = [name for name, _ in doc_counts]
    counts = np.zeros((_NUM_FEATURES + _NUM_SCRIPTS, len(languages)))
    if languages:
        language_id = (array_position(lit(languages), col("lang")) - 1).cast("int")
        doc_count = get(lit([count for _, count in doc_counts]), language_id)
        sample_df = labelled_df.filter(pmod("ticket", doc_count) < docs_per_language)
        feature_counts_df = map_batches(
            sample_df.select(language_id.alias("language"), "text"),
            _count_features,
            "language int, feature long, uses long",
        )
        totals = feature_counts_df.groupBy("feature", "language").sum("uses").toArrow()
        feature_ids, language_ids, frequencies = (
            column.to_numpy() for column in totals.columns
        )
        counts[feature_ids, language_ids] = frequencies

    ngram_counts = counts[:_NUM_FEATURES] + _SMOOTHING
    script_counts = counts[_NUM_FEATURES:]
    weights = np.log(ngram_counts / ngram_counts.sum(axis=0)).astype(np.float32)
    return LanguageModel(
        languages,
        weights,
        script_counts > _MIN_SCRIPT_SHARE * script_counts.sum(axis=0),
    )


def _score_distinct_words(words: _ScriptWords, model: LanguageModel) -> np.ndarray:
    """Return each distinct word's log likelihood per language, relative to its best candidate."""
    scores = sum(
        ragged.sums(model.weights.take(features, axis=0), bounds, np.float32)
        for features, bounds in words.grams()
    )
    candidates = model.scripts[words.spelling_scripts]
    known_script = candidates.any(axis=1, keepdims=True)
    best_scores = scores.max(axis=1, keepdims=True, where=candidates, initial=-np.inf)
    # Each letter appears in n-grams of every length, so the raw sum overcounts the evidence.
    scores = np.clip((scores - best_scores) / _MAX_NGRAM_LENGTH, -_WORD_EVIDENCE, 0)
    return np.where(candidates, scores, np.float32(-_EXCLUSION_PENALTY) * known_script)


def viterbi_decode(
    scores: np.ndarray, bounds: np.ndarray, switch_penalty: float
) -> np.ndarray:
    """Return a column index per row, maximising each sequence's score minus switch penalties.

    Ties are broken by keeping the current label, then by the lowest column index.
    """
    lockstep = ragged.Lockstep(bounds)
    # Updated in place to the best path score per label and position, relative to the best label.
    path_scores = np.ascontiguousarray(scores.take(lockstep.order, axis=0).T)
    prev_scores = np.zeros((len(path_scores), len(bounds)), scores.dtype)
    for start, end in lockstep.steps:
        step_scores = path_scores[:, start:end]
        step_scores += np.maximum(prev_scores[:, : end - start], -switch_penalty)
        step_scores -= step_scores.max(axis=0)
        prev_scores = step_scores

    labels = path_scores.argmax(axis=0)
    positions = np.arange(len(scores))
    next_labels = labels[:0]
    for start, end in reversed(lockstep.steps):
        active = slice(start, start + len(next_labels))
        keep_label = path_scores[next_labels, positions[active]] >= -switch_penalty
        np.copyto(labels[active], next_labels, where=keep_label)
        next_labels = labels[start:end]
    ordered_labels = np.empty_like(labels)
    ordered_labels[lockstep.order] = labels
    return ordered_labels


def _predict_batches(
    model: LanguageModel, switch_penalty: float, batches: Batches
) -> Batches:
    languages = pa.array(model.languages)
    alphabet = _Alphabet()
    for batch in batches:
        words = _ScriptWords(batch["text"], alphabet)
        scores = _score_distinct_words(words, model).take(words.spelling, axis=0)
        labels = viterbi_decode(scores, words.bounds, switch_penalty)
        doc_idx = ragged.owners(words.bounds)

        doc_label_keys = doc_idx * len(languages) + labels
        vote_weights = (
            words.letters
            * model.scripts.any(axis=1)[words.spelling_scripts][words.spelling]
        )
        votes = np.bincount(doc_label_keys, vote_weights, len(batch) * len(languages))
        votes = votes.reshape(len(batch), len(languages))
        predicted = votes.argmax(axis=1)
        n_letters = ragged.sums(words.letters, words.bounds)
        scores[labels != predicted[doc_idx]] = 0
        log_likelihoods = ragged.sums(scores, words.bounds, np.float64)
        likelihoods = np.exp(
            log_likelihoods - log_likelihoods.max(axis=1, keepdims=True)
        )
        confidence = likelihoods[np.arange(len(batch)), predicted] / likelihoods.sum(
            axis=1
        )

        runs = ragged.run_bounds(doc_label_keys)
        first_word, last_word = runs[:-1], runs[1:] - 1
        spans = {
            "start": words.starts[first_word] - words.offsets[doc_idx[first_word]],
            "end": words.ends[last_word] - words.offsets[doc_idx[first_word]],
            "lang": languages.take(labels[first_word]),
        }
        yield pa.record_batch(
            {
                "lang_pred": pc.if_else(
                    n_letters > 0, languages.take(predicted), UNDETERMINED
                ),
                "score": confidence * votes.max(axis=1) / np.maximum(n_letters, 1),
                "n_letters": n_letters,
                "spans": ragged.to_lists(
                    spans, np.searchsorted(first_word, words.bounds)
                ),
            }
        )


def identify_languages(
    docs: DataFrame, model: LanguageModel, switch_penalty: float = 12.0
) -> DataFrame:
    """Add each text's labelled ``spans`` and ``lang_pred``, the language with the most letters.

    Only ``text`` is read. Span offsets are in code points, end exclusive, and each language switch
    costs ``switch_penalty`` nats. ``score`` is the predicted language's share of ``n_letters``
    times the model's confidence in that share. Ties go to the language more frequent in training.

    Null texts and texts without letters get ``und`` with score 0, as do all texts if the model is
    empty. Letters in an unknown script count towards no language, so a text with only such letters
    gets the most frequent language with score 0. Duplicate rows get identical results. Each text is
    processed whole and must fit in task memory along with its word-by-language score matrix. Empty
    input returns no rows. Input columns with the same names as the added ones are overwritten.
    """
    if not model.languages:
        empty_params = np.zeros((_NUM_FEATURES, 1), np.float32), np.zeros(
            (_NUM_SCRIPTS, 1), bool
        )
        model = LanguageModel([UNDETERMINED], *empty_params)
    predict_fn = partial(_predict_batches, model, switch_penalty)
    # Scale the batch size down, since a batch holds one score per word and language.
    batch_bytes = 8 * BATCH_BYTES // max(8, len(model.languages))
    return append_batch_columns(
        docs, [sanitized_text()], predict_fn, _RESULT_SCHEMA, batch_bytes
    )


def drop_unidentified(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Keep documents that contain a letter and score at least ``min_score``, preserving the schema.

    The default keeps a text, mixed or not, if one known language covers most of its letters. An
    empty model only drops texts without letters.
    """
    is_accepted = (col("n_letters") > 0) & (
        col("score") >= (min_score if model.languages else 0)
    )
    return apply_preserving_columns(
        docs, lambda df: identify_languages(df, model).filter(is_accepted)
    )
