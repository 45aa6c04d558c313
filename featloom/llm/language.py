"""Word-level language identification with support for code-switching at any word boundary.

A linear-chain conditional random field (CRF) scores each word using prefix, suffix, byte n-gram and lexicon
membership features. Learned transition scores model dependencies between adjacent words. Words are normalized to
lowercase letters, and words with no letters are skipped.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    array_join,
    broadcast,
    col,
    lit,
    pmod,
    posexplode,
    sequence,
    shiftrightunsigned,
    struct,
    substring,
    transform,
    xxhash64,
)

from featloom.llm.batches import (
    make_arrow_udf,
    slice_by_byte_limit,
    lengths_to_offsets,
    flatten_bytes,
    positions_in_runs,
)
from featloom.llm.crf import forward_backward, label_probabilities
from featloom.llm.expressions import let, split_words
from featloom.operators.ordering import top_k_per_group
from featloom.session import create_small_dataframe

UNDETERMINED = "und"
SUMMARY_SCHEMA = "STRUCT<lang_pred STRING, score DOUBLE, switches INT>"
LETTER = r"\p{L}"
MAX_LANGUAGES = 256
GRAM_BYTES = 4
SLOT_BITS = 17
# The byte limit per tagging batch is this value divided by the number of languages.
BATCH_CELLS = 12 << 20
LEXICON_MIN_COUNT = 3


@dataclass(frozen=True)
class TrainingConfig:
    """Sampling limits and hyperparameters for training.

    At most ``texts_per_language`` distinct texts are sampled per language. Each yields ``stretches_per_text``
    segments at random offsets, capped at ``stretch_words`` words and ``stretch_chars`` characters. Labels are
    document-level, so code-switching examples are synthesized: segments are concatenated into sequences, with a
    fraction ``switch_rate`` of the segments shuffled across languages.
    """

    texts_per_language: int = 600
    stretches_per_text: int = 4
    stretch_words: int = 20
    stretch_chars: int = 400
    switch_rate: float = 0.25
    steps: int = 30
    learning_rate: float = 0.05
    penalty: float = 1.0
    seed: int = 0


@dataclass(frozen=True)
class LanguageTagger:
    """A fitted CRF tagger. ``membership[word, language]`` flags the languages of each word in ``lexicon``."""

    languages: Sequence[str]
    lexicon: pa.Array
    membership: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls, docs: DataFrame, config: TrainingConfig = TrainingConfig()
    ) -> LanguageTagger:
        """Fit a tagger on ``text`` and ``lang``, skipping rows with no language label or no letters.

        The result is deterministic regardless of ids, row order or partitioning. If no rows are usable, the model
        has no languages. Raises ``ValueError`` if there are more than ``MAX_LANGUAGES`` languages.
        """
        sample = _sample_segments(docs, config)
        languages = sorted(set(sample["lang"].to_pylist()))
        rng = np.random.default_rng(config.seed)
        order = np.arange(len(sample))
        shuffle_indices = np.flatnonzero(rng.random(len(sample)) < config.switch_rate)
        order[shuffle_indices] = rng.permutation(shuffle_indices)
        sample = sample.take(order)

        words = _EncodedWords.of(sample["stretch"].combine_chunks())
        labels = np.repeat(
            np.searchsorted(languages, sample["lang"].to_pylist()), words.lengths
        )
        lengths = np.bincount(
            np.arange(len(sample)) // config.stretches_per_text, words.lengths
        ).astype(np.int64)
        forms = words.forms.dictionary_encode()
        codes = forms.indices.to_numpy()[words.codes]
        counts = np.zeros((len(forms.dictionary), len(languages)), np.int64)
        np.add.at(counts, (codes, labels), 1)
        in_lexicon = (membership := counts >= LEXICON_MIN_COUNT).any(axis=1)

        weights = np.zeros(
            (len(languages), (1 << SLOT_BITS) + len(languages)), np.float32
        )
        transitions = np.zeros((len(languages), len(languages)), np.float32)
        tagger = cls(
            languages,
            forms.dictionary.filter(in_lexicon),
            membership[in_lexicon],
            weights,
            transitions,
        )
        return (
            tagger._trained(forms.dictionary, codes, labels, lengths, config)
            if languages
            else tagger
        )

    def identify(self, text: Column) -> Column:
        """Return a struct of the text's ``lang_pred``, its ``score`` and the number of language ``switches``.

        The prediction is the language with the highest expected fraction of words, with ties broken by name, and
        the score is that fraction. Null texts and texts with no letters return ``und`` with score 0, as do all
        texts if the model has no languages.
        """
        if not self.languages:
            return struct(lit(UNDETERMINED), lit(0.0), lit(0)).cast(SUMMARY_SCHEMA)
        language_names = pa.array([*self.languages, UNDETERMINED])

        def summarize(words: _EncodedWords, probs: np.ndarray) -> pa.Array:
            num_rows = len(words.lengths)
            row_ids = np.repeat(np.arange(num_rows), words.lengths)
            labels = probs.argmax(axis=1)
            fractions = np.stack(
                [np.bincount(row_ids, p, num_rows) for p in probs.T]
            ) / np.maximum(words.lengths, 1)
            switches = np.bincount(
                row_ids[1:][
                    (row_ids[1:] == row_ids[:-1]) & (labels[1:] != labels[:-1])
                ],
                minlength=num_rows,
            )
            language = language_names.take(
                np.where(
                    words.lengths > 0, fractions.argmax(axis=0), len(self.languages)
                )
            )
            fields = [
                language,
                np.round(fractions.max(axis=0), 5).clip(0, 1),
                switches.astype(np.int32),
            ]
            return pa.StructArray.from_arrays(
                fields, ["lang_pred", "score", "switches"]
            )

        def identify_batch(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [summarize(*chunk) for chunk in self._posteriors(texts)]
            )

        return make_arrow_udf(identify_batch, SUMMARY_SCHEMA)(text)

    def tag_words(self, text: Column) -> Column:
        """Tag each ``word`` containing a letter, in order, with its most likely ``lang`` and its ``probability``."""
        schema = "ARRAY<STRUCT<word STRING, lang STRING, probability FLOAT>>"

        def build_tags(words: _EncodedWords, probs: np.ndarray) -> pa.Array:
            fields = [
                words.written.take(words.codes),
                pc.take(self.languages, probs.argmax(1)),
                probs.max(1),
            ]
            tagged = pa.StructArray.from_arrays(fields, ["word", "lang", "probability"])
            return pa.ListArray.from_arrays(lengths_to_offsets(words.lengths), tagged)

        def tag_batch(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [build_tags(*chunk) for chunk in self._posteriors(texts)]
            )

        return (
            make_arrow_udf(tag_batch, schema)(text)
            if self.languages
            else array().cast(schema)
        )

    def _posteriors(
        self, texts: pa.Array
    ) -> Iterator[tuple[_EncodedWords, np.ndarray]]:
        for row_slice in slice_by_byte_limit(
            texts, BATCH_CELLS // max(len(self.languages), 4)
        ):
            words = _EncodedWords.of(texts[row_slice])
            scores = self._scores(self._features(words.forms), len(words.forms))
            yield words, label_probabilities(
                scores[words.codes], words.lengths, self.transitions
            )

    def _features(self, forms: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield parallel arrays of word form indices and feature indices for each feature type."""
        data, offsets = flatten_bytes(forms)
        lengths = np.diff(offsets)
        form_ids = np.repeat(np.arange(len(forms)), lengths)
        positions = positions_in_runs(lengths)
        ngrams = np.zeros(len(data), np.uint32)
        for size in range(1, GRAM_BYTES + 1):
            ngrams = np.roll(ngrams, 1) << 8 | data
            is_complete = positions >= size - 1
            eligible_ids = np.flatnonzero(lengths >= size)
            yield form_ids[is_complete], _hash_features(ngrams[is_complete], 0)
            yield eligible_ids, _hash_features(
                ngrams[offsets[eligible_ids] + size - 1], 1
            )
            yield eligible_ids, _hash_features(ngrams[offsets[eligible_ids + 1] - 1], 2)
        lexicon_indices = pc.index_in(forms, self.lexicon)
        match_indices, language_ids = np.nonzero(
            self.membership[lexicon_indices.drop_null().to_numpy()]
        )
        yield np.flatnonzero(lexicon_indices.is_valid())[match_indices], (
            1 << SLOT_BITS
        ) + language_ids

    def _scores(
        self, features: Iterator[tuple[np.ndarray, np.ndarray]], num_forms: int
    ) -> np.ndarray:
        scores = np.zeros((len(self.languages), num_forms))
        for form_ids, feature_ids in features:
            for language_scores, weights in zip(scores, self.weights):
                language_scores += np.bincount(
                    form_ids, weights.take(feature_ids), num_forms
                )
        return np.ascontiguousarray(scores.T, np.float32)

    def _trained(
        self,
        forms: pa.Array,
        codes: np.ndarray,
        labels: np.ndarray,
        lengths: np.ndarray,
        config: TrainingConfig,
    ) -> LanguageTagger:
        """Maximize the L2-regularized log-likelihood with Adam. The gradient uses observed minus expected counts."""
        form_ids, feature_ids = map(np.concatenate, zip(*self._features(forms)))
        observed = np.eye(len(self.languages), dtype=np.float32)[labels]
        successor_indices = np.flatnonzero(positions_in_runs(lengths))
        observed_trans = observed[successor_indices - 1].T @ observed[successor_indices]
        model = replace(
            self,
            transitions=np.log(
                (observed_trans + 1) / (observed_trans + 1).sum(1, keepdims=True)
            ),
        )
        moments = [
            np.zeros((2, *params.shape), np.float32)
            for params in (model.weights, model.transitions)
        ]
        for step in range(1, config.steps + 1):
            scores = model._scores(iter([(form_ids, feature_ids)]), len(forms))
            expected, expected_trans = forward_backward(
                scores[codes], lengths, model.transitions
            )
            form_grads = [
                np.bincount(codes, residual, len(forms))
                for residual in (observed - expected).T
            ]
            weight_grads = np.stack(
                [
                    np.bincount(feature_ids, g.take(form_ids), model.weights.shape[1])
                    for g in form_grads
                ]
            )
            gradients = (
                weight_grads - config.penalty * model.weights,
                observed_trans - expected_trans,
            )
            for params, gradient, (mean, mean_sq) in zip(
                (model.weights, model.transitions), gradients, moments
            ):
                mean += 0.2 * (gradient - mean)
                mean_sq += 0.01 * (gradient**2 - mean_sq)
                params += (
                    config.learning_rate
                    * mean
                    / (1 - 0.8**step)
                    / (np.sqrt(mean_sq / (1 - 0.99**step)) + 0.1)
                )
        return model


def identify_languages(docs: DataFrame, tagger: LanguageTagger) -> DataFrame:
    """Return ``doc_id`` and the ``LanguageTagger.identify`` fields for each row, in one pass with no shuffle.

    Duplicate rows and rows with null ids are preserved. Each text is tagged as one sequence, regardless of length.
    """
    return docs.select("doc_id", tagger.identify(col("text")).alias("language")).select(
        "doc_id", "language.*"
    )


def filter_by_language_score(
    docs: DataFrame, tagger: LanguageTagger, min_score: float = 0.5
) -> DataFrame:
    """Keep rows whose predicted language accounts for at least a fraction ``min_score`` of the words.

    Null texts and texts with no letters are always dropped. If the model has no languages, all other rows are kept.
    """
    docs_with_letters = docs.filter(col("text").rlike(LETTER))
    return (
        docs_with_letters.filter(tagger.identify(col("text")).score >= min_score)
        if tagger.languages
        else docs_with_letters
    )


@dataclass(frozen=True)
class _EncodedWords:
    """Dictionary-encoded words. ``codes`` indexes the distinct ``written`` words and their normalized ``forms``."""

    written: pa.Array
    forms: pa.Array
    codes: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> _EncodedWords:
        word_lists = pc.ascii_split_whitespace(texts.fill_null(""))
        encoded = word_lists.flatten().dictionary_encode()
        forms = pc.utf8_lower(
            pc.replace_substring_regex(encoded.dictionary, r"\P{L}+", "")
        )
        codes = encoded.indices.to_numpy()
        has_letter = (pc.binary_length(forms).to_numpy() > 0)[codes]
        lengths = np.diff(lengths_to_offsets(has_letter)[word_lists.offsets.to_numpy()])
        return cls(encoded.dictionary, forms, codes[has_letter], lengths)


def _hash_features(ngrams: np.ndarray, kind: int) -> np.ndarray:
    """Map n-grams to feature indices by multiplicative hashing, with a different odd multiplier per feature type."""
    return (
        ngrams * np.uint32((0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D)[kind])
        >> (32 - SLOT_BITS)
    ).astype(np.int64)


def _sample_segments(docs: DataFrame, config: TrainingConfig) -> pa.Table:
    """Sample segments (``stretch``) from the texts with the lowest hashes per ``lang``, in deterministic order."""
    text_hash = shiftrightunsigned(xxhash64(lit(config.seed), "text"), 1).alias("draw")
    labelled = docs.filter(col("lang").isNotNull() & col("text").rlike(LETTER)).select(
        "lang", "text", text_hash
    )
    lang_stats = (
        labelled.groupBy("lang")
        .agg(approx_count_distinct("draw"), F.min("draw"))
        .take(MAX_LANGUAGES + 1)
    )
    if len(lang_stats) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")

    # Prefilter on a hash threshold before shuffling, keeping about 1.5 times the target sample size.
    def compute_threshold(num_texts: int, min_hash: int) -> int:
        return max(
            min_hash,
            min(
                (3 * config.texts_per_language << 62) // max(num_texts, 1),
                (1 << 63) - 1,
            ),
        )

    thresholds = create_small_dataframe(
        docs.sparkSession,
        [(lang, compute_threshold(*stats)) for lang, *stats in lang_stats],
        "lang STRING, up_to LONG",
    )
    candidates = labelled.join(broadcast(thresholds), "lang").filter("draw <= up_to")

    def extract_segment(words: Column, segment_id: Column) -> Column:
        start = pmod(xxhash64("draw", segment_id), F.size(words)).cast("int") + 1
        length = (
            pmod(xxhash64(segment_id, "draw"), lit(config.stretch_words)).cast("int")
            + 1
        )
        return substring(
            array_join(F.slice(words, start, length), " "), 1, config.stretch_chars
        )

    segment_ids = sequence(lit(1), lit(config.stretches_per_text))
    segments = let(
        split_words(col("text")),
        lambda words: transform(segment_ids, lambda i: extract_segment(words, i)),
    )
    texts = candidates.select("lang", "draw", segments.alias("stretches")).distinct()
    sampled_texts = top_k_per_group(
        texts, ["lang"], ["draw"], config.texts_per_language
    )
    sample = sampled_texts.select(
        "lang", "draw", posexplode("stretches").alias("number", "stretch")
    ).toArrow()
    return sample.sort_by([(name, "ascending") for name in ("lang", "draw", "number")])
