"""Dense document-level features for toxicity classification."""

import re
import string
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lendscope.llm.arrays import split_words

# Seed lexicon of common English insults, independent of the training labels.
INSULTS = tuple(
    "asshole bastard bitch crap cretin disgusting dumb dumbass fool fuck fucking idiot idiotic"
    " idiots imbecile jerk loser losers moron morons pathetic scum scumbag shit stupid ugly"
    " worthless".split()
)

# Second-person pronouns in English, German, French, Spanish and Russian.
SECOND_PERSON = tuple(
    "you your yours yourself you're u ur du dich dir dein deine euch tu toi ton ta tes vous votre"
    " tú te ti tus usted ustedes vosotros ты тебя тебе твой вы вас вам ваш".split()
)

FEATURES = (
    *(
        f"{lexicon}_{measure}"
        for lexicon in ("abuse", "insult", "word", "stem", "blend")
        for measure in ("count", "density")
    ),
    "abuse_peak",
    "second_person_density",
    "second_person_proximity",
    "capitals_rate",
    "shouting_rate",
    "exclamation_rate",
    "repeated_punctuation_rate",
    "obfuscation_rate",
)

# Words with at least this weight are classified as abusive.
_HIGH_CONFIDENCE_THRESHOLD = 0.9

_SUFFIX_LENGTH = 2
_PEAK_WINDOW_WORDS = 50
_EDGE_PUNCTUATION = ".,;:!?\"'()[]{}<>«»“”‘’¿¡…-_*"

# Obfuscation patterns: leetspeak substitutions and characters repeated three or more times.
_LEETSPEAK_TABLE = str.maketrans("013457@$!", "oieastasi", ".*_-")
_REPEATED_CHAR_PATTERN = re.compile(r"(.)\1{2,}")
_OBFUSCATION_PATTERN = "|".join(
    [
        r"[a-z][013457@$!*]+[a-z]",
        r"^[1$][a-z]{3}",
        r"^([a-z][._*-]){2,}[a-z]$",
        *(3 * letter for letter in string.ascii_lowercase),
    ]
)


@dataclass(frozen=True)
class Lexicon:
    """The probability that each word or stem is abusive, learned from labelled texts."""

    words: Mapping[str, float]
    stems: Mapping[str, float]


def normalize(words: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Lowercase, trim punctuation and deobfuscate words; also return an obfuscation mask."""
    terms = pc.utf8_trim(pc.utf8_lower(words), _EDGE_PUNCTUATION)
    is_obfuscated = pc.match_substring_regex(terms, _OBFUSCATION_PATTERN)
    obfuscated = terms.filter(is_obfuscated).to_pylist()
    deobfuscated = [
        _REPEATED_CHAR_PATTERN.sub(r"\1", term.translate(_LEETSPEAK_TABLE))
        for term in obfuscated
    ]
    terms = pc.replace_with_mask(
        terms, is_obfuscated, pa.array(deobfuscated, terms.type)
    )
    return terms, _to_numpy_mask(is_obfuscated)


def stem_terms(terms: pa.Array) -> pa.Array:
    """Stem terms by dropping a fixed-length suffix, since most languages inflect word endings."""
    return pc.utf8_slice_codeunits(terms, 0, -_SUFFIX_LENGTH)


def extract_text_features(texts: pa.Array, lexicon: Lexicon) -> np.ndarray:
    """Return a matrix with one row of ``FEATURES`` per text. Texts must be non-null."""
    words, codes, bounds = split_words(texts)
    terms, is_obfuscated = normalize(words)
    word_counts = np.diff(bounds)
    text_idx = np.repeat(np.arange(len(texts), dtype=np.int32), word_counts)

    def sum_per_text(word_values: np.ndarray) -> np.ndarray:
        positions = np.flatnonzero(word_values.astype(bool)[codes])
        return np.bincount(
            text_idx[positions], word_values[codes[positions]], len(texts)
        )

    def average_per_text(word_values: np.ndarray) -> np.ndarray:
        return sum_per_text(word_values) / np.maximum(word_counts, 1)

    is_insult = _is_in(terms, INSULTS)
    is_second_person = _is_in(terms, SECOND_PERSON)
    word_weights = _lookup_weights(terms, lexicon.words)
    stem_weights = _lookup_weights(stem_terms(terms), lexicon.stems)
    blended_weights = np.maximum(is_insult, np.maximum(word_weights, stem_weights))
    is_abuse = blended_weights >= _HIGH_CONFIDENCE_THRESHOLD
    lexicon_counts = [
        sum_per_text(weights)
        for weights in (
            is_abuse,
            is_insult,
            word_weights,
            stem_weights,
            blended_weights,
        )
    ]
    abuse_positions = np.flatnonzero(is_abuse[codes])
    pronoun_positions = np.flatnonzero(is_second_person[codes])
    uppercase_counts = sum_per_text(_count_uppercase(words))
    columns = [
        *(
            value
            for counts in lexicon_counts
            for value in (counts, counts / np.maximum(word_counts, 1))
        ),
        _max_by_group(
            _count_hits_in_window(
                abuse_positions, bounds[text_idx[abuse_positions] + 1]
            ),
            text_idx[abuse_positions],
            len(texts),
        ),
        average_per_text(is_second_person),
        _max_by_group(
            _compute_proximity(abuse_positions, pronoun_positions, text_idx),
            text_idx[abuse_positions],
            len(texts),
        ),
        uppercase_counts / np.maximum(pc.utf8_length(texts).to_numpy(), 1),
        average_per_text(
            _to_numpy_mask(pc.utf8_is_upper(words))
            & (pc.utf8_length(terms).to_numpy() > 2)
        ),
        average_per_text(_to_numpy_mask(pc.match_substring_regex(words, "[!?]"))),
        average_per_text(
            _to_numpy_mask(pc.match_substring_regex(words, "[!?]{2}|[*#@$%]{2}"))
        ),
        average_per_text(is_obfuscated),
    ]
    return np.column_stack(columns).astype(np.float32)


def _count_uppercase(words: pa.Array) -> np.ndarray:
    """Count the uppercase letters in each word, skipping the regex for all-lowercase words."""
    counts = np.zeros(len(words), np.int32)
    may_have_uppercase = ~_to_numpy_mask(pc.utf8_is_lower(words))
    counts[may_have_uppercase] = pc.count_substring_regex(
        words.filter(may_have_uppercase), r"\p{Lu}"
    ).to_numpy()
    return counts


def _count_hits_in_window(hits: np.ndarray, text_ends: np.ndarray) -> np.ndarray:
    """Count hits in a short window starting at each hit, to detect localized abuse in long texts."""
    return np.searchsorted(
        hits, np.minimum(hits + _PEAK_WINDOW_WORDS, text_ends)
    ) - np.arange(len(hits))


def _compute_proximity(
    hits: np.ndarray, pronoun_positions: np.ndarray, text_idx: np.ndarray
) -> np.ndarray:
    """Return each hit's inverse word distance to the nearest second-person pronoun in its text."""
    if not len(pronoun_positions):
        return np.zeros(len(hits))
    adjacent_idx = np.searchsorted(pronoun_positions, hits) - np.array([[0], [1]])
    nearest = pronoun_positions[adjacent_idx.clip(0, len(pronoun_positions) - 1)]
    return (
        (text_idx[nearest] == text_idx[hits]) / np.maximum(abs(nearest - hits), 1)
    ).max(axis=0)


def _max_by_group(
    values: np.ndarray, groups: np.ndarray, group_count: int
) -> np.ndarray:
    max_values = np.zeros(group_count)
    np.maximum.at(max_values, groups, values)
    return max_values


def _lookup_weights(terms: pa.Array, weights: Mapping[str, float]) -> np.ndarray:
    indices = pc.index_in(terms, pa.array(list(weights), terms.type)).fill_null(
        len(weights)
    )
    return np.array([*weights.values(), 0.0])[indices.to_numpy()]


def _is_in(terms: pa.Array, vocabulary: tuple[str, ...]) -> np.ndarray:
    return _to_numpy_mask(pc.is_in(terms, pa.array(vocabulary, terms.type)))


def _to_numpy_mask(values: pa.BooleanArray) -> np.ndarray:
    return values.to_numpy(zero_copy_only=False)
