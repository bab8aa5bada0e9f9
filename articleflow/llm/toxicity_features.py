"""Dense text features for the tree-based toxicity model. Each distinct token in a batch is processed once."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from articleflow.llm.batches import (
    binary_array,
    get_bytes_and_offsets,
    list_lengths,
    lengths_to_offsets,
)

# Second-person pronouns and possessives in English, German, French and Spanish.
SECOND_PERSON_PRONOUNS = """
    you your yours yourself yourselves youre ur
    du dich dir dein deine deinen deiner euch euer eure
    tu toi te ton ta tes vous votre vos
    tú tus tuyo tuya contigo usted ustedes vosotros vosotras
""".split()
# Characters used to obfuscate words, mapped to the letters they replace.
LEETSPEAK_MAP = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "@": "a",
    "$": "s",
    "!": "i",
}
EDGE_PUNCTUATION = string.punctuation.replace("@", "").replace("$", "") + "«»“”„‘’¿¡…"

STEM_LENGTHS = (4, 5)
# Minimum term weights at which lexicon densities are computed.
WEIGHT_TIERS = (0.15, 0.4, 0.65, 0.85, 0.95)
PROXIMITY_WINDOW = 5
LEXICON_FEATURES = [
    *(
        f"{measure}_{tier}"
        for tier in WEIGHT_TIERS
        for measure in ("density", "variety")
    ),
    "top_weight",
    "weighted_density",
]
FEATURES = [
    *(
        f"{term_type}_{name}"
        for term_type in ("word", "stem")
        for name in LEXICON_FEATURES
    ),
    *("second_person_rate", "second_person_closeness", "addressed_density"),
    *(
        "capital_letter_rate",
        "capital_word_rate",
        "exclamation_rate",
        "question_rate",
        "punctuation_rate",
    ),
    *("disguised_rate", "stretched_rate", "disguised_lexicon_density", "log_words"),
]


def _to_numpy_mask(values: pa.Array) -> np.ndarray:
    return values.to_numpy(zero_copy_only=False)


def _count_bytes(tokens: pa.Array, target_chars: str) -> np.ndarray:
    data, offsets = get_bytes_and_offsets(tokens)
    is_target = np.isin(np.arange(256), list(target_chars.encode()))
    return np.diff(np.searchsorted(np.flatnonzero(is_target[data]), offsets))


def _deobfuscate_words(words: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Decode leetspeak and strip other non-letters in words containing letters. Also return an obfuscation mask."""
    is_non_alpha = pc.invert(pc.utf8_is_alpha(words))
    is_mixed = pc.replace_with_mask(
        is_non_alpha,
        is_non_alpha,
        pc.match_substring_regex(words.filter(is_non_alpha), r"\pL"),
    )
    normalized = words.filter(is_mixed)
    is_obfuscated = pc.replace_with_mask(
        is_mixed, is_mixed, pc.match_substring_regex(normalized, r"[^\pL\pM'’-]")
    )
    for symbol, letter in LEETSPEAK_MAP.items():
        normalized = pc.replace_substring(normalized, symbol, letter)
    normalized = pc.replace_substring_regex(normalized, r"[^\pL\pM]+", "")
    return pc.replace_with_mask(words, is_mixed, normalized), _to_numpy_mask(
        is_obfuscated
    )


def _collapse_repeated_letters(words: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Collapse runs of three or more identical ASCII letters to one. Also return a mask of the changed words."""
    data, offsets = get_bytes_and_offsets(words)
    is_repeat = np.zeros(len(data) + 1, bool)
    is_repeat[1:-1] = (
        (data[1:] == data[:-1]) & (data[1:] >= ord("a")) & (data[1:] <= ord("z"))
    )
    is_repeat[offsets] = False
    drop_indices = np.flatnonzero(
        is_repeat & (np.roll(is_repeat, 1) | np.roll(is_repeat, -1))
    )
    offset_shifts = np.searchsorted(drop_indices, offsets)
    return (
        binary_array(np.delete(data, drop_indices), offsets - offset_shifts).view(
            pa.string()
        ),
        np.diff(offset_shifts) > 0,
    )


class Tokens:
    """Dictionary-encoded, whitespace-split tokens of a batch. Token i is ``distinct[kind[i]]``, in text ``doc[i]``."""

    def __init__(self, texts: pa.Array):
        token_lists = pc.ascii_split_whitespace(
            pc.ascii_trim_whitespace(texts.cast(pa.string()))
        )
        encoded = token_lists.flatten().dictionary_encode()
        self.counts = list_lengths(token_lists)
        self.distinct = encoded.dictionary
        self.kind = encoded.indices.to_numpy()
        self.doc = np.repeat(np.arange(len(texts), dtype=np.int32), self.counts)
        self.bare = pc.utf8_trim(self.distinct, EDGE_PUNCTUATION)
        deobfuscated, self.is_disguised = _deobfuscate_words(pc.utf8_lower(self.bare))
        self.words, self.is_stretched = _collapse_repeated_letters(deobfuscated)

    def terms(self) -> list[pa.Array]:
        """Return each distinct token's lexicon lookup keys: the normalized word, then its stems suffixed with ``*``."""
        stems = (
            pc.utf8_slice_codeunits(self.words, 0, length) for length in STEM_LENGTHS
        )
        return [
            self.words,
            *(pc.binary_join_element_wise(stem, "", "*") for stem in stems),
        ]

    def total(self, token_values: np.ndarray) -> np.ndarray:
        """Sum ``token_values``, indexed by distinct token, over each text. An empty text has one empty token."""
        return np.add.reduceat(
            token_values[self.kind],
            lengths_to_offsets(self.counts)[:-1],
            dtype=np.int64,
        )

    def share(
        self, positions: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        """Return the fraction of each text's tokens that are at ``positions``, optionally weighted."""
        return np.bincount(self.doc[positions], weights, len(self.counts)) / self.counts

    def highest(self, positions: np.ndarray, values: np.ndarray) -> np.ndarray:
        max_values = np.zeros(len(self.counts))
        np.maximum.at(max_values, self.doc[positions], values)
        return max_values


@dataclass(frozen=True)
class Lexicon:
    """Lexicon ``terms`` and their ``weights`` from 0 to 1, with one weight column per lexicon version."""

    terms: pa.Array
    weights: np.ndarray

    def hits(
        self, tokens: Tokens, terms: list[pa.Array], versions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions and maximum weights of tokens whose terms match their text's lexicon version."""
        term_indices = np.array(
            [
                pc.index_in(term_array, value_set=self.terms).fill_null(-1).to_numpy()
                for term_array in terms
            ]
        )
        positions = np.flatnonzero((term_indices >= 0).any(axis=0)[tokens.kind])
        padded_weights = np.pad(self.weights, [(0, 1), (0, 0)])
        weights = padded_weights[
            term_indices[:, tokens.kind[positions]], versions[tokens.doc[positions]]
        ].max(axis=0)
        return (
            positions[weights >= WEIGHT_TIERS[0]],
            weights[weights >= WEIGHT_TIERS[0]],
        )


def _lexicon_features(
    tokens: Tokens, positions: np.ndarray, weights: np.ndarray
) -> dict[str, np.ndarray]:
    is_first = np.zeros(len(positions))
    is_first[
        np.unique(
            tokens.doc[positions].astype(np.int64) << 32 | tokens.kind[positions],
            return_index=True,
        )[1]
    ] = 1
    features = {
        "top_weight": tokens.highest(positions, weights),
        "weighted_density": tokens.share(positions, weights**2),
    }
    for tier in WEIGHT_TIERS:
        features[f"density_{tier}"] = tokens.share(positions[weights >= tier])
        features[f"variety_{tier}"] = np.bincount(
            tokens.doc[positions], is_first * (weights >= tier), len(tokens.counts)
        )
    return features


def _second_person_features(
    tokens: Tokens, positions: np.ndarray, weights: np.ndarray
) -> dict[str, np.ndarray]:
    """Compute the rate of second-person pronouns and their proximity to lexicon matches."""
    pronoun_positions = np.flatnonzero(
        _to_numpy_mask(pc.is_in(tokens.words, pa.array(SECOND_PERSON_PRONOUNS)))[
            tokens.kind
        ]
    )
    distances = np.full(len(positions), np.inf)
    next_indices = np.searchsorted(pronoun_positions, positions)
    for neighbor_indices in (
        (next_indices - 1, next_indices) if len(pronoun_positions) else ()
    ):
        nearest = pronoun_positions.take(neighbor_indices, mode="clip")
        in_same_text = tokens.doc[nearest] == tokens.doc[positions]
        distances = np.where(
            in_same_text, np.minimum(distances, np.abs(nearest - positions)), distances
        )
    return {
        "second_person_rate": tokens.share(pronoun_positions),
        "second_person_closeness": tokens.highest(
            positions, weights / np.maximum(distances, 1)
        ),
        "addressed_density": tokens.share(
            positions, weights * (distances <= PROXIMITY_WINDOW)
        ),
    }


def _style_features(tokens: Tokens) -> dict[str, np.ndarray]:
    char_counts = np.maximum(
        tokens.total(pc.utf8_length(tokens.distinct).to_numpy()), 1
    )
    is_all_caps = _to_numpy_mask(pc.utf8_is_upper(tokens.bare)) & (
        pc.utf8_length(tokens.bare).to_numpy() > 1
    )
    return {
        "capital_letter_rate": tokens.total(
            _count_bytes(tokens.distinct, string.ascii_uppercase)
        )
        / char_counts,
        "capital_word_rate": tokens.total(is_all_caps) / tokens.counts,
        "exclamation_rate": tokens.total(_count_bytes(tokens.distinct, "!"))
        / tokens.counts,
        "question_rate": tokens.total(_count_bytes(tokens.distinct, "?"))
        / tokens.counts,
        "punctuation_rate": tokens.total(
            _count_bytes(tokens.distinct, string.punctuation)
        )
        / char_counts,
        "disguised_rate": tokens.total(tokens.is_disguised) / tokens.counts,
        "stretched_rate": tokens.total(tokens.is_stretched) / tokens.counts,
        "log_words": np.log(tokens.counts),
    }


def build_feature_matrix(
    texts: pa.Array, lexicon: Lexicon, versions: np.ndarray
) -> np.ndarray:
    """Return one row of ``FEATURES`` per text, computed with that text's lexicon version."""
    tokens = Tokens(texts)
    words, *stems = tokens.terms()
    hits = {
        "word": lexicon.hits(tokens, [words], versions),
        "stem": lexicon.hits(tokens, stems, versions),
    }
    features = _style_features(tokens) | _second_person_features(tokens, *hits["word"])
    for term_type, (positions, weights) in hits.items():
        features |= {
            f"{term_type}_{name}": values
            for name, values in _lexicon_features(tokens, positions, weights).items()
        }
    positions, weights = hits["word"]
    is_altered = (tokens.is_disguised | tokens.is_stretched)[tokens.kind[positions]]
    features["disguised_lexicon_density"] = tokens.share(
        positions, weights * is_altered
    )
    return np.column_stack([features[name] for name in FEATURES])
