"""Lexicon and regex labeling functions for toxicity. Each is a weak signal, unreliable alone."""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ledgerloom.llm.terms import TermOccurrences, match_terms, get_word_terms

WORDS_PER_MATCH = (
    400  # Long texts match by chance, so match density is a stronger signal
)

# Common abusive terms, by category.
LEXICONS = {
    "folly": "cretin dimwit dumb dumbass fool halfwit idiot idiotic idiots imbecile moron morons",
    "contempt": "brainless clown freak jerk loser losers pathetic stupid useless worthless",
    "disgust": "disgusting filth garbage parasite repulsive scum scumbag trash vermin vile",
    "profanity": "asshole bastard bitch bullshit dickhead fuck fucking prick shit wanker",
    "de_fr_es": (
        "abschaum arschloch dummkopf trottel vollidiot abruti connard crétin imbécile salaud "
        "cabrón estúpido gilipollas idiota imbécil"
    ),
}

# Case-insensitive RE2 patterns for abuse that single-word matching cannot detect.
PATTERNS = {
    "name_calling": r"\byou(?:'re| are)? (?:such )?(?:an? )?(?:\w+ )?(?:idiot|moron|loser|fool)",
    "threat": r"\bi(?:'ll| will) (?:kill|hurt|destroy) you\b|\bkill yourself\b|\bgo to hell\b",
    "masked_swearing": r"\b(?:f[*#@]+c?k|sh[*#@!]+t|b[*#@!]+t?ch|a[*$#]{2}hole)",
}


@dataclass(frozen=True)
class Voters:
    """Labeling functions defined by named lexicons (arrays of term hashes) and regex patterns.

    A pattern fires on any match. Each lexicon defines two labeling functions: one fires on any
    match, and a ``dense`` one on at least one match per ``WORDS_PER_MATCH`` words. The label model
    learns how to weight them.
    """

    lexicons: Mapping[str, np.ndarray]
    patterns: Mapping[str, str]

    @property
    def names(self) -> list[str]:
        """The labeling function names, in the column order of the vote matrix."""
        return [
            *self.lexicons,
            *(f"dense_{name}" for name in self.lexicons),
            *self.patterns,
        ]

    def with_lexicons(self, terms: np.ndarray, n_lexicons: int) -> "Voters":
        """Return a copy with ``terms`` split round-robin across ``n_lexicons`` new lexicons."""
        learned = {f"learned_{i}": terms[i::n_lexicons] for i in range(n_lexicons)}
        return Voters({**self.lexicons, **learned}, self.patterns)

    def vote(self, texts: pa.Array, occurrences: TermOccurrences) -> np.ndarray:
        """Return a boolean vote matrix with a row per text and a column per labeling function."""
        vocabulary = np.concatenate([np.zeros(0, np.int64), *self.lexicons.values()])
        row, index = match_terms(occurrences, vocabulary)
        n_matches = [
            np.bincount(row[np.isin(vocabulary[index], lexicon)], minlength=len(texts))
            for lexicon in self.lexicons.values()
        ]
        votes = [n > 0 for n in n_matches]
        votes += [
            n * WORDS_PER_MATCH >= np.maximum(occurrences.n_words, 1) for n in n_matches
        ]
        for pattern in self.patterns.values():
            is_match = pc.match_substring_regex(
                texts, pattern, ignore_case=True
            ).fill_null(False)
            votes.append(is_match.to_numpy(zero_copy_only=False))
        return np.column_stack(votes)


def default_labeling_functions() -> Voters:
    """Return the built-in labeling functions, which need no labelled data."""
    return Voters(
        {name: get_word_terms(words) for name, words in LEXICONS.items()}, PATTERNS
    )
