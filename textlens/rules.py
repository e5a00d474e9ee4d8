"""Configuration for text normalization, tokenization and raw feature extraction."""

from __future__ import annotations

from dataclasses import dataclass, replace

# Character folding rules for Arabic spelling variants, as (characters, replacement) pairs.
LETTER_FOLDS = {
    "diacritics": ("\u064b\u064c\u064d\u064e\u064f\u0650\u0651\u0652", ""),
    "elongation": ("\u0640", ""),
    "hamza": ("\u0621\u0622\u0623\u0625", "\u0627"),
    "alef": ("\u0649\u0670\u0671", "\u0627"),
    "ligatures": ("\ufef5\ufef7\ufef9\ufefb", "\u0644\u0627"),
    "bare_hamza": ("\u0623\u0624\u0625\u0626\u0654\u0655", "\u0621"),
    "bare_madda": ("\u0622", "\u0621\u0621"),
}
# Hamza is normalized either to a plain alef or to a bare hamza without its carrier letter.
ALEF_FOLDS = ("diacritics", "elongation", "hamza", "alef", "ligatures")
BARE_HAMZA_FOLDS = (
    "diacritics",
    "elongation",
    "bare_hamza",
    "bare_madda",
    "alef",
    "ligatures",
)

# Stylometric features, in the order they follow the hashed token counts in a feature vector.
STYLE_FEATURES = ("long_word_ratio", "n_lines", "n_tokens")


@dataclass(frozen=True)
class TextRules:
    """Text preprocessing settings, saved with a trained detector to prevent training-serving skew.

    Attributes:
        stop_words: Words to remove from the tokens, matched exactly as listed.
        min_tokens: Texts with fewer tokens are excluded from training and scoring.
        long_word_length: A token is long when it has more code points than this.
        hash_slots: The number of buckets used for feature hashing.
        folds: The names of the `LETTER_FOLDS` to apply. No two may fold the same character.
        extra_letters: Letters to keep besides Arabic and ASCII ones, such as accented Latin.
        token_pattern: A Java regular expression that matches tokens in normalized text. By default,
            tokens are contiguous sequences of letters and digits.
    """

    stop_words: tuple[str, ...] = ()
    min_tokens: int = 5
    long_word_length: int = 6
    hash_slots: int = 4096
    folds: tuple[str, ...] = ALEF_FOLDS
    extra_letters: str = ""
    token_pattern: str | None = None

    def __post_init__(self) -> None:
        unknown = sorted(set(self.folds) - set(LETTER_FOLDS))
        if unknown:
            raise ValueError(
                f"Unknown folds {unknown}; the known ones are {list(LETTER_FOLDS)}"
            )
        if len(self.replacements) < sum(
            len(LETTER_FOLDS[name][0]) for name in self.folds
        ):
            raise ValueError(f"The folds {list(self.folds)} contradict each other")
        object.__setattr__(self, "folds", tuple(self.folds))
        object.__setattr__(self, "stop_words", tuple(sorted(set(self.stop_words))))

    @property
    def replacements(self) -> dict[str, str]:
        """A mapping from each folded character to its replacement."""
        return {
            character: replacement
            for characters, replacement in (LETTER_FOLDS[name] for name in self.folds)
            for character in characters
        }

    @property
    def n_features(self) -> int:
        """The length of a feature vector."""
        return self.hash_slots + len(STYLE_FEATURES)

    @property
    def style_slots(self) -> range:
        """The feature vector indices of `STYLE_FEATURES`."""
        return range(self.hash_slots, self.n_features)

    def with_folded_stop_words(self) -> TextRules:
        """Return a copy with the stop words folded so that they match normalized text."""
        table = str.maketrans(self.replacements)
        return replace(
            self, stop_words=tuple(w.translate(table).strip() for w in self.stop_words)
        )
