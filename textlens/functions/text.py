"""Arabic text normalization and tokenization."""

from __future__ import annotations

from collections.abc import Iterable
from string import ascii_letters, digits

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    call_function,
    coalesce,
    concat,
    expr,
    length,
    lit,
    ltrim,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    transform,
    translate,
)

from textlens.rules import LETTER_FOLDS, TextRules

# Unicode's White_Space characters and the separators U+001C to U+001F.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
# ASCII punctuation preserved by normalization.
PUNCTUATION = ".,!?:;"

_ARABIC_BLOCK = r"\x{600}-\x{6FF}"


def _escape_for_regex(characters: Iterable[str]) -> str:
    return "".join(rf"\x{{{ord(character):X}}}" for character in characters)


def is_blank(text: Column) -> Column:
    """Return whether the text is empty or only whitespace, or null for null input."""
    return ltrim(text, lit(WHITESPACE)) == ""


def normalize_letters(text: Column, rules: TextRules) -> Column:
    """Remove diacritics and elongation (tatweel), and map letter variants to their base form."""
    # A single `translate` is twice as fast as one regex per fold. Deletions are sorted last because
    # `translate` drops trailing characters that have no replacement. It cannot expand a character,
    # so one-to-many folds are mapped to their first variant and then expanded with `replace`.
    folds = sorted(
        (LETTER_FOLDS[name] for name in rules.folds), key=lambda fold: not fold[1]
    )
    variants = "".join(old for old, _ in folds)
    replacements = "".join(
        (old[0] if len(new) > 1 else new) * len(old) for old, new in folds
    )
    folded_text = translate(text, variants, replacements)
    for old, new in folds:
        if len(new) > 1:
            folded_text = replace(folded_text, lit(old[0]), lit(new))
    return folded_text


def clean_symbols_and_spaces(text: Column, rules: TextRules) -> Column:
    """Replace tabs and unsupported characters with spaces, collapse repeated spaces and trim."""
    allowed = (
        ascii_letters
        + digits
        + PUNCTUATION
        + WHITESPACE.replace("\t", "")
        + rules.extra_letters
    )
    # Java matches a class of single Latin-1 characters in one step but checks other members one by
    # one. Nesting the classes resolves nearly every character in two steps, which is 3x faster.
    latin1 = _escape_for_regex(
        character for character in allowed if ord(character) < 256
    )
    non_latin1 = _escape_for_regex(
        character for character in allowed if ord(character) >= 256
    )
    disallowed_pattern = f"[^{_ARABIC_BLOCK}[[{latin1}][{non_latin1}]]]"
    cleaned_text = regexp_replace(
        regexp_replace(text, disallowed_pattern, " "), "  +", " "
    )
    return btrim(cleaned_text, lit(WHITESPACE))


def normalize(text: Column, rules: TextRules) -> Column:
    """Normalize raw text, preserving case, internal line breaks and nulls."""
    return clean_symbols_and_spaces(normalize_letters(text, rules), rules)


def extract_words(text: Column, rules: TextRules, min_length: int = 2) -> Column:
    """Extract alphanumeric words, in order, from letter-normalized text (empty array for null).

    Unsupported letters act as delimiters, just like the spaces that `clean_symbols_and_spaces`
    replaces them with. Tokenization can therefore skip that step unless the rules define a custom
    token pattern.
    """
    if rules.token_pattern:
        cleaned_text = clean_symbols_and_spaces(coalesce(text, lit("")), rules)
        matches = regexp_extract_all(cleaned_text, lit(rules.token_pattern), 0)
        return F.filter(matches, lambda match: length(match) >= min_length)
    alphabet = rf"{_ARABIC_BLOCK}\p{{ASCII}}{_escape_for_regex(rules.extra_letters)}"
    pattern = rf"[\p{{javaLetterOrDigit}}&&[{alphabet}]]{{{min_length},}}"
    return regexp_extract_all(coalesce(text, lit("")), lit(pattern), 0)


def remove_stop_words(words: Column, rules: TextRules) -> Column:
    """Remove stop words, preserving the order and duplicates of the remaining words."""
    # Inline alphanumeric stop words as SQL to make one JVM call instead of one per word. The rest
    # would need escaping, and can only match a token when a custom token pattern is set.
    alnum_literals = ", ".join(
        f"'{word}'" for word in rules.stop_words if word.isalnum()
    )
    non_alnum_words = [word for word in rules.stop_words if not word.isalnum()]
    if alnum_literals:
        words = call_function(
            "filter", words, expr(f"word -> word NOT IN ({alnum_literals})")
        )
    if non_alnum_words and rules.token_pattern:
        words = F.filter(words, lambda word: ~word.isin(non_alnum_words))
    return words


def tokenize(text: Column, rules: TextRules) -> Column:
    """Split letter-normalized text into tokens of two or more characters, excluding stop words."""
    return remove_stop_words(extract_words(text, rules), rules)


def next_tokens(tokens: Column) -> Column:
    """Shift the token array left by one, dropping the first token."""
    return F.slice(tokens, 2, size(tokens))


def bigram(first: Column, second: Column) -> Column:
    """Join two tokens with an underscore, or return null if either is null."""
    return concat(first, lit("_"), second)


def bigrams(tokens: Column) -> Column:
    """Return the bigrams of adjacent tokens, or an empty array for fewer than two tokens."""
    return transform(
        next_tokens(tokens), lambda second, index: bigram(tokens[index], second)
    )
