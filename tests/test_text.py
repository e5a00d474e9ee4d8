"""Tests for text normalization and tokenization rules, using synthetic texts."""

import unicodedata

import pytest
from pyspark.sql.functions import array_join, col

from tests.odd_tables import EDGE_CASE_TEXTS
from tests.support import assert_rows, collect_sorted_rows
from textlens.functions.text import WHITESPACE, normalize
from textlens.operators.text import add_bigrams, add_stylometry, add_tokens, clean_texts
from textlens.rules import BARE_HAMZA_FOLDS, TextRules
from textlens.sources import tables
from textlens.sources.small import create_local_dataframe

RULES = TextRules(stop_words=("the", "\u0641\u064a", "\u0623\u0646"))

# Raw text, clean text, tokens, long-word ratio and line count.
CASES = [
    (None, None, "", 0.0, 0),
    ("", "", "", 0.0, 0),
    (" \n\t", "", "", 0.0, 2),
    (
        "\u0643\u064e\u062a\u064e\u0628",
        "\u0643\u062a\u0628",
        "\u0643\u062a\u0628",
        0.0,
        1,
    ),
    ("\u0643\u0640\u0640\u062a", "\u0643\u062a", "\u0643\u062a", 0.0, 1),
    ("\u0625\u0644\u0649", "\u0627\u0644\u0627", "\u0627\u0644\u0627", 0.0, 1),
    ("\ufef7", "\u0644\u0627", "\u0644\u0627", 0.0, 1),
    ("\u0641\u064a aa\u060cbb", "\u0641\u064a aa\u060cbb", "aa bb", 0.0, 1),
    ("aa \n bb\n", "aa \n bb", "aa bb", 0.0, 3),
    ("aa\xa0bb \t cc", "aa\xa0bb cc", "aa bb cc", 0.0, 1),
    ("aa\r\nbb\rcc", "aa\r\nbb\rcc", "aa bb cc", 0.0, 2),
    ("caf\xe9 (x) 42", "caf x 42", "caf 42", 0.0, 1),
    (
        "The the abcdef abcdefg",
        "The the abcdef abcdefg",
        "The abcdef abcdefg",
        1 / 3,
        1,
    ),
]


def create_texts_df(spark, *texts):
    return create_local_dataframe(spark, [(text,) for text in texts], "text string")


def get_tokens(spark, text, rules):
    return add_tokens(create_texts_df(spark, text), rules).first().tokens


def test_tokenization_and_stylometry_match_expected_values(spark):
    texts_df = create_texts_df(spark, *(case[0] for case in CASES))
    stylometry_df = add_stylometry(add_tokens(texts_df, RULES), RULES)
    tokens = array_join("tokens", " ")
    assert_rows(
        stylometry_df.select(
            "text", "clean_text", tokens, "long_word_ratio", "n_lines"
        ),
        CASES,
    )


def test_whitespace_matches_python_isspace():
    assert list(WHITESPACE) == [
        chr(code_point) for code_point in range(0x110000) if chr(code_point).isspace()
    ]


def test_normalization_and_tokenization_follow_unicode_properties(spark):
    code_points = [*range(0xD800), *range(0xE000, 0x10000), 0x1D465, 0x1EE00, 0x1F600]
    replacements, expected = RULES.replacements, []
    for character in map(chr, code_points):
        is_allowed = "\u0600" <= character <= "\u06ff" or character in ".,!?:;"
        is_allowed |= character.isascii() and character.isalnum()
        is_allowed |= character.isspace() and character != "\t"
        normalized = replacements.get(character, character if is_allowed else " ")
        is_single_token = all(
            unicodedata.category(char)[0] in "LN" for char in normalized
        )
        expected.append(
            (f"aa{character}bb", f"aa{normalized}bb", 1 if is_single_token else 2)
        )
    tokenized_df = add_tokens(
        create_texts_df(spark, *(row[0] for row in expected)), RULES
    )
    assert_rows(tokenized_df.select("text", "clean_text", "n_tokens"), expected)


def test_normalize_is_idempotent(spark):
    normalized = normalize(col("text"), RULES)
    assert (
        create_texts_df(spark, *EDGE_CASE_TEXTS)
        .filter(normalized != normalize(normalized, RULES))
        .isEmpty()
    )


def test_min_tokens_applies_after_stop_word_removal(spark):
    texts_df = create_texts_df(spark, "aa bb cc dd the x", "aa aa bb cc dd")
    assert collect_sorted_rows(clean_texts(texts_df, RULES), "text") == [
        ("aa aa bb cc dd",)
    ]
    assert clean_texts(texts_df, TextRules(RULES.stop_words, min_tokens=4)).count() == 2


def test_bigrams_span_removed_stop_words(spark):
    bigrams_df = add_bigrams(
        add_tokens(create_texts_df(spark, None, "aa", "aa the,\nbb cc"), RULES)
    )
    assert collect_sorted_rows(bigrams_df, "bigrams") == [
        ([],),
        ([],),
        (["aa_bb", "bb_cc"],),
    ]


def test_folded_stop_words_match_normalized_tokens(spark):
    assert get_tokens(spark, "\u0623\u0646", RULES) == ["\u0627\u0646"]
    assert get_tokens(spark, "\u0623\u0646", RULES.with_folded_stop_words()) == []


def test_character_folding_can_be_disabled(spark):
    text = "\u0623\u064e\u0646"
    assert get_tokens(spark, text, TextRules(folds=("diacritics",))) == ["\u0623\u0646"]
    assert get_tokens(spark, text, TextRules(folds=())) == []
    with pytest.raises(ValueError, match="Unknown folds"):
        TextRules(folds=("vowels",))


def test_extra_letters_are_preserved_in_tokens(spark):
    row = add_tokens(
        create_texts_df(spark, "caf\xe9 ]"), TextRules(extra_letters="\xe9]")
    ).first()
    assert (row.clean_text, row.tokens) == ("caf\xe9 ]", ["caf\xe9"])


def test_collect_stop_words_enforces_max_words(spark):
    stop_words = tables.collect_stop_words(
        create_texts_df(spark, *"aaaab", None), max_words=2
    )
    assert set(stop_words) == {"a", "b"}
    with pytest.raises(ValueError, match="at most 2"):
        tables.collect_stop_words(create_texts_df(spark, *"abc"), max_words=2)


def get_tokens(spark, text, rules):
    return (
        add_tokens(create_local_dataframe(spark, [(text,)], "text string"), rules)
        .first()
        .tokens
    )


def test_hamza_can_be_folded_to_bare_form(spark):
    text = "\u0623\u0628 \u0622\u0628 \u0633\u0624\u0644 \ufefb"
    expected = [
        "\u0621\u0628",
        "\u0621\u0621\u0628",
        "\u0633\u0621\u0644",
        "\u0644\u0627",
    ]
    assert get_tokens(spark, text, TextRules(folds=BARE_HAMZA_FOLDS)) == expected
    with pytest.raises(ValueError, match="contradict"):
        TextRules(folds=("hamza", "bare_hamza"))


def test_token_pattern_applies_to_normalized_text(spark):
    rules = TextRules(stop_words=("bb", "etc."), token_pattern=r"\S+")
    assert get_tokens(spark, "aa,x bb c .. dd(ee etc.", rules) == [
        "aa,x",
        "..",
        "dd",
        "ee",
    ]
    assert get_tokens(spark, None, rules) == []
