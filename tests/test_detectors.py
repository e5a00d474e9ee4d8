"""Tests for linear detectors loaded from tables."""

import pytest

from tests.support import assert_rows
from textlens.models.detectors import LinearDetector, score_with_detectors
from textlens.rules import TextRules
from textlens.sources.small import create_local_dataframe
from textlens.sources.tables import SCHEMAS

ABC_HASH_SLOT = 3688
LINE_COUNT_SLOT = 4097


def load(spark, slots, name="current", rules=TextRules()):
    detectors = create_local_dataframe(
        spark, [("current", -1.0), ("other", 9.0)], SCHEMAS["saved_detectors"]
    )
    slots = create_local_dataframe(spark, slots, SCHEMAS["detector_slots"])
    return LinearDetector.from_tables(detectors, slots, name, rules)


def test_margins_match_hand_computed_values(spark):
    slots = [
        ("current", ABC_HASH_SLOT, 2.0, 0.5),
        ("current", LINE_COUNT_SLOT, 1.0, -1.0),
    ]
    detector = load(
        spark, [*slots, ("other", ABC_HASH_SLOT, 9.0, 9.0), ("current", 5000, 9.0, 9.0)]
    )
    texts = ["abc abc aa bb cc", "abc " * 2002, "aa\n" * 1998, "abc abc abc abc", None]
    scored_df = detector.score(
        create_local_dataframe(spark, enumerate(texts), "id int, text string")
    )
    assert_rows(
        scored_df.select("id", "margin", "p_generated", "prediction"),
        [(0, 0.0, 0.5, 0.0), (1, 2000.0, 1.0, 1.0), (2, -2000.0, 0.0, 0.0)],
    )


def test_rejects_unknown_detector_name(spark):
    with pytest.raises(LookupError, match="'Current'"):
        load(spark, [], name="Current")


def test_rejects_duplicate_slots(spark):
    with pytest.raises(ValueError, match="more than once"):
        load(spark, [("current", 1, 1.0, 1.0), ("current", 1, 2.0, 2.0)])


def test_scoring_rejects_detectors_with_different_text_rules(spark):
    detectors = {
        "a": load(spark, []),
        "b": load(spark, [], rules=TextRules(min_tokens=1)),
    }
    with pytest.raises(ValueError, match="same text rules"):
        score_with_detectors(
            create_local_dataframe(spark, [], "text string"), detectors
        )
