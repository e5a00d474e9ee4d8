"""Small synthetic corpora for the tests."""

import random
from collections import Counter

from pyspark.sql.functions import lit

from textlens.sources.small import create_local_dataframe

SYLLABLES = "ba ko mi ne su ta ri vo pe lu sch ü é ñ".split()
# Names that collide with the operators' intermediate or output columns.
CONFLICTING_COLUMN_NAMES = (
    "key row node words position kept score own verdict removed n_words a.b".split()
)


def words(seed, count, syllables=SYLLABLES):
    rng = random.Random(seed)
    return ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(count)]


def generate_text(seed, count, syllables=SYLLABLES):
    return " ".join(words(seed, count, syllables))


def replace_words(text, *positions):
    """Replace the words at the given positions with newly generated ones."""
    tokens = text.split(" ")
    for pos in positions:
        tokens[pos] = "x" + "".join(words(str(positions) + str(pos), 3))
    return " ".join(tokens)


def edge_case_rows():
    """Return rows with null, duplicate and extreme ids.

    The texts include null, blank, repetitive and very long values, and unusual characters.
    """
    return [
        (None, None),
        (None, generate_text("no id", 70)),
        (None, generate_text("shared", 70)),
        (9_000, generate_text("shared", 70)),
        (9_001, None),
        (9_002, ""),
        (9_003, " \t\r\n\x0b\x0c\n"),
        (9_004, generate_text("twice", 60)),
        (9_004, generate_text("twice", 60)),
        (9_004, generate_text("same id", 60)),
        (9_005, "One"),
        (9_006, "oNE\n"),
        (9_007, "12 34 ... ٣"),
        (9_008, "\0a\0 \xa0İß 中文 😀😀\r\nÉ é\x85\x1c" * 9),
        (9_009, "loop de " * 3_000),
        (9_010, "z" * 70_000),
        (9_011, "z" * 51 + "\0" * 60),
        (-(2**63), generate_text("least id", 55)),
        (2**63 - 1, generate_text("long", 30_000)),
    ]


def documents(spark, rows):
    """Build a DataFrame from `(doc_id, text)` rows, with extra columns to test name collisions."""
    df = create_local_dataframe(spark, rows, "doc_id long, text string")
    return df.select(
        "*", *(lit("theirs").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def to_multiset(rows):
    """Convert rows to a multiset for order-independent comparison. Nested lists become tuples."""

    def to_hashable(value):
        return (
            tuple(map(to_hashable, value)) if isinstance(value, list | tuple) else value
        )

    return Counter(map(to_hashable, rows))


def collect_multiset(df, *columns):
    return to_multiset((df.select(*columns) if columns else df).collect())
