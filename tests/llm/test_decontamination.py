"""Test winnowing against a brute-force lookup of every window, using synthetic benchmark items."""

import pytest

from tests.llm import brute_force
from tests.llm.corpora import (
    to_multiset,
    collect_multiset,
    documents,
    edge_case_rows,
    generate_text,
    words,
)
from textlens.llm import decontamination
from textlens.llm.decontamination import drop_contaminated, find_contamination
from textlens.plans import partitioning
from textlens.sources.small import create_local_dataframe

QUESTION = words("question", 40)
ITEMS = [
    (1, " ".join(QUESTION)),
    (1, generate_text("same id", 12)),
    (2, " ".join(QUESTION[20:32])),
    (3, "Capital of: XANADU?"),
    (4, "one"),
    (5, "de loop " * 5),
    (6, "?!"),
    (7, None),
    (8, generate_text("seven", 7)),
    (None, generate_text("no id", 15)),
]
ROWS = [
    *(
        (n, " ".join(words(n, n % 7) + QUESTION[n : n + 10] + words(n, n % 3)))
        for n in range(31)
    ),
    *(
        (50 + n, " ".join([*QUESTION[n:][:9], "gap", *QUESTION[n + 9 :][:9]]))
        for n in range(9)
    ),
    (70, "--\n".join(QUESTION).replace("k", "K")),
    (71, f"the capital_of xanadu {generate_text('seven', 7)}"),
    (72, " ".join(QUESTION[:5])),
    (73, " ".join(QUESTION[5:10])),
    *edge_case_rows(),
]


def benchmark(spark, items=ITEMS):
    return create_local_dataframe(spark, items, "item_id long, text string")


@pytest.mark.parametrize("as_if_large", [False, True])
def test_contamination_matches_brute_force(spark, monkeypatch, as_if_large):
    if as_if_large:
        monkeypatch.setattr(partitioning, "MAX_BROADCAST_ROWS", 0)
        monkeypatch.setattr(decontamination, "MAX_FILTER_BYTES", 8)
    result = find_contamination(documents(spark, ROWS), benchmark(spark))
    assert collect_multiset(result) == to_multiset(
        brute_force.contamination(ROWS, ITEMS)
    )


def test_preserves_uncontaminated_rows(spark):
    reference = brute_force.contamination(ROWS, ITEMS)
    clean_rows = [row for row, (_, _, hits, _) in zip(ROWS, reference) if not hits]
    result = drop_contaminated(documents(spark, ROWS), benchmark(spark))
    assert collect_multiset(result) == collect_multiset(documents(spark, clean_rows))


def test_empty_input_or_empty_benchmark(spark, no_documents):
    assert find_contamination(no_documents, benchmark(spark)).collect() == []
    result = find_contamination(documents(spark, [(1, "a b")]), benchmark(spark, []))
    assert result.collect() == [(1, 2, [], [])]
