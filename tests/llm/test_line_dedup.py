"""Test fuzzy line deduplication against a brute-force comparison of all line pairs."""

import random
from itertools import combinations

import pytest

from tests.llm import brute_force
from tests.llm.corpora import (
    to_multiset,
    collect_multiset,
    documents,
    replace_words,
    edge_case_rows,
    generate_text,
    words,
)
from textlens.llm import line_dedup
from textlens.llm.common.workspace import CheckpointWorkspace
from textlens.llm.line_dedup import LineSimilarity, dedup_lines

NOTICE = generate_text("notice", 150)
ESSAY = generate_text("essay", 600)
ROWS = [
    (1, f"Page 1 of 20\n{NOTICE}\n\n---\n{ESSAY}\npage 2 of 20"),
    (2, f"  PAGE 13, of 7!\r\n\n---\n{generate_text('own', 9)}"),
    (3, " ".join(reversed(NOTICE.split()))),
    (4, f"shifted {ESSAY}"),
    *((10 + pos, replace_words(NOTICE, pos, 2 * pos + 1)) for pos in range(12)),
    *edge_case_rows(),
]


def are_similar(left, right, percent):
    max_edits = max(len(left), len(right)) * (100 - percent) // 100
    if (
        abs(len(left) - len(right)) > max_edits
        or len(set(left) - set(right)) > max_edits
    ):
        return False
    return brute_force.edit_distance(left, right) <= max_edits


def reference_dedup_lines(rows, percent=80):
    docs = {row for row in rows if row[1] is not None}
    docs = sorted(docs, key=lambda doc: (doc[0] is None, doc[0] or 0))
    normalized = {
        line: brute_force.line_words(line)
        for _, text in docs
        for line in text.split("\n")
    }
    distinct_lines = sorted(set(normalized.values()) - {()})
    pairs = combinations(range(len(distinct_lines)), 2)
    edges = [
        (i, j)
        for i, j in pairs
        if are_similar(distinct_lines[i], distinct_lines[j], percent)
    ]
    components = dict(
        zip(
            distinct_lines, brute_force.connected_components(len(distinct_lines), edges)
        )
    )
    seen = set()
    results = {}
    for doc in docs:
        lines, kept_lines = doc[1].split("\n"), []
        for line in lines:
            component = components.get(normalized[line])
            kept_lines += [line] if component is None or component not in seen else []
            seen.add(component)
        results[doc] = "\n".join(kept_lines), len(lines), len(lines) - len(kept_lines)
    return [(row[0], *results.get(row, (None, 0, 0))) for row in rows]


@pytest.fixture(scope="module")
def result(spark):
    return dedup_lines(documents(spark, ROWS))


def test_keeps_first_line_of_each_component(result):
    columns = ("doc_id", "text", "n_lines", "n_removed_lines")
    assert collect_multiset(result, *columns) == to_multiset(
        reference_dedup_lines(ROWS)
    )


def test_removes_edited_lines_but_keeps_reordered_words(result):
    texts = dict(result.select("doc_id", "text").collect())
    assert texts[1] == f"Page 1 of 20\n{NOTICE}\n\n---\n{ESSAY}"
    assert texts[2] == f"\n---\n{generate_text('own', 9)}"
    assert texts[3] and not texts[4]
    assert sum(not texts[doc_id] for doc_id in range(10, 22)) == 12


def test_preserves_extra_columns_and_uses_no_python_udfs(result):
    assert collect_multiset(result, "key", "row", "kept") == {
        ("theirs",) * 3: len(ROWS)
    }
    assert "Python" not in result._jdf.queryExecution().executedPlan().toString()


def test_intermediate_plans_use_no_python_udfs(spark, monkeypatch):
    original_store = CheckpointWorkspace.store
    plans = []

    def spy(workspace, df):
        plans.append(df._jdf.queryExecution().sparkPlan().toString())
        return original_store(workspace, df)

    monkeypatch.setattr(CheckpointWorkspace, "store", spy)
    result = dedup_lines(
        documents(spark, enumerate([NOTICE, replace_words(NOTICE, 4)]))
    )
    assert collect_multiset(result, "doc_id", "text") == to_multiset(
        enumerate([NOTICE, ""])
    )
    assert plans and not any("Python" in plan or "InArrow" in plan for plan in plans)


def test_removes_lines_at_similarity_threshold_but_not_below(spark):
    originals, similar, different = [], [], []
    for length in (5, 6, 9, 10, 14, 15, 25, 40, 100, 400):
        positions = range(2, length - 2, 5)
        replace_case, delete_case, insert_case, dissimilar_case = (
            words(f"{kind}{length}", length) for kind in "abcd"
        )
        shortened = [
            [w for pos, w in enumerate(tokens) if pos not in positions]
            for tokens in (delete_case, insert_case)
        ]
        originals += map(
            " ".join, (replace_case, delete_case, shortened[1], dissimilar_case)
        )
        similar += [
            replace_words(" ".join(replace_case), *positions),
            " ".join(shortened[0]),
            " ".join(insert_case),
        ]
        different += [replace_words(" ".join(dissimilar_case), 0, *positions)]
    texts = ["\n".join(lines) for lines in (originals, similar, different)]
    result = dedup_lines(documents(spark, enumerate(texts)))
    assert dict(result.select("doc_id", "text").collect()) == {
        0: texts[0],
        1: "",
        2: texts[2],
    }


@pytest.mark.parametrize("percent", [40, 80])
def test_random_edits_match_brute_force_edit_similarity(spark, percent):
    rng, lines = random.Random(percent), []
    for seed in range(120):
        vocabulary = words(seed, rng.choice([3, 200]))
        tokens = rng.choices(vocabulary, k=rng.randint(1, 30))
        lines.append(" ".join(tokens))
        for _ in range(1 + len(tokens) * (100 - percent) // 70):
            pos = rng.randint(0, len(tokens))
            n_inserted = rng.randint(0, 1)
            tokens[pos : pos + rng.randint(0, 1)] = rng.choices(
                vocabulary, k=n_inserted
            )
        lines.append(" ".join(tokens))
    rows = list(enumerate(lines))
    result = dedup_lines(
        documents(spark, rows), LineSimilarity(min_similarity=percent / 100)
    )
    columns = ("doc_id", "text", "n_lines", "n_removed_lines")
    assert collect_multiset(result, *columns) == to_multiset(
        reference_dedup_lines(rows, percent)
    )


def spy_on_input_row_counts(monkeypatch, func_name):
    """Patch a `line_dedup` function and return a list that records each call's input row count."""
    original_func = getattr(line_dedup, func_name)
    row_counts = []

    def spy(df, *args):
        row_counts.append(df.count())
        return original_func(df, *args)

    monkeypatch.setattr(line_dedup, func_name, spy)
    return row_counts


def test_repetitive_lines_sharing_a_bigram_avoid_all_pairs_comparison(
    spark, monkeypatch
):
    pair_counts = spy_on_input_row_counts(monkeypatch, "with_both_sides")
    lines = [" ".join([f"buy now {generate_text(seed, 6)}"] * 20) for seed in range(60)]
    result = dedup_lines(
        documents(spark, enumerate([*lines, replace_words(lines[0], 3, 50)]))
    )
    assert collect_multiset(result, "doc_id", "text") == to_multiset(
        enumerate([*lines, ""])
    )
    assert sum(pair_counts) < len(lines)


def test_near_duplicate_corpus_is_linked_in_batches(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "PASSES_PER_CORPUS", 2)
    monkeypatch.setattr(line_dedup, "MIN_WORDS_PER_PASS", 1)
    batch_sizes = spy_on_input_row_counts(monkeypatch, "link_buckets")
    originals = [generate_text(seed, 20) for seed in range(40)]
    duplicates = [
        replace_words(line, *positions)
        for line in originals
        for positions in ([2, 7, 12, 17], [5])
    ]
    result = dedup_lines(documents(spark, enumerate(originals + duplicates)))
    assert collect_multiset(result, "doc_id", "text") == to_multiset(
        enumerate(originals + [""] * len(duplicates))
    )
    assert max(batch_sizes) < 0.7 * sum(batch_sizes)


def test_ngrams_are_ranked_in_batches_even_when_counted_in_one_pass(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "PASSES_PER_CORPUS", 1)
    monkeypatch.setattr(line_dedup, "MIN_WORDS_PER_PASS", 1)
    batch_sizes = spy_on_input_row_counts(monkeypatch, "_rarest_grams")
    lines = [generate_text(seed, 20) for seed in range(40)]
    docs = documents(
        spark, enumerate(f"{line}\n{replace_words(line, 5)}" for line in lines)
    )
    assert collect_multiset(dedup_lines(docs), "doc_id", "text") == to_multiset(
        enumerate(lines)
    )
    assert sum(batch_sizes) == 2 * len(lines) and max(batch_sizes) < 0.7 * sum(
        batch_sizes
    )


def test_groups_just_below_threshold_avoid_all_pairs_comparison(spark, monkeypatch):
    pair_counts = spy_on_input_row_counts(monkeypatch, "with_both_sides")
    suffixes = {
        group: " ".join(f"{word}x{group}" for word in words(group, 20))
        for group in "ab"
    }
    lines = [
        f"{generate_text('shared', 79)} {suffix} {last_word}y{group}"
        for group, suffix in suffixes.items()
        for last_word in words("own", 60)
    ]
    result = dedup_lines(documents(spark, enumerate(lines)))
    expected = [line if doc_id % 60 == 0 else "" for doc_id, line in enumerate(lines)]
    assert collect_multiset(result, "doc_id", "text") == to_multiset(
        enumerate(expected)
    )
    assert sum(pair_counts) < 8 * len(lines)


def test_normalizes_numbers_and_unicode_separators_per_line(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "BLOCK_BYTES", 64)
    lines = ["a 12", "34 b", "b", "7 B", "É«x»ü", "é x Ü", "é😀x—ü", "éxü"]
    lines += ["𠀀 x", "x", "a1b", "a22b"]
    rows = list(enumerate(["\n".join(lines), NOTICE, ESSAY, replace_words(NOTICE, 4)]))
    columns = ("doc_id", "text", "n_lines", "n_removed_lines")
    assert collect_multiset(
        dedup_lines(documents(spark, rows)), *columns
    ) == to_multiset(reference_dedup_lines(rows))


def test_empty_input(no_documents):
    assert dedup_lines(no_documents).collect() == []
