"""Test that CSV staging and parsing are lossless, using randomly generated cell values."""

import codecs
import csv
import io
import random

import pytest
from py4j.protocol import Py4JJavaError

from tests.support import assert_rows, collect_sorted_rows
from textlens.labels import ABSTRACT_COLUMNS
from textlens.sources.small import create_local_dataframe
from textlens.sources.tables import SCHEMAS
from textlens.sources.wide_csv import (
    parse_csv_files,
    read_csv_files,
    read_staged_csv,
    read_uniform_csv,
    stage_csv,
)

CELL_FRAGMENTS = [
    *'a ,"\\\n\r\t#\x00\x85\ufeff \u0628\U0001f600',
    "\r\n",
    '""',
    '","',
    "NA",
]


def random_cell(rng):
    return (
        "".join(rng.choices(CELL_FRAGMENTS, k=rng.randint(0, 5)))
        if rng.random() > 0.05
        else None
    )


def create_wide_df(spark, rows):
    return create_local_dataframe(spark, rows, SCHEMAS["paper_abstracts"])


def parse_csv_texts(spark, *texts):
    files = [(index, "journal", text) for index, text in enumerate(texts)]
    return parse_csv_files(create_local_dataframe(spark, files, SCHEMAS["csv_exports"]))


def test_staging_round_trip_preserves_cell_values(spark, tmp_path):
    rng = random.Random(1)
    rows = [(index, *(random_cell(rng) for _ in range(6))) for index in range(4000)]
    stage_csv(create_wide_df(spark, rows), f"{tmp_path}/raw")
    expected = [(index, *(cell or None for cell in cells)) for index, *cells in rows]
    assert_rows(read_staged_csv(spark, f"{tmp_path}/raw"), expected)


def test_staged_files_are_standard_csv_with_bom(spark, tmp_path):
    row = (1, "j", 'say "hi"', "a,b", "a\rb", " a\r\nb ", "\\")
    stage_csv(create_wide_df(spark, [row]), f"{tmp_path}/raw")
    (file,) = (tmp_path / "raw").glob("*.csv")
    assert file.read_bytes().startswith(codecs.BOM_UTF8 + b"paper_id,")
    with file.open(encoding="utf-8-sig", newline="") as lines:
        header, record = csv.reader(lines)
    assert header == ["paper_id", "source", *ABSTRACT_COLUMNS]
    assert record == ["1", *row[1:]]


def test_staging_does_not_overwrite_existing_output(spark, tmp_path):
    for paper_id in (1, 2):
        stage_csv(create_wide_df(spark, [(paper_id, *"jabcde")]), f"{tmp_path}/raw")
    assert collect_sorted_rows(read_staged_csv(spark, f"{tmp_path}/raw")) == [
        (1, *"jabcde")
    ]


def test_failed_staging_is_not_treated_as_complete(spark, tmp_path):
    wide_df = create_wide_df(spark, [(1, *"jabcde")])
    (tmp_path / "aborted").mkdir()
    stage_csv(wide_df, f"{tmp_path}/aborted")
    assert read_staged_csv(spark, f"{tmp_path}/aborted").count() == 1
    (tmp_path / "crashed" / "_temporary").mkdir(parents=True)
    with pytest.raises(FileExistsError, match="unfinished"):
        stage_csv(wide_df, f"{tmp_path}/crashed")


def test_each_file_is_parsed_with_its_own_header(spark):
    rng = random.Random(2)
    texts, expected = [], []
    for file_id in range(300):
        header = rng.sample([*ABSTRACT_COLUMNS, "paper_id", "title"], rng.randint(1, 7))
        records = [
            {name: index if name == "paper_id" else random_cell(rng) for name in header}
            for index in range(rng.randint(0, 6))
        ]
        buffer = io.StringIO()
        ending = rng.choice(["\n", "\r\n"])
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        writer = csv.DictWriter(buffer, header, lineterminator=ending, quoting=quoting)
        writer.writeheader()
        writer.writerows(records)
        body = buffer.getvalue().removesuffix(rng.choice(["", ending]))
        texts.append(rng.choice(["", "\ufeff"]) + body)
        for record in records:
            cells = (record.get(name) or None for name in ABSTRACT_COLUMNS)
            expected.append((file_id, "journal", record.get("paper_id"), *cells))
    assert_rows(parse_csv_texts(spark, *texts), expected)


def test_paper_ids_must_be_64_bit_integers(spark):
    cells = {
        "7": 7,
        "-7": -7,
        "007": 7,
        " 7": None,
        "7.0": None,
        "\u0667": None,
        "9" * 19: None,
    }
    text = "paper_id,original_abstract\n" + "".join(
        f"{cell},{cell}\n" for cell in cells
    )
    assert_rows(
        parse_csv_texts(spark, text).select("original_abstract", "paper_id"),
        cells.items(),
    )


def test_large_cell_with_many_quotes_does_not_overflow_stack(spark):
    cell = 'a "b",\r\n' * 200_000
    text = 'original_abstract\n"' + cell.replace('"', '""') + '"'
    assert collect_sorted_rows(parse_csv_texts(spark, text), "original_abstract") == [
        (cell,)
    ]


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_files_with_shared_header_are_read_by_column_name(
    spark, tmp_path, ending, quoting
):
    rng = random.Random(3)
    records = [(random_cell(rng), index, random_cell(rng)) for index in range(1000)]
    with (tmp_path / "journal.csv").open("w", encoding="utf-8-sig", newline="") as file:
        writer = csv.writer(file, lineterminator=ending, quoting=quoting)
        writer.writerows([("original_abstract", "paper_id", "title"), *records])
    expected = [
        (index, "journal", (text or "").replace(ending, "\n") or None, *[None] * 4)
        for text, index, _ in records
    ]
    assert_rows(read_uniform_csv(spark, str(tmp_path)), expected)


def test_read_uniform_csv_fails_on_header_mismatch(spark, tmp_path):
    (tmp_path / "first.csv").write_text(
        "original_abstract,jais_generated_abstract\na,b"
    )
    (tmp_path / "second.csv").write_text(
        "jais_generated_abstract,original_abstract\nb,a"
    )
    with pytest.raises(Py4JJavaError, match="header does not conform"):
        read_uniform_csv(spark, str(tmp_path)).collect()


def test_source_is_derived_from_file_name(spark, tmp_path):
    (tmp_path / "first.csv").write_bytes(
        codecs.BOM_UTF8 + b'original_abstract\r\n"a\r\nb"\r\n'
    )
    (tmp_path / "second.csv").write_bytes(b"paper_id,original_abstract\n3,c")
    records = parse_csv_files(read_csv_files(spark, str(tmp_path)))
    assert_rows(
        records.select("source", "paper_id", "original_abstract"),
        [("first", None, "a\r\nb"), ("second", 3, "c")],
    )
