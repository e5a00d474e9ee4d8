"""Wide CSV files: one record per paper, with a human abstract and its generated versions.

Files that share a header, such as staged files, use Spark's CSV reader, which handles any size.
That reader applies one header to all files, so files with differing headers are instead loaded as
one string each and parsed with regular expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_position,
    col,
    concat,
    get,
    length,
    lit,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from textlens.labels import ABSTRACT_COLUMNS
from textlens.sources.paths import TEMPORARY_DIR_NAME, exists, is_missing_or_empty
from textlens.sources.tables import SCHEMAS

BYTE_ORDER_MARK = "\ufeff"
STAGED_COLUMNS = ("paper_id", "source", *ABSTRACT_COLUMNS)
_FILE_COLUMNS = ("paper_id", *ABSTRACT_COLUMNS)

# The default `charToEscapeQuoteEscaping` drops a NUL character that precedes a quote.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# An explicit line separator prevents Spark from normalizing line breaks inside cells.
_STAGED_CSV_OPTIONS = {**_CSV_OPTIONS, "lineSep": "\n"}

# Possessive quantifiers never backtrack, so any cell matches in linear time without stack growth.
_CELL_PATTERN = r'(?:"(?:[^"]+|"")*+")?+(?:[^,\r\n]+|\r(?!\n))*+'
_RECORD_PATTERN = (
    rf"(?:\A{BYTE_ORDER_MARK})?+(?!\r?\n|\z)({_CELL_PATTERN}(?:,{_CELL_PATTERN})*+)"
)


def stage_csv(wide_df: DataFrame, folder: str) -> None:
    """Write a wide table as UTF-8 CSV with a byte-order mark, unless `folder` already has files.

    Raises:
        FileExistsError: If another staging write to `folder` is in progress or was interrupted.
    """
    spark = wide_df.sparkSession
    if exists(spark, f"{folder}/{TEMPORARY_DIR_NAME}"):
        raise FileExistsError(f"{folder} holds an unfinished staging")
    if is_missing_or_empty(spark, folder):
        first_col, *other_cols = STAGED_COLUMNS
        # Spark has no BOM option, so prepend it to the first column name, which starts every file.
        bom_df = wide_df.select(
            col(first_col).alias(BYTE_ORDER_MARK + first_col), *other_cols
        )
        bom_df.write.mode("append").options(**_STAGED_CSV_OPTIONS).csv(folder)


def read_staged_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Read the output of `stage_csv`. Values round-trip exactly, but empty strings become null."""
    reader = spark.read.schema(SCHEMAS["paper_abstracts"])
    return reader.options(**_STAGED_CSV_OPTIONS, multiLine=True, mode="FAILFAST").csv(
        folder
    )


def _source_from_file_name() -> Column:
    return regexp_replace("_metadata.file_name", r"\.csv$", "").alias("source")


def _parse_paper_id(cell: Column) -> Column:
    return when(cell.rlike(r"\A[+-]?\d+\z"), cell.try_cast("long"))


def read_uniform_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Read CSV files of any size that share a header, deriving `source` from the file name.

    Columns are resolved by name, and a mismatched header fails the job. In a file whose records
    end in CRLF, a CRLF inside a cell is read as LF, which does not affect tokens or style metrics.
    """
    raw_df = spark.read.options(
        **_CSV_OPTIONS, multiLine=True, enforceSchema=False
    ).csv(folder)

    def col_or_null(name: str) -> Column:
        return (
            col(name)
            if name in raw_df.columns
            else lit(None).cast("string").alias(name)
        )

    paper_id = _parse_paper_id(col_or_null("paper_id")).alias("paper_id")
    return raw_df.select(
        paper_id, _source_from_file_name(), *map(col_or_null, ABSTRACT_COLUMNS)
    )


def read_csv_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each file as one row for `parse_csv_files`, deriving `source` from the file name."""
    return spark.read.text(folder, wholetext=True).select(
        xxhash64("_metadata.file_name").alias("file_id"),
        _source_from_file_name(),
        col("value").alias("csv_text"),
    )


def _extract_raw_cells(record: Column) -> Column:
    return regexp_extract_all(concat(record, lit(",")), lit(f"({_CELL_PATTERN}),"), 1)


def _parse_cell_value(cell: Column) -> Column:
    unquoted = replace(substring(cell, 2, length(cell) - 2), lit('""'), lit('"'))
    return (
        when(cell.isin("", '""'), None)
        .when(cell.startswith('"'), unquoted)
        .otherwise(cell)
    )


def split_records(files: DataFrame) -> DataFrame:
    """Explode rows of `file_id`, `source` and `csv_text` into raw records for `parse_records`.

    Each output row includes its `record_number` and the column positions from its file's header.
    """
    header = transform(
        _extract_raw_cells(regexp_extract("csv_text", _RECORD_PATTERN, 1)),
        _parse_cell_value,
    )
    positions = struct(
        *(array_position("header", name).alias(name) for name in _FILE_COLUMNS)
    )
    records = posexplode(regexp_extract_all("csv_text", lit(_RECORD_PATTERN), 1))
    return (
        files.withColumn("header", header)
        .withColumn("positions", positions)
        .select(
            "file_id", "source", "positions", records.alias("record_number", "record")
        )
        .filter(col("record_number") > 0)
    )


def parse_records(records_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Parse raw records into typed columns, preceded by `file_id`, `source` and `extra_cols`."""
    cells = {
        n: get("cells", (col("positions")[n] - 1).cast("int")) for n in _FILE_COLUMNS
    }
    return (
        records_df.withColumn("cells", _extract_raw_cells(col("record")))
        .withColumns(cells)
        .select(
            "file_id",
            "source",
            *extra_cols,
            *(_parse_cell_value(col(n)).alias(n) for n in cells),
        )
        .withColumn("paper_id", _parse_paper_id(col("paper_id")))
    )


def parse_csv_files(files: DataFrame) -> DataFrame:
    """Parse rows of `file_id`, `source` and `csv_text` into one typed row per record.

    Columns are resolved by name from each file's header. Missing columns and empty cells are null,
    as is a `paper_id` that is not an integer. Other columns and empty lines are ignored.
    """
    return parse_records(split_records(files))
