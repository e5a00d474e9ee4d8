"""Operators that reshape, validate, union and clean a labelled corpus."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    isnull,
    lit,
    raise_error,
    replace,
    when,
)

from textlens.functions.text import is_blank
from textlens.labels import (
    GENERATED,
    GENERATED_COLUMNS,
    GENERATED_SUFFIX,
    HUMAN,
    HUMAN_COLUMN,
    LABELS,
    SPLITS,
)
from textlens.operators.sampling import split_name
from textlens.operators.text import add_tokens, clean_texts, is_long_enough
from textlens.rules import TextRules

REQUIRED_FIELDS = {
    "text": "string",
    "label": "int",
    "model": "string",
    "source": "string",
}


def drop_blank_text(df: DataFrame) -> DataFrame:
    """Drop rows whose text is null, empty or only whitespace."""
    return df.filter(~is_blank(col("text")))


def melt(
    df: DataFrame,
    generated_columns: Sequence[str] = GENERATED_COLUMNS,
    human_column: str = HUMAN_COLUMN,
    keep: Sequence[str] = ("paper_id", "source"),
) -> DataFrame:
    """Unpivot one row per paper into one row per non-blank text, with `text`, `label` and `model`.

    Text columns missing from the input are skipped. The `keep` columns are copied to every row.
    """
    text_columns = [
        name for name in (human_column, *generated_columns) if name in df.columns
    ]
    if not text_columns:
        raise ValueError(f"None of the text columns is among {df.columns}")
    is_human = col("column") == human_column
    model_name = replace(col("column"), lit(GENERATED_SUFFIX))
    return drop_blank_text(
        df.unpivot(list(keep), text_columns, "column", "text")
    ).select(
        *keep,
        "text",
        when(is_human, HUMAN).otherwise(GENERATED).alias("label"),
        when(is_human, "human").otherwise(model_name).alias("model"),
    )


def _validation_checks() -> dict[str, Column]:
    return {
        "null_text": col("text").isNull(),
        "blank_text": is_blank(col("text")),
        "null_label": col("label").isNull(),
        "bad_label": ~col("label").isin(*LABELS),
        "null_model": col("model").isNull(),
        "null_source": col("source").isNull(),
    }


def is_valid() -> Column:
    """Return the predicate for valid labelled rows. A plain conjunction allows Parquet pushdown."""
    return reduce(and_, (~failed for failed in _validation_checks().values()))


def invalid_rows(df: DataFrame) -> DataFrame:
    """Return the rows that `valid_rows` drops, with the first failed check in `problem`."""
    problem = coalesce(
        *(when(failed, name) for name, failed in _validation_checks().items())
    )
    return df.withColumn("problem", problem).filter(col("problem").isNotNull())


def _cast_non_null(name: str, dtype: str) -> Column:
    # The default is never used after validation, but it marks the column non-nullable in the schema.
    return coalesce(col(name).cast(dtype), lit("" if dtype == "string" else 0))


def valid_rows(df: DataFrame, strict: bool = False) -> DataFrame:
    """Return valid rows, with `text`, `label`, `model` and `source` cast and marked non-nullable.

    With `strict`, a null in one of those fields fails the job instead of dropping the row.
    """
    predicate = is_valid()
    if strict:
        first_null = coalesce(*(when(isnull(name), name) for name in REQUIRED_FIELDS))
        error = raise_error(
            concat(lit("The corpus has a row with a null "), first_null)
        )
        predicate = when(first_null.isNotNull(), error).otherwise(predicate)
    typed_columns = {
        name: _cast_non_null(name, dtype) for name, dtype in REQUIRED_FIELDS.items()
    }
    return df.filter(predicate).withColumns(typed_columns)


def union_with_origin(corpora: Mapping[str, DataFrame]) -> DataFrame:
    """Union corpora by column name, keeping duplicates. `origin` holds each row's mapping key."""
    tagged = (
        df.select(lit(origin).alias("origin"), "*") for origin, df in corpora.items()
    )
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), tagged
    )


def clean(df: DataFrame, rules: TextRules, strict: bool = False) -> DataFrame:
    """Validate, normalize and tokenize the corpus, dropping rows below the minimum token count."""
    return clean_texts(valid_rows(df, strict), rules)


def count_stages(df: DataFrame, rules: TextRules) -> DataFrame:
    """Count loaded, valid and clean rows, and the size of each row-level split, in one pass."""
    annotated = add_tokens(df.withColumn("valid", is_valid()), rules).withColumn(
        "split", when(col("valid") & is_long_enough(rules), split_name(col("doc_id")))
    )
    return annotated.agg(
        count("*").alias("n_loaded"),
        count_if("valid").alias("n_valid"),
        count("split").alias("n_clean"),
        *(count_if(col("split") == name).alias(f"n_{name}") for name in SPLITS),
    )
