"""Multinomial naive Bayes on DataFrames, for experiments that need many fits or many classes.

Both the scale factors and a naive Bayes model depend on the data only through per-slot sums. Once
those sums are computed for each group of texts, every leave-one-group-out model can be derived from
a table with one row per group and slot. Five folds, or fifty authors, then cost one pass to fit and
one to score, whereas refitting would cost three passes each.

Texts are scored map-side, with the weights embedded in the plan as literals. Each pass handles a
bounded batch of models, so any number of groups works, and features are never joined or shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    asc,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    from_json,
    greatest,
    inline,
    least,
    lit,
    ln,
    pmod,
    sequence,
    sort_array,
    struct,
    to_json,
    transform,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from textlens.functions.metrics import (
    accuracy,
    n_labelled,
    confusion_counts,
    round_metric,
    weighted_f1,
)
from textlens.functions.moments import stddev_from_sums
from textlens.functions.vectors import array_sum, double_array
from textlens.labels import GENERATED, HUMAN, TRAIN
from textlens.models.feature_state import FeatureState, slot_scale_factor, text_count
from textlens.operators.features import explode_raw_features, raw_entries
from textlens.plans.scratch import materialize
from textlens.rules import TextRules

# About a megabyte of weights.
MODELS_PER_PASS = 32


def _aggregate_by_slot(
    cells: DataFrame, groups: DataFrame, rules: TextRules, **aggs: Column
) -> DataFrame:
    """Aggregate cells for every group and slot, with nulls for combinations that have no cells."""
    keys = [*groups.columns, "slot"]
    aggregated = cells.groupBy(*keys).agg(
        *(expr.alias(name) for name, expr in aggs.items())
    )
    all_slots = explode(sequence(lit(0), lit(rules.n_features - 1)))
    return (
        groups.distinct().withColumn("slot", all_slots).join(aggregated, keys, "left")
    )


def _log_weight(mass: Column, class_window: WindowSpec, rules: TextRules) -> Column:
    """Return a slot's Laplace-smoothed log probability within its class."""
    return ln((mass + 1) / (F.sum(mass).over(class_window) + rules.n_features))


def fit_parameters(
    raw: DataFrame, state: FeatureState, target_col: str = "label"
) -> DataFrame:
    """Compute `log_prior` and per-slot `log_weight` for each class in `target_col`."""
    rules = state.rules
    cells = explode_raw_features(raw, rules, target_col)
    sums = _aggregate_by_slot(
        cells, raw.select(target_col), rules, n_docs=count("*"), total=F.sum("value")
    )

    class_window = Window.partitionBy(target_col)
    slot_window = Window.partitionBy("slot")
    mass = zeroifnull("total") * double_array(state.factors)[col("slot")]
    smoothed_size = text_count(col("n_docs"), rules).over(class_window) + 1
    return sums.withColumns({"mass": mass, "size": smoothed_size}).select(
        target_col,
        "slot",
        ln(col("size") / F.sum("size").over(slot_window)).alias("log_prior"),
        _log_weight(col("mass"), class_window, rules).alias("log_weight"),
    )


def _leave_one_group_out_sums(
    raw: DataFrame, groups: DataFrame, rules: TextRules
) -> DataFrame:
    """For each `left_out` group, compute per-slot sums over the texts of all other groups."""
    (group_col,) = groups.columns
    value = col("value")
    is_human = col("label") == HUMAN
    is_generated = col("label") == GENERATED
    additive_aggs = {
        "n_human": count_if(is_human),
        "n_generated": count_if(is_generated),
        "human_total": F.sum(when(is_human, value)),
        "generated_total": F.sum(when(is_generated, value)),
        "squares": F.sum(value * value),
    }
    cells = explode_raw_features(raw, rules, group_col, "label")
    sums = _aggregate_by_slot(
        cells, groups, rules, **additive_aggs, lowest=F.min(value), highest=F.max(value)
    )

    before, after = (
        Window.partitionBy("slot")
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, -1)
        for order in (asc(group_col), desc(group_col))
    )
    pooled_sums = (
        (
            zeroifnull(F.sum(name).over(before)) + zeroifnull(F.sum(name).over(after))
        ).alias(name)
        for name in additive_aggs
    )
    min_value = least(F.min("lowest").over(before), F.min("lowest").over(after))
    max_value = greatest(F.max("highest").over(before), F.max("highest").over(after))
    return sums.select(
        col(group_col).alias("left_out"),
        "slot",
        *pooled_sums,
        (min_value == max_value).alias("is_constant"),
    )


def fit_leave_one_group_out(
    raw: DataFrame, groups: DataFrame, rules: TextRules
) -> DataFrame:
    """For each group, fit the scale factors and a human-vs-generated model on all other groups.

    `groups` is a single column of `raw`. It must contain all of that column's values and may add
    more to fit for. The result has one row per `left_out` group and `slot`. The log odds of
    "generated" are `bias` plus the sum of `weight` times raw value. Models whose `n_train` training
    rows don't include both classes are omitted.
    """
    model_window = Window.partitionBy("left_out")
    n_human = col("human_texts")
    n_generated = col("generated_texts")
    n_docs = col("n_human") + col("n_generated")
    total = col("human_total") + col("generated_total")
    stddev = stddev_from_sums(n_docs, total, col("squares"), col("is_constant"))

    factor = col("factor")
    human_weight = _log_weight(col("human_total") * factor, model_window, rules)
    generated_weight = _log_weight(col("generated_total") * factor, model_window, rules)
    return materialize(
        _leave_one_group_out_sums(raw, groups, rules)
        .withColumn("human_texts", text_count(col("n_human"), rules).over(model_window))
        .withColumn(
            "generated_texts", text_count(col("n_generated"), rules).over(model_window)
        )
        .filter((n_human > 0) & (n_generated > 0))
        .withColumn(
            "factor", slot_scale_factor(n_human + n_generated, n_docs, stddev, rules)
        )
        .select(
            "left_out",
            (n_human + n_generated).alias("n_train"),
            ln((n_generated + 1) / (n_human + 1)).alias("bias"),
            "slot",
            (factor * (generated_weight - human_weight)).alias("weight"),
        )
    )


def _batch_model_literals(weights: DataFrame, *keys: str) -> Iterator[Column]:
    """Yield linear models as literal columns, in batches of about `MODELS_PER_PASS`.

    `weights` has a `bias` and a `weight` for every key and `slot`. Each literal is an array of
    structs with the keys, the bias and the `weights` in slot order.
    """
    ordered_weights = sort_array(collect_list(struct("slot", "weight")))["weight"]
    models = weights.groupBy(*keys).agg(
        F.min("bias").alias("bias"), ordered_weights.alias("weights")
    )
    n_batches = max(
        math.ceil(weights.filter(col("slot") == 0).count() / MODELS_PER_PASS), 1
    )
    for batch_index in range(n_batches):
        batch = models.filter(pmod(xxhash64(*keys), n_batches) == batch_index)
        aggregated = batch.agg(collect_list(struct(*models.columns)).alias("models"))
        (models_json,) = aggregated.select(to_json("models")).first()
        yield from_json(lit(models_json), aggregated.schema["models"].dataType)


def _score(model: Column, rules: TextRules) -> Column:
    terms = transform(
        raw_entries(rules), lambda x: x["value"] * model["weights"][x["slot"]]
    )
    return model["bias"] + array_sum(terms)


def _count_outcomes_per_fit(
    raw: DataFrame,
    weights: DataFrame,
    rules: TextRules,
    should_score: Callable[[Column], Column],
) -> DataFrame:
    """Compute confusion counts per model, over the texts that `should_score` selects for it."""

    def predict(model: Column) -> Column:
        prediction = (_score(model, rules) > 0).cast("int").alias("prediction")
        return struct(*(model[key].alias(key) for key in keys), prediction)

    keys = ("left_out", "n_train")
    batch_counts = (
        raw.select("label", inline(transform(F.filter(models, should_score), predict)))
        .groupBy(*keys)
        .agg(*confusion_counts())
        for models in _batch_model_literals(weights, *keys)
    )
    return reduce(DataFrame.union, map(materialize, batch_counts))


def cross_validate(raw: DataFrame, rules: TextRules) -> DataFrame:
    """Compute accuracy and F1 per `fold`, fitting scale factors and model on other folds only."""
    weights = fit_leave_one_group_out(raw, raw.select("fold"), rules)
    return _count_outcomes_per_fit(
        raw, weights, rules, lambda model: model["left_out"] == col("fold")
    ).select(
        col("left_out").alias("fold"),
        "n_train",
        n_labelled().alias("n_rows"),
        round_metric(accuracy()).alias("accuracy"),
        round_metric(weighted_f1()).alias("f1"),
    )


def recall_on_unseen_generators(raw: DataFrame, rules: TextRules) -> DataFrame:
    """For each generator, train without it and compute recall on its held-out texts.

    To show the trade-off, also report each model's false positive rate on all held-out human texts.
    """
    is_train = col("split") == TRAIN
    weights = fit_leave_one_group_out(raw.filter(is_train), raw.select("model"), rules)

    def should_score(model: Column) -> Column:
        return (col("label") == HUMAN) | (col("model") == model["left_out"])

    outcome_counts = _count_outcomes_per_fit(
        raw.filter(~is_train), weights, rules, should_score
    )
    generators = raw.filter(col("label") == GENERATED).select(
        col("model").alias("left_out")
    )
    n_unseen = col("n_caught") + col("n_missed")
    n_human = col("n_false_alarms") + col("n_cleared")
    return (
        weights.filter(col("slot") == 0)
        .join(generators.distinct(), "left_out")
        .join(outcome_counts, ["left_out", "n_train"], "left")
        .select(
            col("left_out").alias("model"),
            "n_train",
            zeroifnull(n_unseen).alias("n_unseen"),
            try_divide("n_caught", n_unseen).alias("recall"),
            try_divide("n_false_alarms", n_human).alias("false_alarm_rate"),
        )
    )


def author_confusion_matrix(raw: DataFrame, rules: TextRules) -> DataFrame:
    """Fit an author classifier on the train split and return its held-out confusion matrix.

    `share` is the fraction of the true author's held-out texts assigned to each predicted author.
    Ties go to the name that sorts first.
    """
    is_train = col("split") == TRAIN
    state = FeatureState.fit(raw.filter(is_train), rules)
    weights = fit_parameters(raw.filter(is_train), state, "model").select(
        col("model").alias("candidate"),
        col("log_prior").alias("bias"),
        "slot",
        (col("log_weight") * double_array(state.factors)[col("slot")]).alias("weight"),
    )

    def sort_key(author: Column) -> Column:
        return struct(
            (-_score(author, rules)).alias("cost"), author["candidate"].alias("name")
        )

    held_out = raw.filter(~is_train)
    for batch_index, authors in enumerate(
        _batch_model_literals(materialize(weights), "candidate")
    ):
        best = array_min(transform(authors, sort_key))
        if batch_index > 0:
            held_out = materialize(held_out)
            best = least("best", best)
        held_out = held_out.withColumn("best", best)
    return (
        held_out.groupBy("model", col("best.name").alias("predicted_model"))
        .agg(count("*").alias("n_docs"))
        .dropna(subset="predicted_model")
        .withColumn(
            "share", col("n_docs") / F.sum("n_docs").over(Window.partitionBy("model"))
        )
    )
