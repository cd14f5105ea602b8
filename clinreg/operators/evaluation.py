"""Predictions of fitted models over a split, and their metrics, gaps and comparison."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clinreg.operators.models import Suite


def prediction_table(split: DataFrame, suite: Suite, key: str, label: str) -> DataFrame:
    """(model, model_order, row_id, split, pos, y, prediction) for every model and split row.

    One narrow pass: each model's prediction is a literal-coefficient expression, and the
    per-model rows are produced by `inline` rather than a union of scans.
    """
    structs = [
        F.struct(
            F.lit(m.name).alias("model"),
            F.lit(i).alias("model_order"),
            suite.prediction(m.name).alias("prediction"),
        )
        for i, m in enumerate(suite.models)
    ]
    return split.select(
        F.col(key).alias("row_id"), "split", "pos", F.col(label).alias("y"), F.inline(F.array(*structs))
    ).select("model", "model_order", "row_id", "split", "pos", "y", "prediction")


def r2_expr(sse, sst, n, squares):
    """R^2; sums that only rounding leaves of the label's `squares` count as 0."""
    sse, sst = (F.when(x > 1e-22 * squares, x).otherwise(0.0) for x in (sse, sst))
    return (
        F.when(n < 2, F.lit(None).cast("double"))
        .when(sst == 0, F.when(sse == 0, F.lit(1.0)).otherwise(F.lit(0.0)))
        .otherwise(F.lit(1.0) - sse / sst)
    )


def regression_metrics(preds: DataFrame) -> DataFrame:
    """R^2 (about the split's own mean), MSE, RMSE and MAE per model and split."""
    e = F.col("y") - F.col("prediction")
    agg = preds.groupBy("model", "model_order", "split").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(e * e).alias("sse"),
        F.avg(F.abs(e)).alias("mae"),
        F.var_pop("y").alias("vy"),
        F.sum(F.col("y") * F.col("y")).alias("squares"),
    )
    return agg.select(
        "model",
        "split",
        F.col("n").cast("long"),
        r2_expr(F.col("sse"), F.col("vy") * F.col("n"), F.col("n"), F.col("squares")).alias("r2"),
        (F.col("sse") / F.col("n")).alias("mse"),
        F.sqrt(F.col("sse") / F.col("n")).alias("rmse"),
        "mae",
        "model_order",
    ).orderBy("model_order", F.desc("split")).drop("model_order")


def _wide(metrics: DataFrame) -> DataFrame:
    g = metrics.groupBy("model").agg(
        *[
            F.first(F.when(F.col("split") == s, F.col(c)), ignorenulls=True).alias(f"{c}_{s}")
            for s in ("train", "test")
            for c in ("r2", "rmse", "mae")
        ]
    )
    return g


def overfit_gap(metrics: DataFrame, model_order: Sequence[str]) -> DataFrame:
    """Train minus test R^2 with the three verdicts: overfit flag, label and grade; null without a gap."""
    gap = F.col("r2_train") - F.col("r2_test")
    order = F.array_position(F.array(*[F.lit(m) for m in model_order]), F.col("model"))
    return (
        _wide(metrics)
        .select(
            "model",
            "r2_train",
            "r2_test",
            gap.alias("gap"),
            (gap > 0.10).alias("overfit"),
            F.when(gap < 0.1, "low").when(gap >= 0.1, "moderate").alias("gap_label"),
            F.when(gap < 0.05, "excellent").when(gap <= 0.15, "mild").when(gap > 0.15, "severe").alias("gap_grade"),
            order.alias("_o"),
        )
        .orderBy("_o")
        .drop("_o")
    )


def compare_models(metrics: DataFrame, cv: DataFrame, model_order: Sequence[str]) -> DataFrame:
    """One row per model: train/test R^2, RMSE, MAE, CV mean and spread, and the gap."""
    order = F.array_position(F.array(*[F.lit(m) for m in model_order]), F.col("model"))
    return (
        _wide(metrics)
        .join(F.broadcast(cv.select("model", "cv_mean", "cv_std")), "model", "left")
        .select(
            "model", "r2_train", "r2_test", "rmse_train", "rmse_test", "mae_train", "mae_test", "cv_mean", "cv_std",
            (F.col("r2_train") - F.col("r2_test")).alias("gap"),
            order.alias("_o"),
        )
        .orderBy("_o")
        .drop("_o")
    )


def mark_best(table: DataFrame, model_order: Sequence[str], by: str, name: str, highest: bool = True) -> DataFrame:
    """Add boolean `name`: true for exactly the model with the highest (or lowest) `by`,
    ties to the earlier declared model. The table has one row per model, so the
    unpartitioned window is bounded by the number of models."""
    order = F.array_position(F.array(*[F.lit(m) for m in model_order]), F.col("model"))
    key = F.desc_nulls_last(by) if highest else F.asc_nulls_last(by)
    return (
        table.withColumn("_o", order)
        .withColumn(name, F.row_number().over(Window.orderBy(key, F.col("_o"))) == 1)
        .orderBy("_o")
        .drop("_o")
    )


def with_selection(compare: DataFrame, model_order: Sequence[str], by: str = "r2_test") -> DataFrame:
    """Mark the one model with the highest `by` (ties to the earlier declared model)."""
    return mark_best(compare, model_order, by, "selected")


def best_model(compare: DataFrame, model_order: Sequence[str]) -> DataFrame:
    """Best model by highest test R^2 and by lowest test RMSE (ties to the earlier model)."""
    order = F.array_position(F.array(*[F.lit(m) for m in model_order]), F.col("model"))
    by_r2 = compare.select(F.lit("r2_test").alias("criterion"), "model", F.col("r2_test").alias("value"), order.alias("_o")).orderBy(F.desc_nulls_last("value"), "_o").limit(1)
    by_rmse = compare.select(F.lit("rmse_test").alias("criterion"), "model", F.col("rmse_test").alias("value"), order.alias("_o")).orderBy(F.asc_nulls_last("value"), "_o").limit(1)
    return by_r2.unionByName(by_rmse).drop("_o")
