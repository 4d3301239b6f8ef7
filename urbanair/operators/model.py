"""Linear models of daily pollution on weekday and traffic class.

Fitting needs only a handful of moments, so every fit is one aggregation
(grouped by station for per-station models) followed by column arithmetic.
Examples never leave the executors; a global model's coefficients are the
only values brought to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanair.functions import intensity_class, weekday

# A feature whose variance is at most this share of its squared mean (plus one)
# is treated as constant and gets weight 0.
CONSTANT_TOLERANCE = 1e-12


@dataclass(frozen=True)
class LinearModel:
    intercept: float
    w_weekday: float
    w_class: float

    def predict(self, wd: Column, cls: Column) -> Column:
        return F.lit(self.intercept) + F.lit(self.w_weekday) * wd + F.lit(self.w_class) * cls


def training_features(days: DataFrame) -> DataFrame:
    """``station, date, label, weekday, intensity_class`` from daily air and traffic sums."""
    return days.select("station", "date", F.col("value_air").cast("double").alias("label"),
                       weekday(F.col("date")).alias("weekday"),
                       intensity_class(F.col("intensity")).alias("intensity_class"))


def _is_constant(var: Column, mean: Column) -> Column:
    return var <= CONSTANT_TOLERANCE * (1 + mean * mean)


def ols_coefficients(examples: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """Least squares with intercept of ``label`` on weekday and class, per group.

    Returns ``*group_by, intercept, w_weekday, w_class, n, mean_label``. A constant feature
    gets weight 0; perfectly collinear features get the minimum-norm solution.
    """
    x1, x2, y = F.col("weekday").cast("double"), F.col("intensity_class").cast("double"), F.col("label")
    moments = examples.groupBy(*group_by).agg(
        F.count(F.lit(1)).alias("n"), F.avg(x1).alias("m1"), F.avg(x2).alias("m2"),
        F.avg(y).alias("my"), F.var_pop(x1).alias("v1"), F.var_pop(x2).alias("v2"),
        F.covar_pop(x1, x2).alias("c12"), F.covar_pop(x1, y).alias("c1y"),
        F.covar_pop(x2, y).alias("c2y"))
    return solve_moments(moments, group_by)


def solve_moments(moments: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """``*keys, intercept, w_weekday, w_class, n, mean_label`` from counts, means, variances and covariances.

    x1 is the weekday, x2 the class and y the label: ``n, m1, m2, my, v1, v2, c12, c1y, c2y``.
    """
    v1, v2, c12, c1y, c2y = (F.col(c) for c in ("v1", "v2", "c12", "c1y", "c2y"))
    k1, k2 = _is_constant(v1, F.col("m1")), _is_constant(v2, F.col("m2"))
    det = v1 * v2 - c12 * c12
    trace = v1 + v2
    singular = det <= CONSTANT_TOLERANCE * trace * trace
    w1 = (F.when(k1, 0.0).when(k2, c1y / v1)
          .when(singular, (v1 * c1y + c12 * c2y) / (trace * trace))
          .otherwise((v2 * c1y - c12 * c2y) / det))
    w2 = (F.when(k2, 0.0).when(k1, c2y / v2)
          .when(singular, (c12 * c1y + v2 * c2y) / (trace * trace))
          .otherwise((v1 * c2y - c12 * c1y) / det))
    return (moments.withColumns({"w_weekday": w1, "w_class": w2})
            .withColumn("intercept", F.col("my") - F.col("w_weekday") * F.col("m1")
                        - F.col("w_class") * F.col("m2"))
            .select(*keys, "intercept", "w_weekday", "w_class", "n", F.col("my").alias("mean_label")))


# Sums that a fit needs; those of several sets of examples add up to the sums of all.
SUMS = ("n", "s1", "s2", "sy", "s11", "s12", "s22", "s1y", "s2y")


def example_sums(examples: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``*keys`` and the sums in ``SUMS`` of the examples of each key."""
    x1, x2, y = F.col("weekday").cast("double"), F.col("intensity_class").cast("double"), F.col("label")
    terms = dict(zip(SUMS, (F.lit(1.0), x1, x2, y, x1 * x1, x1 * x2, x2 * x2, x1 * y, x2 * y)))
    return examples.groupBy(*keys).agg(*[F.sum(term).alias(name) for name, term in terms.items()])


def solve_sums(sums: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Least-squares models (see ``solve_moments``) of examples of which only the sums are left."""
    n = F.col("n")

    def covariance(product: str, one: str, other: str) -> Column:
        # The numerator is a whole number for weekdays and classes, so a constant feature has variance 0.
        return (n * F.col(product) - F.col(one) * F.col(other)) / (n * n)

    pairs = {"v1": ("s11", "s1", "s1"), "v2": ("s22", "s2", "s2"), "c12": ("s12", "s1", "s2"), "c1y": ("s1y", "s1", "sy"), "c2y": ("s2y", "s2", "sy")}
    moments = sums.select(*keys, F.col("n").cast("long").alias("n"), *[(F.col(s) / n).alias(m) for m, s in (("m1", "s1"), ("m2", "s2"), ("my", "sy"))],
                          *[covariance(*of).alias(name) for name, of in pairs.items()])
    return solve_moments(moments, keys)


def score_examples(examples: DataFrame, model: LinearModel) -> DataFrame:
    """Examples with ``prediction`` and ``residual = label - prediction``."""
    pred = model.predict(F.col("weekday"), F.col("intensity_class"))
    return (examples.withColumn("prediction", pred)
            .withColumn("residual", F.col("label") - F.col("prediction")))


def fit_ols(examples: DataFrame) -> tuple[LinearModel, float, int]:
    """One global model: (model, mean squared residual, example count).

    Raises ``ValueError`` on empty input.
    """
    row = ols_coefficients(examples).first()
    if row is None or row["n"] == 0:
        raise ValueError("no training examples: cannot fit a model on empty input")
    model = LinearModel(float(row["intercept"]), float(row["w_weekday"]), float(row["w_class"]))
    mse = score_examples(examples, model).agg(F.avg(F.pow("residual", 2))).first()[0]
    return model, float(mse), int(row["n"])


def fit_per_group(examples: DataFrame, group_by: Sequence[str], min_rows: int = 1) -> DataFrame:
    """One least-squares model per group with at least ``min_rows`` examples, plus its mse.

    The examples (one row per station-day) are read twice, for the moments and
    for the residuals, so they should be a stored table.
    """
    coefs = ols_coefficients(examples, group_by).where(F.col("n") >= min_rows)
    scored = examples.join(coefs, list(group_by))
    residual = F.col("label") - (F.col("intercept") + F.col("w_weekday") * F.col("weekday")
                                 + F.col("w_class") * F.col("intensity_class"))
    mse = scored.groupBy(*group_by).agg(F.avg(F.pow(residual, 2)).alias("mse"))
    return coefs.join(mse, list(group_by)).select(*group_by, "intercept", "w_weekday", "w_class",
                                                  "mse", "n")


def holdout_error(examples: DataFrame, cut: str, group_by: Sequence[str] = ("station",)) -> DataFrame:
    """Per group, the error on rows from ``cut`` on of a model fitted on the rows before it.

    Returns ``*group_by, train_days, test_days, mse_test, mse_mean`` for groups with rows on both
    sides; ``mse_mean`` is the error of always guessing the earlier rows' mean label. The examples
    are read twice, so they should be a stored table.
    """
    cut_day = F.to_date(F.lit(cut))
    coefs = ols_coefficients(examples.where(F.col("date") < cut_day), group_by)
    later = examples.where(F.col("date") >= cut_day).join(coefs, list(group_by))
    predicted = (F.col("intercept") + F.col("w_weekday") * F.col("weekday")
                 + F.col("w_class") * F.col("intensity_class"))
    return later.groupBy(*group_by).agg(F.first("n").alias("train_days"), F.count(F.lit(1)).alias("test_days"),
                                        F.avg(F.pow(F.col("label") - predicted, 2)).alias("mse_test"),
                                        F.avg(F.pow(F.col("label") - F.col("mean_label"), 2)).alias("mse_mean"))


def fit_gradient_descent(examples: DataFrame, iterations: int = 10, step: float = 1e-7,
                         tolerance: float = 0.001) -> tuple[tuple[float, float], int, float]:
    """Fixed-step gradient descent without intercept, from w = 0.

    Step t: ``w -= step / sqrt(t) * (XᵀX w - Xᵀy) / n``. From step 2 on, stop
    once the change is below ``tolerance * max(|w|, 1)``. One aggregation
    supplies XᵀX, Xᵀy, yᵀy and n; the iterations run on those numbers.
    Returns ((w_weekday, w_class), steps, mse).
    """
    x1, x2, y = F.col("weekday").cast("double"), F.col("intensity_class").cast("double"), F.col("label")
    m = examples.agg(F.count(F.lit(1)).alias("n"), F.sum(x1 * x1).alias("a11"),
                     F.sum(x1 * x2).alias("a12"), F.sum(x2 * x2).alias("a22"),
                     F.sum(x1 * y).alias("b1"), F.sum(x2 * y).alias("b2"),
                     F.sum(y * y).alias("yy")).first()
    n = m["n"]
    if not n:
        raise ValueError("no training examples: cannot fit a model on empty input")
    a11, a12, a22, b1, b2 = (float(m[k]) for k in ("a11", "a12", "a22", "b1", "b2"))
    w1 = w2 = 0.0
    steps = 0
    for t in range(1, iterations + 1):
        g1 = (a11 * w1 + a12 * w2 - b1) / n
        g2 = (a12 * w1 + a22 * w2 - b2) / n
        d1, d2 = -step / math.sqrt(t) * g1, -step / math.sqrt(t) * g2
        w1, w2 = w1 + d1, w2 + d2
        steps = t
        if t >= 2 and math.hypot(d1, d2) < tolerance * max(math.hypot(w1, w2), 1.0):
            break
    residual = y - (F.lit(w1) * x1 + F.lit(w2) * x2)
    mse = examples.agg(F.avg(F.pow(residual, 2))).first()[0]
    return (w1, w2), steps, float(mse)


def save_model(spark: SparkSession, model: LinearModel, path: str) -> None:
    """Store the coefficients as a one-row Parquet table at a new ``path``."""
    spark.createDataFrame([asdict(model)]).write.mode("errorifexists").parquet(path)


def load_model(spark: SparkSession, path: str) -> LinearModel:
    """Read coefficients written by ``save_model``."""
    row = spark.read.parquet(path).first()
    return LinearModel(float(row["intercept"]), float(row["w_weekday"]), float(row["w_class"]))


def score_days(days: DataFrame, model: LinearModel) -> DataFrame:
    """Daily traffic totals with weekday, class and predicted pollution ``value_air``."""
    wd = weekday(F.col("date"))
    cls = intensity_class(F.col("intensity"))
    return days.select("station", "date", F.col("intensity").cast("bigint").alias("intensity"),
                       wd.alias("weekday"), cls.alias("intensity_class"),
                       model.predict(wd, cls).alias("value_air"))


def score_with_models(days: DataFrame, models: DataFrame) -> DataFrame:
    """Daily traffic totals scored with every row of ``models``, a short table of coefficients."""
    scored = days.select("station", "date", F.col("intensity").cast("bigint").alias("intensity"),
                         weekday(F.col("date")).alias("weekday"), intensity_class(F.col("intensity")).alias("intensity_class"))
    value = F.col("intercept") + F.col("w_weekday") * F.col("weekday") + F.col("w_class") * F.col("intensity_class")
    return scored.crossJoin(models).select("model_id", "station", "date", "intensity", "weekday", "intensity_class",
                                           value.alias("value_air"))
