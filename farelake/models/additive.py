"""A generalised linear model on categorical features: an intercept plus one effect for each level of each feature."""

from collections.abc import Mapping

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, concat, expr, lit

from farelake.models.cells import weighted_cells
from farelake.operators.joins import broadcast_if_small
from farelake.schemas import DOUBLE, TEXT, struct
from farelake.session import create_local_df
from farelake.sources.storage import join

_EFFECTS_SCHEMA = struct(feature=TEXT, level=TEXT, effect=DOUBLE)
_INTERCEPT = "intercept"
_MISSING_LEVEL = "(missing)"

_MAX_LEVELS = 2**31 - 1
# L-BFGS memory usage is linear in the number of levels; the normal equations would be quadratic.
_SOLVER_PARAMS = {"weightCol": "weight", "regParam": 1e-4, "tol": 1e-7, "maxIter": 1000}


def fit_effects(
    df: DataFrame,
    features: Mapping[str, Column],
    target: Column,
    path: str,
    logistic: bool = False,
    trips: Column | None = None,
) -> None:
    """Fit an effect for each observed feature level and write the effects to `<path>/effects`.

    For a `logistic` model, `target` must be 0 or 1 and the effects sum to log-odds. For pre-aggregated input,
    `trips` is the number of trips that each row represents.
    """
    trips = lit(1) if trips is None else trips
    group_columns = [feature.alias(name) for name, feature in features.items()] + [
        target.alias("outcome")
    ] * logistic
    cells_df = weighted_cells(
        df.groupBy(*group_columns)
        .agg(
            (F.sum(target * trips) / F.sum(trips)).alias("label"),
            F.sum(trips).alias("trips"),
        )
        .select(
            "label",
            "trips",
            array(*[_term(name, col(name)) for name in features]).alias("terms"),
        )
    )
    encoder = CountVectorizer(
        inputCol="terms", outputCol="features", vocabSize=_MAX_LEVELS
    ).fit(cells_df)
    regression = (
        LogisticRegression(**_SOLVER_PARAMS)
        if logistic
        else LinearRegression(solver="l-bfgs", **_SOLVER_PARAMS)
    )
    model = regression.fit(encoder.transform(cells_df))
    if model.summary.totalIterations >= _SOLVER_PARAMS["maxIter"]:
        raise ValueError(
            f"The effects did not settle within {_SOLVER_PARAMS['maxIter']} iterations"
        )
    terms = encoder.vocabulary
    coefficients = model.coefficients.toArray().tolist()
    effects = [
        (*term.split("=", 1), effect) for term, effect in zip(terms, coefficients)
    ]
    effects_df = create_local_df(
        df.sparkSession,
        [(_INTERCEPT, None, model.intercept), *effects],
        _EFFECTS_SCHEMA,
    )
    effects_df.coalesce(1).write.mode("overwrite").parquet(join(path, "effects"))


def with_effects(df: DataFrame, features: Mapping[str, Column], path: str) -> DataFrame:
    """Add `effects`, the linear predictor of the model stored in `path`. Unseen levels contribute 0."""
    effects_df = df.sparkSession.read.schema(_EFFECTS_SCHEMA).parquet(
        join(path, "effects")
    )
    intercept = effects_df.filter(col("level").isNull()).first().effect
    lookup_df = broadcast_if_small(
        effects_df.select(concat("feature", lit("="), "level").alias("term"), "effect")
    )
    scored_df = df.withColumn("effects", lit(intercept))
    for name, feature in features.items():
        scored_df = scored_df.join(
            lookup_df, _term(name, feature) == col("term"), "left"
        )
        scored_df = scored_df.withColumn(
            "effects", expr("effects + coalesce(effect, 0)")
        ).drop("term", "effect")
    return scored_df


def _term(name: str, feature: Column) -> Column:
    return concat(
        lit(f"{name}="), coalesce(feature.cast("string"), lit(_MISSING_LEVEL))
    )
