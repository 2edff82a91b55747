"""Per-series logistic regression, for series small enough to fit in a single task.

A model table contains the series keys, ``train_rows``, the final ``objective`` and ``weights``, a
struct with one field per feature plus the intercept, so feature names are stored in the Parquet
schema. Series whose training rows do not contain both classes get no model. If a fit does not
converge, its objective, weights and predictions are NULL.
"""

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrays_zip, inline

from barloom.functions.numeric import total
from barloom.functions.sql import to_aliased_columns, quoted, with_columns
from barloom.models import newton
from barloom.models.samples import ModelSpec
from barloom.operators.grouped import to_schema_string, map_series
from barloom.operators.metrics import confusion_counts
from barloom.sources.outputs import require_complete, write_parquet

INTERCEPT = "intercept"

PROBABILITY_SQL = "1 / (1 + exp(-nanvl(margin, NULL)))"
PREDICTION_SQL = "int(nanvl(margin, NULL) > 0)"

_TEST_RESULTS_SCHEMA = "labels ARRAY<INT>, margins ARRAY<DOUBLE>"


def fit_logistic(
    training: DataFrame, spec: ModelSpec, c: float = newton.DEFAULT_C
) -> DataFrame:
    """Train on all rows of ``training`` and return the model table."""

    def fit(table: pa.Table) -> dict | None:
        sample = spec.sample(table)
        if not sample.has_both_classes:
            return None
        coefficients, objective = newton.minimise(sample.features, sample.labels, c)
        return {
            "train_rows": [sample.size],
            "objective": [objective],
            "coefficients": [coefficients],
        }

    output_schema = "train_rows LONG, objective DOUBLE, coefficients ARRAY<DOUBLE>"
    return build_model_table(
        map_series(training, spec.columns, fit, output_schema, spec.series),
        spec.series.keys,
        spec.features,
    )


def build_model_table(
    fitted_df: DataFrame, keys: Sequence[str], features: Sequence[str]
) -> DataFrame:
    """Convert rows with a ``coefficients`` array into a model table."""
    terms = enumerate(map(quoted, [*features, INTERCEPT]))
    weight_fields = ", ".join(
        f"nanvl(coefficients[{index}], NULL) AS {term}" for index, term in terms
    )
    model_exprs = {
        "objective": "nanvl(objective, NULL)",
        "weights": f"struct({weight_fields})",
    }
    return fitted_df.select(*keys, "train_rows", *to_aliased_columns(model_exprs))


def unpivot_model_terms(models_df: DataFrame) -> DataFrame:
    """Unpivot a model table to one row per model and ``term``, with its ``weight``."""
    id_columns = [name for name in models_df.columns if name != "weights"]
    return models_df.select(*id_columns, "weights.*").unpivot(
        id_columns, None, "term", "weight"
    )


def save_models(models_df: DataFrame, path: str) -> None:
    """Write a model table to Parquet, overwriting any existing one."""
    write_parquet(models_df, path)


def load_models(spark: SparkSession, path: str) -> DataFrame:
    """Load a model table. Feature names come from its schema, so it cannot be applied to the wrong columns."""
    require_complete(spark, path)
    return spark.read.parquet(path)


def score_logistic(
    df: DataFrame, models_df: DataFrame, keys: Sequence[str] = ("ticker",)
) -> DataFrame:
    """Add ``probability`` and ``prediction`` from each row's model, or NULLs if it has none.

    Uses only a join and SQL expressions, so ``df`` may be a streaming DataFrame.
    """
    features = [
        quoted(term)
        for term in models_df.schema["weights"].dataType.names
        if term != INTERCEPT
    ]
    margin_sql = total(
        [
            f"weights.{INTERCEPT}",
            *(f"weights.{feature} * {feature}" for feature in features),
        ]
    )
    joined_df = df.join(models_df.select(*keys, "weights"), list(keys), "left")
    return margins_to_predictions(
        with_columns(joined_df, {"margin": margin_sql}).drop("weights")
    )


def predict_test_rows(
    split_df: DataFrame,
    spec: ModelSpec,
    c: float = newton.DEFAULT_C,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Fit each series' training rows and classify its test rows in one pass, passing through the ``keep`` columns."""
    passthrough_columns = [spec.series.order, spec.label, *keep]

    def fit_and_predict(table: pa.Table) -> dict | None:
        training, test = spec.split(table)
        if not training.has_both_classes:
            return None
        coefficients, _ = newton.minimise(training.features, training.labels, c)
        test_columns = {
            name: table[name].filter(table["is_test"]) for name in passthrough_columns
        }
        return {
            **test_columns,
            "margin": newton.compute_margins(test.features, coefficients),
        }

    output_schema = f"{to_schema_string(split_df, *passthrough_columns)}, margin DOUBLE"
    return margins_to_predictions(
        map_series(
            split_df,
            [*spec.columns, "is_test", *keep],
            fit_and_predict,
            output_schema,
            spec.series,
        )
    )


def sweep_regularisation(
    split_df: DataFrame, spec: ModelSpec, c_values: Sequence[float]
) -> DataFrame:
    """Return the final ``objective`` and test confusion counts for each series and each ``c`` in ``c_values``."""

    def sweep(table: pa.Table) -> dict | None:
        training, test = spec.split(table)
        if not training.has_both_classes:
            return None
        results, coefficients = [], None
        for c in sorted(c_values):
            coefficients, objective = newton.minimise(
                training.features, training.labels, c, start=coefficients
            )
            results.append(
                (
                    c,
                    objective,
                    test.labels,
                    newton.compute_margins(test.features, coefficients),
                )
            )
        return dict(zip(("c", "objective", "labels", "margins"), zip(*results)))

    output_schema = f"c DOUBLE, objective DOUBLE, {_TEST_RESULTS_SCHEMA}"
    return _count_test_results(
        map_series(
            split_df, [*spec.columns, "is_test"], sweep, output_schema, spec.series
        )
    )


def run_feature_ablation(
    split_df: DataFrame, spec: ModelSpec, feature_groups: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return test confusion counts per series with each feature group excluded in turn, as named in ``left_out``.

    An extra ``same_day`` variant removes all same-day information by lagging the features one row and dropping
    the first row. Several groups leak the same day's price move, so only this variant measures that target leakage.
    """
    feature_masks = {
        name: ~np.isin(spec.features, group) for name, group in feature_groups.items()
    }
    columns = [spec.series.order, *spec.columns, "is_test"]

    def fit_variants(table: pa.Table) -> dict | None:
        training, test = spec.split(table)
        if not training.has_both_classes:
            return None
        lagged = pa.table(
            {
                name: table[name][:-1] if name in spec.features else table[name][1:]
                for name in columns
            }
        )
        variants = {
            name: (training, test, mask) for name, mask in feature_masks.items()
        }
        variants["same_day"] = (*spec.split(lagged), slice(None))
        results = []
        for name, (variant_training, variant_test, mask) in variants.items():
            if variant_training.has_both_classes:
                coefficients, _ = newton.minimise(
                    variant_training.features[:, mask], variant_training.labels
                )
                results.append(
                    (
                        name,
                        variant_test.labels,
                        newton.compute_margins(
                            variant_test.features[:, mask], coefficients
                        ),
                    )
                )
        return dict(zip(("left_out", "labels", "margins"), zip(*results)))

    output_schema = f"left_out STRING, {_TEST_RESULTS_SCHEMA}"
    return _count_test_results(
        map_series(split_df, columns, fit_variants, output_schema, spec.series)
    )


def evaluate_walk_forward(
    df: DataFrame, spec: ModelSpec, period: str, c: float = newton.DEFAULT_C
) -> DataFrame:
    """Return confusion counts and ``train_rows`` per series and ``period``, training on all earlier periods."""

    def retrain(table: pa.Table) -> dict | None:
        sample = spec.sample(table)
        periods = table[period].to_numpy()
        results, coefficients = [], None
        for test_period in np.unique(periods):
            training = sample.where(periods < test_period)
            test = sample.where(periods == test_period)
            if training.has_both_classes:
                coefficients, _ = newton.minimise(
                    training.features, training.labels, c, start=coefficients
                )
                results.append(
                    (
                        test_period.item(),
                        training.size,
                        test.labels,
                        newton.compute_margins(test.features, coefficients),
                    )
                )
        return (
            dict(zip((period, "train_rows", "labels", "margins"), zip(*results)))
            or None
        )

    output_schema = (
        f"{to_schema_string(df, period)}, train_rows LONG, {_TEST_RESULTS_SCHEMA}"
    )
    return _count_test_results(
        map_series(df, [*spec.columns, period], retrain, output_schema, spec.series)
    )


def margins_to_predictions(df: DataFrame) -> DataFrame:
    """Replace ``margin``, the log odds of a rise, with ``probability`` and ``prediction`` columns."""
    return with_columns(
        df, {"probability": PROBABILITY_SQL, "prediction": PREDICTION_SQL}
    ).drop("margin")


def _count_test_results(results_df: DataFrame) -> DataFrame:
    keys = [name for name in results_df.columns if name not in ("labels", "margins")]
    predictions_df = results_df.select(
        *keys, inline(arrays_zip("labels", "margins")).alias("actual", "margin")
    )
    return confusion_counts(predictions_df, keys, predicted=PREDICTION_SQL)
