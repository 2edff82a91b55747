"""Classification metrics derived from the confusion matrix counts ``tn``, ``fp``, ``fn`` and ``tp``.

All metrics are computed from hard 0/1 predictions and are NULL when the counts are NULL.
"""

from barloom.functions.kolmogorov import ks_pvalue
from barloom.functions.numeric import fraction_sort_key, percent

CONFUSION_COUNT_COLUMNS = ("tn", "fp", "fn", "tp")

TOTAL_PREDICTIONS = "(tn + fp + fn + tp)"
_ACTUAL_POSITIVES = "(tp + fn)"
_ACTUAL_NEGATIVES = "(tn + fp)"


def _roc_axis(predicted_positives: str, class_count: str) -> str:
    """Build one axis of the ROC curve. It has a middle point only if both classes were predicted."""
    return f"""IF({class_count} > 0,
        IF(tp + fp > 0 AND tn + fn > 0, array(0D, {predicted_positives} / {class_count}, 1D), array(0D, 1D)),
        NULL)"""


def _auc_fraction(numeric_type: str) -> tuple[str, str]:
    """Return the AUC (mean per-class recall) as a numerator and denominator, so equal AUCs compare equal."""
    positives = f"CAST({_ACTUAL_POSITIVES} AS {numeric_type})"
    negatives = f"CAST({_ACTUAL_NEGATIVES} AS {numeric_type})"
    return f"tp * {negatives} + tn * {positives}", f"2 * {positives} * {negatives}"


# The fields of a performance record, in report order.
METRIC_EXPRESSIONS = {
    "confusion_matrix": "IF(tn IS NULL, NULL, array(array(tn, fp), array(fn, tp)))",
    "fpr": _roc_axis("fp", _ACTUAL_NEGATIVES),
    "tpr": _roc_axis("tp", _ACTUAL_POSITIVES),
    "auc": "try_divide({}, {})".format(*_auc_fraction("DOUBLE")),
    "f1": "IF(tp = 0, 0D, 2 * tp / (2 * tp + fp + fn))",
    "accuracy": percent("tp + tn", TOTAL_PREDICTIONS),
    "precision": percent("tp", "tp + fp"),
    "recall": percent("tp", _ACTUAL_POSITIVES),
    "ks_stat": f"abs(fp - fn) / {TOTAL_PREDICTIONS}",
    "ks_pvalue": ks_pvalue(TOTAL_PREDICTIONS, "abs(fp - fn)"),
}

# Ranks results by F1, then AUC, compared as exact fractions. Higher is better, and NULL ranks lowest.
RANKING_KEY = "struct({} AS f1, {} AS auc)".format(
    fraction_sort_key("2 * tp", "IF(tp = 0, 1, 2 * tp + fp + fn)"),
    fraction_sort_key(*_auc_fraction("DECIMAL(18)")),
)


def scores(*metric_names: str) -> dict[str, str]:
    """Return the SQL expression for each requested metric."""
    return {name: METRIC_EXPRESSIONS[name] for name in metric_names}
