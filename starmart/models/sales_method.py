"""A naive Bayes classifier that predicts the sales method from margin, quantity and retailer.

Training only counts rows, so the model is independent of partitioning. Label and feature
cardinality grow with the data, so their statistics stay in DataFrames and rare labels are kept.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, lit, struct

from starmart.operators.joins import lookup
from starmart.operators.ranking import best_first, best_name
from starmart.scratch import checkpoint

# String-valued features: margin in bins of 0.04, quantity in log bins of about 40%, and retailer.
FEATURES = {
    "margin": "if(abs(operating_margin) <= 1, string(floor(operating_margin * 25 + 0.125)), null)",
    "quantity": "string(floor(3 * log1p(abs(double(units_sold)))))",
    "seller": "retailer_id",
}

# Smoothing pseudocount per feature value, split across labels in proportion to their priors.
_SMOOTHING = 5


@dataclass(frozen=True)
class MethodModel:
    """A fitted model: the majority label and `evidence` per observed (feature, value, label).

    A label's score is its `prior` (log frequency relative to the majority label) plus the
    `log_odds` of each feature value. Log odds are relative to a label never observed with that
    value, so labels without evidence score at most zero and cannot outscore the majority label,
    which is the fallback prediction.
    """

    commonest: str | None
    evidence: DataFrame

    def predict(self, sales: DataFrame) -> DataFrame:
        """Add a `predicted_method` column. Null and unseen feature values are ignored."""
        featurized = _with_features(sales)
        feature_cols = list(FEATURES)
        combinations = (
            featurized.select(struct(*feature_cols).alias("case"))
            .distinct()
            .select("case", "case.*")
        )
        unpivoted = checkpoint(
            combinations.unpivot("case", feature_cols, "feature", "value")
        )
        weights = lookup(
            unpivoted,
            self.evidence,
            ["feature", "value"],
            how="inner",
            spread_by="case",
        )
        scores = weights.groupBy("case", "label").agg(
            F.expr("max(prior) + sum(log_odds) AS score")
        )
        candidates = scores.filter("score > 0").groupBy("case")
        top_labels = candidates.agg(best_name("score", "label").alias("best"))
        predictions = lookup(
            featurized,
            top_labels.select("case.*", "best"),
            feature_cols,
            spread_by="row_id",
        )
        predicted_label = coalesce("best", lit(self.commonest))
        return predictions.select(
            *sales.columns, predicted_label.alias("predicted_method")
        )


def fit_method_model(sales: DataFrame) -> MethodModel:
    """Fit the model on sales with a non-null `sales_method`, in a single scan."""
    labelled = _with_features(sales.filter("sales_method IS NOT NULL"))
    unpivoted = labelled.unpivot(
        col("sales_method").alias("label"), list(FEATURES), "feature", "value"
    )
    counts = checkpoint(unpivoted.groupBy(*unpivoted.columns).count())
    label_counts = counts.groupBy("label").agg(F.sum("count").alias("n"))
    majority_label, majority_count = label_counts.orderBy(
        *best_first("n", "label")
    ).first() or (None, 1)
    total = label_counts.agg(F.sum("n")).first()[0] or 1
    # Use fixed-point integers (scaled by 1e6) so scores do not depend on summation order.
    evidence = lookup(
        counts.dropna(), label_counts, ["label"], spread_by="value"
    ).selectExpr(
        "feature",
        "value",
        "label",
        f"bigint(1e6 * ln(n / {majority_count})) AS prior",
        f"bigint(1e6 * log1p(count / ({_SMOOTHING} * n / {total}))) AS log_odds",
    )
    return MethodModel(majority_label, evidence)


def predict_methods(sales: DataFrame, train_before: date) -> DataFrame:
    """Train on labelled sales dated before `train_before` and predict the method for the rest."""
    is_training = isnotnull("sales_method") & (col("invoice_date") < train_before)
    return fit_method_model(sales.filter(is_training)).predict(
        sales.filter(~is_training.eqNullSafe(True))
    )


def _with_features(sales: DataFrame) -> DataFrame:
    return sales.withColumns({name: F.expr(expr) for name, expr in FEATURES.items()})
