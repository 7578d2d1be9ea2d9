"""Detect PII with weak supervision, entirely in Spark SQL expressions.

Regex patterns generate candidate spans, and the labelers in `pii_labelers` vote on each. From the
counts of each vote combination, `label_model` estimates labeler reliabilities and trains a logistic
classifier, which is inlined into the query plan as one expression. No text is ever shuffled.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    desc,
    exp,
    length,
    lit,
    posexplode,
    regexp_replace,
    replace,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from starmart.llm.corpus import row_key, sanitize_text
from starmart.llm.label_model import (
    estimate_reliabilities,
    fit_logistic,
    compute_vote_weights,
)
from starmart.llm.pii_labelers import (
    BASE_PATTERNS,
    FURTHER_PATTERNS,
    is_valid,
    build_labelers,
    build_features,
)
from starmart.scratch import checkpoint

KINDS = (*BASE_PATTERNS, *FURTHER_PATTERNS)
THRESHOLD = 0.6
CONTEXT_CHARS = 32

# `_MARK` delimits matches. Existing occurrences in the text are first replaced with `_STAND_IN`.
_MARK, _STAND_IN = "\x01", "\x02"
# Cheap prefilters: a base pattern only runs on texts that match its prefilter.
_PREFILTER_PATTERNS = {
    "email": "@",
    "ip": r"[0-9]\.[0-9]",
    "card": "[0-9]",
    "phone": r"\+",
}
# Shorter base matches are very common and never valid for any kind, so they skip labeling.
_MIN_SPAN_CHARS = 5


@dataclass(frozen=True)
class PiiModel:
    """Estimated labeler accuracies, and the classifier's weights for features and kinds."""

    reliabilities: dict[str, float]
    feature_weights: list[float]
    kind_weights: list[float]

    def probability(self) -> Column:
        """Return the probability that a row from `find_candidates` is PII."""
        terms = (
            col("features")[i] * weight for i, weight in enumerate(self.feature_weights)
        )
        return 1 / (1 + exp(-sum(terms, lit(self.kind_weights)[col("kind_no")])))


def find_pii(
    docs: DataFrame, model: PiiModel | None = None, threshold: float = THRESHOLD
) -> DataFrame:
    """Return each row's `doc_id` and PII `spans`, with spans ordered by `KINDS` and then by start.

    A span has a `kind`, a `start` and an exclusive `end` in code points, and a `probability`.
    `base` flags valid matches of a base pattern, which are always kept and may overlap across
    kinds. `FURTHER_PATTERNS` matches are kept if they reach `threshold` and overlap no base span.

    Null and empty texts have no spans. If `model` is omitted, one is fitted on `docs`; duplicate
    rows count once in training but all appear in the output. Texts are never truncated. Other
    columns are ignored, and empty input returns no rows.
    """
    candidates = checkpoint(find_candidates(docs))
    scored = candidates.withColumn(
        "probability", (model or fit_pii(candidates)).probability()
    )
    is_non_base = col("kind_no") >= len(BASE_PATTERNS)
    accepted = scored.filter(
        col("base") | is_non_base & (col("probability") >= threshold)
    )

    asc_window = Window.partitionBy("row_key").orderBy("start")
    desc_window = Window.partitionBy("row_key").orderBy(desc("start"))
    prev_base_end = F.max(when(col("base"), col("end"))).over(asc_window)
    next_base_start = F.min(when(col("base"), col("start"))).over(desc_window)
    overlaps_base = (prev_base_end > col("start")) | (next_base_start < col("end"))
    spans = accepted.withColumn("touching", overlaps_base).filter(
        "base OR touching IS NOT TRUE"
    )

    span = struct(
        "kind_no", "start", "end", _kind_name().alias("kind"), "base", "probability"
    )
    sorted_spans = transform(
        sort_array(collect_list(span)), lambda s: s.dropFields("kind_no")
    )
    spans_by_row = spans.groupBy("row_key").agg(sorted_spans.alias("spans"))
    joined = docs.select("doc_id", row_key()).join(spans_by_row, "row_key", "left")
    return joined.selectExpr("doc_id", "nvl(spans, array()) AS spans")


def find_candidates(docs: DataFrame) -> DataFrame:
    """Return candidate spans with `row_key`, `kind_no`, `start`, `end`, `base` and `features`.

    `features` holds the labeler votes followed by the extra features from `build_features`.
    """
    non_base_cases = [
        when(col("span").rlike(f"^(?:{pattern})$"), KINDS.index(kind))
        for kind, pattern in FURTHER_PATTERNS.items()
    ]
    is_base = col("finder") < len(BASE_PATTERNS)
    kind_no = coalesce(when(is_base, col("finder")), *non_base_cases)
    matches = _find_pattern_matches(docs).withColumn("kind_no", kind_no)
    meets_min_length = length("span") >= _MIN_SPAN_CHARS
    with_features = matches.withColumn("kind", _kind_name()).select(
        *("row_key", "finder", "number", "advance", "kind_no"),
        length("span").alias("length"),
        (is_base & meets_min_length & is_valid()).alias("base"),
        when(
            meets_min_length,
            array(*build_labelers().values(), *build_features().values()),
        ).alias("features"),
    )
    cumulative_window = Window.partitionBy("row_key", "finder").orderBy("number")
    with_offsets = with_features.distinct().withColumn(
        "end", F.sum("advance").over(cumulative_window)
    )
    return with_offsets.filter("features IS NOT NULL").selectExpr(
        "row_key", "kind_no", "end - length AS start", "end", "base", "features"
    )


def fit_pii(candidates: DataFrame) -> PiiModel:
    """Fit the model on all candidates. If there are none, all labelers get equal weight.

    Collects one row to the driver per distinct combination of kind, votes and extra features.
    """
    labeler_names = list(build_labelers())
    n_extra_features = len(build_features())
    combinations = candidates.groupBy("kind_no", "base", "features").count().collect()
    rows = sorted(
        [kind, base, count, *features] for kind, base, features, count in combinations
    )
    table = np.array(rows, np.int64).reshape(
        -1, 3 + len(labeler_names) + n_extra_features
    )
    (kinds, base, counts), features = table[:, :3].T, table[:, 3:]
    reliabilities, soft_labels = estimate_reliabilities(
        features[:, : len(labeler_names)], counts, base > 0
    )
    prior = np.r_[
        compute_vote_weights(reliabilities), np.zeros(n_extra_features + len(KINDS))
    ]
    design_matrix = np.hstack([features, np.eye(len(KINDS))[kinds]])
    weights = fit_logistic(design_matrix, soft_labels, counts, prior).tolist()
    reliability_by_labeler = dict(
        zip(labeler_names, reliabilities.tolist(), strict=True)
    )
    return PiiModel(
        reliability_by_labeler, weights[: -len(KINDS)], weights[-len(KINDS) :]
    )


def _find_pattern_matches(docs: DataFrame) -> DataFrame:
    """Return regex matches, with one `finder` per base pattern and a last for `FURTHER_PATTERNS`.

    Spark SQL has no function that returns all match positions, so each text is split into gaps and
    matches. Each match records its `advance`: the distance from the previous match's end to its own.
    """
    text = col("text")

    def split_around_matches(pattern: str) -> Column:
        return split(regexp_replace(text, pattern, f"{_MARK}$0{_MARK}"), _MARK)

    non_base_pattern = "|".join(FURTHER_PATTERNS.values())
    split_exprs = [
        when(text.rlike(_PREFILTER_PATTERNS[kind]), split_around_matches(pattern))
        for kind, pattern in BASE_PATTERNS.items()
    ]
    split_exprs.append(
        split_around_matches(
            rf"(?<![\p{{L}}\p{{N}}_-])(?:{non_base_pattern})(?![\p{{L}}\p{{N}}_])"
        )
    )
    matches_sql = f"""transform(sequence(1, size(pieces) - 2, 2), i -> struct(
        i AS number,
        pieces[i] AS span,
        length(pieces[i - 1]) + length(pieces[i]) AS advance,
        right(pieces[i - 1], {CONTEXT_CHARS}) AS before,
        left(pieces[i + 1], {CONTEXT_CHARS}) AS after))"""
    clean_text = replace(sanitize_text(), lit(_MARK), lit(_STAND_IN))
    return (
        docs.select(row_key(), clean_text.alias("text"))
        .select("row_key", posexplode(array(*split_exprs)).alias("finder", "pieces"))
        .selectExpr(
            "row_key", "finder", f"inline(if(size(pieces) > 1, {matches_sql}, NULL))"
        )
    )


def _kind_name() -> Column:
    return lit(list(KINDS))[col("kind_no")]
