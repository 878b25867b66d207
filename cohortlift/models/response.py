"""Propensity and uplift models, trained on earlier deployments and applied to later ones.

A *case* is one client in one deployment. Cases that start before a cutoff date form the training set and the rest are
scored, so the reported metrics reflect out-of-time performance.
"""

from collections.abc import Callable
from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.feature import CountVectorizer, VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    asc_nulls_first,
    avg,
    coalesce,
    col,
    concat,
    count,
    count_if,
    exp,
    greatest,
    least,
    lit,
    log,
    log1p,
    percentile_approx,
    try_divide,
    when,
    year,
)

from cohortlift.functions.columns import (
    EMAIL,
    MOBILE,
    ONLINE,
    explode_variants,
    uses_channel,
)
from cohortlift.operators.assignments import CONTACT_KEY
from cohortlift.operators.design import is_treated
from cohortlift.operators.joins import broadcast_if_small, skew_aware_join
from cohortlift.operators.segments import with_profile
from cohortlift.session import cached

# The ridge penalty, as the precision of a normal prior on each coefficient and on each campaign's effect.
PRIOR_PRECISION = 10.0
DECIMALS = 6

Predictor = Callable[[DataFrame, str], DataFrame]


def build_completed_cases(
    successes: DataFrame, scores: DataFrame, profiles: DataFrame, run_date: date
) -> DataFrame:
    """Return cases whose windows ended before ``run_date``, with the ``converted`` label and pre-treatment attributes.

    If the assignments have a ``grp_role`` column, it determines ``treated``, and cases without exactly one role are
    dropped. Otherwise a case counts as treated if it had a channel.
    """
    has_roles = "grp_role" in successes.columns
    contacted = uses_channel(EMAIL) | uses_channel(MOBILE) | uses_channel(ONLINE)
    treated_by_role = when(
        F.min(is_treated()) == F.max(is_treated()), F.max(is_treated())
    )
    cases = (
        successes.dropna(subset=["clnt_no"])
        .filter((col("window_days") > 0) & (col("treatmt_end_dt") < run_date))
        .groupBy(*CONTACT_KEY, "mne", "metric_name")
        .agg(
            F.max("success_flag").alias("converted"),
            F.min("treatmt_strt_dt").alias("start"),
            F.max("window_days").alias("window_days"),
            (
                treated_by_role if has_roles else coalesce(F.max(contacted), lit(True))
            ).alias("treated"),
        )
        .filter(col("treated").isNotNull())
    )
    client_attributes = profiles.select("clnt_no", "birth_yr", "product_cnt")
    return with_profile(
        cases.join(scores, list(CONTACT_KEY), "left"), client_attributes
    )


def fit_conversion_model(training: DataFrame) -> Predictor:
    """Fit a ridge logistic regression and return a function that adds the predicted probability as a named column.

    Every feature has an interaction term with ``treated``, so the treatment effect can vary by client. The solver is
    iteratively reweighted least squares (IRLS), which needs only a few passes over the data. Campaigns are not encoded
    as features, so their number does not grow the Gram matrix: each gets a log-odds offset from
    :func:`estimate_campaign_effects`. If the labels hold a single class, the smoothed base rate is predicted instead.
    """
    n_cases, n_converted = training.agg(
        count("*"), count_if(col("converted") == 1)
    ).first()
    if n_converted in (0, n_cases):
        return lambda df, name: df.withColumn(
            name, _clip_probability(lit((n_converted + 1) / (n_cases + 2)))
        )

    features = _build_features()
    numeric_cols = [name for name in features if name != "categories"]
    encoder = Pipeline(
        stages=[
            CountVectorizer(inputCol="categories", outputCol="indicators"),
            VectorAssembler(
                inputCols=[*numeric_cols, "indicators"], outputCol="features"
            ),
        ]
    ).fit(training.withColumns(features))
    regression = GeneralizedLinearRegression(
        family="binomial",
        labelCol="converted",
        linkPredictionCol="log_odds",
        regParam=PRIOR_PRECISION / (n_converted * (1 - n_converted / n_cases)),
    )
    encoded = encoder.transform(training.withColumns(features)).select(
        "mne", "treated", "features", "converted"
    )
    with cached(encoded):
        model = regression.fit(encoded)
        effects = broadcast_if_small(
            estimate_campaign_effects(model.transform(encoded))
        )

    def predict(df: DataFrame, name: str) -> DataFrame:
        predictions = model.transform(
            encoder.transform(
                skew_aware_join(df, effects, ["mne"]).withColumns(features)
            )
        )
        effect = when(col("treated"), col("treated_effect")).otherwise(
            col("control_effect")
        )
        log_odds = col("log_odds") + coalesce(effect, lit(0.0))
        return predictions.select(
            *df.columns, _clip_probability(1 / (1 + exp(-log_odds))).alias(name)
        )

    return predict


def estimate_campaign_effects(predictions: DataFrame) -> DataFrame:
    """Estimate each campaign's log-odds offsets from ``prediction``, for its treated and control cases.

    A campaign-level offset is estimated first, then a per-group offset from the residual. Both steps add pseudo-counts
    to each outcome, so small campaigns shrink toward the prediction and large ones follow their observed rate.
    """
    cases = col("cases")
    observed = col("observed")
    prior = 2 * PRIOR_PRECISION

    def log_odds_ratio(n: Column, actual: Column, expected: Column) -> Column:
        return log((actual + prior) / (expected + prior)) - log(
            (n - actual + prior) / (n - expected + prior)
        )

    group_stats = predictions.groupBy("mne", "treated").agg(
        count("*").alias("cases"),
        F.sum("converted").alias("observed"),
        F.sum("prediction").alias("expected"),
    )
    totals = (
        F.sum(name).over(Window.partitionBy("mne"))
        for name in ("cases", "observed", "expected")
    )
    scaled = col("expected") * exp("shared")
    offset = col("shared") + log_odds_ratio(
        cases, observed, cases * scaled / (scaled + cases - col("expected"))
    )
    return (
        group_stats.withColumn("shared", log_odds_ratio(*totals))
        .groupBy("mne")
        .agg(
            coalesce(F.max(when(col("treated"), offset)), F.max("shared")).alias(
                "treated_effect"
            ),
            coalesce(F.max(when(~col("treated"), offset)), F.max("shared")).alias(
                "control_effect"
            ),
        )
    )


def score_propensity(cases: DataFrame, cutoff_date: date) -> DataFrame:
    """Return the cases that start on or after ``cutoff_date``, with their predicted conversion ``probability``."""
    predict = fit_conversion_model(cases.filter(col("start") < cutoff_date))
    return predict(cases.filter(col("start") >= cutoff_date), "probability")


def score_uplift(cases: DataFrame, cutoff_date: date) -> DataFrame:
    """Score cases starting on or after the cutoff with ``p_treated``, ``p_control`` and their difference ``uplift``."""
    predict = fit_conversion_model(cases.filter(col("start") < cutoff_date))
    scored = cases.filter(col("start") >= cutoff_date).withColumn(
        "was_treated", col("treated")
    )
    for name, treated in (("p_treated", True), ("p_control", False)):
        scored = predict(scored.withColumn("treated", lit(treated)), name)
    output_cols = {
        "treated": col("was_treated"),
        "uplift": col("p_treated") - col("p_control"),
    }
    return scored.withColumns(output_cols).drop("was_treated")


def propensity_quality(scored: DataFrame, training: DataFrame) -> DataFrame:
    """Compute log loss and AUC on the scored cases for the model, the training base rate and the targeting score.

    Cases are pre-aggregated by predicted value. Predictions have six decimals, which bounds the number of rows to rank.
    """
    predictors = {
        "model": "probability",
        "training_share": "share",
        "targeting_score": "score",
    }
    exploded_predictors = explode_variants(
        {"predictor": name, "predicted": col(column).cast("double")}
        for name, column in predictors.items()
    )
    n_pos, n_neg = col("hits"), col("misses")
    prob = _clip_probability(coalesce("predicted", "share"))
    rank_window = Window.partitionBy("predictor").orderBy(asc_nulls_first("predicted"))
    return (
        scored.withColumn("share", training.agg(avg("converted")).scalar())
        .select("*", exploded_predictors)
        .groupBy("predictor", "predicted", "share")
        .agg(
            F.sum("converted").alias("hits"),
            F.sum(1 - col("converted")).alias("misses"),
        )
        .withColumn("outranked", F.sum(n_neg).over(rank_window) - n_neg / 2)
        .groupBy("predictor")
        .agg(
            F.sum(n_pos + n_neg).alias("cases"),
            (
                -F.sum(n_pos * log(prob) + n_neg * log1p(-prob)) / F.sum(n_pos + n_neg)
            ).alias("log_loss"),
            try_divide(
                F.sum(n_pos * col("outranked")),
                F.sum(n_pos).cast("double") * F.sum(n_neg),
            ).alias("auc"),
        )
    )


def uplift_quality(scored: DataFrame) -> DataFrame:
    """Compare predicted and observed lift for the cases above the median uplift and for the rest."""
    median = scored.agg(percentile_approx("uplift", 0.5)).scalar()
    converted = col("converted")
    treated = is_treated()
    return (
        scored.withColumn(
            "half", when(col("uplift") > median, "upper").otherwise("lower")
        )
        .groupBy("half")
        .agg(
            count("*").alias("cases"),
            avg("uplift").alias("mean_uplift"),
            (avg(when(treated, converted)) - avg(when(~treated, converted))).alias(
                "observed_lift"
            ),
        )
    )


def _build_features() -> dict[str, Column]:
    """Build features centred on typical values and roughly unit-scaled, so that nulls can be imputed with zero."""
    score = col("score").cast("double")
    age = year("start") - col("birth_yr").cast("double")
    age = when(age.between(10, 110), age)
    base_features = {
        "score_odds": when(score.between(0, 1), log((score + 0.01) / (1.01 - score))),
        "window": log(col("window_days") / 45),
        "products": log(col("product_cnt") / 2),
        "age": (age - 45) / 15,
        "age_past_60": greatest(age - 60, lit(0)) / 15,
    }
    treated = col("treated").cast("double")
    features = {"x_treated": treated}
    for name, feature in base_features.items():
        features[f"x_{name}"] = coalesce(feature, lit(0.0))
        features[f"x_treated_{name}"] = treated * features[f"x_{name}"]
    metric = concat(lit("metric "), "metric_name")
    treated_metric = when(col("treated"), concat(lit("treated "), metric))
    return {**features, "categories": array_compact(array(metric, treated_metric))}


def _clip_probability(probability: Column) -> Column:
    """Clip a probability away from 0 and 1, and round off floating-point noise caused by task completion order."""
    epsilon = 10.0**-DECIMALS
    return F.round(
        least(greatest(probability, lit(epsilon)), lit(1 - epsilon)), DECIMALS
    )
