"""Impute missing posting fields and predict early removal.

Each model is trained on jobs first seen up to a cutoff date and scores all jobs, so later jobs form
a held-out test set. Features come from each job's first-seen row. All words and categorical values
are used, hashed into at most `max_features` features.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IndexToString
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from boardwatch.days import date_literal
from boardwatch.plans.board import Board
from boardwatch.plans.dashboard.measures import VALID_SALARY
from boardwatch.plans.models.training import (
    MAX_WIDTH,
    fit,
    tokenize_job,
    fit_feature_space,
    store,
)
from boardwatch.sources.workspace import new_folder, save

TEST_FROM = date(2024, 2, 15)
TEXT_COLUMNS = ("title", "description")
CATEGORICAL_COLUMNS = ("company", "location", "seniority", "job_type")

# L2 regularization strengths, expressed as an equivalent number of training examples.
SALARY_PRIOR = 3.0
SENIORITY_PRIOR = 1.0
REMOVAL_PRIOR = 10.0
# Log predictions are clipped to this magnitude so that exp() returns a finite, positive double.
_MAX_LOG_VALUE = 700.0
# A job counts as removed if it has no snapshot in this inclusive range of days after `first_date`.
REMOVAL_WINDOW_DAYS = (8, 14)


def estimate_missing_salaries(
    spark: SparkSession,
    data_dir: str,
    test_from: date = TEST_FROM,
    output: str | None = None,
    max_features: int = MAX_WIDTH,
) -> DataFrame:
    """Estimate every job's yearly salary from the postings that state one.

    Role, seniority, location and job type affect pay multiplicatively, so a ridge regression is fit
    on log salary. Any positive salary is a valid label; Huber loss limits the effect of outliers.
    """
    board = Board(spark, data_dir)
    jobs = save(
        board.jobs_as_first_seen("salary", *CATEGORICAL_COLUMNS, *TEXT_COLUMNS, "tags")
        .join(board.table("places"), "location", "left")
        .select(
            "job_key",
            _train_test_split_column(test_from),
            F.expr(f"{VALID_SALARY} AS salary"),
            tokenize_job((*CATEGORICAL_COLUMNS, "country"), TEXT_COLUMNS, "tags"),
        )
    )
    train_df = jobs.where("split = 'train' AND salary > 0").withColumn(
        "label", F.log("salary")
    )
    feature_space = fit_feature_space(train_df, max_features)
    if not feature_space.examples:
        return jobs.drop("tokens").withColumn("estimate", F.lit(None).cast("double"))
    ridge = LinearRegression(
        loss="huber",
        solver="l-bfgs",
        regParam=SALARY_PRIOR / feature_space.examples,
        standardization=False,
    )
    model = store(
        fit(train_df, feature_space, ridge), output or new_folder(spark, "salary-model")
    )
    log_bound = F.lit(_MAX_LOG_VALUE)
    estimate = F.exp(F.least(F.greatest("prediction", -log_bound), log_bound))
    return model.transform(jobs).select(
        "job_key", "split", "salary", estimate.alias("estimate")
    )


def infer_seniority(
    spark: SparkSession,
    data_dir: str,
    test_from: date = TEST_FROM,
    output: str | None = None,
    max_features: int = MAX_WIDTH,
) -> DataFrame:
    """Predict every job's seniority from the words in its title and description."""
    first_seen = Board(spark, data_dir).jobs_as_first_seen("seniority", *TEXT_COLUMNS)
    jobs = save(
        first_seen.select(
            "job_key",
            _train_test_split_column(test_from),
            "seniority",
            tokenize_job(texts=TEXT_COLUMNS),
        )
    )
    labelled = jobs.where("split = 'train' AND seniority IS NOT NULL")
    levels = sorted(
        row.seniority for row in labelled.select("seniority").distinct().collect()
    )
    base_cols = ["job_key", "split", "seniority"]
    if not levels:
        return jobs.selectExpr(
            *base_cols, "string(NULL) AS predicted", "double(NULL) AS confidence"
        )
    label = F.array_position(F.lit(levels), F.col("seniority")) - 1
    train_df = labelled.withColumn("label", label)
    feature_space = fit_feature_space(train_df, max_features)
    classifier = _build_classifier(
        "multinomial", SENIORITY_PRIOR / feature_space.examples
    )
    label_decoder = IndexToString(
        inputCol="prediction", outputCol="predicted", labels=levels
    )
    model = fit(train_df, feature_space, classifier, label_decoder)
    scored = store(model, output or new_folder(spark, "seniority-model")).transform(
        jobs
    )
    confidence = F.array_max(vector_to_array("probability"))
    return scored.select(*base_cols, "predicted", confidence.alias("confidence"))


def predict_quick_removal(
    spark: SparkSession,
    data_dir: str,
    train_until: date = date(2024, 1, 21),
    test_from: date = date(2024, 2, 5),
    test_until: date = date(2024, 2, 14),
    output: str | None = None,
    max_features: int = MAX_WIDTH,
) -> DataFrame:
    """Return each new job's `risk` of removal within about a week, along with the actual outcome.

    The gap before the test period prevents leakage: every training label is known by then.
    """
    board = Board(spark, data_dir)
    earliest, latest = map(
        date_literal, (board.snapshot_days.first, board.snapshot_days.last)
    )
    first_date = F.col("first_date")
    split = (
        F.when(first_date <= train_until, "train")
        .when(first_date.between(test_from, test_until), "test")
        .otherwise("other")
    )
    seen_in_window = F.exists(
        "dates", lambda day: F.datediff(day, first_date).between(*REMOVAL_WINDOW_DAYS)
    )
    is_removed = F.when(
        F.date_add(first_date, REMOVAL_WINDOW_DAYS[1]) <= latest, ~seen_in_window
    )
    jobs = save(
        # The collected set is bounded by the number of calendar days, however many rows a job has.
        board.jobs_as_first_seen(
            *CATEGORICAL_COLUMNS, "title", dates=F.collect_set("snapshot_date")
        )
        .where(first_date > earliest)
        .select(
            "job_key",
            split.alias("split"),
            is_removed.alias("gone"),
            tokenize_job(CATEGORICAL_COLUMNS, ("title",)),
        )
    )
    train_df = jobs.where("split = 'train' AND gone IS NOT NULL").selectExpr(
        "*", "int(gone) label"
    )
    feature_space = fit_feature_space(train_df, max_features)
    if not feature_space.examples:
        return jobs.drop("tokens").withColumn("risk", F.lit(None).cast("double"))
    model = fit(
        train_df,
        feature_space,
        _build_classifier("binomial", REMOVAL_PRIOR / feature_space.examples),
    )
    scored = store(model, output or new_folder(spark, "removal-model")).transform(jobs)
    risk = vector_to_array("probability")[1]
    return scored.select("job_key", "split", "gone", risk.alias("risk"))


def _train_test_split_column(test_from: date) -> Column:
    return (
        F.when(F.col("first_date") < test_from, "train")
        .otherwise("test")
        .alias("split")
    )


def _build_classifier(family: str, reg_param: float) -> LogisticRegression:
    return LogisticRegression(
        family=family, regParam=reg_param, standardization=False, maxIter=40, tol=1e-4
    )
