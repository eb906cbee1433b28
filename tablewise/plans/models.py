"""Bike-buyer classifier and monthly-spend regression.

Training rows come from the customer analysis table (both label joins,
repeats kept).  Category levels and numeric moments are fitted once on
labelled rows and reused unchanged for scoring prospects; a prospect with a
missing feature, a non-positive income or an unseen level gets NULL
scores instead of a silently shifted vector.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewise.functions import customers as cf
from tablewise.operators import evaluation as ev
from tablewise.operators import features as fe
from tablewise.operators import models as mo
from tablewise.operators.ordering import running_totals
from tablewise.operators.selection import cross_validate
from tablewise.plans.customers import PROFILE_SQL, basic_reasons, load_profile, sorted_reasons, with_derived
from tablewise.session import new_output_dir
from tablewise.sources.tables import read_table

BUYER_CATEGORICAL = ["age_band", "country_region_name", "education", "occupation", "gender", "marital_status"]
SPEND_CATEGORICAL = ["country_region_name", "education", "occupation", "gender", "marital_status", "age_band"]
NUMERIC_FEATURES = ["number_cars_owned", "number_children_at_home", "total_children", "yearly_income",
                    "log_income"]
BUYER_SEED, BUYER_TEST_SHARE = 9988, 0.3
SPEND_SEED, SPEND_TEST_SHARE = 9988, 0.3
# Class weights of the buyer model: equal, so they act as a doubled penalty.
BUYER_CLASS_WEIGHTS = {0: 0.5, 1: 0.5}
DECISION_THRESHOLD = 0.5
BUYER_PENALTIES, BUYER_FOLDS = [0.01, 0.1, 0.5, 1.0, 10.0], 5


def _complete(df: DataFrame, columns: list[str]) -> DataFrame:
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def buyer_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled customers with every buyer-model feature present."""
    profile = load_profile(spark, data_dir).where(F.col("bike_buyer").isNotNull())
    return _complete(profile, BUYER_CATEGORICAL + NUMERIC_FEATURES)


def spend_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers with positive spend and every spend-model feature present;
    the label is ln(spend)."""
    profile = load_profile(spark, data_dir).where(F.col("ave_month_spend") > 0)
    return _complete(profile, SPEND_CATEGORICAL + NUMERIC_FEATURES).withColumn(
        "log_spend", F.log("ave_month_spend"))


def prospect_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_derived(read_table(spark, data_dir, "prospects"))


def category_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return fe.category_levels(buyer_training_rows(spark, data_dir), BUYER_CATEGORICAL)


def one_hot_features(spark: SparkSession, data_dir: str) -> DataFrame:
    train = buyer_training_rows(spark, data_dir)
    spec = fe.fit_spec(train, BUYER_CATEGORICAL, NUMERIC_FEATURES, standardize=False)
    return train.select("customer_id", spec.array().alias("features"), "bike_buyer")


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    train = buyer_training_rows(spark, data_dir)
    split = fe.holdout_split(train, train.columns, BUYER_SEED, BUYER_TEST_SHARE)
    return split.select("customer_id", "bike_buyer", "is_test")


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    train = buyer_training_rows(spark, data_dir)
    means, stds = fe.fit_standardizer(train, NUMERIC_FEATURES)
    names = ["z_cars", "z_children_at_home", "z_total_children", "z_income", "z_log_income"]
    return train.select("customer_id", *[((F.col(c) - means[c]) / stds[c]).alias(n)
                                         for c, n in zip(NUMERIC_FEATURES, names)])


def _buyer_model(spark: SparkSession, data_dir: str, weights: dict[int, float] | None):
    train = buyer_training_rows(spark, data_dir)
    spec = fe.fit_spec(train, BUYER_CATEGORICAL, NUMERIC_FEATURES)
    model = mo.fit_logistic(train, spec, "bike_buyer", c=1.0, class_weights=weights)
    return spec, model


def buyer_logistic_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    spec, model = _buyer_model(spark, data_dir, None)
    return mo.coefficient_table(spark, spec.names, model.coefficients.toArray().tolist(), model.intercept)


def buyer_weighted_logistic_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    spec, model = _buyer_model(spark, data_dir, BUYER_CLASS_WEIGHTS)
    return mo.coefficient_table(spark, spec.names, model.coefficients.toArray().tolist(), model.intercept)


def scoring_reason(spec: fe.FeatureSpec) -> F.Column:
    return F.when(spec.missing(), F.lit("missing_feature")).when(spec.unseen(), F.lit("unseen_level"))


def feature_vectors_for_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    train = buyer_training_rows(spark, data_dir)
    spec = fe.fit_spec(train, BUYER_CATEGORICAL, NUMERIC_FEATURES)
    prospects = prospect_rows(spark, data_dir).withColumn("reason", scoring_reason(spec))
    return prospects.select("customer_id", F.when(F.col("reason").isNull(), spec.array()).alias("features"),
                            "reason")


def score_buyers(prospects: DataFrame, spec: fe.FeatureSpec, model) -> DataFrame:
    """p1 and the decision for each prospect; NULL when it cannot be scored."""
    staged = prospects.withColumn("_reason", scoring_reason(spec))
    scorable = staged.where(F.col("_reason").isNull()).withColumn("features", spec.vector())
    scored = mo.probability_of_one(model, scorable).select("customer_id", "p1")
    return staged.select("customer_id").join(scored, on="customer_id", how="left")


def buyer_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    spec, model = _buyer_model(spark, data_dir, BUYER_CLASS_WEIGHTS)
    scored = score_buyers(prospect_rows(spark, data_dir), spec, model)
    return scored.select("customer_id", (1 - F.col("p1")).alias("p0"), "p1",
                         (F.col("p1") > DECISION_THRESHOLD).cast("int").alias("predicted"))


def split_prospects(prospects: DataFrame, spec: fe.FeatureSpec) -> tuple[DataFrame, DataFrame]:
    """(clean, quarantined) prospects: the customer-file checks plus
    'unseen_level' for a category value absent from the training levels."""
    staged = prospects.withColumn("_age_band", derived_age_band()).withColumn(
        "reasons", sorted_reasons(*basic_reasons(), unseen_with_band(spec)))
    clean = staged.where(F.size("reasons") == 0).drop("_age_band", "reasons")
    return clean, staged.where(F.size("reasons") > 0).drop("_age_band")


def derived_age_band() -> F.Column:
    birth = cf.parse_mdy_date(F.col("birth_date"))
    return cf.age_band(cf.age_years(birth))


def unseen_with_band(spec: fe.FeatureSpec) -> F.Column:
    """'unseen_level' when a non-NULL category (age band derived from the
    birth date) is not among the training levels."""
    cond = F.lit(False)
    for c in spec.categorical:
        value = F.col("_age_band") if c == "age_band" else F.col(c)
        cond = cond | (value.isNotNull() & ~value.cast("string").isin(*spec.levels[c]))
    return F.when(cond, F.lit("unseen_level"))


def run_prospect_quarantine(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Job: write the clean prospects table and the quarantine table."""
    spec = fe.fit_spec(buyer_training_rows(spark, data_dir), BUYER_CATEGORICAL, NUMERIC_FEATURES,
                       standardize=False)
    clean, quarantined = split_prospects(read_table(spark, data_dir, "prospects"), spec)
    clean.write.mode("overwrite").parquet(f"{output_dir}/clean")
    quarantined.write.mode("overwrite").parquet(f"{output_dir}/quarantine")
    return spark.read.parquet(f"{output_dir}/quarantine").select("customer_id", "reasons")


def prospect_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_prospect_quarantine(spark, data_dir, new_output_dir(spark, "prospect_quarantine"))


# ---------------------------------------------------------------- drift

DRIFT_NUMBERS = ["number_cars_owned", "number_children_at_home", "total_children", "yearly_income"]


def feature_drift(training: DataFrame, scored: DataFrame, categorical: list[str], numbers: list[str]) -> DataFrame:
    """How far the values of each feature in ``scored`` differ from ``training``.

    ``distance`` is 0 for equal distributions and 1 for separate ones: of text
    half the summed difference of shares, of numbers the largest difference
    between the shares of rows up to any value.  ``n_unseen`` counts scored rows
    whose text no training row has or whose number lies outside the training
    range.  Missing values do not count; without values on one side the distance
    is NULL.
    """
    def counted(columns: list[str], kind: str) -> DataFrame:
        """Rows of both sides per feature and value."""
        sides = []
        for df, in_training in ((training, 1), (scored, 0)):
            long_form = df.select(*[F.col(c).cast(kind).alias(c) for c in columns]).unpivot([], columns, "feature", "value")
            sides.append(long_form.where(F.col("value").isNotNull()).groupBy("feature", "value").agg(F.count("*").alias("n"))
                         .select("feature", "value", (F.col("n") * in_training).alias("a"), (F.col("n") * (1 - in_training)).alias("b")))
        return sides[0].unionByName(sides[1]).groupBy("feature", "value").agg(F.sum("a").alias("a"), F.sum("b").alias("b"))

    def summed(values: DataFrame, gap: F.Column, combine, unseen: F.Column, keys: list[str]) -> DataFrame:
        totals = values.groupBy("feature").agg(F.sum("a").alias("n_a"), F.sum("b").alias("n_b"), *keys)
        return values.join(totals, "feature").groupBy("feature", "n_a", "n_b").agg(
            combine(F.abs(gap)).alias("distance"), F.sum(F.when(unseen, F.col("b")).otherwise(0)).alias("n_unseen"))

    text = summed(counted(categorical, "string"), F.try_divide("a", "n_a") - F.try_divide("b", "n_b"),
                  lambda gap: F.sum(gap) / 2, F.col("a") == 0, [])
    # Each value stands behind the running totals up to it.
    ordered = running_totals(counted(numbers, "long"), ["feature"], ["value"], ["a", "b"])
    up_to = F.try_divide(F.col("a_before") + F.col("a"), "n_a") - F.try_divide(F.col("b_before") + F.col("b"), "n_b")
    known = [F.min(F.when(F.col("a") > 0, F.col("value"))).alias("low"), F.max(F.when(F.col("a") > 0, F.col("value"))).alias("high")]
    number = summed(ordered, up_to, F.max, F.coalesce(~F.col("value").between(F.col("low"), F.col("high")), F.lit(True)), known)
    every = training.sparkSession.createDataFrame([(c,) for c in [*categorical, *numbers]], "feature string")
    return every.join(text.unionByName(number), "feature", "left").select(
        "feature", F.coalesce("n_a", F.lit(0)).alias("n_training"), F.coalesce("n_b", F.lit(0)).alias("n_prospects"),
        "distance", F.coalesce("n_unseen", F.lit(0)).alias("n_unseen"))


def prospect_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the prospects differ from the customers the buyer model learns from."""
    return feature_drift(buyer_training_rows(spark, data_dir), prospect_rows(spark, data_dir), BUYER_CATEGORICAL, DRIFT_NUMBERS)


# ---------------------------------------------------------------- spend model

def _spend_model(train: DataFrame, spec_source: DataFrame):
    spec = fe.fit_spec(spec_source, SPEND_CATEGORICAL, NUMERIC_FEATURES)
    model = mo.fit_least_squares(train, spec, "log_spend")
    coefficients = mo.full_coefficients(spec, model)
    return spec, coefficients, float(model.intercept)


def spend_linear_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    train = spend_training_rows(spark, data_dir)
    spec, coefficients, intercept = _spend_model(train, train)
    return train.select("customer_id", F.col("log_spend").alias("y"),
                        mo.linear_prediction(spec, coefficients, intercept).alias("fitted"))


def spend_model_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    train = spend_training_rows(spark, data_dir)
    spec, coefficients, intercept = _spend_model(train, train)
    return mo.coefficient_table(spark, spec.names, coefficients, intercept)


def predict_spend(prospects: DataFrame, spec: fe.FeatureSpec, coefficients: list[float],
                  intercept: float) -> DataFrame:
    ok = scoring_reason(spec).isNull()
    log_spend = F.when(ok, mo.linear_prediction(spec, coefficients, intercept))
    return prospects.select("customer_id", log_spend.alias("predicted_log_spend")).withColumn(
        "predicted_spend", cf.round_half_even(F.exp("predicted_log_spend")))


def spend_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    train = spend_training_rows(spark, data_dir)
    spec, coefficients, intercept = _spend_model(train, train)
    return predict_spend(prospect_rows(spark, data_dir), spec, coefficients, intercept)


# ---------------------------------------------------------------- full pipelines

def run_buyer_classifier(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Job: fit encoders and scaler once on labelled rows, hold out a seeded
    30% for evaluation, fit the weighted logistic model on the rest, write
    the holdout confusion matrix, report, ROC curve and threshold sweep, save
    the model, and write and return prospect scores."""
    rows = buyer_training_rows(spark, data_dir)
    rows.write.mode("overwrite").parquet(f"{output_dir}/training_rows")
    rows = spark.read.parquet(f"{output_dir}/training_rows")
    spec = fe.fit_spec(rows, BUYER_CATEGORICAL, NUMERIC_FEATURES)
    split = fe.holdout_split(rows, rows.columns, BUYER_SEED, BUYER_TEST_SHARE)
    split.write.mode("overwrite").parquet(f"{output_dir}/split")
    split = spark.read.parquet(f"{output_dir}/split")
    model = mo.fit_logistic(split.where(~F.col("is_test")), spec, "bike_buyer", c=1.0,
                            class_weights=BUYER_CLASS_WEIGHTS)
    fe.save_spec(spark, spec, f"{output_dir}/model/spec")
    model.write().overwrite().save(f"{output_dir}/model/logistic")

    test = split.where(F.col("is_test")).withColumn("features", spec.vector())
    scored = mo.probability_of_one(model, test).select("bike_buyer", "p1")
    scored.write.mode("overwrite").parquet(f"{output_dir}/holdout_scores")
    scored = spark.read.parquet(f"{output_dir}/holdout_scores")
    reports = {
        "confusion_matrix": ev.confusion_matrix(scored, "bike_buyer", "p1", DECISION_THRESHOLD),
        "classification_report": ev.classification_report(scored, "bike_buyer", "p1", DECISION_THRESHOLD),
        "roc_curve": ev.roc_curve(scored, "bike_buyer", "p1"),
        "roc_auc": ev.roc_auc(scored, "bike_buyer", "p1"),
        "threshold_sweep": ev.threshold_sweep(scored, "bike_buyer", "p1"),
    }
    for name, df in reports.items():
        df.write.mode("overwrite").parquet(f"{output_dir}/evaluation/{name}")

    scores = score_buyers(prospect_rows(spark, data_dir), spec, model).select(
        "customer_id", F.col("p1").alias("p_buyer"),
        (F.col("p1") > DECISION_THRESHOLD).cast("int").alias("predicted_buyer"))
    scores.write.mode("overwrite").parquet(f"{output_dir}/prospect_scores")
    return spark.read.parquet(f"{output_dir}/prospect_scores")


def buyer_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_buyer_classifier(spark, data_dir, new_output_dir(spark, "buyer_classifier"))


def run_buyer_model_selection(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Job: compare penalties of the buyer model by cross-validation, write the
    held-out probabilities with their folds, fit the best penalty on all
    labelled customers and save that model.

    Returns one row per penalty.  The saved model has the layout that
    ``score_buyers_with_saved_model`` reads.
    """
    buyer_training_rows(spark, data_dir).write.mode("overwrite").parquet(f"{output_dir}/training_rows")
    rows = spark.read.parquet(f"{output_dir}/training_rows")
    plain = fe.fit_spec(rows, BUYER_CATEGORICAL, NUMERIC_FEATURES, standardize=False)
    cross_validate(rows, plain.array(), plain.width - len(NUMERIC_FEATURES), plain.width, "bike_buyer", "customer_id",
                   BUYER_PENALTIES, BUYER_FOLDS, BUYER_SEED, f"{output_dir}/validation") \
        .write.mode("overwrite").parquet(f"{output_dir}/penalties")
    scores = spark.read.parquet(f"{output_dir}/penalties")
    best = scores.where("chosen").first()
    if best is not None:
        spec = fe.fit_spec(rows, BUYER_CATEGORICAL, NUMERIC_FEATURES)
        model = mo.fit_logistic(rows, spec, "bike_buyer", c=best.penalty_c, tol=1e-9)
        fe.save_spec(spark, spec, f"{output_dir}/model/spec")
        model.write().overwrite().save(f"{output_dir}/model/logistic")
    return scores


def buyer_model_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_buyer_model_selection(spark, data_dir, new_output_dir(spark, "buyer_model_selection"))


def run_spend_regression(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Job: fit levels and scaler once on spend training rows, hold out a
    seeded 30%, fit least squares on the rest, write holdout metrics,
    residual histogram and Q-Q table, save the model, and write and return
    prospect predictions."""
    rows = spend_training_rows(spark, data_dir)
    rows.write.mode("overwrite").parquet(f"{output_dir}/training_rows")
    rows = spark.read.parquet(f"{output_dir}/training_rows")
    split = fe.holdout_split(rows, rows.columns, SPEND_SEED, SPEND_TEST_SHARE)
    split.write.mode("overwrite").parquet(f"{output_dir}/split")
    split = spark.read.parquet(f"{output_dir}/split")
    spec, coefficients, intercept = _spend_model(split.where(~F.col("is_test")), rows)
    fe.save_spec(spark, spec, f"{output_dir}/model/spec")
    mo.coefficient_table(spark, spec.names, coefficients, intercept).write.mode("overwrite") \
        .parquet(f"{output_dir}/model/coefficients")

    test = split.where(F.col("is_test")).select(
        F.col("log_spend").alias("actual"),
        mo.linear_prediction(spec, coefficients, intercept).alias("predicted"))
    test = test.withColumn("residual", F.col("actual") - F.col("predicted"))
    n_parameters = 1 + len(NUMERIC_FEATURES) + sum(len(v) - 1 for v in spec.levels.values())
    reports = {
        "regression_metrics": ev.regression_metrics(test, "actual", "predicted", n_parameters),
        "residual_histogram": ev.residual_histogram(test, "residual"),
        "residual_qq": ev.residual_qq(test, "residual"),
    }
    for name, df in reports.items():
        df.write.mode("overwrite").parquet(f"{output_dir}/evaluation/{name}")

    predictions = predict_spend(prospect_rows(spark, data_dir), spec, coefficients, intercept)
    predictions.write.mode("overwrite").parquet(f"{output_dir}/prospect_predictions")
    return spark.read.parquet(f"{output_dir}/prospect_predictions")


def spend_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_spend_regression(spark, data_dir, new_output_dir(spark, "spend_regression"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

BUYER_TRAINING_ROWS_SQL = PROFILE_SQL + """
, training AS (
  SELECT *, CASE WHEN yearly_income > 0 THEN ln(yearly_income) END AS log_income FROM profile
)
, buyer_rows AS (
  SELECT * FROM training
  WHERE bike_buyer IS NOT NULL AND age_band IS NOT NULL AND country_region_name IS NOT NULL
    AND education IS NOT NULL AND occupation IS NOT NULL AND gender IS NOT NULL AND marital_status IS NOT NULL
    AND number_cars_owned IS NOT NULL AND number_children_at_home IS NOT NULL AND total_children IS NOT NULL
    AND log_income IS NOT NULL
)
"""

CATEGORY_INDEX_SQL = BUYER_TRAINING_ROWS_SQL + """
SELECT column_name, level, (ROW_NUMBER() OVER (PARTITION BY column_name ORDER BY level) - 1)::INTEGER
         AS level_index, n_rows
FROM (
  SELECT column_name, level, COUNT(*)::BIGINT AS n_rows FROM (
    SELECT 'age_band' AS column_name, age_band AS level FROM buyer_rows
    UNION ALL SELECT 'country_region_name', country_region_name FROM buyer_rows
    UNION ALL SELECT 'education', education FROM buyer_rows
    UNION ALL SELECT 'occupation', occupation FROM buyer_rows
    UNION ALL SELECT 'gender', gender FROM buyer_rows
    UNION ALL SELECT 'marital_status', marital_status FROM buyer_rows
  ) GROUP BY column_name, level
)
"""

STANDARDIZE_FEATURES_SQL = BUYER_TRAINING_ROWS_SQL + """
, moments AS (
  SELECT AVG(number_cars_owned) AS m1, COALESCE(NULLIF(STDDEV_POP(number_cars_owned), 0), 1) AS s1,
         AVG(number_children_at_home) AS m2, COALESCE(NULLIF(STDDEV_POP(number_children_at_home), 0), 1) AS s2,
         AVG(total_children) AS m3, COALESCE(NULLIF(STDDEV_POP(total_children), 0), 1) AS s3,
         AVG(yearly_income) AS m4, COALESCE(NULLIF(STDDEV_POP(yearly_income), 0), 1) AS s4,
         AVG(log_income) AS m5, COALESCE(NULLIF(STDDEV_POP(log_income), 0), 1) AS s5
  FROM buyer_rows
)
SELECT customer_id, (number_cars_owned - m1) / s1 AS z_cars, (number_children_at_home - m2) / s2 AS z_children_at_home,
       (total_children - m3) / s3 AS z_total_children, (yearly_income - m4) / s4 AS z_income,
       (log_income - m5) / s5 AS z_log_income
FROM buyer_rows, moments
"""

PROSPECT_QUARANTINE_SQL = BUYER_TRAINING_ROWS_SQL + """
, p_dated AS (
  SELECT p.*, CASE WHEN regexp_full_match(p.birth_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                   THEN try_strptime(p.birth_date, '%m/%d/%Y')::DATE END AS pbd
  FROM prospects p
), p_aged AS (
  SELECT *, CASE WHEN pbd <= DATE '1998-01-01' THEN
              (1998 - year(pbd)) - CASE WHEN pbd + to_years(1998 - year(pbd)) > DATE '1998-01-01' THEN 1 ELSE 0 END
            END AS page FROM p_dated
), p_banded AS (
  SELECT *, CASE WHEN page < 25 THEN '<25' WHEN page <= 45 THEN '25-45' WHEN page <= 55 THEN 'other'
                 WHEN page > 55 THEN '>55' END AS pband FROM p_aged
)
SELECT customer_id, reasons FROM (
  SELECT customer_id, list_sort(list_filter([
      CASE WHEN pbd IS NULL OR pbd > DATE '1998-01-01' THEN 'bad_birth_date' END,
      CASE WHEN yearly_income IS NULL OR yearly_income <= 0 THEN 'bad_income' END,
      CASE WHEN gender IS NULL OR number_cars_owned IS NULL OR number_children_at_home IS NULL
                OR total_children IS NULL THEN 'missing_feature' END,
      CASE WHEN (country_region_name IS NOT NULL AND country_region_name NOT IN (SELECT country_region_name FROM buyer_rows))
             OR (education IS NOT NULL AND education NOT IN (SELECT education FROM buyer_rows))
             OR (occupation IS NOT NULL AND occupation NOT IN (SELECT occupation FROM buyer_rows))
             OR (gender IS NOT NULL AND gender NOT IN (SELECT gender FROM buyer_rows))
             OR (marital_status IS NOT NULL AND marital_status NOT IN (SELECT marital_status FROM buyer_rows))
             OR (pband IS NOT NULL AND pband NOT IN (SELECT age_band FROM buyer_rows))
           THEN 'unseen_level' END], lambda x: x IS NOT NULL)) AS reasons
  FROM p_banded
) WHERE len(reasons) > 0
"""

PROSPECT_DRIFT_SQL = BUYER_TRAINING_ROWS_SQL + """
, p_dated AS (
  SELECT p.*, CASE WHEN regexp_full_match(p.birth_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                   THEN try_strptime(p.birth_date, '%m/%d/%Y')::DATE END AS pbd
  FROM prospects p
), p_aged AS (
  SELECT *, CASE WHEN pbd <= DATE '1998-01-01' THEN
              (1998 - year(pbd)) - CASE WHEN pbd + to_years(1998 - year(pbd)) > DATE '1998-01-01' THEN 1 ELSE 0 END
            END AS page FROM p_dated
), p_banded AS (
  SELECT *, CASE WHEN page < 25 THEN '<25' WHEN page <= 45 THEN '25-45' WHEN page <= 55 THEN 'other'
                 WHEN page > 55 THEN '>55' END AS age_band FROM p_aged
), texts AS (
""" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS feature, {c} AS v, {side} AS t FROM {table} WHERE {c} IS NOT NULL"
    for c in BUYER_CATEGORICAL for table, side in (("buyer_rows", 1), ("p_banded", 0))) + """
), numbers AS (
""" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS feature, {c}::BIGINT AS v, {side} AS t FROM {table} WHERE {c} IS NOT NULL"
    for c in DRIFT_NUMBERS for table, side in (("buyer_rows", 1), ("p_banded", 0))) + """
), text_shares AS (
  SELECT feature, v, SUM(t) AS a, SUM(1 - t) AS b, SUM(SUM(t)) OVER f AS n_a, SUM(SUM(1 - t)) OVER f AS n_b
  FROM texts GROUP BY feature, v WINDOW f AS (PARTITION BY feature)
), number_shares AS (
  SELECT feature, v, SUM(1 - t) AS b, SUM(SUM(t)) OVER up AS a_up, SUM(SUM(1 - t)) OVER up AS b_up,
         SUM(SUM(t)) OVER f AS n_a, SUM(SUM(1 - t)) OVER f AS n_b,
         MIN(MIN(v) FILTER (WHERE t = 1)) OVER f AS lo, MAX(MAX(v) FILTER (WHERE t = 1)) OVER f AS hi
  FROM numbers GROUP BY feature, v
  WINDOW f AS (PARTITION BY feature), up AS (PARTITION BY feature ORDER BY v)
)
SELECT feature, MAX(n_a)::BIGINT AS n_training, MAX(n_b)::BIGINT AS n_prospects,
       SUM(ABS(a / n_a - b / n_b)) / 2 AS distance, COALESCE(SUM(b) FILTER (WHERE a = 0), 0)::BIGINT AS n_unseen
FROM text_shares GROUP BY feature
UNION ALL
SELECT feature, MAX(n_a)::BIGINT, MAX(n_b)::BIGINT, MAX(ABS(a_up / n_a - b_up / n_b)),
       COALESCE(SUM(b) FILTER (WHERE v NOT BETWEEN lo AND hi), 0)::BIGINT
FROM number_shares GROUP BY feature
"""


# ---------------------------------------------------------------- reuse of saved models

def score_buyers_with_saved_model(spark: SparkSession, model_dir: str, prospects: DataFrame) -> DataFrame:
    """Score customer rows with a buyer model saved by ``run_buyer_classifier``
    (its ``model`` folder): the stored levels and moments encode the rows,
    the stored logistic model scores them."""
    spec = fe.load_spec(spark, f"{model_dir}/spec")
    model = LogisticRegressionModel.load(f"{model_dir}/logistic")
    return score_buyers(with_derived(prospects), spec, model).select(
        "customer_id", F.col("p1").alias("p_buyer"),
        (F.col("p1") > DECISION_THRESHOLD).cast("int").alias("predicted_buyer"))


def predict_spend_with_saved_model(spark: SparkSession, model_dir: str, prospects: DataFrame) -> DataFrame:
    """Predict spend for customer rows with a model saved by
    ``run_spend_regression`` (its ``model`` folder)."""
    spec = fe.load_spec(spark, f"{model_dir}/spec")
    table = {r.feature: r.coefficient for r in spark.read.parquet(f"{model_dir}/coefficients").collect()}
    coefficients = [table[name] for name in spec.names]
    return predict_spend(with_derived(prospects), spec, coefficients, table["intercept"])
