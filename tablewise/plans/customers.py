"""Customer analytics: the analysis table and the summaries built on it.

The customer file (``shoppers``) is left-joined to its two label files.
Keys are never deduplicated: a customer with k spend rows and m buyer rows
yields k x m rows, because that is what a plain left join of the exported
files gives and every downstream summary is defined over those rows.

Every public function taking ``(spark, data_dir)`` is a complete job over the
tables in ``data_dir`` and returns its result as a DataFrame.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from datetime import date
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewise.functions import customers as cf
from tablewise.functions.mapping import map_values
from tablewise.operators import summaries
from tablewise.operators.ordering import attach_one_row
from tablewise.operators.quantiles import approx_quantiles, exact_quantiles
from tablewise.session import new_output_dir
from tablewise.shipping import ship_package
from tablewise.sources.files import read_csv_with_markers
from tablewise.sources.tables import (BIKE_BUYER_SCHEMA, CREDIT_SCHEMA, CUSTOMER_FILE_SCHEMA, MONTH_SPEND_SCHEMA,
                                      read_table, table_path)

NUMERIC_CUSTOMER_COLUMNS = ["customer_id", "home_owner_flag", "number_cars_owned",
                            "number_children_at_home", "total_children", "yearly_income"]

PROFILE_COLUMNS = ["customer_id", "gender", "marital_status", "country_region_name", "education",
                   "occupation", "home_owner_flag", "number_cars_owned", "number_children_at_home",
                   "total_children", "yearly_income", "birth_date", "age", "age_band", "cars_band",
                   "kids_band", "log_income", "ave_month_spend", "bike_buyer"]


def left_join_on_key(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Left join keeping one key column; NULL keys match each other and
    repeated keys multiply rows.  The planner (with AQE) picks broadcast or
    sort-merge from measured sizes and splits skewed key partitions."""
    r = right.withColumnRenamed(key, "_rkey")
    joined = left.join(r, left[key].eqNullSafe(r["_rkey"]), "left")
    return joined.drop("_rkey")


def with_derived(df: DataFrame, as_of: str = cf.AGE_AS_OF) -> DataFrame:
    """Add the parsed birth date, age, age band, car and children bands and
    log income to customer rows, keeping the original text column as
    ``birth_date_text``."""
    staged = df.withColumnRenamed("birth_date", "birth_date_text")
    staged = staged.withColumn("birth_date", cf.parse_mdy_date(F.col("birth_date_text")))
    age = cf.age_years(F.col("birth_date"), as_of)
    return (staged.withColumn("age", age)
            .withColumn("age_band", cf.age_band(F.col("age")))
            .withColumn("cars_band", cf.cars_band(F.col("number_cars_owned")))
            .withColumn("kids_band", cf.kids_band(F.col("number_children_at_home")))
            .withColumn("log_income", cf.positive_log(F.col("yearly_income"))))


def customer_profile(shoppers: DataFrame, spend: DataFrame | None, buyers: DataFrame | None,
                     as_of: str = cf.AGE_AS_OF) -> DataFrame:
    """The analysis table: shoppers left-joined to spend, then to buyer
    labels, with derived age, bands and log income."""
    joined = shoppers
    if spend is not None:
        joined = left_join_on_key(joined, spend.select("customer_id", "ave_month_spend"), "customer_id")
    else:
        joined = joined.withColumn("ave_month_spend", F.lit(None).cast("double"))
    if buyers is not None:
        joined = left_join_on_key(joined, buyers.select("customer_id", "bike_buyer"), "customer_id")
    else:
        joined = joined.withColumn("bike_buyer", F.lit(None).cast("int"))
    return with_derived(joined, as_of).select(*PROFILE_COLUMNS)


def load_profile(spark: SparkSession, data_dir: str, with_spend: bool = True,
                 with_buyers: bool = True) -> DataFrame:
    shoppers = read_table(spark, data_dir, "shoppers")
    spend = read_table(spark, data_dir, "month_spend") if with_spend else None
    buyers = read_table(spark, data_dir, "bike_buyer") if with_buyers else None
    return customer_profile(shoppers, spend, buyers)


def build_customer_profile(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Job: read the three customer files with declared schemas, build the
    analysis table and write it as Parquet to ``output_dir``."""
    load_profile(spark, input_dir).write.mode("overwrite").parquet(output_dir)
    return spark.read.parquet(output_dir)


def customer_profile_build(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_customer_profile(spark, data_dir, new_output_dir(spark, "customer_profile"))


def build_profile_from_exports(spark: SparkSession, shoppers_csv: str, spend_csv: str, buyers_csv: str,
                               output_dir: str) -> DataFrame:
    """Job: build the analysis table from the three exported CSV files and
    write it as Parquet to ``output_dir``.

    Columns are found by their header names; empty fields, 'NA' and 'NULL' are
    missing values.
    """
    profile = customer_profile(read_csv_with_markers(spark, shoppers_csv, CUSTOMER_FILE_SCHEMA),
                               read_csv_with_markers(spark, spend_csv, MONTH_SPEND_SCHEMA),
                               read_csv_with_markers(spark, buyers_csv, BIKE_BUYER_SCHEMA))
    profile.write.mode("overwrite").parquet(output_dir)
    return spark.read.parquet(output_dir)


SEGMENT_SPEND_SQL = """
WITH joined AS (
  SELECT s.gender, s.birth_date, m.ave_month_spend
  FROM shoppers s LEFT JOIN month_spend m ON s.customer_id = m.customer_id
), dated AS (
  SELECT gender, ave_month_spend,
         CASE WHEN regexp_full_match(birth_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
              THEN try_strptime(birth_date, '%m/%d/%Y')::DATE END AS bd
  FROM joined
), aged AS (
  SELECT gender, ave_month_spend,
         CASE WHEN bd <= DATE '1998-01-01' THEN
           (1998 - year(bd)) - CASE WHEN bd + to_years(1998 - year(bd)) > DATE '1998-01-01' THEN 1 ELSE 0 END
         END AS age
  FROM dated
), banded AS (
  SELECT gender, ave_month_spend,
         CASE WHEN age < 25 THEN '<25' WHEN age <= 45 THEN '25-45' WHEN age <= 55 THEN 'other'
              WHEN age > 55 THEN '>55' END AS age_band
  FROM aged
)
SELECT age_band, gender, COUNT(*)::BIGINT AS n_rows, AVG(ave_month_spend) AS mean_spend
FROM banded
WHERE age_band IS NOT NULL AND gender IS NOT NULL AND ave_month_spend IS NOT NULL
GROUP BY age_band, gender
"""


def segment_spend_from(profile: DataFrame) -> DataFrame:
    kept = profile.where(F.col("age_band").isNotNull() & F.col("gender").isNotNull()
                         & F.col("ave_month_spend").isNotNull())
    return kept.groupBy("age_band", "gender").agg(
        F.count(F.lit(1)).alias("n_rows"), F.avg("ave_month_spend").alias("mean_spend"))


def segment_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean monthly spend per age band and gender (spend joined, no buyer join)."""
    return segment_spend_from(load_profile(spark, data_dir, with_buyers=False))


def spend_by_segment(shoppers: DataFrame, spend: DataFrame, column: str, segment_of: Callable[[Any], str | None]) -> DataFrame:
    """Rows and mean monthly spend per segment, which the caller's own function
    assigns from one value of ``column``.

    The function receives values as they are, None included, and an error in it
    fails the job.  It runs once for each distinct value, in Python workers.
    """
    joined = left_join_on_key(shoppers.select("customer_id", F.col(column).alias("_value")),
                              spend.select("customer_id", "ave_month_spend"), "customer_id")
    values = joined.groupBy("_value").agg(F.count("*").alias("n"), F.count("ave_month_spend").alias("known"),
                                          F.sum("ave_month_spend").alias("total"))
    return values.withColumn("segment", map_values(F.col("_value"), segment_of, T.StringType())).groupBy("segment").agg(
        F.sum("n").alias("n_rows"), F.try_divide(F.sum("total"), F.sum("known")).alias("mean_spend"))


def birth_decade(text: str | None) -> str:
    """'1960s' for month/day/year text from 1960 to 1969, else 'unknown'."""
    parts = re.fullmatch(r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})", text or "")
    try:
        month, day, year = map(int, parts.groups()) if parts else (0, 0, 0)
        return f"{date(year, month, day).year // 10 * 10}s"
    except ValueError:
        return "unknown"


def custom_segment_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean monthly spend per birth decade."""
    ship_package(spark)
    return spend_by_segment(read_table(spark, data_dir, "shoppers"), read_table(spark, data_dir, "month_spend"),
                            "birth_date", birth_decade)


CUSTOM_SEGMENT_SPEND_SQL = """
WITH joined AS (
  SELECT m.ave_month_spend,
         CASE WHEN regexp_full_match(s.birth_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
              THEN try_strptime(s.birth_date, '%m/%d/%Y')::DATE END AS bd
  FROM shoppers s LEFT JOIN month_spend m ON s.customer_id = m.customer_id
)
SELECT CASE WHEN bd IS NULL THEN 'unknown' ELSE (year(bd) // 10 * 10)::VARCHAR || 's' END AS segment,
       COUNT(*)::BIGINT AS n_rows, AVG(ave_month_spend) AS mean_spend
FROM joined GROUP BY segment
"""


def age_band_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per shoppers row: birth date text, parsed date, age and age band."""
    shoppers = read_table(spark, data_dir, "shoppers").select("customer_id", "birth_date")
    derived = shoppers.withColumn("birth_date_text", F.col("birth_date")) \
        .withColumn("birth_date", cf.parse_mdy_date(F.col("birth_date_text")))
    derived = derived.withColumn("age", cf.age_years(F.col("birth_date")))
    return derived.select("customer_id", "birth_date_text", "birth_date", "age",
                          cf.age_band(F.col("age")).alias("age_band"))


# ---------------------------------------------------------------- validation

def basic_reasons() -> list[Column]:
    """Reason codes shared by the customer and prospect checks."""
    birth = cf.parse_mdy_date(F.col("birth_date"))
    bad_birth = birth.isNull() | (birth > F.to_date(F.lit(cf.AGE_AS_OF)))
    bad_income = F.col("yearly_income").isNull() | (F.col("yearly_income") <= 0)
    missing = (F.col("gender").isNull() | F.col("number_cars_owned").isNull()
               | F.col("number_children_at_home").isNull() | F.col("total_children").isNull())
    return [F.when(bad_birth, F.lit("bad_birth_date")), F.when(bad_income, F.lit("bad_income")),
            F.when(missing, F.lit("missing_feature"))]


def sorted_reasons(*codes: Column) -> Column:
    return F.array_sort(F.array_compact(F.array(*codes)))


def split_customer_file(shoppers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the customer file into (clean, quarantined) rows.

    A customer id is conflicting when its rows are not all identical.  The
    number of distinct row versions per id comes from an aggregate (partial
    aggregation dedupes exact copies map-side), never from collecting a
    customer's rows into one task.
    """
    cols = shoppers.columns
    versions = shoppers.select("customer_id", F.struct(*cols).alias("_row")) \
        .groupBy("customer_id").agg(F.count_distinct("_row").alias("_versions"))
    with_versions = shoppers.join(versions, on="customer_id", how="left")
    conflict = F.when(F.col("_versions") > 1, F.lit("conflicting_id"))
    flagged = with_versions.withColumn("reasons", sorted_reasons(*basic_reasons(), conflict))
    clean = flagged.where(F.size("reasons") == 0).select(*cols)
    quarantined = flagged.where(F.size("reasons") > 0)
    return clean, quarantined


def run_customer_quarantine(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Job: write the clean customer table and the quarantine table."""
    clean, quarantined = split_customer_file(read_table(spark, input_dir, "shoppers"))
    clean.write.mode("overwrite").parquet(f"{output_dir}/clean")
    quarantined.write.mode("overwrite").parquet(f"{output_dir}/quarantine")
    return spark.read.parquet(f"{output_dir}/quarantine").select(
        "customer_id", "birth_date", "yearly_income", "reasons")


def customer_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_customer_quarantine(spark, data_dir, new_output_dir(spark, "customer_quarantine"))


def label_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers whose label file gives two or more distinct values, or
    label rows without any customer row."""
    known = read_table(spark, data_dir, "shoppers").select("customer_id").distinct() \
        .withColumn("_known", F.lit(True))
    parts = []
    for table, label in (("month_spend", "ave_month_spend"), ("bike_buyer", "bike_buyer")):
        per_id = read_table(spark, data_dir, table).groupBy("customer_id").agg(
            F.count(F.lit(1)).alias("n_rows"), F.count_distinct(label).alias("n_values"))
        flagged = per_id.join(known, on="customer_id", how="left")
        parts.append(flagged.where((F.col("n_values") >= 2) | F.col("_known").isNull()).select(
            F.lit(table).alias("label_table"), "customer_id", "n_rows",
            F.col("n_values").cast("long").alias("n_values"),
            F.when(F.col("n_values") >= 2, F.lit("conflict")).otherwise(F.lit("orphan")).alias("issue")))
    return parts[0].unionByName(parts[1])


# ---------------------------------------------------------------- summaries

def spend_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.describe(read_table(spark, data_dir, "month_spend"), ["ave_month_spend"], name_col=None)


def customer_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.describe(read_table(spark, data_dir, "shoppers"), NUMERIC_CUSTOMER_COLUMNS)


def spend_median(spark: SparkSession, data_dir: str) -> DataFrame:
    spend = read_table(spark, data_dir, "month_spend")
    med = summaries.median_by(spend, [], "ave_month_spend")
    # An empty table still gives one row: n = 0 and a NULL median.
    base = spend.agg(F.count("ave_month_spend").alias("n"))
    return base.join(med.drop("n"), how="left").select(F.col("n").cast("long"), F.col("median"))


def buyer_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    buyers = read_table(spark, data_dir, "bike_buyer")
    counts = summaries.value_counts(buyers, "bike_buyer")
    total = counts.where(F.col("bike_buyer").isNotNull()).agg(F.sum("n_rows").alias("_total"))
    return attach_one_row(counts, total).select(
        "bike_buyer", F.col("n_rows").cast("long"),
        F.when(F.col("bike_buyer").isNotNull(), F.col("n_rows") / F.col("_total")).alias("share"))


def buyer_occupation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    profile = load_profile(spark, data_dir)
    counts = profile.where((F.col("bike_buyer") == 1) & F.col("occupation").isNotNull()) \
        .groupBy("occupation").agg(F.count(F.lit(1)).alias("n_rows"))
    return summaries.count_rank(counts, "n_rows").select("occupation", "n_rows", "rank")


def income_by_occupation(spark: SparkSession, data_dir: str) -> DataFrame:
    shoppers = read_table(spark, data_dir, "shoppers").where(F.col("occupation").isNotNull())
    stats = summaries.describe(shoppers, ["yearly_income"], keys=["occupation"], name_col=None)
    # Occupations whose incomes are all NULL still get a row with n = 0.
    groups = shoppers.select("occupation").distinct()
    return groups.join(stats, on="occupation", how="left").select(
        "occupation", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
        "mean", "std", "min", "q25", "median", "q75", "max")


def spend_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    joined = load_profile(spark, data_dir, with_buyers=False).where(F.col("gender").isNotNull())
    stats = summaries.describe(joined, ["ave_month_spend"], keys=["gender"], name_col=None)
    groups = joined.select("gender").distinct()
    return groups.join(stats, on="gender", how="left").select(
        "gender", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
        "mean", "std", "min", "q25", "median", "q75", "max")


def _grouped_long(df: DataFrame, groupings: list[str]) -> DataFrame:
    """Unpivot grouping columns into (grouping, group_value) so several
    group-bys run as one."""
    staged = df.select("*", *[F.col(g).cast("string").alias(f"_g_{g}") for g in groupings])
    cols = [F.struct(F.lit(g).alias("grouping"), F.col(f"_g_{g}").alias("group_value")) for g in groupings]
    exploded = staged.withColumn("_pair", F.explode(F.array(*cols)))
    return exploded.select("*", "_pair.grouping", "_pair.group_value").drop("_pair") \
        .where(F.col("group_value").isNotNull())


def spend_medians_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    joined = load_profile(spark, data_dir, with_buyers=False)
    longf = _grouped_long(joined, ["marital_status", "gender", "cars_band", "kids_band"])
    groups = longf.select("grouping", "group_value").distinct()
    med = summaries.median_by(longf, ["grouping", "group_value"], "ave_month_spend", median_name="median_spend")
    return groups.join(med, on=["grouping", "group_value"], how="left").select(
        "grouping", "group_value", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"), "median_spend")


def buyer_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    profile = load_profile(spark, data_dir).where(F.col("bike_buyer").isNotNull())
    sizes = profile.groupBy("bike_buyer").agg(F.count(F.lit(1)).alias("n_rows"))
    medians = summaries.medians_wide(profile, ["bike_buyer"], {"yearly_income": "median_income",
                                                               "number_cars_owned": "median_cars"})
    return sizes.join(medians, on="bike_buyer", how="left").select(
        "bike_buyer", "n_rows", "median_income", "median_cars")


def buyer_rate_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    profile = load_profile(spark, data_dir)
    longf = _grouped_long(profile, ["gender", "marital_status"])
    return longf.groupBy("grouping", "group_value").agg(
        F.count("bike_buyer").alias("n"), F.avg("bike_buyer").alias("buyer_rate"))


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.null_counts(read_table(spark, data_dir, "shoppers"), "shoppers").unionByName(
        summaries.null_counts(read_table(spark, data_dir, "prospects"), "prospects"))


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    names = ["shoppers", "month_spend", "bike_buyer", "prospects", "credit_accounts"]
    shapes = [summaries.table_shape(spark.read.parquet(table_path(data_dir, n)), n) for n in names]
    out = shapes[0]
    for s in shapes[1:]:
        out = out.unionByName(s)
    return out


CATEGORICAL_PROFILE_COLUMNS = ["city", "state_province_name", "country_region_name", "education",
                               "occupation", "gender", "marital_status", "home_owner_flag", "age_band"]


def class_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per (column, value, buyer class) for every categorical column,
    computed as one unpivot and one aggregate."""
    shoppers = read_table(spark, data_dir, "shoppers")
    joined = left_join_on_key(shoppers, read_table(spark, data_dir, "month_spend")
                              .select("customer_id", "ave_month_spend"), "customer_id")
    joined = left_join_on_key(joined, read_table(spark, data_dir, "bike_buyer")
                              .select("customer_id", "bike_buyer"), "customer_id")
    profiled = with_derived(joined).where(F.col("bike_buyer").isin(0, 1))
    longf = summaries.long_values(profiled, CATEGORICAL_PROFILE_COLUMNS, ["bike_buyer"],
                                  value_col="value", value_type="string")
    return longf.where(F.col("value").isNotNull()).groupBy("column_name", "value", "bike_buyer") \
        .agg(F.count(F.lit(1)).alias("n_rows"))


HISTOGRAM_COLUMNS = ["number_cars_owned", "number_children_at_home", "total_children", "yearly_income",
                     "log_income", "ave_month_spend", "log_spend"]


def numeric_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    from tablewise.operators.distributions import histogram
    profile = load_profile(spark, data_dir).withColumn(
        "log_spend", cf.positive_log(F.col("ave_month_spend")))
    return histogram(summaries.long_values(profile, HISTOGRAM_COLUMNS), ["column_name"], "value", bins=10)


BOX_COLUMNS = ["number_cars_owned", "number_children_at_home", "total_children", "yearly_income"]


def box_stats_by_buyer(spark: SparkSession, data_dir: str) -> DataFrame:
    from tablewise.operators.distributions import box_stats
    profile = load_profile(spark, data_dir).where(F.col("bike_buyer").isin(0, 1))
    longf = summaries.long_values(profile, BOX_COLUMNS, ["bike_buyer"])
    return box_stats(longf, ["column_name", "bike_buyer"], "value")


def density_by_buyer(spark: SparkSession, data_dir: str) -> DataFrame:
    from tablewise.operators.distributions import kernel_density
    profile = load_profile(spark, data_dir).where(F.col("bike_buyer").isin(0, 1))
    longf = summaries.long_values(profile, BOX_COLUMNS, ["bike_buyer"])
    return kernel_density(longf, ["column_name", "bike_buyer"], "value", points=100, extend=2.0)


def approx_spend_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend quartiles and 90th percentile per segment from a mergeable
    sketch: one partial aggregate per task, bounded memory per group."""
    joined = load_profile(spark, data_dir, with_buyers=False).where(
        F.col("age_band").isNotNull() & F.col("gender").isNotNull() & F.col("ave_month_spend").isNotNull())
    return approx_quantiles(joined, ["age_band", "gender"], "ave_month_spend",
                            {"q25": 0.25, "q50": 0.5, "q75": 0.75, "q90": 0.9})


def approx_income_median_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median income for every city.  Cities are skewed (one
    can hold a large share of rows); the sketch is combined map-side, so a
    hot city costs no more memory than a small one."""
    shoppers = read_table(spark, data_dir, "shoppers").where(F.col("city").isNotNull())
    income = F.col("yearly_income").cast("double")
    return shoppers.groupBy("city").agg(
        F.count(income).alias("n"), F.percentile_approx(income, 0.5, 10_000).alias("median_income"))


def segment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    profile = load_profile(spark, data_dir).where(
        F.col("age_band").isNotNull() & F.col("gender").isNotNull())
    keys = ["age_band", "gender"]
    base = profile.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_rows"), F.avg("ave_month_spend").alias("mean_spend"),
        F.avg("bike_buyer").alias("buyer_rate"))
    medians = summaries.medians_wide(profile, keys, {"ave_month_spend": "median_spend",
                                                     "yearly_income": "median_income"})
    return base.join(medians, on=keys, how="left").select(
        *keys, "n_rows", "mean_spend", "median_spend", "buyer_rate", "median_income")


# ---------------------------------------------------------------- reference SQL (DuckDB)
# Independent statements of what the queries above return, over the input
# tables registered as views; the tests compare each query with its SQL.

PROFILE_SQL = """
WITH joined AS (
  SELECT s.*, m.ave_month_spend, b.bike_buyer
  FROM shoppers s
  LEFT JOIN month_spend m ON s.customer_id = m.customer_id
  LEFT JOIN bike_buyer b ON s.customer_id = b.customer_id
), dated AS (
  SELECT *, CASE WHEN regexp_full_match(birth_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                 THEN try_strptime(birth_date, '%m/%d/%Y')::DATE END AS bd
  FROM joined
), aged AS (
  SELECT *, CASE WHEN bd <= DATE '1998-01-01' THEN
              (1998 - year(bd)) - CASE WHEN bd + to_years(1998 - year(bd)) > DATE '1998-01-01' THEN 1 ELSE 0 END
            END AS age
  FROM dated
), profile AS (
  SELECT *,
         CASE WHEN age < 25 THEN '<25' WHEN age <= 45 THEN '25-45' WHEN age <= 55 THEN 'other'
              WHEN age > 55 THEN '>55' END AS age_band,
         CASE WHEN number_cars_owned >= 3 THEN '>3' WHEN number_cars_owned = 0 THEN '0' ELSE '1-2' END AS cars_band,
         CASE WHEN number_children_at_home > 0 THEN '>0 kids' ELSE '0 kids' END AS kids_band
  FROM aged
)
"""

SPEND_DESCRIBE_SQL = """
SELECT COUNT(ave_month_spend)::BIGINT AS n, AVG(ave_month_spend) AS mean, STDDEV_SAMP(ave_month_spend) AS std,
       MIN(ave_month_spend) AS min, QUANTILE_CONT(ave_month_spend, 0.25) AS q25,
       QUANTILE_CONT(ave_month_spend, 0.5) AS median, QUANTILE_CONT(ave_month_spend, 0.75) AS q75,
       MAX(ave_month_spend) AS max
FROM month_spend
"""

SPEND_MEDIAN_SQL = """
SELECT COUNT(ave_month_spend)::BIGINT AS n, QUANTILE_CONT(ave_month_spend, 0.5) AS median FROM month_spend
"""

BUYER_CLASS_BALANCE_SQL = """
SELECT bike_buyer, COUNT(*)::BIGINT AS n_rows,
       CASE WHEN bike_buyer IS NOT NULL
            THEN COUNT(*) / SUM(COUNT(*)) FILTER (WHERE bike_buyer IS NOT NULL) OVER () END AS share
FROM bike_buyer GROUP BY bike_buyer
"""

BUYER_OCCUPATION_COUNTS_SQL = PROFILE_SQL + """
SELECT occupation, n_rows, RANK() OVER (ORDER BY n_rows DESC)::INTEGER AS rank
FROM (SELECT occupation, COUNT(*)::BIGINT AS n_rows FROM profile
      WHERE bike_buyer = 1 AND occupation IS NOT NULL GROUP BY occupation)
"""

INCOME_BY_OCCUPATION_SQL = """
SELECT occupation, COUNT(yearly_income)::BIGINT AS n, AVG(yearly_income) AS mean, STDDEV_SAMP(yearly_income) AS std,
       MIN(yearly_income)::DOUBLE AS min, QUANTILE_CONT(yearly_income, 0.25) AS q25,
       QUANTILE_CONT(yearly_income, 0.5) AS median, QUANTILE_CONT(yearly_income, 0.75) AS q75,
       MAX(yearly_income)::DOUBLE AS max
FROM shoppers WHERE occupation IS NOT NULL GROUP BY occupation
"""

SPEND_BY_GENDER_SQL = """
SELECT s.gender, COUNT(m.ave_month_spend)::BIGINT AS n, AVG(m.ave_month_spend) AS mean,
       STDDEV_SAMP(m.ave_month_spend) AS std, MIN(m.ave_month_spend) AS min,
       QUANTILE_CONT(m.ave_month_spend, 0.25) AS q25, QUANTILE_CONT(m.ave_month_spend, 0.5) AS median,
       QUANTILE_CONT(m.ave_month_spend, 0.75) AS q75, MAX(m.ave_month_spend) AS max
FROM shoppers s LEFT JOIN month_spend m ON s.customer_id = m.customer_id
WHERE s.gender IS NOT NULL GROUP BY s.gender
"""

SPEND_MEDIANS_BY_GROUP_SQL = PROFILE_SQL.replace(
    "LEFT JOIN bike_buyer b ON s.customer_id = b.customer_id", "CROSS JOIN (SELECT NULL::INTEGER AS bike_buyer) b") + """
SELECT grouping, group_value, COUNT(ave_month_spend)::BIGINT AS n,
       QUANTILE_CONT(ave_month_spend, 0.5) AS median_spend
FROM (
  SELECT 'marital_status' AS grouping, marital_status AS group_value, ave_month_spend FROM profile
  UNION ALL SELECT 'gender', gender, ave_month_spend FROM profile
  UNION ALL SELECT 'cars_band', cars_band, ave_month_spend FROM profile
  UNION ALL SELECT 'kids_band', kids_band, ave_month_spend FROM profile
) WHERE group_value IS NOT NULL GROUP BY grouping, group_value
"""

BUYER_MEDIANS_SQL = PROFILE_SQL + """
SELECT bike_buyer, COUNT(*)::BIGINT AS n_rows, QUANTILE_CONT(yearly_income, 0.5) AS median_income,
       QUANTILE_CONT(number_cars_owned, 0.5) AS median_cars
FROM profile WHERE bike_buyer IS NOT NULL GROUP BY bike_buyer
"""

BUYER_RATE_BY_GROUP_SQL = PROFILE_SQL + """
SELECT grouping, group_value, COUNT(bike_buyer)::BIGINT AS n, AVG(bike_buyer) AS buyer_rate
FROM (
  SELECT 'gender' AS grouping, gender AS group_value, bike_buyer FROM profile
  UNION ALL SELECT 'marital_status', marital_status, bike_buyer FROM profile
) WHERE group_value IS NOT NULL GROUP BY grouping, group_value
"""

CLASS_FREQUENCY_SQL = PROFILE_SQL + """
SELECT column_name, value, bike_buyer, COUNT(*)::BIGINT AS n_rows
FROM (
  SELECT 'city' AS column_name, city AS value, bike_buyer FROM profile
  UNION ALL SELECT 'state_province_name', state_province_name, bike_buyer FROM profile
  UNION ALL SELECT 'country_region_name', country_region_name, bike_buyer FROM profile
  UNION ALL SELECT 'education', education, bike_buyer FROM profile
  UNION ALL SELECT 'occupation', occupation, bike_buyer FROM profile
  UNION ALL SELECT 'gender', gender, bike_buyer FROM profile
  UNION ALL SELECT 'marital_status', marital_status, bike_buyer FROM profile
  UNION ALL SELECT 'home_owner_flag', home_owner_flag::VARCHAR, bike_buyer FROM profile
  UNION ALL SELECT 'age_band', age_band, bike_buyer FROM profile
) WHERE bike_buyer IN (0, 1) AND value IS NOT NULL
GROUP BY column_name, value, bike_buyer
"""

SEGMENT_REPORT_SQL = PROFILE_SQL + """
SELECT age_band, gender, COUNT(*)::BIGINT AS n_rows, AVG(ave_month_spend) AS mean_spend,
       QUANTILE_CONT(ave_month_spend, 0.5) AS median_spend, AVG(bike_buyer) AS buyer_rate,
       QUANTILE_CONT(yearly_income, 0.5) AS median_income
FROM profile WHERE age_band IS NOT NULL AND gender IS NOT NULL GROUP BY age_band, gender
"""

AGE_BAND_ASSIGN_SQL = PROFILE_SQL.replace(
    "LEFT JOIN month_spend m ON s.customer_id = m.customer_id",
    "CROSS JOIN (SELECT NULL::DOUBLE AS ave_month_spend) m").replace(
    "LEFT JOIN bike_buyer b ON s.customer_id = b.customer_id", "CROSS JOIN (SELECT NULL::INTEGER AS bike_buyer) b") + """
SELECT customer_id, birth_date AS birth_date_text, bd AS birth_date, age::INTEGER AS age, age_band FROM profile
"""

LABEL_CONFLICTS_SQL = """
WITH per_id AS (
  SELECT 'month_spend' AS label_table, customer_id, COUNT(*)::BIGINT AS n_rows,
         COUNT(DISTINCT ave_month_spend)::BIGINT AS n_values FROM month_spend GROUP BY customer_id
  UNION ALL
  SELECT 'bike_buyer', customer_id, COUNT(*)::BIGINT, COUNT(DISTINCT bike_buyer)::BIGINT
  FROM bike_buyer GROUP BY customer_id
)
SELECT label_table, customer_id, n_rows, n_values,
       CASE WHEN n_values >= 2 THEN 'conflict' ELSE 'orphan' END AS issue
FROM per_id
WHERE n_values >= 2 OR customer_id NOT IN (SELECT customer_id FROM shoppers)
"""

CUSTOMER_DESCRIBE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, COUNT({c})::BIGINT AS n, AVG({c}) AS mean, STDDEV_SAMP({c}) AS std,
       MIN({c})::DOUBLE AS min, QUANTILE_CONT({c}, 0.25) AS q25, QUANTILE_CONT({c}, 0.5) AS median,
       QUANTILE_CONT({c}, 0.75) AS q75, MAX({c})::DOUBLE AS max FROM shoppers"""
    for c in NUMERIC_CUSTOMER_COLUMNS)

_CUSTOMER_FIELDS = [f.name for f in CUSTOMER_FILE_SCHEMA.fields]
_STRING_FIELDS = {f.name for f in CUSTOMER_FILE_SCHEMA.fields if f.dataType.typeName() == "string"}


def _missing_sql(table: str) -> str:
    parts = []
    for c in _CUSTOMER_FIELDS:
        cond = f"{c} IS NULL"
        if c in _STRING_FIELDS:
            cond += f" OR regexp_full_match({c}, '\\s*') OR {c} IN ('NA', 'NULL')"
        parts.append(f"SELECT '{table}' AS table_name, '{c}' AS column_name, "
                     f"COUNT(*) FILTER (WHERE {cond})::BIGINT AS n_missing, COUNT(*)::BIGINT AS n_rows FROM {table}")
    return "\nUNION ALL\n".join(parts)


NULL_COUNTS_SQL = _missing_sql("shoppers") + "\nUNION ALL\n" + _missing_sql("prospects")

TABLE_SHAPE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, COUNT(*)::BIGINT AS n_rows, {len(schema.fields)}::INTEGER AS n_columns, "
    f"[{', '.join(repr(f.name + ':' + f.dataType.simpleString()) for f in schema.fields)}] AS column_types FROM {name}"
    for name, schema in (("shoppers", CUSTOMER_FILE_SCHEMA), ("month_spend", MONTH_SPEND_SCHEMA),
                         ("bike_buyer", BIKE_BUYER_SCHEMA), ("prospects", CUSTOMER_FILE_SCHEMA),
                         ("credit_accounts", CREDIT_SCHEMA)))

CUSTOMER_QUARANTINE_SQL = """
WITH versions AS (
  SELECT customer_id, COUNT(DISTINCT s) AS n_versions FROM shoppers s GROUP BY customer_id
), checked AS (
  SELECT s.customer_id, s.birth_date, s.yearly_income,
         CASE WHEN regexp_full_match(s.birth_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
              THEN try_strptime(s.birth_date, '%m/%d/%Y')::DATE END AS bd,
         s.gender, s.number_cars_owned, s.number_children_at_home, s.total_children, v.n_versions
  FROM shoppers s JOIN versions v ON s.customer_id = v.customer_id
)
SELECT customer_id, birth_date, yearly_income, reasons FROM (
  SELECT customer_id, birth_date, yearly_income,
         list_sort(list_filter([
           CASE WHEN bd IS NULL OR bd > DATE '1998-01-01' THEN 'bad_birth_date' END,
           CASE WHEN yearly_income IS NULL OR yearly_income <= 0 THEN 'bad_income' END,
           CASE WHEN gender IS NULL OR number_cars_owned IS NULL OR number_children_at_home IS NULL
                     OR total_children IS NULL THEN 'missing_feature' END,
           CASE WHEN n_versions > 1 THEN 'conflicting_id' END], lambda x: x IS NOT NULL)) AS reasons
  FROM checked
) WHERE len(reasons) > 0
"""

_HIST_VALUES_SQL = PROFILE_SQL + """
, measured AS (
  SELECT *, CASE WHEN yearly_income > 0 THEN ln(yearly_income) END AS log_income,
         CASE WHEN ave_month_spend > 0 THEN ln(ave_month_spend) END AS log_spend FROM profile
), vals AS (
  SELECT 'number_cars_owned' AS column_name, number_cars_owned::DOUBLE AS x FROM measured
  UNION ALL SELECT 'number_children_at_home', number_children_at_home FROM measured
  UNION ALL SELECT 'total_children', total_children FROM measured
  UNION ALL SELECT 'yearly_income', yearly_income FROM measured
  UNION ALL SELECT 'log_income', log_income FROM measured
  UNION ALL SELECT 'ave_month_spend', ave_month_spend FROM measured
  UNION ALL SELECT 'log_spend', log_spend FROM measured
)
"""

NUMERIC_HISTOGRAMS_SQL = _HIST_VALUES_SQL + """
, layout AS (
  SELECT column_name,
         CASE WHEN MIN(x) = MAX(x) THEN MIN(x) - 0.5 ELSE MIN(x) END AS lo,
         CASE WHEN MIN(x) = MAX(x) THEN MAX(x) + 0.5 ELSE MAX(x) END AS hi
  FROM vals WHERE x IS NOT NULL GROUP BY column_name
), sized AS (SELECT *, (hi - lo) / 10 AS w FROM layout)
, guessed AS (
  SELECT v.column_name, v.x, s.lo, s.w,
         LEAST(GREATEST(FLOOR((v.x - s.lo) / s.w)::BIGINT + 1, 1), 10) AS g
  FROM vals v JOIN sized s USING (column_name) WHERE v.x IS NOT NULL
), binned AS (
  SELECT column_name,
         CASE WHEN x < lo + (g - 1) * w AND g > 1 THEN g - 1
              WHEN x >= lo + g * w AND g < 10 THEN g + 1 ELSE g END AS bin
  FROM guessed
), counts AS (SELECT column_name, bin, COUNT(*) AS n FROM binned GROUP BY column_name, bin)
SELECT s.column_name, b.bin::INTEGER AS bin, s.lo + (b.bin - 1) * s.w AS lower,
       CASE WHEN b.bin = 10 THEN s.hi ELSE s.lo + b.bin * s.w END AS upper,
       COALESCE(c.n, 0)::BIGINT AS n
FROM sized s CROSS JOIN generate_series(1, 10) AS b(bin)
LEFT JOIN counts c ON c.column_name = s.column_name AND c.bin = b.bin
"""

BOX_STATS_BY_BUYER_SQL = PROFILE_SQL + """
, vals AS (
  SELECT 'number_cars_owned' AS column_name, bike_buyer, number_cars_owned::DOUBLE AS x FROM profile
  UNION ALL SELECT 'number_children_at_home', bike_buyer, number_children_at_home FROM profile
  UNION ALL SELECT 'total_children', bike_buyer, total_children FROM profile
  UNION ALL SELECT 'yearly_income', bike_buyer, yearly_income FROM profile
), clean AS (SELECT * FROM vals WHERE bike_buyer IN (0, 1) AND x IS NOT NULL)
, quarts AS (
  SELECT column_name, bike_buyer, COUNT(*)::BIGINT AS n, QUANTILE_CONT(x, 0.25) AS q1,
         QUANTILE_CONT(x, 0.5) AS median, QUANTILE_CONT(x, 0.75) AS q3
  FROM clean GROUP BY column_name, bike_buyer
), whiskers AS (
  SELECT q.column_name, q.bike_buyer, q.n, q.q1, q.median, q.q3,
         LEAST(q.q1, MIN(c.x) FILTER (WHERE c.x >= q.q1 - 1.5 * (q.q3 - q.q1))) AS lower_whisker,
         GREATEST(q.q3, MAX(c.x) FILTER (WHERE c.x <= q.q3 + 1.5 * (q.q3 - q.q1))) AS upper_whisker
  FROM quarts q JOIN clean c USING (column_name, bike_buyer)
  GROUP BY q.column_name, q.bike_buyer, q.n, q.q1, q.median, q.q3
)
SELECT w.column_name, w.bike_buyer, w.n, w.q1, w.median, w.q3, w.lower_whisker, w.upper_whisker,
       COUNT(*) FILTER (WHERE c.x < w.lower_whisker OR c.x > w.upper_whisker)::BIGINT AS n_outliers
FROM whiskers w JOIN clean c USING (column_name, bike_buyer)
GROUP BY ALL
"""

DENSITY_BY_BUYER_SQL = PROFILE_SQL + """
, vals AS (
  SELECT 'number_cars_owned' AS column_name, bike_buyer, number_cars_owned::DOUBLE AS x FROM profile
  UNION ALL SELECT 'number_children_at_home', bike_buyer, number_children_at_home FROM profile
  UNION ALL SELECT 'total_children', bike_buyer, total_children FROM profile
  UNION ALL SELECT 'yearly_income', bike_buyer, yearly_income FROM profile
), clean AS (SELECT * FROM vals WHERE bike_buyer IN (0, 1) AND x IS NOT NULL)
, stats AS (
  SELECT column_name, bike_buyer, COUNT(*) AS n, STDDEV_SAMP(x) * POW(COUNT(*), -0.2) AS h, MIN(x) AS a, MAX(x) AS b
  FROM clean GROUP BY column_name, bike_buyer HAVING COUNT(*) >= 2 AND STDDEV_SAMP(x) > 0
), grid AS (
  SELECT s.*, g.point, (s.a - 2 * s.h) + (g.point - 1) * ((s.b - s.a + 4 * s.h) / 99) AS gx
  FROM stats s CROSS JOIN generate_series(1, 100) AS g(point)
)
SELECT g.column_name, g.bike_buyer, g.point::INTEGER AS point, g.gx AS x,
       SUM(EXP(-0.5 * ((g.gx - c.x) / g.h) ^ 2)) / (SQRT(2 * PI()) * g.n * g.h) AS density, g.h AS bandwidth
FROM grid g JOIN clean c USING (column_name, bike_buyer)
GROUP BY g.column_name, g.bike_buyer, g.point, g.gx, g.n, g.h
"""

CUSTOMER_PROFILE_BUILD_SQL = PROFILE_SQL + """
SELECT customer_id, gender, marital_status, country_region_name, education, occupation, home_owner_flag,
       number_cars_owned, number_children_at_home, total_children, yearly_income, bd AS birth_date,
       age::INTEGER AS age, age_band, cars_band, kids_band,
       CASE WHEN yearly_income > 0 THEN ln(yearly_income) END AS log_income, ave_month_spend, bike_buyer
FROM profile
"""
