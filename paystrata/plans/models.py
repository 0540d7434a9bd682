"""Learned views of the HR data: expected pay with outlier flags, and canonical job titles."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paystrata.functions.columns import text_key
from paystrata.operators.latest import latest_per_key
from paystrata.operators.lineage import cut_lineage

CATEGORICAL = ["title_bucket", "department_id", "employment_bucket"]

# Titles and employment types are free text, so they are hashed into this many
# categories: the model keeps its size however many spellings a larger export brings.
TITLE_BUCKETS, EMPLOYMENT_BUCKETS = 2048, 256

# A record is an outlier when its log pay is further from the model than
# this many robust standard deviations (1.4826 x median absolute residual).
OUTLIER_SIGMAS = 4.0


# An employee id with a larger share of all salary records (a pool account) is joined by
# broadcast, so that no task gets all its records.
FREQUENT_SHARE = 0.001


def _with_person(records: DataFrame, person: DataFrame) -> DataFrame:
    """``records`` with the row of ``person`` for their employee, if any.

    At most ``1 / FREQUENT_SHARE`` ids can be frequent, so they and their rows are few.
    Records without an id have no match and stay where they are, too.
    """
    known = records.filter(F.col("employee_id").isNotNull())
    frequent = known.stat.freqItems(["employee_id"], FREQUENT_SHARE).first()[0] or []
    own = F.col("employee_id").isin(frequent)
    apart = records.filter(F.col("employee_id").isNull() | own)
    return known.filter(~own).join(person, "employee_id", "left").unionByName(
        apart.join(F.broadcast(person.filter(own)), "employee_id", "left")
    )


def salary_features(employees: DataFrame, salaries: DataFrame, as_of: str) -> DataFrame:
    """Salary records with the paid employee's title, department, tenure and employment type.

    An employee id on several rows (rehires) uses its most recently hired
    row. Records of ids with no employee row keep NULL attributes; empty
    text counts as NULL, and every NULL category is a category of its own.
    """
    person = latest_per_key(
        employees.filter(F.col("employee_id").isNotNull()),
        ["employee_id"],
        [F.col("hire_date").desc_nulls_last(), F.col("job_title").asc_nulls_last()],
    ).select(
        "employee_id",
        F.nullif(text_key("job_title"), F.lit("")).alias("title_key"),
        F.nullif(F.col("department_id"), F.lit("")).alias("department_id"),
        F.nullif(text_key("employment_type"), F.lit("")).alias("employment_key"),
        "hire_date",
    )
    # Tenure on the day the record took effect, so old pay is not held against today's tenure.
    since = F.coalesce("effective_date", F.lit(as_of).cast("date"))
    records = salaries.select("salary_id", "employee_id", "base_salary", since.alias("_since"))
    tenure = F.round(F.datediff("_since", "hire_date") / F.lit(365.25), 1)
    return _with_person(records, person).withColumn("tenure_years", tenure).drop("_since", "hire_date")


def _pipeline() -> Pipeline:
    indexer = StringIndexer(
        inputCols=CATEGORICAL,
        outputCols=[f"{c}_ix" for c in CATEGORICAL],
        handleInvalid="keep",
        stringOrderType="frequencyDesc",
    )
    encoder = OneHotEncoder(
        inputCols=[f"{c}_ix" for c in CATEGORICAL], outputCols=[f"{c}_oh" for c in CATEGORICAL], handleInvalid="keep"
    )
    assembler = VectorAssembler(
        inputCols=[f"{c}_oh" for c in CATEGORICAL] + ["tenure", "tenure_sq", "tenure_known"], outputCol="features"
    )
    # With no L1 term and at most 4096 features the solver is the one-pass normal equations.
    model = LinearRegression(featuresCol="features", labelCol="log_pay", regParam=0.001, elasticNetParam=0.0)
    return Pipeline(stages=[indexer, encoder, assembler, model])


def _bucket(column: str, buckets: int) -> Column:
    hashed = F.pmod(F.xxhash64(column), F.lit(buckets)).cast("string")
    return F.when(F.col(column).isNotNull(), hashed)


def _prepared(features: DataFrame) -> DataFrame:
    tenure = F.coalesce(F.col("tenure_years"), F.lit(0.0))
    return features.withColumns(
        {
            "title_bucket": _bucket("title_key", TITLE_BUCKETS),
            "employment_bucket": _bucket("employment_key", EMPLOYMENT_BUCKETS),
            "tenure": tenure,
            "tenure_sq": tenure * tenure,
            "tenure_known": F.col("tenure_years").isNotNull().cast("double"),
            "log_pay": F.when(F.col("base_salary") > 0, F.log(F.col("base_salary").cast("double"))),
        }
    )


def fit_pay_model(features: DataFrame):
    """Fit log(base salary) on title, department, employment type and tenure (positive pay only)."""
    train = _prepared(features).filter(F.col("log_pay").isNotNull())
    return _pipeline().fit(train)


def salary_outliers(features: DataFrame, model=None, sigmas: float = OUTLIER_SIGMAS) -> DataFrame:
    """Every salary record with its expected pay, residual and an outlier flag.

    The features are written once and read by the fit, the scoring and the
    residual scale, instead of recomputing the employee join for each pass.

    Records without a positive base salary cannot be scored: their expected
    pay is still given, the residual is NULL and they are flagged, since a
    missing or non-positive monthly pay is itself an anomaly.
    """
    features = cut_lineage(features, "pay-features")
    model = model or fit_pay_model(features)
    scored = cut_lineage(
        model.transform(_prepared(features)).select("salary_id", "employee_id", "base_salary", "log_pay", "prediction"),
        "pay-scores",
    )
    residual = F.col("log_pay") - F.col("prediction")
    scored = scored.withColumn("residual", residual)
    mad = scored.select(F.percentile_approx(F.abs("residual"), 0.5, 10_000).alias("m")).scalar()
    scale = F.greatest(mad * F.lit(1.4826), F.lit(1e-9))
    return scored.select(
        "salary_id",
        "employee_id",
        "base_salary",
        F.round(F.exp("prediction"), 2).alias("expected_base_salary"),
        F.col("residual"),
        F.coalesce(F.abs("residual") > scale * F.lit(sigmas), F.lit(True)).alias("is_outlier"),
    )


# -- canonical job titles ------------------------------------------------------------

def fingerprint_text(title: str | None) -> str | None:
    """Lower-case, strip accents and punctuation, then sort the distinct words.

    Spelling variants that differ only by case, accents, spacing,
    punctuation or word order share a fingerprint.
    """
    if title is None:
        return None
    decomposed = unicodedata.normalize("NFKD", title.lower())
    plain = "".join(ch if ch.isalnum() else " " for ch in decomposed if not unicodedata.combining(ch))
    words = sorted(set(plain.split()))
    return " ".join(words) if words else ""


def _fingerprints(titles: pd.Series) -> pd.Series:
    return titles.map(fingerprint_text)


def title_clusters(*title_sources: DataFrame) -> DataFrame:
    """Spelling variants of job titles grouped under a canonical title learned from the data.

    Titles from every source are counted as written; only the distinct
    spellings (few, however many rows) get a fingerprint. Each fingerprint is
    a cluster, and its canonical title is its most frequent spelling (ties
    to the alphabetically first).
    """
    titles = None
    for source in title_sources:
        part = source.select("job_title").filter(F.col("job_title").isNotNull())
        titles = part if titles is None else titles.unionByName(part)
    variants = titles.groupBy("job_title").agg(F.count(F.lit(1)).alias("variant_rows"))
    fingerprint = F.pandas_udf(_fingerprints, "string")
    keyed = variants.withColumn("title_key", fingerprint("job_title"))
    top = Window.partitionBy("title_key").orderBy(F.col("variant_rows").desc(), F.col("job_title"))
    whole = Window.partitionBy("title_key")
    return keyed.select(
        "job_title",
        "title_key",
        F.first("job_title").over(top).alias("canonical_title"),
        "variant_rows",
        F.sum("variant_rows").over(whole).alias("cluster_rows"),
        F.count(F.lit(1)).over(whole).alias("cluster_variants"),
    )
