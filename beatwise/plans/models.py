"""Learned and fitted answers: clearance prediction, age imputation and count forecasts.

Models are trained with Spark ML on the cluster; fitting statistics (medians, least-squares
sums) are grouped aggregates, so nothing is collected to the driver but model coefficients.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from beatwise.functions.dates import parse_report_date, year_of
from beatwise.functions.status import cleared_label
from beatwise.operators.joins import broadcast_if_bounded
from beatwise.operators.lineage import cut_lineage

# Report attributes used as categories (NULL becomes its own category) and as numbers.
CATEGORICAL_FEATURES = ["area_id", "offense_code", "premise_code", "weapon_code", "victim_sex"]
NUMERIC_FEATURES = ["victim_age", "occurred_hhmm"]


def closure_examples(incidents: DataFrame) -> DataFrame:
    """Rows with a known outcome (cleared 1, open 0), their report year and the features."""
    def category(c):
        text = F.col(c).cast("string")
        return (F.when(text.isNull(), F.lit("<null>")).when(F.trim(text) == "", F.lit("<blank>"))
                .otherwise(text).alias(c))

    rows = incidents.select(
        *[category(c) for c in CATEGORICAL_FEATURES],
        F.coalesce(F.col("victim_age"), F.lit(-1)).cast("double").alias("victim_age"),
        F.coalesce((F.col("occurred_hhmm") / 100).cast("int"), F.lit(-1)).cast("double")
        .alias("occurred_hhmm"),
        cleared_label("status_code").cast("double").alias("label"),
        year_of("reported_at").alias("year"))
    return rows.where(F.col("label").isNotNull() & F.col("year").isNotNull())


def closure_classifier(incidents: DataFrame, train_until: int = 2021, test_from: int = 2022,
                       first_year: int = 2010, max_iter: int = 50,
                       reg_param: float = 0.01) -> DataFrame:
    """Train on reports up to ``train_until``, score reports from ``test_from`` on, and return
    ``train_rows, test_rows, auc`` (area under the ROC curve on the test rows).

    The model is a regularised logistic regression over one-hot categories (NULL and blank are
    categories of their own; codes unseen in training get a reserved slot) plus the victim age
    and the hour of occurrence. Training is distributed L-BFGS: each iteration is one pass that
    sums gradients across tasks, so cost grows linearly with the rows. The status is never a
    feature.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler

    examples = closure_examples(incidents)
    train = examples.where(F.col("year").between(first_year, train_until))
    test = examples.where(F.col("year") >= test_from)
    indexed = [f"{c}_ix" for c in CATEGORICAL_FEATURES]
    encoded = [f"{c}_oh" for c in CATEGORICAL_FEATURES]
    stages = [StringIndexer(inputCol=c, outputCol=i, handleInvalid="keep")
              for c, i in zip(CATEGORICAL_FEATURES, indexed)]
    stages.append(OneHotEncoder(inputCols=indexed, outputCols=encoded, handleInvalid="keep"))
    stages.append(VectorAssembler(inputCols=encoded + NUMERIC_FEATURES, outputCol="features"))
    stages.append(LogisticRegression(labelCol="label", featuresCol="features", maxIter=max_iter,
                                     regParam=reg_param, standardization=True))
    fitted = Pipeline(stages=stages).fit(train)
    auc = BinaryClassificationEvaluator(numBins=0, labelCol="label", rawPredictionCol="rawPrediction",
                                        metricName="areaUnderROC").evaluate(fitted.transform(test))
    counts = examples.agg(
        F.count(F.when(F.col("year").between(first_year, train_until), 1)).alias("train_rows"),
        F.count(F.when(F.col("year") >= test_from, 1)).alias("test_rows"))
    return counts.select("train_rows", "test_rows", F.lit(float(auc)).alias("auc"))


# Recorded ages; anything else means the age was not recorded and is imputed.
MIN_RECORDED_AGE, MAX_RECORDED_AGE = 1, 120
# Grouping levels for the imputed age, most specific first.
IMPUTATION_LEVELS = [
    ("offense_sex_descent", ["offense_code", "victim_sex", "victim_descent"]),
    ("offense", ["offense_code"]),
    ("all", []),
]


def impute_ages(known: DataFrame, targets: DataFrame, parent_weight: int = 20) -> DataFrame:
    """``targets`` with ``imputed_age`` and ``basis`` added, learned from the ages in ``known``.

    The age is the median recorded age of rows like it: of all rows, of the same offense, and of
    the same offense, victim sex and descent. Each group is blended with the wider one, which
    counts like ``parent_weight`` rows, so small groups lean on it and large ones hardly do.
    ``basis`` names the narrowest group with recorded ages. Medians come from Spark's
    bounded-memory quantile sketch; group tables are stored once and broadcast after a size check.
    """
    out, age, basis = targets.select("*"), None, None
    helpers = []
    for name, keys in reversed(IMPUTATION_LEVELS):
        median, rows = f"_median_{name}", f"_rows_{name}"
        stats = known.groupBy(*keys).agg(F.percentile_approx("victim_age", 0.5, 1000).alias(median),
                                         F.count(F.lit(1)).alias(rows))
        if keys:
            stats = broadcast_if_bounded(cut_lineage(stats))
            cond = [out[k].eqNullSafe(stats[k]) for k in keys]
            out = out.join(stats, cond, "left").select(*[out[c] for c in out.columns], median, rows)
            blend = (F.col(rows) * F.col(median) + parent_weight * age) / (F.col(rows) + parent_weight)
            age, basis = F.coalesce(blend, age), F.when(F.col(rows) > 0, name).otherwise(basis)
        else:
            out = _attach_scalar(out, stats)
            age, basis = F.col(median), F.when(F.col(rows) > 0, name)
        helpers += [median, rows]
    return out.withColumns({"imputed_age": F.round(age).cast("int"), "basis": basis}).drop(*helpers)


def victim_age_imputation(incidents: DataFrame, parent_weight: int = 20) -> DataFrame:
    """A plausible age for every row whose victim age was not recorded (see :func:`impute_ages`).

    Returns ``incident_id, area_id, offense_code, victim_sex, victim_descent, victim_age,
    imputed_age, basis``.
    """
    age = F.col("victim_age")
    recorded = age.between(MIN_RECORDED_AGE, MAX_RECORDED_AGE)
    known = incidents.where(recorded)
    missing = incidents.where(~recorded | age.isNull()).select(
        "incident_id", "area_id", "offense_code", "victim_sex", "victim_descent", "victim_age")
    return impute_ages(known, missing, parent_weight)


def _attach_scalar(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a one-row aggregate as literals (read once; never grows)."""
    row = one_row.first()
    return df.withColumns({k: F.lit(v) for k, v in row.asDict().items()})


def monthly_count_forecast(incidents: DataFrame, half_life: int = 12) -> DataFrame:
    """The row count of every area in the month after the table's last one.

    Months without rows count as zero, up to that last month. Per area a least-squares line is
    fitted to its whole history, a month's weight halving every ``half_life`` months, and scaled
    by the month's seasonal index (mean of that calendar month over the mean month). Fitting uses
    grouped sums only.
    Returns ``area_id, forecast_month, forecast, last_month_rows, trend_per_month``.
    """
    monthly = (incidents.select("area_id", F.trunc(parse_report_date("reported_at"), "month").alias("month"))
               .where(F.col("month").isNotNull())
               .groupBy("area_id", "month").agg(F.count(F.lit(1)).alias("rows")))
    monthly = cut_lineage(monthly)
    last = F.lit(monthly.agg(F.max("month")).first()[0]).cast("date")
    span = monthly.groupBy("area_id").agg(F.min("month").alias("lo"), last.alias("hi"))
    grid = span.select("area_id", "hi", F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH")))
                       .alias("month"))
    full = (grid.join(monthly, ["area_id", "month"], "left")
            .withColumn("rows", F.coalesce("rows", F.lit(0)).cast("double"))
            .withColumn("t", F.months_between("month", "hi").cast("int")))
    season = (full.groupBy("area_id", F.month("month").alias("moy")).agg(F.avg("rows").alias("moy_mean"))
              .withColumn("area_mean", F.avg("moy_mean").over(Window.partitionBy("area_id")))
              .withColumn("index", F.when(F.col("area_mean") > 0, F.col("moy_mean") / F.col("area_mean"))
                          .otherwise(1.0)))
    w, t, y = F.pow(F.lit(2.0), F.col("t") / half_life), F.col("t"), F.col("rows")
    fit = full.groupBy("area_id").agg(
        F.sum(w).alias("n"), F.sum(w * t).alias("st"), F.sum(w * y).alias("sy"),
        F.sum(w * t * t).alias("stt"), F.sum(w * t * y).alias("sty"),
        F.max("hi").alias("hi"),
        F.max(F.when(F.col("t") == 0, F.col("rows"))).alias("last_month_rows"))
    denom = F.col("n") * F.col("stt") - F.col("st") * F.col("st")
    slope = F.when(denom > 1e-9, (F.col("n") * F.col("sty") - F.col("st") * F.col("sy")) / denom).otherwise(0.0)
    fit = fit.withColumn("b", slope).withColumn("a", (F.col("sy") - F.col("b") * F.col("st")) / F.col("n"))
    nxt = fit.withColumn("forecast_month", F.add_months("hi", 1))
    nxt = nxt.withColumn("moy", F.month("forecast_month")).join(
        season.select("area_id", "moy", "index"), ["area_id", "moy"], "left")
    base = F.col("a") + F.col("b")
    return nxt.select("area_id", "forecast_month",
                      F.greatest(F.lit(0.0), base * F.coalesce("index", F.lit(1.0))).alias("forecast"),
                      F.col("last_month_rows").cast("long").alias("last_month_rows"),
                      F.col("b").alias("trend_per_month"))
