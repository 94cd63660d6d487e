"""Learned estimates over listings, trained and scored with Spark MLlib.

* :func:`price_estimator` learns a fair selling price from sold listings and
  estimates it for every listing still on sale, as a hierarchy of shrunk
  group means; its held-out error is reported next to a segment-mean baseline.
* :func:`sale_probability_model` predicts, for each active listing, the chance
  that it sells within the next 14 days, trained on what happened after
  earlier cut-off dates.

The sale model trains gradient-boosted trees on indexed categorical and
numeric attributes; training and scoring are distributed MLlib stages.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwatch.operators import segments as sg

log = logging.getLogger("lotwatch")

CATEGORICAL = ("manufacturer", "model", "fuel", "gearbox", "body", "mileage_band")
NUMERIC = ("model_year", "mileage", "power")
HOLDOUT_MOD = 5
MISSING = -1.0


def _features(df: DataFrame, numeric: tuple[str, ...]) -> DataFrame:
    out = df
    for c in CATEGORICAL:
        out = out.withColumn(c, F.coalesce(F.col(c).cast("string"), F.lit("(none)")) if c in df.columns else F.lit("(none)"))
    # Trees take no missing values; a missing number becomes a value no real one has.
    for c in numeric:
        value = F.col(c).cast("double") if c in df.columns else F.lit(None).cast("double")
        out = out.withColumn(c, F.coalesce(F.when(~F.isnan(value), value), F.lit(MISSING)))
    return out


def _pipeline(train: DataFrame, numeric: tuple[str, ...], estimator) -> Pipeline:
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep") for c in CATEGORICAL]
    assembler = VectorAssembler(
        inputCols=[f"{c}_ix" for c in CATEGORICAL] + list(numeric), outputCol="features", handleInvalid="keep"
    )
    # Trees need as many bins as the largest category count (plus the unseen bucket).
    widest = max(train.agg(*[F.count_distinct(c).alias(c) for c in CATEGORICAL]).first()) + 2
    estimator.setMaxBins(max(32, widest))
    return Pipeline(stages=[*indexers, assembler, estimator])


@dataclass
class EstimateResult:
    estimates: DataFrame
    holdout_error: DataFrame


# Levels of the price estimator, coarsest first; each refines the one before.
PRICE_LEVELS: tuple[tuple[str, ...], ...] = (
    ("manufacturer",),
    ("manufacturer", "model"),
    ("manufacturer", "model", "model_year"),
    ("manufacturer", "model", "model_year", "fuel", "gearbox"),
    ("manufacturer", "model", "model_year", "fuel", "gearbox", "mileage_band"),
)
PRIOR_WEIGHT = 3.0


def _level_key(cols: tuple[str, ...]):
    return F.struct(*[F.col(c) for c in cols])


def fit_price_levels(train: DataFrame, prior_weight: float = PRIOR_WEIGHT) -> tuple[DataFrame, list[DataFrame]]:
    """Shrunk mean log price per level group, each level pulled toward its parent.

    ``estimate(g) = (sum log price in g + w * estimate(parent of g)) / (n_g + w)``.
    Every level is one aggregate of the training rows; a group of a level is
    joined to its parent group, so nothing is collected.
    """
    logged = train.withColumn("_y", F.log(F.col("price").cast("double")))
    overall = logged.agg(F.avg("_y").alias("_est"))
    tables = []
    parent = None
    for i, cols in enumerate(PRICE_LEVELS):
        agg = logged.groupBy(_level_key(cols).alias(f"_k{i}")).agg(
            F.sum("_y").alias("_sum"), F.count(F.lit(1)).alias("_n")
        )
        if parent is None:
            prior = agg.crossJoin(F.broadcast(overall.withColumnRenamed("_est", "_prior")))
        else:
            keyed = agg.withColumn(f"_k{i - 1}", F.struct(*[F.col(f"_k{i}.{c}") for c in PRICE_LEVELS[i - 1]]))
            prior = keyed.join(parent.withColumnRenamed("_est", "_prior"), f"_k{i - 1}", "left").drop(f"_k{i - 1}")
        est = (F.col("_sum") + F.lit(prior_weight) * F.col("_prior")) / (F.col("_n") + F.lit(prior_weight))
        level = prior.select(f"_k{i}", est.alias("_est"))
        tables.append(level)
        parent = level
    return overall, tables


def apply_price_levels(rows: DataFrame, overall: DataFrame, tables: list[DataFrame]) -> DataFrame:
    """Estimate from the finest level whose group was seen in training."""
    out = rows.crossJoin(F.broadcast(overall.withColumnRenamed("_est", "_est_all")))
    for i, (cols, table) in enumerate(zip(PRICE_LEVELS, tables)):
        out = out.withColumn(f"_k{i}", _level_key(cols)).join(
            table.withColumnRenamed("_est", f"_est{i}"), f"_k{i}", "left"
        ).drop(f"_k{i}")
    finest = F.coalesce(*[F.col(f"_est{i}") for i in reversed(range(len(tables)))], F.col("_est_all"))
    return out.withColumn("estimated_price", F.exp(finest)).drop(
        "_est_all", *[f"_est{i}" for i in range(len(tables))]
    )


def price_estimator(prepared: DataFrame) -> EstimateResult:
    """Fair price for every unsold prepared row, learned from sold rows.

    Sold ids with ``id % 5 == 0`` are held out. The reported error is the
    median of ``|estimate - price| / price`` on them, for the model and for a
    baseline that predicts the mean training price of the row's segment (the
    overall mean when the segment has none).
    """
    sold = prepared.where(F.col("date_sold_valid").isNotNull())
    train = sold.where(F.col("id") % HOLDOUT_MOD != 0)
    held = sold.where(F.col("id") % HOLDOUT_MOD == 0)
    overall, tables = fit_price_levels(train)

    scored = apply_price_levels(held, overall, tables)
    seg_mean = sg.with_seg(train).groupBy("seg").agg(F.avg("price").alias("_seg_mean"))
    overall_mean = train.agg(F.avg("price").alias("_all_mean"))
    base = (
        sg.with_seg(scored)
        .join(seg_mean, "seg", "left")
        .crossJoin(F.broadcast(overall_mean))
        .withColumn("baseline", F.coalesce("_seg_mean", "_all_mean"))
    )

    def rel(c: str):
        return F.abs(F.col(c) - F.col("price")) / F.col("price")

    error = base.agg(
        F.count(F.lit(1)).alias("holdout_rows"),
        F.median(rel("estimated_price")).alias("model_median_rel_error"),
        F.median(rel("baseline")).alias("baseline_median_rel_error"),
    )
    unsold = prepared.where(F.col("date_sold_valid").isNull())
    estimates = apply_price_levels(unsold, overall, tables).select("id", "estimated_price")
    return EstimateResult(estimates, error)


def _cuts_before(events: DataFrame, cutoffs: DataFrame) -> DataFrame:
    cuts = events.where(F.col("new_price") < F.col("old_price")).select("id", "change_date")
    return (
        cuts.join(F.broadcast(cutoffs), F.col("change_date") <= F.col("cutoff"))
        .groupBy("id", "cutoff")
        .agg(F.count(F.lit(1)).alias("cuts_so_far"))
    )


SALE_NUMERIC = ("model_year", "mileage", "power", "price", "age_days", "cuts_so_far", "dealer")


def _as_of_rows(listings: DataFrame, cutoffs: DataFrame, events: DataFrame) -> DataFrame:
    """Listings active at each cut-off, with their features as of that day."""
    active = listings.crossJoin(F.broadcast(cutoffs)).where(
        (F.col("date_added") <= F.col("cutoff"))
        & (F.col("date_sold").isNull() | (F.col("date_sold") > F.col("cutoff")))
    )
    with_cuts = active.join(_cuts_before(events, cutoffs), ["id", "cutoff"], "left")
    return with_cuts.withColumn("age_days", F.datediff("cutoff", "date_added")).withColumn(
        "cuts_so_far", F.coalesce("cuts_so_far", F.lit(0))
    ).withColumn("dealer", F.col("seller").isNotNull().cast("double"))


def sale_probability_model(
    listings: DataFrame,
    events: DataFrame,
    newest: dt.date,
    horizon_days: int = 14,
    training_cutoffs: int = 4,
    seed: int = 7,
) -> EstimateResult:
    """Chance that each listing active on ``newest`` sells within ``horizon_days``.

    Training examples are the listings active on earlier cut-off days (one
    week apart, each at least ``horizon_days`` before ``newest``), labelled by
    whether they were sold within the horizon. The cut-off list is a handful
    of dates, so joining it to every listing multiplies rows by that handful.
    """
    spark = listings.sparkSession
    days = [newest - dt.timedelta(days=horizon_days + 7 * k) for k in range(training_cutoffs)]
    cutoffs = spark.createDataFrame([(d,) for d in days], "cutoff date")
    one = listings.groupBy("id").agg(F.max_by(F.struct(*listings.columns), F.col("internal_id")).alias("_r")).select("_r.*")
    rows = _features(_as_of_rows(one, cutoffs, events), SALE_NUMERIC)
    labelled = rows.withColumn(
        "label",
        (F.col("date_sold").isNotNull() & (F.col("date_sold") <= F.date_add("cutoff", horizon_days))).cast("double"),
    )
    train = labelled.where(F.col("id") % HOLDOUT_MOD != 0)
    held = labelled.where(F.col("id") % HOLDOUT_MOD == 0)
    gbt = GBTClassifier(featuresCol="features", labelCol="label", maxIter=40, maxDepth=4, seed=seed)
    model = _pipeline(train, SALE_NUMERIC, gbt).fit(train)
    auc = BinaryClassificationEvaluator(labelCol="label").evaluate(model.transform(held))
    quality = spark.createDataFrame([(float(auc),)], "holdout_auc double")
    log.info("sale probability model: held-out AUC %.3f", auc)
    today = spark.createDataFrame([(newest,)], "cutoff date")
    current = _features(_as_of_rows(one, today, events), SALE_NUMERIC)
    scored = model.transform(current).select(
        "id", vector_to_array(F.col("probability"))[1].alias("sale_probability_14d")
    )
    return EstimateResult(scored, quality)
