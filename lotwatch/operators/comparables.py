"""Comparable sales: for each car on sale, the most similar cars already sold.

A nearest-value join. Cars of one make, model, fuel, gearbox and model year are
lined up by mileage, sold and unsold ones together, and every unsold car looks a
few places up and down instead of at all sales of its group. Only the best few
sales of one exact mileage can ever be among the nearest, so the rest is dropped
before the line is formed: its length is bounded by the number of different
mileages, however many cars a group has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from lotwatch.settings import PLACEHOLDER_MILEAGES

#: What two cars must share, apart from a model year at most one apart.
SAME_CAR = ("manufacturer", "model", "fuel", "gearbox")


def _nearest(sales: Column, count: int) -> Column:
    return F.slice(F.array_sort(sales), 1, count)


def comparable_sales(prepared: DataFrame, last_prices: DataFrame, count: int = 5) -> DataFrame:
    """Up to ``count`` sold cars per unsold one, by mileage difference, newest sale, lowest id.

    ``prepared`` are the prepared rows, one per id; ``last_prices`` holds ``id`` and
    ``price``, the last asking price. Cars without a mileage, or with a placeholder
    for it, and those lacking any of SAME_CAR take no part.
    """
    known = F.col("mileage").isNotNull() & ~F.col("mileage").isin(*PLACEHOLDER_MILEAGES)
    for column in SAME_CAR:
        known = known & F.col(column).isNotNull()
    cars = prepared.where(known).select("id", *SAME_CAR, "model_year", "mileage", "date_sold_valid")
    line, place = [*SAME_CAR, "model_year"], [*SAME_CAR, "model_year", "mileage"]

    newest = Window.partitionBy(*place).orderBy(F.desc("date_sold_valid"), "id")
    sold = cars.where(F.col("date_sold_valid").isNotNull()).withColumn("_rank", F.row_number().over(newest)).where(F.col("_rank") <= count)
    sale = F.struct("mileage", F.col("date_sold_valid").alias("date_sold"), F.col("id").alias("sold_id"))
    sold = sold.groupBy(*place).agg(F.collect_list(sale).alias("_sales"), F.lit(False).alias("_asked"))

    years = F.array(*(F.col("model_year") + d for d in (-1, 0, 1)))
    unsold = cars.where(F.col("date_sold_valid").isNull()).withColumn("model_year", F.explode(years)).drop("date_sold_valid")
    asked = unsold.select(*place).distinct().select(*place, F.lit(None).cast(sold.schema["_sales"].dataType).alias("_sales"), F.lit(True).alias("_asked"))
    places = sold.union(asked).groupBy(*place).agg(F.first("_sales", ignorenulls=True).alias("_sales"), F.bool_or("_asked").alias("_asked"))

    along = f"OVER (PARTITION BY {', '.join(line)} ORDER BY mileage)"
    around = [F.expr(f"{side}(_sales, {n}) IGNORE NULLS {along}") for side in ("lag", "lead") for n in range(1, count + 1)]
    near = places.select(*place, "_asked", F.flatten(F.array_compact(F.array("_sales", *around))).alias("_sales")).where("_asked")

    def ranked(s: Column) -> Column:
        diff = s["mileage"] - F.col("mileage")
        return F.struct(F.abs(diff).alias("distance"), (-F.unix_date(s["date_sold"])).alias("age"), s["sold_id"].alias("sold_id"), s["date_sold"].alias("date_sold"), diff.alias("mileage_diff"))

    near = near.select(*place, _nearest(F.transform("_sales", ranked), count).alias("_sales"))
    best = unsold.join(near, place).groupBy("id").agg(_nearest(F.flatten(F.collect_list("_sales")), count).alias("_sales"))
    ranks = best.select("id", F.posexplode("_sales").alias("rank", "sale")).select("id", (F.col("rank") + 1).alias("rank"), "sale.sold_id", "sale.date_sold", "sale.mileage_diff")
    prices = last_prices.select(F.col("id").alias("sold_id"), F.col("price").cast("double").alias("last_price"))
    return ranks.join(prices, "sold_id", "left").select("id", "rank", "sold_id", "date_sold", "mileage_diff", "last_price")
