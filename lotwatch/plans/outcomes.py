"""Ready-to-run jobs that judge prices, sellers and reports by what happened next.

Each takes ``(spark, data_dir)`` and returns a DataFrame, like those in
:mod:`lotwatch.plans.queries`.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwatch.operators import comparables, vehicles
from lotwatch.operators import market as mk
from lotwatch.operators import prices as pr
from lotwatch.plans import history
from lotwatch.plans.inputs import Inputs

#: Days after a report until its outcome is read.
BACKTEST_DAYS = 14


def last_asking_prices(obs: DataFrame) -> DataFrame:
    """Each listing's lowest price on the newest day that has one."""
    return pr.daily_prices(obs).groupBy("id").agg(F.max_by("price", "snapshot_date").alias("price"))


def comparable_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every car on sale, the five most similar cars sold and their last asking prices."""
    inp = Inputs(spark, data_dir)
    return comparables.comparable_sales(inp.prepared(), last_asking_prices(inp.obs))


def vehicle_resale_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each vehicle through its successive listings: seller, gap, price and mileage changes."""
    inp = Inputs(spark, data_dir)
    return vehicles.vehicle_resale_history(vehicles.listing_offers(inp.merged_lifecycle), inp.vins)


def seller_response_to_cuts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per seller, how soon listings are cut in price and sell, and whether one goes with the other."""
    inp = Inputs(spark, data_dir)
    clean, _ = pr.price_log_cleanup(inp.price_log, inp.settings)
    return mk.seller_response_to_cuts(vehicles.listing_offers(inp.merged_lifecycle), clean.unionByName(inp.events), inp.premises)


def report_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether cars in low-risk segments, or priced as recommended, sold sooner.

    Covers the days of the newest snapshot's month whose outcome is known by then.
    """
    inp = Inputs(spark, data_dir)
    newest = inp.newest_date
    past = pr.stored_and_new_history(inp.price_log, inp.events)
    last = newest - dt.timedelta(days=BACKTEST_DAYS)
    return history.report_backtest(inp.listings, inp.obs, past, newest.replace(day=1), last, inp.settings, inp.dates, BACKTEST_DAYS)
