"""What recent months' revenue will reach once late visits and bills are recorded.

The delay between a visit and the day both it and its bill are on record is
known only for what has arrived.  Its distribution is therefore built from the
longest delay down: for each delay, the share of revenue arriving exactly then
is taken among the visits old enough to show it.  A month's known revenue is
divided by the share that such visits have usually brought in by now.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carepulse.session import checkpoint_dir


def arrived_shares(arrivals: DataFrame) -> DataFrame:
    """(age, share): the share of revenue on record by ``age`` days after the visit.

    ``arrivals`` has delay, age and amount, where age is the visit's age when
    last looked at and delay is less than it.  The running sums go over one row
    per day of delay, so the calendar bounds them, not the number of visits.
    """
    enter = arrivals.groupBy(F.col("delay").alias("day")).agg(F.sum("amount").alias("came"))
    leave = arrivals.groupBy(F.col("age").alias("day")).agg(F.sum("amount").alias("left"))
    days = enter.join(leave, "day", "full_outer").na.fill(0.0, ["came", "left"])
    up_to = Window.orderBy("day")
    longer = Window.orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
    kept = F.when(F.col("came") < F.col("held"), 1 - F.col("came") / F.col("held")).otherwise(1.0)
    return (days.withColumn("held", F.sum(F.col("came") - F.col("left")).over(up_to))
            .withColumn("kept", F.when(F.col("held") > 0, kept).otherwise(1.0))
            .select("day", F.coalesce(F.product("kept").over(longer), F.lit(1.0)).alias("share")))


def revenue_completion_estimate(billed: DataFrame, visits: DataFrame, as_of: _dt.datetime) -> DataFrame:
    """Known and estimated final revenue of each month that ended by ``as_of``.

    ``billed`` holds the billed visits on record by then (visit_date,
    amount_paid, known_at); ``visits`` all staged visits on record (visit_date).
    The visits of each day weigh the shares of a month, since the last days of a
    month may not have brought in anything yet.
    """
    checkpoint_dir(billed.sparkSession)
    today = F.lit(as_of).cast("timestamp").cast("date")
    age = F.greatest(F.datediff(today, "visit_date"), F.lit(0))
    cells = billed.groupBy(
        "visit_date", F.greatest(F.datediff("known_at", "visit_date"), F.lit(0)).alias("delay")).agg(
        F.sum("amount_paid").alias("paid")).checkpoint()
    shares = arrived_shares(cells.select("delay", (age + 1).alias("age"), F.col("paid").cast("double").alias("amount")))
    month = F.trunc("visit_date", "month").alias("month")
    # The share at a visit's age is that of the longest delay seen that is not above it.
    ages = visits.groupBy("visit_date").agg(F.count(F.lit(1)).alias("n")).withColumn("day", age)
    by_age = Window.orderBy("day", F.col("visit_date").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    placed = (ages.select("day", "visit_date", "n", F.lit(None).cast("double").alias("share"))
              .unionByName(shares.select("day", F.lit(None).cast("date").alias("visit_date"),
                                         F.lit(None).cast("long").alias("n"), "share"))
              .withColumn("share", F.coalesce(F.last("share", ignorenulls=True).over(by_age), F.lit(0.0)))
              .filter("visit_date is not null"))
    expected = placed.groupBy(month).agg((F.sum(F.col("n") * F.col("share")) / F.sum("n")).alias("arrived"))
    known = cells.groupBy(month).agg(F.sum("paid").cast("decimal(20,2)").alias("known_revenue"))
    revenue = F.col("known_revenue").cast("double")
    return (known.filter(F.last_day("month") < today).join(expected, "month", "left")
            .select(F.year("month").alias("year"), F.month("month").alias("month"), "known_revenue",
                    F.when(F.col("arrived") > 0, revenue / F.col("arrived")).otherwise(revenue)
                    .alias("estimated_revenue")))
