"""Who will deposit next month: a logistic regression on each user's past deposits and orders."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerhouse.functions.literals import ts_lit

#: What the model sees of a user, all on scales of a few units.
FEATURES = ("deposits", "recent", "latest", "orders", "age", "newcomer", "idle")


def activity(vault: dict[str, DataFrame], before) -> DataFrame:
    """``user_hash_key, registration_date`` and, for each day with any, the user's ``deposits`` and ``orders`` before a time.

    A day's events are counted in one row per user, so a busy login weighs no more than its number of days; users
    without events have one row without a day.
    """
    deposits = vault["s_operations"].where((F.col("operation_type") == "deposit") & (F.col("operation_date") < ts_lit(before)))
    orders = vault["s_orders"].where(F.col("order_close_date") < ts_lit(before))
    events = (deposits.select("login_hash_key", F.to_date("operation_date").alias("day"), F.lit(1).alias("deposits"), F.lit(0).alias("orders"))
              .unionByName(orders.select("login_hash_key", F.to_date("order_close_date").alias("day"), F.lit(0).alias("deposits"), F.lit(1).alias("orders"))))
    per_login = events.groupBy("login_hash_key", "day").agg(F.sum("deposits").alias("deposits"), F.sum("orders").alias("orders"))
    links = vault["l_user_login"].select("user_hash_key", "login_hash_key")
    per_user = per_login.join(links, "login_hash_key").groupBy("user_hash_key", "day").agg(
        F.sum("deposits").alias("deposits"), F.sum("orders").alias("orders"))
    users = vault["s_users"].where(F.col("registration_date") < ts_lit(before)).select("user_hash_key", "registration_date")
    return users.join(per_user, "user_hash_key", "left")


def described(known: DataFrame, start: Column, end: Column | None = None) -> DataFrame:
    """Each user registered before ``start`` as the model sees them then; with ``end``, also whether they deposited until then."""
    first, day = F.to_date(start), F.col("day")
    past = F.when(day < first, F.col("deposits"))
    gap = F.datediff(first, F.max(F.when(past > 0, day)))
    age = F.datediff(first, F.to_date(F.first("registration_date")))
    features = {
        "deposits": F.log1p(F.coalesce(F.sum(past), F.lit(0))),
        "recent": F.log1p(F.coalesce(F.sum(F.when(day >= F.date_sub(first, 30), past)), F.lit(0))),
        "latest": F.exp(-F.coalesce(F.greatest(gap, F.lit(0)), F.lit(10_000)) / 30),
        "orders": F.log1p(F.coalesce(F.sum(F.when(day < first, F.col("orders"))), F.lit(0))),
        "age": F.log1p(age / 30),
        "newcomer": F.exp(-age / 10),
        "idle": F.when(F.sum(past) > 0, 0).otherwise(1),
    }
    label = [] if end is None else [F.max(F.coalesce((day >= first) & (day < F.to_date(end)) & (F.col("deposits") > 0), F.lit(False)).cast("int")).alias("label")]
    return known.where(F.col("registration_date") < start).groupBy("user_hash_key").agg(
        *(value.cast("double").alias(name) for name, value in features.items()), *label)


def scored(past: DataFrame, now: DataFrame) -> DataFrame:
    """``user_hash_key, score`` of ``now`` by a model of ``past``; without users to learn from, every score is 0."""
    if not past.take(1):
        return now.select("user_hash_key", F.lit(0.0).alias("score"))
    vector = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    model = LogisticRegression(regParam=1e-3, maxIter=50).fit(vector.transform(past))
    # The weights alone go to the tasks: a fitted model refers to its session, which can't be sent once it has observed a write.
    margin = sum((F.col(name) * float(weight) for name, weight in zip(FEATURES, model.coefficients)), F.lit(float(model.intercept)))
    return now.select("user_hash_key", (1 / (1 + F.exp(-margin))).alias("score"))
