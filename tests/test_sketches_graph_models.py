"""Approximate, graph and learnt queries checked against brute force and held-out data."""

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Observation
from pyspark.sql import functions as F

from orderlake.operators.graph import connected_components
from orderlake.operators.sketches import heavy_hitters, overcount
from orderlake.plans import analytics, identity, models
from orderlake.plans.gold import GoldTables
from orderlake.plans.silver import SilverTables
from orderlake.session import checkpoint_dir


def _components(pairs):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_via = {}
    for node, via in pairs:
        if node is None or via is None:
            continue
        find(node)
        if via in by_via:
            a, b = find(node), find(by_via[via])
            if a != b:
                parent[max(a, b)] = min(a, b)
        else:
            by_via[via] = node
    groups = {}
    for n in parent:
        groups.setdefault(find(n), []).append(n)
    out = {}
    for members in groups.values():
        for n in members:
            out[n] = (min(members), len(members))
    return out


def test_components_on_made_up_chain(spark):
    checkpoint_dir(spark)
    # A chain u1-c1-u2-c2-u3 plus an isolated u4, a repeated link and NULLs.
    pairs = [("u1", "c1"), ("u2", "c1"), ("u2", "c2"), ("u3", "c2"), ("u4", "c9"), ("u1", "c1"), (None, "c1"), ("u5", None)]
    df = spark.createDataFrame(pairs, "customer_unique_id string, customer_id string")
    got = {r[0]: (r[1], r[2]) for r in connected_components(df, "customer_unique_id", "customer_id").collect()}
    assert got == _components(pairs)


def test_identity_groups_match_union_find(spark, sf001):
    checkpoint_dir(spark)
    from orderlake.plans.bronze import bronze_customers

    lines = bronze_customers(spark, sf001)
    pairs = [tuple(r) for r in lines.select("customer_unique_id", "customer_id").collect()]
    got = {r[0]: (r[1], r[2]) for r in identity.customer_identity_groups(spark, sf001).collect()}
    assert got == _components(pairs)


def test_heavy_hitters_meet_their_bounds(spark, sf001):
    items = SilverTables(spark, sf001).order_items().where(F.col("seller_id").isNotNull())
    n = items.count()
    exact = {r[0]: r[1] for r in items.groupBy("seller_id").count().collect()}
    # Few tracked values and many partitions, so the sketches really drop values.
    got = {r[0]: r[1] for r in heavy_hitters(items.repartition(16), "seller_id", 0.01, tracked=384).collect()}
    bound = n * overcount(384)
    for seller, count in exact.items():
        if count >= 0.01 * n:
            assert seller in got
    for seller, est in got.items():
        assert exact[seller] <= est <= exact[seller] + bound
        assert exact[seller] >= 0.01 * n - bound
    assert max(exact, key=exact.get) in got


def test_approx_top_sellers_error_bounds(spark, sf001):
    items = SilverTables(spark, sf001).order_items().where(F.col("seller_id").isNotNull())
    n = items.count()
    exact = {r[0]: r[1] for r in items.groupBy("seller_id").count().collect()}
    got = {r[0]: r[1] for r in identity.approx_top_sellers(spark, sf001).collect()}
    assert {s for s, c in exact.items() if c >= 0.01 * n} <= set(got)
    assert all(exact[s] >= 0.009 * n and abs(exact[s] - e) <= 0.001 * n for s, e in got.items())


def test_approx_distinct_buyers_within_five_percent(spark, sf001):
    g = GoldTables(spark, sf001)
    fact, customers = g.fact_orders(one_holiday_per_date=True), g.silver.customers()
    est = {r.month: (r.orders, r.buyers_estimate) for r in analytics.approx_distinct_buyers_by_month(spark, sf001).collect()}
    p = analytics.purchases(fact, customers)
    exact = {
        r.month: r.n
        for r in p.groupBy(F.trunc("purchased_at", "month").alias("month")).agg(F.count_distinct("customer_unique_id").alias("n")).collect()
    }
    assert set(est) == set(exact)
    for m, (orders, e) in est.items():
        assert abs(e - exact[m]) <= 0.05 * exact[m] and e <= orders


def test_approx_quantiles_rank_error(spark, sf001):
    fact = GoldTables(spark, sf001).fact_orders(one_holiday_per_date=True).where(F.col("days_to_deliver").isNotNull())
    values = {}
    for r in fact.select("customer_state", "days_to_deliver").collect():
        values.setdefault(r[0], []).append(r[1])
    for r in analytics.approx_delivery_days_quantiles(spark, sf001).collect():
        vals = values[r.customer_state]
        n = len(vals)
        assert r.orders == n
        for q, v in ((0.5, r.p50_days), (0.9, r.p90_days)):
            assert v in vals
            assert sum(x < v for x in vals) <= q * n + 0.01 * n
            assert sum(x <= v for x in vals) >= q * n - 0.01 * n


@pytest.fixture(scope="module")
def fact(spark, sf001):
    return GoldTables(spark, sf001).fact_orders(one_holiday_per_date=True).persist()


def test_classifier_auc_and_determinism(fact):
    scored = models.build_late_delivery_classifier(fact)
    labelled = scored.join(fact.select("order_id", F.col("is_late").cast("double").alias("label")), "order_id")
    auc = BinaryClassificationEvaluator(rawPredictionCol="late_probability", labelCol="label").evaluate(labelled)
    assert auc >= 0.65
    probs = scored.select("late_probability").collect()
    assert all(0.0 <= p[0] <= 1.0 for p in probs)
    again = models.build_late_delivery_classifier(fact)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, scored.collect()))


def test_classifier_scores_after_the_session_observed_metrics(spark):
    observed = Observation()
    spark.range(3).observe(observed, F.count(F.lit(1)).alias("rows")).write.format("noop").mode("overwrite").save()
    assert observed.get["rows"] == 3
    # Made-up orders: those with a short promise arrive late.
    fact = spark.range(40).select(
        F.col("id").cast("string").alias("order_id"),
        F.expr("timestamp_ntz'2018-06-11 10:00:00' + make_dt_interval(id)").alias("purchased_at"),
        F.expr("timestamp_ntz'2018-06-11 12:00:00' + make_dt_interval(id)").alias("approved_at"),
        F.expr("timestamp_ntz'2018-06-21 10:00:00' + make_dt_interval(id)").alias("delivered_at"),
        F.expr("timestamp_ntz'2018-06-16 10:00:00' + make_dt_interval(id + 10 * (id % 2))").alias("estimated_delivery_at"),
        F.lit("SP").alias("customer_state"),
        F.lit(1).alias("item_count"),
        F.lit(10.0).alias("product_value"),
        F.lit(2.0).alias("freight_value"),
        F.lit(False).alias("is_holiday_purchase"),
        F.lit(True).alias("is_delivered"),
        F.expr("id % 2 = 0").alias("is_late"),
    )
    scored = {int(r[0]): r[1] for r in models.build_late_delivery_classifier(fact).collect()}
    assert sorted(scored) == list(range(20, 40))
    assert all((p > 0.5) == (i % 2 == 0) for i, p in scored.items())


def test_forecast_is_no_worse_than_the_mean_on_held_out_orders(fact):
    delivered = fact.where(F.col("is_delivered") & F.col("days_to_deliver").isNotNull())
    train = delivered.where(F.col("purchased_at") < "2018-01-01")
    held = delivered.where(F.col("purchased_at") >= "2018-01-01")
    # Pretend the held-out orders are still open, train on the rest.
    pending = held.withColumn("is_delivered", F.lit(False)).withColumn("delivered_at", F.lit(None).cast("timestamp_ntz"))
    pred = models.build_delivery_days_forecast(train.unionByName(pending))
    j = pred.join(held.select("order_id", "days_to_deliver"), "order_id")
    mae = j.agg(F.avg(F.abs(F.col("predicted_days") - F.col("days_to_deliver")))).first()[0]
    mean = train.agg(F.avg("days_to_deliver")).first()[0]
    baseline = held.agg(F.avg(F.abs(F.col("days_to_deliver") - F.lit(mean)))).first()[0]
    assert j.count() == held.count()
    # Delivery days carry little signal in these tables; the forecast must not do
    # worse than always predicting the training mean.
    assert mae <= baseline * 1.01


def test_exact_percentiles_match_sorting(spark):
    import math
    import random

    from orderlake.operators.quantiles import exact_percentiles

    rnd = random.Random(5)
    # Made-up values with many ties, a NULL and extremes.
    values = [float(rnd.randint(0, 50)) for _ in range(997)] + [None, -3.5, 1e9]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = exact_percentiles(df, "x", (0.0001, 0.5, 0.9, 0.99, 1.0), partitions=7)
    vals = sorted(v for v in values if v is not None)
    n = len(vals)
    assert got["n"] == n and got["max"] == 1e9
    for q in (0.0001, 0.5, 0.9, 0.99, 1.0):
        k = max(1, math.ceil(q * n - 1e-9))
        assert got[q] == vals[k - 1]
