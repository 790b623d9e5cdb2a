"""Jobs that learn from earlier orders, and reports over reviews and payments, worked out by hand."""

from __future__ import annotations

import math
import random

import pytest
from edge import edge_frames
from pyspark.sql import functions as F

from orderlens.plans import late_risk, promises, reports
from orderlens.plans.chronology import bought_latest
from orderlens.sources.schemas import TABLES
from orderlens.sources.tables import Dataset, load_dataset


def test_latest_orders_with_ties(spark):
    rng = random.Random(8)
    rows = [(f"o{i:03d}", f"2018-01-{rng.choice((1, 2, 2, 9)):02d} 10:00:{rng.choice((0, 5)):02d}") for i in range(97)]
    orders = spark.createDataFrame(rows, "order_id string, t string").select("order_id", F.col("t").cast("timestamp_ntz").alias("t"))
    for fraction in (0, 0.01, 0.2, 0.5, 0.8, 1):
        latest = {r.order_id for r in orders.where(bought_latest(orders, fraction, "t")).collect()}
        ranked = sorted(rows, key=lambda r: (r[1], r[0]))
        assert latest == {r[0] for r in ranked[len(rows) - math.ceil(fraction * len(rows)):]}
    assert orders.limit(0).where(bought_latest(orders.limit(0), 0.2, "t")).count() == 0


def test_promise_is_the_smallest_that_held(spark):
    """20 past orders took 1 to 20 days and 5 later ones 15 to 19; the one promise was 16 days."""
    frames = edge_frames(spark)
    days = [*range(1, 21), *range(15, 20)]
    orders = [(f"o{i:02d}", "c1", "delivered", f"2018-0{1 if i < 20 else 2}-01 00:00:00", None, None,
               f"2018-0{1 if i < 20 else 2}-{d + 1:02d} 00:00:00", f"2018-0{1 if i < 20 else 2}-17 00:00:00")
              for i, d in enumerate(days)]
    frames["shop_orders"] = spark.createDataFrame(orders, TABLES["shop_orders"])
    found = promises.route_promise_backtest(Dataset(frames=frames), keep=0.8, min_orders=20).collect()
    assert [tuple(r) for r in found] == [("SP", None, 20, 5, 16, 16.0, 0.4, 0.4)]
    assert promises.route_promise_backtest(Dataset(frames=frames), keep=0.81, min_orders=20).first().new_promise_days == 17
    assert promises.route_promise_backtest(Dataset(frames=frames), min_orders=21).count() == 0
    frames["shop_orders"] = frames["shop_orders"].limit(0)
    assert promises.route_promise_backtest(Dataset(frames=frames)).count() == 0


def test_terms_of_any_script(spark):
    # Made-up comments: accents, a combining mark, other scripts, digits and repeats.
    comments = ["Não não RÁPIDO", "nao, rápido!", "доставка 3x_ok", "数量 ١٢ 😀 ́a", "", " -- "]
    rows = [(str(i), "o", i + 1 if i < 5 else 1, None, text, None, None) for i, text in enumerate(comments)]
    rows += [rows[0], ("8", "o", None, None, "unscored", None, None), ("9", "o", 1, None, None, None, None)]
    found = {r.term: tuple(r)[1:] for r in reports.low_review_terms(spark.createDataFrame(rows, TABLES["order_reviews"])).collect()}
    low, high = (1, 1, 1.0, 2.0), (1, 0, 0.0, 0.0)
    assert found == {"não": low, "rápido": low, "nao": low, "rápido": low, "доставка": high, "3x": high, "ok": high,
                     "数量": high, "١٢": high, "a": high}
    good = spark.createDataFrame([("1", "o", 5, None, "fine", None, None)], TABLES["order_reviews"])
    assert [tuple(r) for r in reports.low_review_terms(good).collect()] == [("fine", 1, 0, 0.0, None)]


def test_reconciliation_adds_up(spark):
    payments = [("a", 1, "x", 1, 10.0), ("a", 1, "x", 1, 10.0), ("a", 1, "x", 1, 10.0), ("b", 1, "x", 1, 5.05),
                ("c", 1, "x", 1, 7.0), ("c", 2, None, 1, None), ("d", 1, "x", 1, 0.1), ("d", 2, "x", 1, 0.2), ("f", 1, "x", 1, 1.0)]
    items = [("a", 1, "p", "s", None, 8.0, 1.99), ("c", 1, "p", "s", None, 7.0, 0.01), ("d", 1, "p", "s", None, 0.3, None),
             ("e", 1, "p", "s", None, 3.0, 1.0), ("f", 1, "p", "s", None, 0.5, 0.5)]
    found = reports.revenue_reconciliation(spark.createDataFrame(items, TABLES["order_items"]),
                                           spark.createDataFrame(payments, TABLES["order_payments"]))
    rows = {r.cause: (r.orders, r.amount) for r in found.collect()}
    assert rows == {"repeated_payment": (1, 20.0), "payment_without_items": (1, 5.05), "items_without_payment": (1, -4.0),
                    "paid_more": (1, 0.01), "paid_less": (1, -0.01)}
    paid, sold = sum(p[4] or 0 for p in payments), sum((i[5] or 0) + (i[6] or 0) for i in items)
    assert sum(amount for _, amount in rows.values()) == pytest.approx(paid - sold)
    nothing = reports.revenue_reconciliation(*[spark.createDataFrame([], TABLES[t]) for t in ("order_items", "order_payments")])
    assert [(r.orders, r.amount) for r in nothing.collect()] == [(0, 0.0)] * 5


def test_nothing_learned_after_purchase_reaches_the_model(spark, small_dir):
    """Features stay the same when everything that happens after purchase is changed."""
    ds = load_dataset(spark, small_dir)
    frames = {name: ds.table(name) for name in TABLES if name != "order_reviews"}
    later = ("order_approved_at", "order_delivered_carrier_date", "order_delivered_customer_date", "order_status")
    frames["shop_orders"] = ds.orders.withColumns({c: F.lit("2019-01-01 00:00:00") for c in later})
    changed, given = (late_risk.purchase_features(d) for d in (Dataset(frames=frames), ds))
    assert given.count() == ds.orders.count()
    assert changed.exceptAll(given).count() == given.exceptAll(changed).count() == 0
    assert not {*later, "late", "review_score", "delivery_days", "delay_days"} & set(given.columns)


def test_every_later_or_open_order_gets_a_risk(spark, medium_dir, tmp_path):
    risks = late_risk.late_delivery_risk_run(spark, medium_dir, str(tmp_path))
    sizes = {r.part: r["count"] for r in late_risk.order_parts(load_dataset(spark, medium_dir)).groupBy("part").count().collect()}
    assert sizes["test"] == math.ceil((sizes["train"] + sizes["test"]) / 5)
    assert risks.count() == sizes["test"] + sizes["open"] == risks.select("order_id").distinct().count()
    assert risks.where("risk IS NULL OR risk < 0 OR risk > 1 OR (late IS NULL) != (part = 'open')").count() == 0
    metrics = spark.read.option("header", True).csv(f"{tmp_path}/model_metrics").collect()
    assert len(metrics) == 1 and metrics[0].preset == "late_delivery" and float(metrics[0].roc_auc) > 0.5


def test_the_model_is_fitted_on_training_orders_alone(spark, small_dir):
    """Dropping half of the test orders, and what became of the others, changes no risk."""
    ds = load_dataset(spark, small_dir)
    orders = late_risk.order_parts(ds).join(late_risk.purchase_features(ds), "order_id").orderBy("order_id").coalesce(1).cache()
    fewer = orders.where("part = 'train' OR order_id < '8'").withColumn("late", F.expr("if(part = 'train', late, NULL)"))
    one, other = ({r.order_id: r.risk for r in late_risk.score_risk(df.coalesce(1), rounds=3).collect()} for df in (orders, fewer))
    assert len(other) < len(one) and other == {k: v for k, v in one.items() if k < "8"} and len(set(other.values())) > 1


def test_too_few_orders_to_learn_from(spark):
    schema = ", ".join(["order_id string, part string, late boolean", *[f"{c} double" for c in late_risk.NUMERIC],
                        *[f"{c} string" for c in late_risk.CATEGORICAL]])
    blank = (*[0.0] * len(late_risk.NUMERIC), *["x"] * len(late_risk.CATEGORICAL))
    rows = [("a", "open", None, *blank), ("b", "train", False, *blank)]
    assert [r.risk for r in late_risk.score_risk(spark.createDataFrame(rows, schema)).collect()] == [0.0]
    assert [r.risk for r in late_risk.score_risk(spark.createDataFrame(rows[:1], schema)).collect()] == [0.5]
