"""A six-order table set whose expected results were worked out by hand.

o1 the plain case; o2 six hours late, ties in category, state and payment type, an
untranslated first item and a mean score of exactly 2; o3 arrives exactly on the estimate
with no category, an unknown seller, zero revenue and no payment; o4 canceled, unknown
buyer, no items and no review; o5 marked delivered without a date, the same product twice;
o6 takes exactly 15 days, no review.
"""

from __future__ import annotations

from orderlens.sources.schemas import TABLES
from orderlens.sources.tables import Dataset

T = "2018-01-{:02d} {}"


def _rows(name, rows):
    cols = TABLES[name].names
    return [tuple(r.get(c) for c in cols) for r in rows]


def edge_frames(spark) -> dict:
    def o(oid, cid, status, buy, delivered, estimate):
        return dict(order_id=oid, customer_id=cid, order_status=status,
                    order_purchase_timestamp=buy, order_delivered_customer_date=delivered,
                    order_estimated_delivery_date=estimate)

    orders = [
        o("o1", "c1", "delivered", T.format(1, "00:00:00"), T.format(6, "12:00:00"), T.format(11, "00:00:00")),
        o("o2", "c2", "delivered", T.format(1, "00:00:00"), T.format(11, "06:00:00"), T.format(11, "00:00:00")),
        o("o3", "c3", "delivered", T.format(1, "00:00:00"), T.format(21, "00:00:00"), T.format(21, "00:00:00")),
        o("o4", "c9", "canceled", T.format(1, "00:00:00"), None, T.format(11, "00:00:00")),
        o("o5", "c1", "delivered", T.format(1, "00:00:00"), None, T.format(11, "00:00:00")),
        o("o6", "c3", "delivered", T.format(1, "00:00:00"), T.format(16, "00:00:00"), T.format(21, "00:00:00")),
    ]

    def i(oid, n, pid, sid, price, freight):
        return dict(order_id=oid, order_item_id=n, product_id=pid, seller_id=sid, price=price,
                    freight_value=freight, shipping_limit_date=T.format(2, "00:00:00"))

    items = [i("o1", 1, "p1", "s1", 100.0, 10.0), i("o2", 1, "p2", "s1", 20.0, 5.0),
             i("o2", 2, "p1", "s2", 30.0, 5.0), i("o3", 1, "p3", "s9", 0.0, 8.0),
             i("o5", 1, "p1", "s1", 40.0, 4.0), i("o5", 2, "p1", "s1", 40.0, 4.0),
             i("o6", 1, "p1", "s2", 50.0, 10.0)]

    def p(oid, seq, kind, inst, value):
        return dict(order_id=oid, payment_sequential=seq, payment_type=kind,
                    payment_installments=inst, payment_value=value)

    payments = [p("o1", 1, "credit_card", 3, 110.0), p("o2", 1, "voucher", 1, 20.0),
                p("o2", 2, "credit_card", 2, 40.0), p("o4", 1, "boleto", 1, 30.0),
                p("o5", 1, "boleto", 1, 88.0), p("o6", 1, "debit_card", 1, 60.0)]

    def r(rid, oid, score, message):
        return dict(review_id=rid, order_id=oid, review_score=score,
                    review_comment_message=message, review_creation_date=T.format(20, "00:00:00"),
                    review_answer_timestamp=T.format(21, "10:00:00"))

    reviews = [r("r1", "o1", 5, "good"), r("r2", "o2", 1, None), r("r3", "o2", 3, None),
               r("r4", "o3", 2, "slow"), r("r5", "o3", 3, None), r("r6", "o5", 1, None)]
    buyers = [dict(customer_id="c1", customer_unique_id="u1", customer_state="SP",
                   customer_city="santos", customer_zip_code_prefix="11000"),
              dict(customer_id="c2", customer_unique_id="u1", customer_state="SP",
                   customer_city="campinas", customer_zip_code_prefix="13000"),
              dict(customer_id="c3", customer_unique_id="u2", customer_state="RJ",
                   customer_city="niteroi", customer_zip_code_prefix="24000")]
    merchants = [dict(seller_id="s1", seller_state="SP", seller_city="x", seller_zip_code_prefix="1"),
                 dict(seller_id="s2", seller_state="MG", seller_city="y", seller_zip_code_prefix="2")]
    products = [dict(product_id="p1", product_category_name="beleza"),
                dict(product_id="p2", product_category_name="jogos"),
                dict(product_id="p3", product_category_name=None)]
    names = [dict(product_category_name="beleza", product_category_name_english="beauty")]
    data = {"shop_orders": orders, "order_items": items, "order_payments": payments,
            "order_reviews": reviews, "buyers": buyers, "merchants": merchants,
            "products": products, "category_names": names}
    return {name: spark.createDataFrame(_rows(name, rows), TABLES[name])
            for name, rows in data.items()}


def edge_dataset(spark) -> Dataset:
    return Dataset(frames=edge_frames(spark))
