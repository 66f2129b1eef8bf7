"""Models learn the expected patterns from small datasets, without data leakage."""

from datetime import date

import pytest

from tests.support import (
    assert_same_rows,
    on_day,
    make_orders_df,
    make_products_df,
    collect_rows,
)
from tillroll.models.categories import suggest_categories
from tillroll.models.forecast import demand_forecast
from tillroll.models.recommendations import recommend
from tillroll.models.return_risk import return_risk
from tillroll.models.segments import customer_segments

CUTOFF_DATE = date(2024, 3, 22)
INVALID_ORDERS = [
    {},
    on_day(1, order_date="soon"),
    on_day(1, product_id=None, customer_id=None),
]


def catalog(spark, **categories):
    listings = [
        {"productid": product, "categoryname": category}
        for category, products in categories.items()
        for product in products
    ]
    return make_products_df(spark, [*listings, *listings, {}])


def test_forecast_learns_weekly_seasonality_and_ignores_future_orders(spark):
    friday_orders = [on_day(day) for day in (1, 8, 15)] * 20 + INVALID_ORDERS
    future_orders = [on_day(23), on_day(23, product_id="new")] * 50
    baseline_df, with_future_df = (
        demand_forecast(make_orders_df(spark, rows), CUTOFF_DATE, days=7)
        for rows in (friday_orders, friday_orders + future_orders)
    )
    assert_same_rows(
        baseline_df.drop("actual_units"), with_future_df.drop("actual_units")
    )
    friday, *other_days = with_future_df.orderBy("forecast_day").collect()
    assert friday.forecast_units == pytest.approx(20, rel=0.3)
    assert max(day.forecast_units for day in other_days) < 1
    assert [day.actual_units for day in other_days] == [50, 0, 0, 0, 0, 0]


def test_return_risk_depends_on_category_without_label_leakage(spark):
    products = catalog(spark, shoes=["boot", "clog"], books=["atlas", "diary"])
    training_rows = [
        on_day(1, order_id=str(n), product_id=p)
        for n in range(60)
        for p in ("boot", "atlas")
    ]
    training_rows += [
        on_day(9, order_id=str(n), product_id="boot", status="RETURNED")
        for n in range(30)
    ]
    scoring_rows = [
        on_day(25, product_id=product) for product in ("clog", "diary", "unlisted")
    ]
    future_returns = [on_day(27, product_id="diary", status="Returned")]
    baseline_df, with_future_df = (
        return_risk(
            make_orders_df(spark, training_rows + scoring_rows + rows),
            products,
            CUTOFF_DATE,
        )
        for rows in (INVALID_ORDERS, future_returns)
    )
    assert_same_rows(baseline_df.drop("returned"), with_future_df.drop("returned"))
    ranked = collect_rows(
        with_future_df.orderBy("risk").select("product_id", "returned")
    )
    assert ranked == [("diary", True), ("unlisted", False), ("clog", False)]


def test_recommendations_rank_by_affinity_and_exclude_purchased_and_future_products(
    spark,
):
    products = catalog(spark, shoes=["boot", "clog"], books=["atlas"])
    purchases = {
        "walker": ["boot", "boot"],
        "collector": ["boot", "clog", "atlas", "unlisted"],
        "reader": ["atlas"],
        "dancer": ["clog"],
        "student": ["atlas"],
    }
    rows = [
        on_day(1, customer_id=name, product_id=p)
        for name in purchases
        for p in purchases[name]
    ]
    rows += [
        on_day(25, customer_id="walker", product_id=p) for p in ("clog", "new")
    ] + INVALID_ORDERS
    offers = (
        recommend(make_orders_df(spark, rows), products, CUTOFF_DATE)
        .orderBy("offer_rank")
        .collect()
    )
    recommendations = {
        name: [o.product_id for o in offers if o.customer_id == name]
        for name in purchases
    }
    assert recommendations["walker"] == ["clog", "atlas", "unlisted"]
    assert recommendations["collector"] == []


def test_category_suggestion_ignores_products_own_label(spark):
    def get_suggestion(own_category):
        listings = [
            ("Shoes", "Red Boot"),
            ("Shoes", "blue boot"),
            ("Books", "Blue Atlas"),
            ("Books", None),
            (None, ""),
            (own_category, "Green BOOT"),
        ]
        rows = [
            {"productid": str(index), "categoryname": category, "productname": title}
            for index, (category, title) in enumerate(listings)
        ]
        suggestion_df = suggest_categories(make_products_df(spark, rows)).filter(
            "productid = '5'"
        )
        return collect_rows(suggestion_df.select("suggested_category", "confidence"))

    unlabeled_suggestion = get_suggestion(None)
    assert unlabeled_suggestion[0][0] == "Shoes"
    assert_same_rows(get_suggestion("Books"), unlabeled_suggestion)
    assert_same_rows(get_suggestion("Its Own"), unlabeled_suggestion)


def test_no_category_suggestion_without_training_data(spark):
    products = make_products_df(spark, [{"productid": "p1", "productname": "Boot"}])
    assert collect_rows(suggest_categories(products)) == [("p1", None, None, 0.0)]


def test_segments_group_similar_customers_and_separate_dissimilar_ones(spark):
    lapsed_rows = [on_day(1, customer_id=name, price=None) for name in "ab"]
    active_rows = [
        on_day(day, customer_id=name) for name in "cd" for day in range(10, 30)
    ]
    segments = customer_segments(
        make_orders_df(spark, lapsed_rows + active_rows + INVALID_ORDERS), CUTOFF_DATE
    )
    a, b, c, d = (row[1:] for row in sorted(collect_rows(segments)))
    assert (a[:3], c[:3]) == ((21, 1, 0.0), (1, 12, 120.0))
    assert a == b and c == d and a[3] != c[3]


def test_identical_customers_form_one_segment(spark):
    orders = make_orders_df(spark, [on_day(1, customer_id=name) for name in "abc"])
    assert {
        row.segment for row in customer_segments(orders, CUTOFF_DATE).collect()
    } == {0}
