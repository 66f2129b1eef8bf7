"""Tests that validate approximate aggregates and models against exact counts and holdout data."""

import json

import numpy as np
import pytest

from tests.support import connect_duckdb
from tillroll.plans import estimates, sql, streams

parametrize_datasets = pytest.mark.parametrize(
    "ask", ["data_dir", "awkward_dir"], indirect=True
)


@pytest.fixture
def ask(request, spark, scalable_steps_only):
    """Return a helper that runs a plan, registers its output in DuckDB as ``result`` and queries it."""
    data_dir = request.getfixturevalue(getattr(request, "param", "data_dir"))

    def query_plan_output(plan, query: str):
        connection = connect_duckdb(data_dir)
        connection.register("result", plan(spark, data_dir).toArrow())
        return connection.execute(sql.build_statement(query)).df()

    return query_plan_output


def assert_close_counts(estimated, exact):
    assert not estimated.isna().any() and not exact.isna().any()
    assert ((estimated - exact).abs() <= np.maximum(2, 0.15 * exact)).mean() >= 0.99
    assert ((estimated == 0) == (exact == 0)).all()


@parametrize_datasets
def test_published_activity_approximates_exact_counts(ask):
    rows = ask(
        streams.stream_location_activity_job,
        f"""
        WITH exact AS (
            SELECT location AS place,
                '{{' || start || ', ' || (start + INTERVAL 5 MINUTE) || '}}' AS key,
                count(DISTINCT seller_id) AS sellers, count(product_id) AS products
            FROM (SELECT *, {sql.sliding_starts_sql("arrived_at")} AS start FROM topic_orders)
            WHERE start <= (SELECT max(arrived_at) - INTERVAL 320 SECOND FROM topic_orders)
            GROUP BY ALL)
        FROM result FULL JOIN exact ON msg_key = key AND location IS NOT DISTINCT FROM place
        """,
    )
    assert_close_counts(rows.seller_count, rows.sellers)
    assert (rows.product_count == rows.products).all()
    assert not rows.duplicated(["msg_key", "location"]).any()
    for row in rows.itertuples():
        location_field = [("location", row.place)] if isinstance(row.place, str) else []
        expected_fields = [
            ("seller_count", row.seller_count),
            *location_field,
            ("product_count", row.products),
        ]
        assert list(json.loads(row.msg_value).items()) == expected_fields


@parametrize_datasets
def test_location_reach(ask):
    rows = ask(
        estimates.approx_location_reach,
        """
        WITH exact AS (
            SELECT location AS place, period, count(DISTINCT order_day) AS days,
                count(DISTINCT seller_id) AS sellers, count(DISTINCT customer_id) AS customers
            FROM (SELECT *, unnest([strftime(order_day, '%Y-%m'), 'all']) AS period FROM history)
            WHERE order_day IS NOT NULL GROUP BY ALL)
        FROM result FULL JOIN exact ON period_name = period AND location IS NOT DISTINCT FROM place
        """,
    )
    assert_close_counts(rows.seller_count, rows.sellers)
    assert_close_counts(rows.customer_count, rows.customers)
    assert (rows.active_days == rows.days).all()


@parametrize_datasets
def test_rolling_active_sellers(ask):
    rows = ask(
        estimates.approx_rolling_active_sellers,
        """
        WITH active AS (
            SELECT DISTINCT categoryname AS category, order_day AS day, seller_id
            FROM dated_sales LEFT JOIN traits USING (product_id) WHERE seller_id IS NOT NULL),
        exact AS (
            SELECT ends.category, ends.day, count(DISTINCT seller_id) AS in_28_days,
                count(DISTINCT seller_id) FILTER (active.day > ends.day - 7) AS in_7_days
            FROM (SELECT DISTINCT category, day FROM active) AS ends JOIN active
                ON ends.category IS NOT DISTINCT FROM active.category
                AND active.day BETWEEN ends.day - 27 AND ends.day
            GROUP BY ALL)
        FROM result
        FULL JOIN exact ON order_day = day AND categoryname IS NOT DISTINCT FROM category
        """,
    )
    assert_close_counts(rows.sellers_7d, rows.in_7_days)
    assert_close_counts(rows.sellers_28d, rows.in_28_days)


@parametrize_datasets
def test_price_quantiles(ask):
    rows = ask(
        estimates.approx_price_quantiles,
        """
        WITH exact AS (
            SELECT categoryname AS category, list(price ORDER BY price) AS prices
            FROM sales LEFT JOIN traits USING (product_id) WHERE price > 0 GROUP BY ALL)
        FROM result FULL JOIN exact ON categoryname IS NOT DISTINCT FROM category
        """,
    )
    for row in rows.itertuples():
        prices = np.array(row.prices)
        assert (row.units, row.low_price, row.high_price) == (
            len(prices),
            prices[0],
            prices[-1],
        )
        for quantile, estimate in (
            (0.1, row.p10),
            (0.5, row.p50),
            (0.9, row.p90),
            (0.99, row.p99),
        ):
            ranks = np.flatnonzero(prices == estimate) + 1
            assert np.abs(ranks - quantile * row.units).min() <= 0.005 * row.units + 1


@parametrize_datasets
def test_best_sellers(ask):
    rows = ask(
        estimates.approx_best_sellers,
        f"""
        WITH exact AS (
            SELECT date_trunc('month', {sql.ORDER_DAY})::DATE AS month_start, product_id,
                count(*) AS n, sum(n) OVER (PARTITION BY month_start) AS total
            FROM order_records WHERE month_start IS NOT NULL AND product_id IS NOT NULL
            GROUP BY 1, 2)
        FROM result FULL JOIN exact USING (month_start, product_id)
        """,
    )
    reported = rows[rows.product_rows.notna()]
    unreported = rows[rows.product_rows.isna()]
    assert (unreported.n < 0.005 * unreported.total).all()
    assert (reported.n >= 0.0025 * reported.total).all()
    assert ((reported.product_rows - reported.n).abs() <= 0.0025 * reported.total).all()
    assert (reported.month_rows == reported.total).all()


def test_forecast_beats_seasonal_naive_baseline(ask):
    rows = ask(
        estimates.demand_forecast,
        """
        WITH daily AS (
            SELECT product_id, order_day, count(*) AS units FROM dated_sales GROUP BY ALL),
        wanted AS (
            SELECT product_id, DATE '2024-06-17' + ahead::INTEGER AS forecast_day,
                DATE '2024-06-10' + ahead::INTEGER % 7 AS model_day
            FROM (SELECT DISTINCT product_id FROM daily WHERE order_day < '2024-06-17'),
                range(14) AS days(ahead)
            WHERE product_id IS NOT NULL),
        exact AS (
            SELECT wanted.*, coalesce(sold.units, 0) AS sold, coalesce(model.units, 0) AS repeated
            FROM wanted
            LEFT JOIN daily AS sold
                ON sold.product_id = wanted.product_id AND sold.order_day = forecast_day
            LEFT JOIN daily AS model
                ON model.product_id = wanted.product_id AND model.order_day = model_day)
        FROM result FULL JOIN exact USING (product_id, forecast_day)
        """,
    )

    def mean_product_rmse(forecast):
        return np.sqrt(
            ((forecast - rows.sold) ** 2).groupby(rows.product_id).mean()
        ).mean()

    assert rows.notna().all(axis=None) and (rows.actual_units == rows.sold).all()
    assert np.isfinite(rows.forecast_units).all() and (rows.forecast_units >= 0).all()
    assert rows.forecast_units.sum() == pytest.approx(rows.sold.sum(), rel=0.3)
    assert mean_product_rmse(rows.forecast_units) < mean_product_rmse(rows.repeated)


def test_return_risk_meets_auc_threshold_and_is_calibrated(ask):
    rows = ask(
        estimates.return_risk_scores,
        f"""
        WITH exact AS (
            SELECT order_id, product_id, min(order_day) FILTER ({sql.IS_SALE}) AS day,
                count(*) FILTER (lower(status) = 'returned') > 0 AS came_back
            FROM history WHERE order_id IS NOT NULL AND product_id IS NOT NULL
            GROUP BY ALL HAVING day >= '2024-05-01')
        FROM result FULL JOIN exact USING (order_id, product_id)
        """,
    )
    assert rows.notna().all(axis=None) and rows.risk.between(0, 1).all()
    assert (rows.sale_day == rows.day).all() and (rows.returned == rows.came_back).all()
    n_returns = rows.returned.sum()
    roc_auc = (rows.risk.rank()[rows.returned].mean() - (n_returns + 1) / 2) / (
        len(rows) - n_returns
    )
    assert roc_auc >= 0.6
    assert rows.risk.mean() == pytest.approx(rows.returned.mean(), abs=0.05)


def test_recommendations_beat_popularity_baseline(ask):
    rows = ask(
        estimates.product_recommendations,
        """
        WITH bought AS (
            SELECT customer_id, product_id, min(order_day) < '2024-06-01' AS owned
            FROM dated_sales WHERE customer_id IS NOT NULL AND product_id IS NOT NULL GROUP BY ALL),
        buyers AS (SELECT product_id, count(*) AS buyers FROM bought WHERE owned GROUP BY ALL),
        popular AS (
            SELECT customer_id, product_id,
                row_number() OVER (PARTITION BY customer_id ORDER BY buyers DESC, product_id)
                    AS offer_rank
            FROM (FROM (SELECT DISTINCT customer_id FROM bought WHERE owned), buyers)
            ANTI JOIN (FROM bought WHERE owned) USING (customer_id, product_id)
            QUALIFY offer_rank <= 10)
        FROM (FROM result UNION ALL BY NAME FROM popular)
        LEFT JOIN bought USING (customer_id, product_id) LEFT JOIN buyers USING (product_id)
        ORDER BY customer_id, offer_rank
        """,
    )
    model_recs = rows[rows.score.notna()]
    baseline_recs = rows[rows.score.isna()]
    key_columns = ["customer_id", "offer_rank"]
    assert (
        model_recs[key_columns].values.tolist()
        == baseline_recs[key_columns].values.tolist()
    )
    assert not model_recs.duplicated(["customer_id", "product_id"]).any()
    assert model_recs.buyers.notna().all() and not model_recs.owned.any()
    assert (model_recs.groupby("customer_id").score.diff().dropna() <= 0).all()
    assert model_recs.owned.count() > baseline_recs.owned.count()


def test_category_suggestions_meet_accuracy_threshold(ask):
    rows = ask(
        estimates.category_suggestions,
        """
        FROM result
        FULL JOIN (FROM traits WHERE (product_id || productname) IS NOT NULL)
            ON productid = product_id
        """,
    )
    labeled = rows[rows.categoryname.notna()]
    assert (rows.productid == rows.product_id).all() and rows.confidence.between(
        0, 1
    ).all()
    assert (labeled.listed_category == labeled.categoryname).all()
    assert rows.suggested_category.isin(labeled.categoryname).all()
    assert (labeled.suggested_category == labeled.categoryname).mean() >= 0.75


def test_customer_segments_are_compact_and_converged(ask):
    rows = ask(
        estimates.customer_segments,
        """
        WITH exact AS (
            SELECT customer_id, DATE '2024-07-01' - max(order_day) AS days, count(*) AS sales,
                coalesce(sum(price) FILTER (price > 0), 0) AS paid
            FROM dated_sales WHERE order_day < '2024-07-01' AND customer_id IS NOT NULL
            GROUP BY ALL)
        FROM result FULL JOIN exact USING (customer_id)
        """,
    )
    rfm_metrics = rows[["recency_days", "units", "spend"]].astype(float)
    assert np.allclose(rfm_metrics, rows[["days", "sales", "paid"]].astype(float))
    features = np.log1p(rfm_metrics)
    features = (features - features.mean()) / features.std()
    centroids = features.groupby(rows.segment).mean()
    sq_distances = ((features.values[:, None] - centroids.values) ** 2).sum(axis=2)
    assigned_sq_distances = sq_distances[rows.index, rows.segment]
    assert centroids.index.tolist() == [0, 1, 2, 3, 4]
    assert assigned_sq_distances.sum() <= 0.4 * (features.values**2).sum()
    assert (sq_distances.argmin(axis=1) == rows.segment).mean() >= 0.95
