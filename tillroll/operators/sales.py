"""Sales reports by product, category, location and seller. Orders must be deduplicated."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.orders import (
    CANCELLED,
    RETURNED,
    most_frequent,
    has_status,
    is_sale,
    total_price,
)
from tillroll.functions.times import (
    daily_window,
    previous_month_value,
    order_month,
    order_time,
)
from tillroll.operators.catalog import with_product_attributes
from tillroll.operators.joins import join_lookup
from tillroll.operators.ordering import top_n, with_running_totals
from tillroll.operators.selection import (
    filter_dated_orders,
    filter_dated_sales,
    drop_nulls,
)
from tillroll.scratch import materialize


def last_selling_days(orders: DataFrame, days: int = 5) -> DataFrame:
    """Compute units, revenue and mean daily units for each product's last ``days`` selling days."""
    daily_sales = (
        filter_dated_sales(orders, "product_id")
        .groupBy("product_id", "order_day")
        .agg(F.count("*").alias("units"), total_price().alias("revenue"))
    )
    return (
        top_n(daily_sales, ["product_id"], [F.desc("order_day")], days, "age")
        .groupBy("product_id")
        .agg(
            F.max("age").alias("selling_days"),
            F.min("order_day").alias("first_day"),
            F.max("order_day").alias("last_day"),
            F.sum("units").alias("units"),
            F.sum("revenue").alias("revenue"),
            F.avg("units").alias("mean_daily_units"),
        )
    )


def daily_product_sales(orders: DataFrame) -> DataFrame:
    """Aggregate gross and net sales per product and day, with rolling 7-day net units."""
    return (
        filter_dated_orders(orders, "product_id")
        .groupBy("product_id", "order_day")
        .agg(
            F.count("*").alias("gross_units"),
            F.count_if(is_sale()).alias("net_units"),
            total_price().alias("gross_revenue"),
            total_price(is_sale()).alias("net_revenue"),
        )
        .withColumn(
            "net_units_7d",
            F.sum("net_units").over(daily_window("product_id").rangeBetween(-6, 0)),
        )
    )


def settled_sales(orders: DataFrame) -> DataFrame:
    """Compute the units and revenue retained per product after cancellations and returns.

    The summary's net metrics count every sale, including those reversed later. Here each reversal
    (a cancellation or return) offsets one unit with the same order, product and price, sold at or
    before its timestamp. Reversals with no matching sale or no order ID offset nothing and are
    counted as ``unmatched_reversals``. Sales without a valid timestamp sort first, and reversals
    without one sort last.
    """
    match_key = ["product_id", "order_id", "price"]
    is_reversal = has_status(CANCELLED) | has_status(RETURNED)
    fallback_micros = F.when(is_sale(), -(2**62)).otherwise(2**62)
    event_counts = (
        drop_nulls(orders, "product_id")
        .groupBy(
            *match_key,
            F.coalesce(F.unix_micros(order_time()), fallback_micros).alias("instant"),
        )
        .agg(
            F.count_if(is_sale()).alias("sold"), F.count_if(is_reversal).alias("undone")
        )
    )
    # The unmatched count is the maximum excess of cumulative reversals over cumulative sales.
    max_excess = F.greatest(
        F.max(F.col("running_undone") - F.col("running_sold")), F.lit(0)
    )
    unmatched = F.when(F.col("order_id").isNull(), F.sum("undone")).otherwise(
        max_excess
    )
    retained_units = F.col("sold") - F.col("undone") + F.col("unmatched")
    return (
        with_running_totals(
            materialize(event_counts, "sales"),
            match_key,
            ["instant"],
            ["sold", "undone"],
        )
        .groupBy(match_key)
        .agg(
            *(F.sum(name).alias(name) for name in ("sold", "undone")),
            unmatched.alias("unmatched"),
        )
        .groupBy("product_id")
        .agg(
            F.sum("sold").alias("sold_units"),
            F.sum(retained_units).alias("kept_units"),
            F.sum(F.col("sold") * F.zeroifnull("price")).alias("sold_revenue"),
            F.sum(retained_units * F.zeroifnull("price")).alias("kept_revenue"),
            F.sum("unmatched").alias("unmatched_reversals"),
        )
    )


def category_brand_sales(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Roll up sales at three grains: ``brand`` within category, ``category`` and ``total``.

    Orders are pre-aggregated to one row per product, which makes the catalog join one-to-one
    and avoids a distinct count of products.
    """
    product_sales = orders.groupBy("product_id").agg(
        F.count("*").alias("gross_units"),
        F.count_if(is_sale()).alias("net_units"),
        total_price(is_sale()).alias("net_revenue"),
    )
    metrics = ("gross_units", "net_units", "net_revenue")
    grain = (
        F.when(F.grouping("categoryname") == 1, "total")
        .when(F.grouping("brandname") == 1, "category")
        .otherwise("brand")
    )
    # Add a row of zeros because Spark's rollup emits no grand total for empty input.
    placeholder_row = orders.sparkSession.range(1, numPartitions=1).select(
        *(F.lit(0).alias(name) for name in metrics)
    )
    return (
        with_product_attributes(product_sales, products, "categoryname", "brandname")
        .unionByName(placeholder_row, allowMissingColumns=True)
        .rollup("categoryname", "brandname")
        .agg(
            grain.alias("grain"),
            F.count("product_id").alias("product_count"),
            *(F.sum(name).alias(name) for name in metrics),
        )
        .filter((F.col("gross_units") > 0) | (F.col("grain") == "total"))
        .select("grain", "categoryname", "brandname", "product_count", *metrics)
    )


def top_products_per_location(
    orders: DataFrame, products: DataFrame, n: int = 10
) -> DataFrame:
    """Return each location's top ``n`` products by units sold, with names and unit shares."""
    product_units = (
        drop_nulls(orders.filter(is_sale()), "location", "product_id")
        .groupBy("location", "product_id")
        .agg(F.count("*").alias("units"))
    )
    totals = product_units.groupBy("location").agg(
        F.sum("units").alias("location_units")
    )
    top_products = top_n(
        product_units, ["location"], [F.desc("units"), "product_id"], n, "sales_rank"
    )
    return with_product_attributes(
        top_products.join(totals, "location"), products, "productname"
    ).select(
        "location",
        "sales_rank",
        "product_id",
        "productname",
        "units",
        (F.col("units") / F.col("location_units")).alias("unit_share"),
    )


def seller_scorecard(orders: DataFrame) -> DataFrame:
    """Compute each seller's units by status, revenue, return rate, reach and top location.

    Grouping sets aggregate each seller's rows by location, product and customer in a single pass.
    """
    grouping_sets = [
        ["seller_id", column] for column in ("location", "product_id", "customer_id")
    ]
    metrics = {
        "gross_units": F.count("*"),
        "net_units": F.count_if(is_sale()),
        "returned_units": F.count_if(has_status(RETURNED)),
        "cancelled_units": F.count_if(has_status(CANCELLED)),
        "net_revenue": total_price(is_sale()),
    }
    grouped_metrics = (
        drop_nulls(orders, "seller_id")
        .groupingSets(
            grouping_sets, "seller_id", "location", "product_id", "customer_id"
        )
        .agg(
            (F.grouping("location") == 0).alias("by_location"),
            *(metric.alias(name) for name, metric in metrics.items()),
        )
    )
    totals = {
        name: F.sum(F.when(F.col("by_location"), F.col(name))) for name in metrics
    }
    return grouped_metrics.groupBy("seller_id").agg(
        *(total.alias(name) for name, total in totals.items()),
        F.try_divide(totals["returned_units"], totals["net_units"]).alias(
            "return_rate"
        ),
        F.count("product_id").alias("product_count"),
        F.count("customer_id").alias("customer_count"),
        most_frequent("location", "gross_units").alias("top_selling_location"),
    )


def location_monthly_growth(orders: DataFrame) -> DataFrame:
    """Compute monthly sales per location, with unit share and month-over-month growth."""
    monthly_sales = (
        filter_dated_sales(orders)
        .groupBy("location", order_month().alias("month_start"))
        .agg(
            F.count("*").alias("units"),
            F.count_distinct("order_id").alias("order_count"),
            total_price().alias("revenue"),
        )
    )
    market_totals = monthly_sales.groupBy("month_start").agg(
        F.sum("units").alias("market_units")
    )
    units = F.col("units")
    prior_units = F.col("prior_units")
    return (
        join_lookup(monthly_sales, market_totals, "month_start")
        .withColumn("unit_share", units / F.col("market_units"))
        .withColumn(
            "prior_units",
            F.coalesce(previous_month_value("units", "location"), F.lit(0)),
        )
        .withColumn("growth", F.try_divide(units - prior_units, prior_units))
        .drop("market_units")
    )


def classify_by_revenue(
    orders: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank products by net revenue and assign ABC classes.

    A product's class depends on the cumulative revenue share of the products ranked above it.
    Revenue is summed in whole cents, so a product exactly on a threshold is classified
    deterministically.
    """
    revenues = (
        drop_nulls(orders.filter(is_sale() & (F.col("price") > 0)), "product_id")
        .groupBy("product_id")
        .agg(F.round(F.sum("price"), 2).alias("revenue"))
        .filter(F.col("revenue") > 0)
    )
    ranking_input = materialize(revenues, "revenues").withColumns(
        {
            "standing": -F.col("revenue"),
            "cents": F.rint(F.col("revenue") * 100),
            "rank": F.lit(1),
        }
    )
    running_cents = F.col("running_cents")
    total_cents = F.col("total_cents")
    scaled_prior_cents = (running_cents - F.col("cents")) * 100
    revenue_class = (
        F.when(scaled_prior_cents < total_cents * a_percent, "A")
        .when(scaled_prior_cents < total_cents * b_percent, "B")
        .otherwise("C")
    )
    return with_running_totals(
        ranking_input, [], ["standing", "product_id"], ["cents", "rank"]
    ).select(
        "product_id",
        "revenue",
        F.col("running_rank").alias("revenue_rank"),
        (running_cents / total_cents).alias("cumulative_share"),
        revenue_class.alias("revenue_class"),
    )
