"""Event cleaning selects the mode of each column, with extra shuffles only for conflicting rows."""

from pyspark.sql import functions as F

from tests.support import assert_same_rows, make_order, make_orders_df
from tillroll.operators.events import clean_events


def clean_orders(orders):
    location_mapping = orders.select(
        "location", F.col("location").alias("usual_location")
    ).distinct()
    return clean_events(orders, F.broadcast(location_mapping))


def measure_shuffle_bytes(spark, build_df) -> int:
    def get_total_shuffle_bytes() -> int:
        context = spark.sparkContext._jsc.sc()
        context.listenerBus().waitUntilEmpty()
        return context.statusStore().executorList(True).apply(0).totalShuffleWrite()

    bytes_before = get_total_shuffle_bytes()
    build_df().toArrow()
    return get_total_shuffle_bytes() - bytes_before


def test_selects_mode_and_breaks_ties_by_smallest_value(spark):
    prices = {
        "pair": [9.0, 2.0, None, None],
        "majority": [2.0, 9.0, 9.0],
        "middle": [1.0, 5.0, 5.0, 9.0, None, None, None],
        "tie": [9.0, 9.0, 5.0, 5.0, 1.0],
        "copies": [3.0] * 4,
        "unpriced": [None] * 3,
    }
    rows = [
        make_order(order_id=key, seller_id=None, price=p)
        for key in prices
        for p in prices[key]
    ]
    rows += [
        make_order(order_id="buyer", customer_id=name) for name in ("c0", "c1", "c1")
    ]
    rows += [
        make_order(order_id="place", location=name)
        for name in ("Bay", "Harbour", "Harbour")
    ]
    events = clean_orders(make_orders_df(spark, rows)).collect()
    assert {(row.customer_id, row.location) for row in events} == {("c1", "Harbour")}
    assert_same_rows(
        [(row.order_id, row.price, row.source_rows) for row in events],
        [
            ("pair", 2.0, 4),
            ("majority", 9.0, 3),
            ("middle", 5.0, 7),
            ("tie", 5.0, 5),
            ("copies", 3.0, 4),
            ("unpriced", None, 3),
            ("buyer", 10.0, 3),
            ("place", 10.0, 3),
        ],
    )


def test_non_conflicting_events_are_shuffled_once(spark):
    orders = spark.range(20_000).select(
        *(F.lit(v).alias(name) for name, v in make_order().items()), "id"
    )
    orders = orders.withColumn("order_id", F.md5(F.col("id").cast("string"))).drop("id")
    single_shuffle_bytes = measure_shuffle_bytes(spark, orders.distinct)
    assert (
        measure_shuffle_bytes(spark, lambda: clean_orders(orders))
        < 1.5 * single_shuffle_bytes
    )
