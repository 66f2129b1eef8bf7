"""Market basket analysis plans."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import baskets
from tillroll.plans import sql
from tillroll.sources.warehouse import read_table

_PAIR_COUNTS = """
    WITH counted AS (
        SELECT *, count(*) OVER (PARTITION BY product_id) AS baskets FROM basket_items)
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS pair_baskets,
        a.baskets AS baskets_a, b.baskets AS baskets_b
    FROM counted AS a JOIN counted AS b ON a.order_id = b.order_id AND a.product_id < b.product_id
    GROUP BY ALL"""


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs that co-occur in at least three baskets, with their lift."""
    return baskets.find_frequent_pairs(read_table(spark, data_dir, "order_records"))


PRODUCTS_BOUGHT_TOGETHER_SQL = sql.build_statement(f"""
    SELECT *, pair_baskets * (SELECT count(DISTINCT order_id) FROM basket_items)
        / (baskets_a * baskets_b) AS lift
    FROM ({_PAIR_COUNTS}) WHERE pair_baskets >= 3
""")


def copurchase_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group products into the connected components of the co-purchase graph."""
    return baskets.cluster_products(read_table(spark, data_dir, "order_records"))


COPURCHASE_GROUPS_SQL = sql.build_statement(f"""
    WITH RECURSIVE links AS MATERIALIZED (
        SELECT unnest([product_a, product_b]) AS product_id,
            unnest([product_b, product_a]) AS partner
        FROM ({_PAIR_COUNTS})
        WHERE pair_baskets >= 2 AND pair_baskets * 50 >= greatest(baskets_a, baskets_b)),
    reach(origin, product_id) AS (
        SELECT DISTINCT product_id, product_id FROM basket_items
        UNION SELECT origin, partner FROM reach JOIN links USING (product_id))
    SELECT origin AS product_id, min(reach.product_id) AS group_id, count(*) AS group_size,
        (SELECT count(*) FROM links WHERE links.product_id = origin) AS link_count
    FROM reach GROUP BY origin
""")


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return itemsets of three to five products that occur in at least five baskets."""
    return baskets.find_frequent_itemsets(read_table(spark, data_dir, "order_records"))


def _extend_itemsets_sql(itemsets_cte: str) -> str:
    return f"""
        SELECT order_id, list_append(ids, product_id) AS ids
        FROM {itemsets_cte} JOIN basket_items USING (order_id) WHERE product_id > {itemsets_cte}.ids[-1]
        QUALIFY count(*) OVER (PARTITION BY {itemsets_cte}.ids, product_id) >= 5"""


FREQUENT_PRODUCT_SETS_SQL = sql.build_statement(f"""
    WITH ones AS (SELECT order_id, [product_id] AS ids FROM basket_items),
    twos AS ({_extend_itemsets_sql("ones")}), threes AS ({_extend_itemsets_sql("twos")}),
    fours AS ({_extend_itemsets_sql("threes")}), fives AS ({_extend_itemsets_sql("fours")})
    SELECT array_to_string(ids, ',') AS product_ids, len(ids)::INTEGER AS set_size,
        count(*) AS basket_count
    FROM (FROM threes UNION ALL FROM fours UNION ALL FROM fives) GROUP BY ids
""")
