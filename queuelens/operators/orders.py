"""Metrics that combine tickets with orders. Order rows with the same id are duplicates and count once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from queuelens.functions.clock import month_of
from queuelens.functions.numbers import percent, ratio, sum_or_zero, sum_if
from queuelens.scaling.bounds import global_window
from queuelens.scaling.joins import join_lookup
from queuelens.scaling.medians import compute_exact_medians
from queuelens.settings import DEFAULTS, Settings
from queuelens.sources.scratch import materialise

_REFUND_COLUMNS = ("ticket_id", "source_system", "order_id", "refund_amount")


def refund_ratios(tickets: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute refund-to-order-value ratios per source system. An outlier indicates a different currency unit."""
    refunds = materialise(
        tickets.filter(F.col("refund_amount") > 0).select(*_REFUND_COLUMNS)
    )
    order_values = _order_values(orders.filter(F.col("order_value") > 0))
    joined = join_lookup(refunds, order_values, ["order_id"], spread_by="ticket_id")
    ratios = materialise(
        joined.select(
            "source_system", ratio("refund_amount", "order_value").alias("ratio")
        )
    )
    system_stats = ratios.groupBy("source_system").agg(
        F.count("*").alias("refunds"),
        F.count("ratio").alias("matched"),
        F.avg("ratio").alias("mean_ratio"),
    )
    medians = compute_exact_medians(
        ratios, "source_system", "ratio", "median_ratio"
    ).toDF("system", "median_ratio")
    return system_stats.join(
        medians, F.col("source_system").eqNullSafe(F.col("system")), "left"
    ).drop("system")


def find_refunded_and_replaced_orders(
    tickets: DataFrame, orders: DataFrame
) -> DataFrame:
    """Return orders that were both refunded and replaced, on one ticket or across several."""
    is_refunded = F.col("refund_amount") > 0
    is_replaced = F.col("replacement_sent")
    compensated_orders = (
        tickets.filter(F.col("order_id").isNotNull() & (is_refunded | is_replaced))
        .groupBy("order_id")
        .agg(
            F.count_if(is_refunded).alias("refund_tickets"),
            F.count_if(is_replaced).alias("replacement_tickets"),
            F.count_if(is_refunded & is_replaced).alias("both_tickets"),
            sum_if(is_refunded, "refund_amount").alias("refunded"),
        )
        .filter((F.col("refund_tickets") > 0) & (F.col("replacement_tickets") > 0))
    )
    return compensated_orders.join(_order_values(orders), "order_id", "left")


def monthly_contact_rate(tickets: DataFrame, orders: DataFrame) -> DataFrame:
    """Return ticket counts, order counts and tickets per 100 orders for each month with tickets or orders."""
    dated_orders = orders.filter(F.col("ordered_at").isNotNull()).withColumn(
        "month", month_of("ordered_at")
    )
    return _count_tickets_and_orders(tickets, dated_orders, "month").withColumn(
        "tickets_per_100_orders", percent("tickets", "orders")
    )


def product_shares(
    tickets: DataFrame, orders: DataFrame, products: DataFrame
) -> DataFrame:
    """Compute each product's share of tickets and orders. Unmatched SKUs are grouped under a null product."""
    product_counts = (
        _count_tickets_and_orders(tickets, orders, "sku")
        .join(products, "sku", "left")
        .groupBy("product_name")
        .agg(F.sum("tickets").alias("tickets"), F.sum("orders").alias("orders"))
    )
    return product_counts.withColumns(
        {
            "ticket_pct": percent("tickets", F.sum("tickets").over(global_window())),
            "order_pct": percent("orders", F.sum("orders").over(global_window())),
            "tickets_per_100_orders": percent("tickets", "orders"),
        }
    )


def lot_size_stats(orders: DataFrame) -> DataFrame:
    """Return a single row with the number of manufacturing lots and statistics on their order counts.

    The exact median is computed from a histogram of lot sizes; n orders yield at most sqrt(2n) distinct sizes.
    """
    histogram = (
        _distinct_per_order(orders, "lot_code")
        .groupBy("lot_code")
        .agg(F.count("*").alias("orders"))
        .groupBy(F.when(F.col("lot_code").isNotNull(), F.col("orders")).alias("size"))
        .agg(F.count("lot_code").alias("lots"), F.sum("orders").alias("orders"))
    )
    return histogram.agg(
        sum_or_zero("lots").alias("lots"),
        sum_if(F.col("size").isNotNull(), "orders").alias("orders_with_lot"),
        sum_if(F.col("size").isNull(), "orders").alias("orders_without_lot"),
        F.min("size").alias("min_orders"),
        F.percentile("size", 0.5, F.col("lots")).alias("median_orders"),
        F.max("size").alias("max_orders"),
    )


def lot_fault_rates(
    tickets: DataFrame, orders: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each lot's share of orders with a hardware complaint and its z-score against the overall rate."""
    is_fault = F.col("true_category").isin(*settings.hardware_categories)
    complaints = tickets.filter(is_fault).select(
        "order_id", F.lit(True).alias("faulty")
    )
    lot_counts = materialise(
        orders.select("order_id", "lot_code")
        .unionByName(complaints, allowMissingColumns=True)
        .groupBy("order_id")
        .agg(F.max("lot_code").alias("lot_code"), F.max("faulty").alias("faulty"))
        .filter(F.col("lot_code").isNotNull())
        .groupBy("lot_code")
        .agg(F.count("*").alias("orders"), F.count("faulty").alias("faulty_orders"))
    )
    overall = F.col("overall")
    return (
        lot_counts.withColumn("fault_rate", ratio("faulty_orders", "orders"))
        .withColumn(
            "overall",
            lot_counts.select(ratio(F.sum("faulty_orders"), F.sum("orders"))).scalar(),
        )
        .withColumn(
            "z_score",
            ratio(
                F.col("fault_rate") - overall,
                F.sqrt(overall * (1 - overall) / F.col("orders")),
            ),
        )
        .drop("overall")
    )


def _order_values(orders: DataFrame) -> DataFrame:
    return orders.groupBy("order_id").agg(F.max("order_value").alias("order_value"))


def _distinct_per_order(orders: DataFrame, column: str) -> DataFrame:
    return orders.select("order_id", column).distinct()


def _count_tickets_and_orders(
    tickets: DataFrame, orders: DataFrame, key: str
) -> DataFrame:
    combined = tickets.select("ticket_id", key).unionByName(
        _distinct_per_order(orders, key), allowMissingColumns=True
    )
    return combined.groupBy(key).agg(
        F.count("ticket_id").alias("tickets"), F.count("order_id").alias("orders")
    )
