"""Customer experience jobs: service levels, repeat contacts, refunds and product faults."""

from pyspark.sql import DataFrame, SparkSession

from queuelens.operators import cleaning, orders, service
from queuelens.plans.desk import DeskContext
from queuelens.settings import DEFAULTS, Settings


def sla_breach_rates(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare first-response SLA breach rates by hour of day, channel and shift."""
    desk = DeskContext(spark, data_dir, settings)
    return service.compute_breach_rates(
        cleaning.enrich_tickets(desk.kept, desk.roster, desk.channels, settings)
    )


def sla_credit_cost(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the cost of credits owed for first-response SLA breaches, per quarter and channel."""
    desk = DeskContext(spark, data_dir, settings)
    return service.compute_credit_cost(
        cleaning.add_sla_breach(desk.timed, desk.channels), settings
    )


def handoff_customer_impact(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Measure the impact of hand-offs on customer wait time and satisfaction, per queue."""
    return service.compute_handoff_impact(DeskContext(spark, data_dir, settings).timed)


def repeat_contacts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Flag tickets from customers with a previous contact within 30 days."""
    return service.flag_repeat_contacts(
        DeskContext(spark, data_dir, settings).kept, settings
    )


def approx_service_percentiles(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate response and resolution time percentiles per month and channel."""
    return service.estimate_service_percentiles(
        DeskContext(spark, data_dir, settings).timed
    )


def approx_distinct_customers(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate each queue's distinct customer count, per month and overall."""
    return service.estimate_distinct_customers(
        DeskContext(spark, data_dir, settings).dated
    )


def refund_to_order_ratio(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare refunds with order values per source system to detect currency unit mismatches."""
    desk = DeskContext(spark, data_dir, settings)
    return orders.refund_ratios(desk.kept, desk.orders)


def refund_and_replacement(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find orders that received both a refund and a replacement."""
    desk = DeskContext(spark, data_dir, settings)
    return orders.find_refunded_and_replaced_orders(desk.kept, desk.orders)


def tickets_per_100_orders(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute monthly tickets per 100 orders to distinguish demand growth from quality problems."""
    desk = DeskContext(spark, data_dir, settings)
    return orders.monthly_contact_rate(desk.dated, desk.orders)


def product_ticket_share(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare each product's share of tickets with its share of orders."""
    desk = DeskContext(spark, data_dir, settings)
    return orders.product_shares(desk.kept, desk.orders, desk.products)


def lot_size_summary(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count manufacturing lots and their orders, to see whether lots are large enough to compare."""
    return orders.lot_size_stats(DeskContext(spark, data_dir, settings).orders)


def lot_fault_rates(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Detect defective manufacturing lots by their share of orders with a hardware complaint."""
    desk = DeskContext(spark, data_dir, settings)
    return orders.lot_fault_rates(
        desk.tickets_with("true_category"), desk.orders, settings
    )
