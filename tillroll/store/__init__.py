"""Store sales: order items, orders, customers and the sales marts."""

from tillroll.store.models import customers, order_items, orders, orders_core, with_customer_order_number
from tillroll.store.marts import (
    mart_customer_retention_cohorts,
    mart_product_performance,
    mart_sales_by_category,
    mart_sales_by_location,
    mart_sales_performance,
)

__all__ = [
    "customers", "order_items", "orders", "orders_core", "with_customer_order_number",
    "mart_customer_retention_cohorts", "mart_product_performance", "mart_sales_by_category",
    "mart_sales_by_location", "mart_sales_performance",
]
