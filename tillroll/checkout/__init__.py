"""Online checkout: cart lines, carts, checkouts, tax and coupon redemptions.

Every fact aggregates its child tables per parent key first and joins the aggregates,
so the parent's grain is kept and a child table's size never multiplies rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions import elapsed, round_half_up_long
from tillroll.operators.versions import with_version_at


def fct_cart_item(cart_items: DataFrame, product_versions: DataFrame) -> DataFrame:
    """Cart lines with the product's name, type and price as of the time added, line total, price drift and flags.

    The drift is the current price minus the one in the cart.
    """
    cart_items = with_version_at(cart_items, product_versions, "product_id", "added_at", ["product_name", "product_type", "product_price"])
    p = product_versions.where("valid_to IS NULL").select(
        F.col("product_id").alias("_pid"), F.col("product_price").alias("current_price"), F.lit(True).alias("_known")
    )
    j = cart_items.join(p, cart_items["product_id"] == p["_pid"], "left")
    return j.select(
        "cart_item_id", "cart_id", "product_id", "quantity", "unit_price_cents", "unit_price", "added_at", "removed_at",
        "is_saved_for_later", F.col("product_name_then").alias("product_name"), F.col("product_type_then").alias("product_type"),
        F.col("product_price_then").alias("price_when_added"),
        (F.col("quantity") * F.col("unit_price_cents")).alias("line_total_cents"),
        (F.col("current_price") - F.col("unit_price")).alias("price_drift"),
        F.col("removed_at").isNotNull().alias("is_removed"),
        F.coalesce("_known", F.lit(False)).alias("is_in_catalogue"),
    )


def fct_cart(carts: DataFrame, cart_items: DataFrame) -> DataFrame:
    """Per cart: lines, units and subtotal of active lines (neither removed nor saved), saved lines, abandoned."""
    active = ~F.col("is_removed") & ~F.coalesce(F.col("is_saved_for_later"), F.lit(False))
    agg = cart_items.groupBy("cart_id").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum(F.when(active, F.col("quantity"))).alias("active_quantity"),
        F.sum(F.when(active, F.col("line_total_cents"))).alias("cart_subtotal_cents"),
        F.count_if(F.coalesce(F.col("is_saved_for_later"), F.lit(False))).alias("saved_line_count"),
    )
    return carts.join(agg, "cart_id", "left").select(
        "cart_id", "customer_id", "session_id", "status", "created_at", "updated_at",
        F.coalesce("line_count", F.lit(0)).alias("line_count"),
        F.coalesce("active_quantity", F.lit(0)).alias("active_quantity"),
        F.coalesce("cart_subtotal_cents", F.lit(0)).alias("cart_subtotal_cents"),
        F.coalesce("saved_line_count", F.lit(0)).alias("saved_line_count"),
        (F.col("status") == "abandoned").alias("is_abandoned"),
    )


def fct_checkout(checkouts: DataFrame, items: DataFrame, events: DataFrame, failures: DataFrame) -> DataFrame:
    """Per checkout: subtotal, total with shipping, first address and shipping step times, failures."""
    it = items.groupBy("checkout_id").agg(
        F.sum(F.col("quantity") * F.col("unit_price_cents")).alias("subtotal_cents"),
        F.sum("quantity").alias("item_quantity"),
    )
    ev = events.groupBy("checkout_id").agg(
        F.min(F.when(F.col("event_type") == "address_entered", F.col("occurred_at"))).alias("address_entered_at"),
        F.min(F.when(F.col("event_type") == "shipping_selected", F.col("occurred_at"))).alias("shipping_selected_at"),
    )
    fl = failures.groupBy("checkout_id").agg(
        F.count(F.lit(1)).alias("failure_count"), F.max("failure_reason").alias("last_failure_reason")
    )
    j = checkouts.join(it, "checkout_id", "left").join(ev, "checkout_id", "left").join(fl, "checkout_id", "left")
    sub = F.coalesce("subtotal_cents", F.lit(0))
    return j.select(
        "checkout_id", "cart_id", "customer_id", "status", "shipping_method", "shipping_region", "shipping_cost_cents",
        sub.alias("subtotal_cents"), (sub + F.coalesce("shipping_cost_cents", F.lit(0))).alias("total_cents"),
        F.coalesce("item_quantity", F.lit(0)).alias("item_quantity"),
        "started_at", "address_entered_at", "shipping_selected_at", "completed_at",
        F.coalesce("failure_count", F.lit(0)).alias("failure_count"), "last_failure_reason",
        elapsed("started_at", "completed_at", "second").alias("seconds_to_complete"),
    )


def fct_checkout_tax(checkouts: DataFrame, tax_rates: DataFrame, items: DataFrame) -> DataFrame:
    """Tax per checkout = subtotal x the region's rate, rounded half away from zero; unknown regions pay 0.

    Where a region is listed with several rates, the highest applies.
    """
    sub = items.groupBy("checkout_id").agg(F.sum(F.col("quantity") * F.col("unit_price_cents")).alias("taxable_subtotal_cents"))
    rates = tax_rates.groupBy(F.col("region").alias("_region")).agg(F.max("tax_rate").alias("tax_rate"))
    j = checkouts.select("checkout_id", "shipping_region").join(sub, "checkout_id", "left").join(
        rates, F.col("shipping_region") == F.col("_region"), "left"
    )
    taxable = F.coalesce("taxable_subtotal_cents", F.lit(0))
    return j.select(
        "checkout_id", "shipping_region", taxable.alias("taxable_subtotal_cents"),
        F.coalesce("tax_rate", F.lit(0).cast("decimal(9,6)")).alias("tax_rate"),
        F.coalesce(round_half_up_long(taxable.cast("decimal(20,0)") * F.col("tax_rate")), F.lit(0)).alias("tax_cents"),
    )


def fct_coupon_redemption(redemptions: DataFrame, coupons: DataFrame, promotions: DataFrame) -> DataFrame:
    """Each redemption with the coupon code and its promotion's name and type."""
    c = coupons.select("coupon_id", "promotion_id", "code")
    p = promotions.select("promotion_id", "promotion_name", "promotion_type")
    return redemptions.join(c, "coupon_id", "left").join(p, "promotion_id", "left").select(
        "redemption_id", "coupon_id", "code", "promotion_id", "promotion_name", "promotion_type", "checkout_id",
        "customer_id", "discount_amount_cents", "discount_amount", "redeemed_at",
    )
