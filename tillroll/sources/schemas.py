"""Declared schemas of the raw source tables.

Raw tables land as they are produced: ids are text, money is integer cents and times
are UTC without a zone. Types follow from column names by one rule (``raw_type``), so
every table is read with a declared schema and never by inference.
"""

from __future__ import annotations

import re

from pyspark.sql import types as T

# Raw column names of every source table, in landing order.
RAW_COLUMNS: dict[str, list[str]] = {
    "raw_authorizations": "id payment_attempt_id status amount_cents authorized_at".split(),
    "raw_brands": "id brand_name brand_description".split(),
    "raw_campaign_channels": "id campaign_id channel".split(),
    "raw_campaigns": "id name campaign_type budget_cents starts_at ends_at is_active".split(),
    "raw_captures": "id authorization_id amount_cents captured_at".split(),
    "raw_carriers": "id name tracking_url_template".split(),
    "raw_cart_events": "id cart_id event_type occurred_at".split(),
    "raw_cart_items": "id cart_id sku quantity unit_price_cents added_at removed_at is_saved_for_later".split(),
    "raw_carts": "id customer_id session_id status created_at updated_at".split(),
    "raw_checkout_events": "id checkout_id event_type occurred_at".split(),
    "raw_checkout_failures": "id checkout_id failure_reason occurred_at is_retried".split(),
    "raw_checkout_items": "id checkout_id sku quantity unit_price_cents".split(),
    "raw_checkouts": (
        "id cart_id customer_id status shipping_method shipping_line1 shipping_city "
        "shipping_region shipping_postal_code shipping_country_code shipping_cost_cents "
        "started_at completed_at"
    ).split(),
    "raw_coupon_redemptions": "id coupon_id customer_id checkout_id discount_amount_cents redeemed_at".split(),
    "raw_coupons": "id promotion_id code max_redemptions max_redemptions_per_customer is_active".split(),
    "raw_customer_accounts": "id customer_id email account_status account_type created_at updated_at".split(),
    "raw_customer_acquisition": "customer_id campaign_id acquisition_channel acquired_at".split(),
    "raw_customer_addresses": "id customer_id address_type line1 city region postal_code country_code is_default".split(),
    "raw_customer_consent": "id customer_id consent_type consent_version granted_at revoked_at".split(),
    "raw_customer_devices": "id customer_id device_type first_seen_at last_seen_at is_active".split(),
    "raw_customer_preferences": "customer_id marketing_opt_in preferred_channel preferred_language".split(),
    "raw_customers": "id name".split(),
    "raw_delivery_attempts": "id shipment_id outcome attempt_number attempted_at".split(),
    "raw_disputes": "id payment_attempt_id reason status amount_cents opened_at".split(),
    "raw_fulfillment_events": "id fulfillment_order_id event_type occurred_at".split(),
    "raw_fulfillment_items": "id fulfillment_order_id sku quantity".split(),
    "raw_fulfillment_orders": "id checkout_id warehouse_id status created_at completed_at".split(),
    "raw_gift_card_transactions": "id gift_card_id related_checkout_id transaction_type amount_cents occurred_at".split(),
    "raw_gift_cards": (
        "id purchased_by_customer_id code status initial_balance_cents current_balance_cents issued_at expires_at"
    ).split(),
    "raw_goods_receipts": "id purchase_order_id sku condition quantity_received received_at".split(),
    "raw_inventory_levels": "id warehouse_id sku quantity_on_hand reorder_point updated_at".split(),
    "raw_inventory_transactions": (
        "id warehouse_id sku transaction_type adjustment_reason quantity_delta occurred_at"
    ).split(),
    "raw_stores": "id name tax_rate opened_at".split(),
    "raw_loyalty_accounts": "id customer_id tier_id status points_balance enrolled_at".split(),
    "raw_loyalty_tiers": "id name perk_description min_points_threshold".split(),
    "raw_loyalty_transactions": (
        "id loyalty_account_id reward_id related_checkout_id transaction_type points occurred_at"
    ).split(),
    "raw_marketing_events": "id campaign_id customer_id channel event_type occurred_at".split(),
    "raw_order_addresses": "id order_id address_type line1 city region postal_code country_code".split(),
    "raw_order_adjustments": "id order_id adjustment_type reason amount_cents applied_at".split(),
    "raw_items": "id order_id sku".split(),
    "raw_order_status_history": "id order_id status occurred_at".split(),
    "raw_orders": "id customer store_id subtotal tax_paid order_total ordered_at".split(),
    "raw_payment_attempts": (
        "id checkout_id payment_method_id status decline_reason amount_cents attempted_at"
    ).split(),
    "raw_payment_methods": (
        "id customer_id method_type card_brand last4 expiry_month expiry_year created_at is_default"
    ).split(),
    "raw_payouts": "id status bank_reference amount_cents period_start period_end payout_date".split(),
    "raw_processing_fee_config": "id provider percentage_fee fixed_fee_cents effective_from".split(),
    "raw_product_attributes": "id sku attribute_name attribute_value".split(),
    "raw_product_brands": "sku brand_id".split(),
    "raw_product_categories": "id parent_category_id category_name".split(),
    "raw_product_category_map": "sku category_id".split(),
    "raw_product_images": "id sku image_url sort_order is_primary".split(),
    "raw_product_tags": "sku tag".split(),
    "raw_products": "sku name type price description".split(),
    "raw_promotions": (
        "id name description promotion_type discount_value min_order_value_cents max_discount_cents "
        "starts_at ends_at is_active"
    ).split(),
    "raw_purchase_order_items": "id purchase_order_id sku quantity_ordered unit_cost_cents".split(),
    "raw_purchase_orders": "id supplier_id warehouse_id status ordered_at expected_at".split(),
    "raw_refunds": "id capture_id status reason amount_cents requested_at refunded_at".split(),
    "raw_return_events": "id return_id event_type occurred_at".split(),
    "raw_return_inspections": "id return_item_id inspection_result inspector_notes inspected_at".split(),
    "raw_return_items": "id return_id sku condition_reported quantity".split(),
    "raw_returns": (
        "id shipment_id customer_id reason status refund_status refund_amount_cents requested_at refunded_at"
    ).split(),
    "raw_review_moderation_actions": "id review_id action reason moderated_at".split(),
    "raw_review_responses": "id review_id response_body responder_role responded_at".split(),
    "raw_review_votes": "id review_id customer_id vote_type".split(),
    "raw_reviews": "id product_id customer_id title body status rating created_at".split(),
    "raw_rewards": "id name reward_type points_cost".split(),
    "raw_sessions": (
        "id customer_id device_id started_at ended_at landing_page referrer_source is_authenticated"
    ).split(),
    "raw_shipment_items": "id shipment_id sku quantity".split(),
    "raw_shipments": "id fulfillment_order_id carrier_id tracking_number status shipped_at estimated_delivery_at".split(),
    "raw_stock_reservations": "id warehouse_id sku checkout_id status quantity reserved_at released_at".split(),
    "raw_supplier_products": "id supplier_id sku supplier_sku unit_cost_cents lead_time_days".split(),
    "raw_suppliers": "id name contact_email is_active".split(),
    "raw_supplies": "id name cost perishable sku".split(),
    "raw_support_agents": "id name email team is_active".split(),
    "raw_support_messages": "id ticket_id sender_type body sent_at".split(),
    "raw_support_tickets": (
        "id customer_id agent_id related_return_id category subject status priority created_at resolved_at"
    ).split(),
    "raw_tax_rates": "id region tax_rate effective_from".split(),
    "raw_ticket_events": "id ticket_id event_type detail occurred_at".split(),
    "raw_tracking_events": "id shipment_id event_type location occurred_at".split(),
    "raw_warehouses": "id name region is_active".split(),
    "raw_web_events": "id session_id product_sku event_type page_url search_query occurred_at".split(),
}

# Columns kept as text although their names look like times: account times arrive as ISO text.
TEXT_OVERRIDES = {("raw_customer_accounts", "created_at"), ("raw_customer_accounts", "updated_at")}

_LONG_NAMES = {
    "price", "cost", "subtotal", "tax_paid", "order_total", "reorder_point", "rating",
    "attempt_number", "sort_order", "lead_time_days", "min_points_threshold",
    "discount_value", "expiry_month", "expiry_year",
}
_LONG_PREFIXES = ("quantity", "points", "max_redemptions")
_TIME_NAMES = {"period_start", "period_end", "payout_date", "effective_from"}
_BOOL_NAMES = {"perishable", "marketing_opt_in"}
_RATE_NAMES = {"tax_rate", "percentage_fee"}


def raw_type(table: str, column: str) -> T.DataType:
    """Spark type of a raw column, from its name."""
    if (table, column) in TEXT_OVERRIDES:
        return T.StringType()
    if column.endswith("_cents") or column in _LONG_NAMES or column.startswith(_LONG_PREFIXES):
        return T.LongType()
    if column in _RATE_NAMES:
        return T.DecimalType(9, 6)
    if re.search(r"_at$", column) or column in _TIME_NAMES:
        return T.TimestampNTZType()
    if column.startswith("is_") or column in _BOOL_NAMES:
        return T.BooleanType()
    return T.StringType()


def raw_schema(table: str) -> T.StructType:
    """Declared schema of one raw table; every column is nullable."""
    return T.StructType([T.StructField(c, raw_type(table, c), True) for c in RAW_COLUMNS[table]])


RAW_TABLES = tuple(RAW_COLUMNS)
