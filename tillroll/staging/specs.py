"""Column specs of the staged tables, one per raw source table.

Each spec lists the staged columns in order. An entry is ``raw>staged`` (rename; the
bare ``raw`` keeps the name) with an optional prefix saying how the value is cleaned:

- ``?`` exactly empty text becomes NULL,
- ``$`` integer cents become an exact 2-place decimal of dollars,
- ``^`` a time is cut to midnight of its day,
- ``@`` ISO 8601 text without zone becomes a timestamp (microseconds kept).

Entries that are not text are full column expressions (see ``stage``).
"""

from __future__ import annotations

# Staged model name -> (raw table, entries).
STAGE_SPECS: dict[str, tuple[str, list[str]]] = {
    "stg_authorizations": ("raw_authorizations", "id>authorization_id payment_attempt_id status amount_cents $amount_cents>amount authorized_at".split()),
    "stg_brands": ("raw_brands", "id>brand_id brand_name brand_description".split()),
    "stg_campaign_channels": ("raw_campaign_channels", "id>campaign_channel_id campaign_id channel".split()),
    "stg_campaigns": ("raw_campaigns", "id>campaign_id name>campaign_name campaign_type budget_cents $budget_cents>budget starts_at ends_at is_active".split()),
    "stg_captures": ("raw_captures", "id>capture_id authorization_id amount_cents $amount_cents>amount captured_at".split()),
    "stg_carriers": ("raw_carriers", "id>carrier_id name>carrier_name tracking_url_template".split()),
    "stg_cart_events": ("raw_cart_events", "id>cart_event_id cart_id event_type occurred_at".split()),
    "stg_cart_items": ("raw_cart_items", "id>cart_item_id cart_id sku>product_id quantity unit_price_cents $unit_price_cents>unit_price added_at removed_at is_saved_for_later".split()),
    "stg_carts": ("raw_carts", "id>cart_id ?customer_id session_id status created_at updated_at".split()),
    "stg_checkout_events": ("raw_checkout_events", "id>checkout_event_id checkout_id event_type occurred_at".split()),
    "stg_checkout_failures": ("raw_checkout_failures", "id>checkout_failure_id checkout_id failure_reason occurred_at is_retried".split()),
    "stg_checkout_items": ("raw_checkout_items", "id>checkout_item_id checkout_id sku>product_id quantity unit_price_cents $unit_price_cents>unit_price".split()),
    "stg_checkouts": ("raw_checkouts", (
        "id>checkout_id cart_id ?customer_id status shipping_method shipping_line1 shipping_city "
        "shipping_region shipping_postal_code shipping_country_code shipping_cost_cents "
        "$shipping_cost_cents>shipping_cost started_at completed_at").split()),
    "stg_coupon_redemptions": ("raw_coupon_redemptions", "id>redemption_id coupon_id ?customer_id checkout_id discount_amount_cents $discount_amount_cents>discount_amount redeemed_at".split()),
    "stg_coupons": ("raw_coupons", "id>coupon_id promotion_id code max_redemptions max_redemptions_per_customer is_active".split()),
    "stg_customer_accounts": ("raw_customer_accounts", "id>account_id ?customer_id email>account_email account_status account_type @created_at @updated_at".split()),
    "stg_customer_acquisition": ("raw_customer_acquisition", "customer_id ?campaign_id acquisition_channel acquired_at".split()),
    "stg_customer_addresses": ("raw_customer_addresses", "id>address_id customer_id address_type line1>address_line1 city region ?postal_code country_code is_default".split()),
    "stg_customer_consent": ("raw_customer_consent", "id>consent_id customer_id consent_type consent_version granted_at revoked_at".split()),
    "stg_customer_devices": ("raw_customer_devices", "id>device_id customer_id device_type first_seen_at last_seen_at is_active".split()),
    "stg_customer_preferences": ("raw_customer_preferences", "customer_id marketing_opt_in>is_marketing_opt_in preferred_channel preferred_language".split()),
    "stg_customers": ("raw_customers", "id>customer_id name>customer_name".split()),
    "stg_delivery_attempts": ("raw_delivery_attempts", "id>delivery_attempt_id shipment_id outcome attempt_number attempted_at".split()),
    "stg_disputes": ("raw_disputes", "id>dispute_id payment_attempt_id reason status amount_cents $amount_cents>amount opened_at".split()),
    "stg_fulfillment_events": ("raw_fulfillment_events", "id>fulfillment_event_id fulfillment_order_id event_type occurred_at".split()),
    "stg_fulfillment_items": ("raw_fulfillment_items", "id>fulfillment_item_id fulfillment_order_id sku>product_id quantity".split()),
    "stg_fulfillment_orders": ("raw_fulfillment_orders", "id>fulfillment_order_id checkout_id warehouse_id status created_at completed_at".split()),
    "stg_gift_card_transactions": ("raw_gift_card_transactions", "id>gift_card_transaction_id gift_card_id ?related_checkout_id transaction_type amount_cents $amount_cents>amount occurred_at".split()),
    "stg_gift_cards": ("raw_gift_cards", (
        "id>gift_card_id ?purchased_by_customer_id code status initial_balance_cents "
        "$initial_balance_cents>initial_balance current_balance_cents $current_balance_cents>current_balance "
        "issued_at expires_at").split()),
    "stg_goods_receipts": ("raw_goods_receipts", "id>goods_receipt_id purchase_order_id sku>product_id condition quantity_received received_at".split()),
    "stg_inventory_levels": ("raw_inventory_levels", "id>inventory_level_id warehouse_id sku>product_id quantity_on_hand reorder_point updated_at".split()),
    "stg_inventory_transactions": ("raw_inventory_transactions", "id>inventory_transaction_id warehouse_id sku>product_id transaction_type ?adjustment_reason quantity_delta occurred_at".split()),
    "stg_locations": ("raw_stores", "id>location_id name>location_name tax_rate ^opened_at>opened_date".split()),
    "stg_loyalty_accounts": ("raw_loyalty_accounts", "id>loyalty_account_id customer_id tier_id status points_balance enrolled_at".split()),
    "stg_loyalty_tiers": ("raw_loyalty_tiers", "id>tier_id name>tier_name perk_description min_points_threshold".split()),
    "stg_loyalty_transactions": ("raw_loyalty_transactions", "id>loyalty_transaction_id loyalty_account_id ?reward_id ?related_checkout_id transaction_type points occurred_at".split()),
    "stg_marketing_events": ("raw_marketing_events", "id>marketing_event_id campaign_id customer_id channel event_type occurred_at".split()),
    "stg_order_addresses": ("raw_order_addresses", "id>order_address_id order_id address_type line1>address_line1 city region postal_code country_code".split()),
    "stg_order_adjustments": ("raw_order_adjustments", "id>order_adjustment_id order_id adjustment_type reason amount_cents $amount_cents>amount applied_at".split()),
    "stg_order_items": ("raw_items", "id>order_item_id order_id sku>product_id".split()),
    "stg_order_status_history": ("raw_order_status_history", "id>order_status_id order_id status occurred_at".split()),
    "stg_orders": ("raw_orders", (
        "id>order_id store_id>location_id customer>customer_id subtotal>subtotal_cents "
        "tax_paid>tax_paid_cents order_total>order_total_cents $subtotal>subtotal $tax_paid>tax_paid "
        "$order_total>order_total ^ordered_at").split()),
    "stg_payment_attempts": ("raw_payment_attempts", "id>payment_attempt_id checkout_id ?payment_method_id status ?decline_reason amount_cents $amount_cents>amount attempted_at".split()),
    "stg_payment_methods": ("raw_payment_methods", "id>payment_method_id customer_id method_type ?card_brand last4 expiry_month expiry_year created_at is_default".split()),
    "stg_payouts": ("raw_payouts", "id>payout_id status bank_reference amount_cents $amount_cents>amount period_start period_end payout_date".split()),
    "stg_processing_fee_config": ("raw_processing_fee_config", "id>fee_config_id provider percentage_fee fixed_fee_cents effective_from".split()),
    "stg_product_attributes": ("raw_product_attributes", "id>attribute_id sku>product_id attribute_name attribute_value".split()),
    "stg_product_brands": ("raw_product_brands", "sku>product_id ?brand_id".split()),
    "stg_product_categories": ("raw_product_categories", "id>category_id ?parent_category_id category_name".split()),
    "stg_product_category_map": ("raw_product_category_map", "sku>product_id category_id".split()),
    "stg_product_images": ("raw_product_images", "id>image_id sku>product_id image_url sort_order is_primary".split()),
    "stg_product_tags": ("raw_product_tags", "sku>product_id tag".split()),
    "stg_products": ("raw_products", "sku>product_id name>product_name type>product_type description>product_description $price>product_price".split()),
    "stg_promotions": ("raw_promotions", (
        "id>promotion_id name>promotion_name description promotion_type discount_value "
        "min_order_value_cents max_discount_cents starts_at ends_at is_active").split()),
    "stg_purchase_order_items": ("raw_purchase_order_items", "id>purchase_order_item_id purchase_order_id sku>product_id quantity_ordered unit_cost_cents $unit_cost_cents>unit_cost".split()),
    "stg_purchase_orders": ("raw_purchase_orders", "id>purchase_order_id supplier_id warehouse_id status ordered_at expected_at".split()),
    "stg_refunds": ("raw_refunds", "id>refund_id capture_id status reason amount_cents $amount_cents>amount requested_at refunded_at".split()),
    "stg_return_events": ("raw_return_events", "id>return_event_id return_id event_type occurred_at".split()),
    "stg_return_inspections": ("raw_return_inspections", "id>return_inspection_id return_item_id inspection_result inspector_notes inspected_at".split()),
    "stg_return_items": ("raw_return_items", "id>return_item_id return_id sku>product_id condition_reported quantity".split()),
    "stg_returns": ("raw_returns", (
        "id>return_id shipment_id customer_id reason status refund_status refund_amount_cents "
        "$refund_amount_cents>refund_amount requested_at refunded_at").split()),
    "stg_review_moderation_actions": ("raw_review_moderation_actions", "id>moderation_action_id review_id action ?reason moderated_at".split()),
    "stg_review_responses": ("raw_review_responses", "id>review_response_id review_id response_body responder_role responded_at".split()),
    "stg_review_votes": ("raw_review_votes", "id>review_vote_id review_id customer_id vote_type".split()),
    "stg_reviews": ("raw_reviews", "id>review_id product_id customer_id title body status rating created_at".split()),
    "stg_rewards": ("raw_rewards", "id>reward_id name>reward_name reward_type points_cost".split()),
    "stg_sessions": ("raw_sessions", "id>session_id ?customer_id ?device_id started_at ended_at landing_page referrer_source is_authenticated".split()),
    "stg_shipment_items": ("raw_shipment_items", "id>shipment_item_id shipment_id sku>product_id quantity".split()),
    "stg_shipments": ("raw_shipments", "id>shipment_id fulfillment_order_id carrier_id tracking_number status shipped_at estimated_delivery_at".split()),
    "stg_stock_reservations": ("raw_stock_reservations", "id>reservation_id warehouse_id sku>product_id checkout_id status quantity reserved_at released_at".split()),
    "stg_supplier_products": ("raw_supplier_products", "id>supplier_product_id supplier_id sku>product_id supplier_sku unit_cost_cents $unit_cost_cents>unit_cost lead_time_days".split()),
    "stg_suppliers": ("raw_suppliers", "id>supplier_id name>supplier_name contact_email is_active".split()),
    "stg_supplies": ("raw_supplies", "id>supply_id sku>product_id name>supply_name $cost>supply_cost perishable>is_perishable_supply".split()),
    "stg_support_agents": ("raw_support_agents", "id>agent_id name>agent_name email>agent_email team is_active".split()),
    "stg_support_messages": ("raw_support_messages", "id>support_message_id ticket_id sender_type body sent_at".split()),
    "stg_support_tickets": ("raw_support_tickets", (
        "id>ticket_id customer_id ?agent_id ?related_return_id category subject status priority "
        "created_at resolved_at").split()),
    "stg_tax_rates": ("raw_tax_rates", "id>tax_rate_id region tax_rate effective_from".split()),
    "stg_ticket_events": ("raw_ticket_events", "id>ticket_event_id ticket_id event_type ?detail occurred_at".split()),
    "stg_tracking_events": ("raw_tracking_events", "id>tracking_event_id shipment_id event_type location occurred_at".split()),
    "stg_warehouses": ("raw_warehouses", "id>warehouse_id name>warehouse_name region is_active".split()),
    "stg_web_events": ("raw_web_events", "id>event_id session_id ?product_sku>product_id event_type page_url ?search_query occurred_at".split()),
}
