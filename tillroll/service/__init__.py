"""After-sale and customer service: order status, adjustments, returns, gift cards, loyalty,
reviews and support tickets, with their marts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import cents_to_dollars, elapsed, rate

ORDER_STATUSES = ["placed", "processing", "fulfilled", "delivered", "cancelled"]


def fct_order_status(history: DataFrame, orders: DataFrame) -> DataFrame:
    """Per order: latest status (ties broken by row id), changes, first and last time, time in each status.

    Orders that do not exist are dropped. The window spans one order's few status rows.
    """
    w = Window.partitionBy("order_id").orderBy("occurred_at", "order_status_id")
    timed = history.withColumn("_next", F.lead("occurred_at").over(w)).withColumn(
        "_secs", F.timestamp_diff("SECOND", F.col("occurred_at"), F.col("_next"))
    )
    g = timed.groupBy("order_id").agg(
        F.max_by("status", F.struct("occurred_at", "order_status_id")).alias("current_status"),
        F.count(F.lit(1)).alias("status_change_count"),
        F.min("occurred_at").alias("first_status_at"), F.max("occurred_at").alias("last_status_at"),
        F.bool_or(F.col("status") == "cancelled").alias("is_cancelled"),
        *[F.sum(F.when(F.col("status") == s, F.col("_secs"))).alias(f"seconds_in_{s}") for s in ORDER_STATUSES[:-1]],
    )
    known = orders.select("order_id").distinct()
    return g.join(known, "order_id", "inner")


def fct_order_adjustment_summary(adjustments: DataFrame) -> DataFrame:
    """Per order: adjustments, total, credits (discount, goodwill) and corrections (price, tax)."""
    t = F.col("adjustment_type")
    return adjustments.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("adjustment_count"),
        F.sum("amount_cents").alias("total_adjustment_cents"),
        F.coalesce(F.sum(F.when(t.isin("discount", "goodwill_credit"), F.col("amount_cents"))), F.lit(0)).alias("credit_cents"),
        F.coalesce(F.sum(F.when(t.isin("price_correction", "tax_correction"), F.col("amount_cents"))), F.lit(0)).alias("correction_cents"),
        F.count_if(t == "discount").alias("discount_count"), F.count_if(t == "goodwill_credit").alias("goodwill_count"),
    )


def fct_return(returns: DataFrame, items: DataFrame, inspections: DataFrame) -> DataFrame:
    """Per return: lines, units, inspected and resellable counts, refund and refunded flag."""
    it = items.groupBy("return_id").agg(F.count(F.lit(1)).alias("return_lines"), F.sum("quantity").alias("returned_quantity"))
    ins = inspections.join(items.select("return_item_id", "return_id"), "return_item_id").groupBy("return_id").agg(
        F.count(F.lit(1)).alias("inspected_items"), F.count_if(F.col("inspection_result") == "resellable").alias("resellable_items")
    )
    j = returns.join(it, "return_id", "left").join(ins, "return_id", "left")
    return j.select(
        "return_id", "shipment_id", "customer_id", "reason", "status", "refund_status", "refund_amount_cents", "refund_amount",
        "requested_at", "refunded_at",
        F.coalesce("return_lines", F.lit(0)).alias("return_lines"), F.coalesce("returned_quantity", F.lit(0)).alias("returned_quantity"),
        F.coalesce("inspected_items", F.lit(0)).alias("inspected_items"), F.coalesce("resellable_items", F.lit(0)).alias("resellable_items"),
        F.col("refunded_at").isNotNull().alias("is_refunded"),
    )


def fct_gift_card(cards: DataFrame, transactions: DataFrame) -> DataFrame:
    """Per gift card: issued, redeemed, credited and expired cents from the signed ledger; balance."""
    t = F.col("transaction_type")

    def s(kind: str):
        return F.coalesce(F.sum(F.when(t == kind, F.col("amount_cents"))), F.lit(0))

    g = transactions.groupBy("gift_card_id").agg(
        s("issue").alias("issued_cents"), (-s("redeem")).alias("redeemed_cents"), s("refund_credit").alias("credited_cents"),
        (-s("expire")).alias("expired_cents"), F.count_if(t == "redeem").alias("redemption_count"),
        F.sum("amount_cents").alias("ledger_balance_cents"),
    )
    return cards.join(g, "gift_card_id", "left").select(
        "gift_card_id", "purchased_by_customer_id", "status", "initial_balance_cents", "current_balance_cents", "issued_at", "expires_at",
        *[F.coalesce(c, F.lit(0)).alias(c) for c in ["issued_cents", "redeemed_cents", "credited_cents", "expired_cents",
                                                     "redemption_count", "ledger_balance_cents"]],
    )


def fct_loyalty_account(accounts: DataFrame, transactions: DataFrame, tiers: DataFrame) -> DataFrame:
    """Per loyalty account: points earned, redeemed and expired, counts, balance and tier name."""
    t = F.col("transaction_type")
    g = transactions.groupBy("loyalty_account_id").agg(
        F.coalesce(F.sum(F.when(t == "earn", F.col("points"))), F.lit(0)).alias("points_earned"),
        F.coalesce(-F.sum(F.when(t == "redeem", F.col("points"))), F.lit(0)).alias("points_redeemed"),
        F.coalesce(-F.sum(F.when(t == "expire", F.col("points"))), F.lit(0)).alias("points_expired"),
        F.count_if(t == "earn").alias("earn_count"), F.count_if(t == "redeem").alias("redemption_count"),
    )
    tr = tiers.select("tier_id", "tier_name")
    j = accounts.join(g, "loyalty_account_id", "left").join(tr, "tier_id", "left")
    z = [F.coalesce(c, F.lit(0)).alias(c) for c in ["points_earned", "points_redeemed", "points_expired", "earn_count", "redemption_count"]]
    return j.select("loyalty_account_id", "customer_id", "tier_id", "tier_name", "status", "enrolled_at", *z).withColumn(
        "points_balance", F.col("points_earned") - F.col("points_redeemed") - F.col("points_expired")
    )


def fct_review(reviews: DataFrame, votes: DataFrame, moderation: DataFrame, responses: DataFrame) -> DataFrame:
    """Per review: helpful and unhelpful votes, moderation action, responses and first response time."""
    v = votes.groupBy("review_id").agg(
        F.count_if(F.col("vote_type") == "helpful").alias("helpful_votes"),
        F.count_if(F.col("vote_type") == "not_helpful").alias("unhelpful_votes"),
    )
    m = moderation.groupBy("review_id").agg(
        F.max_by("action", F.struct("moderated_at", "moderation_action_id")).alias("moderation_action"),
        F.max("moderated_at").alias("moderated_at"),
    )
    r = responses.groupBy("review_id").agg(F.count(F.lit(1)).alias("response_count"), F.min("responded_at").alias("first_response_at"))
    j = reviews.join(v, "review_id", "left").join(m, "review_id", "left").join(r, "review_id", "left")
    return j.select(
        "review_id", "product_id", "customer_id", "status", "rating", "created_at",
        F.coalesce("helpful_votes", F.lit(0)).alias("helpful_votes"), F.coalesce("unhelpful_votes", F.lit(0)).alias("unhelpful_votes"),
        "moderation_action", "moderated_at", F.coalesce("response_count", F.lit(0)).alias("response_count"), "first_response_at",
        elapsed("created_at", "first_response_at", "hour").alias("hours_to_first_response"),
    )


def fct_support_ticket(tickets: DataFrame, messages: DataFrame, events: DataFrame) -> DataFrame:
    """Per ticket: messages by sender, first agent response, reopens, hours to resolve, assigned and resolved."""
    m = messages.groupBy("ticket_id").agg(
        F.count_if(F.col("sender_type") == "customer").alias("customer_messages"),
        F.count_if(F.col("sender_type") == "agent").alias("agent_messages"),
        F.min(F.when(F.col("sender_type") == "agent", F.col("sent_at"))).alias("first_agent_response_at"),
    )
    e = events.groupBy("ticket_id").agg(
        F.count_if(F.col("event_type") == "reopened").alias("reopen_count"),
        F.bool_or(F.col("event_type") == "assigned").alias("_assigned"),
    )
    j = tickets.join(m, "ticket_id", "left").join(e, "ticket_id", "left")
    return j.select(
        "ticket_id", "customer_id", "agent_id", "category", "status", "priority", "created_at", "resolved_at",
        F.coalesce("customer_messages", F.lit(0)).alias("customer_messages"), F.coalesce("agent_messages", F.lit(0)).alias("agent_messages"),
        "first_agent_response_at", elapsed("created_at", "first_agent_response_at", "minute").alias("minutes_to_first_response"),
        F.coalesce("reopen_count", F.lit(0)).alias("reopen_count"),
        elapsed("created_at", "resolved_at", "hour").alias("hours_to_resolve"),
        (F.coalesce("_assigned", F.lit(False)) | F.col("agent_id").isNotNull()).alias("is_assigned"),
        F.col("status").isin("resolved", "closed").alias("is_resolved"),
    )


def mart_refunds_returns(returns: DataFrame) -> DataFrame:
    """Per request month and reason: returns, units, refund dollars, mean hours to refund, resellable share."""
    g = returns.groupBy(F.trunc(F.col("requested_at").cast("date"), "month").alias("month"), "reason").agg(
        F.count(F.lit(1)).alias("returns"), F.sum("returned_quantity").alias("returned_units"),
        F.sum("refund_amount_cents").alias("refund_cents"),
        F.avg(elapsed("requested_at", "refunded_at", "hour")).alias("avg_hours_to_refund"),
        F.sum("inspected_items").alias("inspected"), F.sum("resellable_items").alias("resellable"),
        F.count_if(F.col("resellable_items") < F.col("inspected_items")).alias("returns_with_unsellable_items"),
    )
    return g.select(
        "month", "reason", "returns", "returned_units", cents_to_dollars("refund_cents").alias("refund_amount"),
        F.round("avg_hours_to_refund", 1).alias("avg_hours_to_refund"), rate("resellable", "inspected", 4).alias("resellable_share"),
        "returns_with_unsellable_items",
    )


def mart_reviews(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Per product: review volume, rating distribution, moderation and response measures."""
    p = products.filter(F.col("valid_to").isNull()).select("product_id", "product_name") if "valid_to" in products.columns else products.select("product_id", "product_name")
    g = reviews.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("reviews"), F.count_if(F.col("status") == "published").alias("published_reviews"),
        F.round(F.avg(F.when(F.col("status") == "published", F.col("rating"))), 2).alias("avg_rating"),
        *[F.count_if(F.col("rating") == i).alias(f"rating_{i}") for i in range(1, 6)],
        F.count_if(F.col("rating") <= 2).alias("negative_reviews"),
        F.count_if((F.col("rating") <= 2) & (F.col("response_count") == 0)).alias("unanswered_negative_reviews"),
        F.count_if(F.col("moderation_action") == "rejected").alias("rejected_reviews"),
        F.round(F.avg("hours_to_first_response"), 1).alias("avg_hours_to_first_response"),
    )
    return g.join(p, "product_id", "left")


def mart_support(tickets: DataFrame, agents: DataFrame) -> DataFrame:
    """Per agent and creation month: tickets, resolved, reopened, response and resolution times, open backlog."""
    a = agents.select("agent_id", "agent_name", "team")
    j = tickets.join(a, "agent_id", "left")
    return j.groupBy("agent_id", "agent_name", "team", F.trunc(F.col("created_at").cast("date"), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("tickets"), F.count_if(F.col("is_resolved")).alias("resolved_tickets"),
        F.count_if(F.col("reopen_count") > 0).alias("reopened_tickets"),
        F.round(F.avg("minutes_to_first_response"), 1).alias("avg_minutes_to_first_response"),
        F.round(F.avg("hours_to_resolve"), 1).alias("avg_hours_to_resolve"),
        F.count("minutes_to_first_response").alias("answered_tickets"), F.sum("minutes_to_first_response").alias("response_minutes"),
        F.count("hours_to_resolve").alias("timed_resolutions"), F.sum("hours_to_resolve").alias("resolution_hours"),
        F.count_if(~F.col("is_resolved")).alias("open_backlog"),
        F.count_if(~F.col("is_resolved") & F.col("priority").isin("high", "urgent")).alias("open_urgent"),
    )


def support_team_performance(support: DataFrame) -> DataFrame:
    """Per team and agent: tickets, resolved and reopen rates, mean times over tickets; rows without a team are excluded."""
    g = support.filter(F.col("team").isNotNull()).groupBy("team", "agent_id", "agent_name").agg(
        F.sum("tickets").alias("tickets"), F.sum("resolved_tickets").alias("resolved"), F.sum("reopened_tickets").alias("reopened"),
        F.round(F.try_divide(F.sum("response_minutes"), F.sum("answered_tickets")), 1).alias("avg_minutes_to_first_response"),
        F.round(F.try_divide(F.sum("resolution_hours"), F.sum("timed_resolutions")), 1).alias("avg_hours_to_resolve"),
    )
    return g.select("*", rate("resolved", "tickets", 4).alias("resolved_rate"), rate("reopened", "tickets", 4).alias("reopen_rate"))
