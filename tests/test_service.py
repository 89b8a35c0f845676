"""After-sale facts and marts: repeated children never repeat the parent, and parents without children stay."""

import datetime as dt
from decimal import Decimal

from tillroll import service

T0 = dt.datetime(2024, 3, 1, 8)
H = dt.timedelta(hours=1)
MARCH = dt.date(2024, 3, 1)


def test_adjustments_are_split_into_credits_and_corrections(spark):
    rows = [("o1", "discount", -100), ("o1", "discount", -100), ("o1", "goodwill_credit", -50), ("o1", "tax_correction", 7), ("o2", "price_correction", None), ("o3", None, 5)]
    got = service.fct_order_adjustment_summary(spark.createDataFrame(rows, "order_id string, adjustment_type string, amount_cents long")).collect()
    assert {r.order_id: tuple(r)[1:] for r in got} == {"o1": (4, -243, -250, 7, 2, 1), "o2": (1, None, 0, 0, 0, 0), "o3": (1, 5, 0, 0, 0, 0)}


def test_returns_with_several_lines_and_with_none(spark):
    returns = spark.createDataFrame(
        [("r1", "damaged", "refunded", 1000, Decimal("10.00"), T0, T0 + 5 * H), ("r2", "damaged", "pending", 300, Decimal("3.00"), T0 + H, None), ("r3", None, "pending", None, None, None, None)],
        "return_id string, reason string, refund_status string, refund_amount_cents long, refund_amount decimal(18,2), requested_at timestamp_ntz, refunded_at timestamp_ntz",
    ).selectExpr("*", "'s' AS shipment_id", "'c' AS customer_id", "'open' AS status")
    items = spark.createDataFrame([("i1", "r1", 2), ("i2", "r1", 1), ("i3", "r2", 4), ("i4", "gone", 9)], "return_item_id string, return_id string, quantity long")
    inspections = spark.createDataFrame([("i1", "resellable"), ("i2", "damaged"), ("i4", "resellable"), ("i9", "resellable")], "return_item_id string, inspection_result string")
    facts = service.fct_return(returns, items, inspections)
    got = {r.return_id: (r.return_lines, r.returned_quantity, r.inspected_items, r.resellable_items, r.is_refunded) for r in facts.collect()}
    assert got == {"r1": (2, 3, 2, 1, True), "r2": (1, 4, 0, 0, False), "r3": (0, 0, 0, 0, False)}
    months = {(r.month, r.reason): tuple(r)[2:] for r in service.mart_refunds_returns(facts).collect()}
    assert months == {(MARCH, "damaged"): (2, 7, Decimal("13.00"), 5.0, 0.5, 1), (None, None): (1, 0, None, None, None, 0)}


def test_loyalty_points_balance(spark):
    accounts = spark.createDataFrame([("a1", "t1"), ("a2", "t9"), ("a3", None)], "loyalty_account_id string, tier_id string").selectExpr(
        "*", "'c' AS customer_id", "'active' AS status", "TIMESTAMP_NTZ '2024-01-01' AS enrolled_at"
    )
    ledger = spark.createDataFrame([("a1", "earn", 100), ("a1", "earn", 50), ("a1", "redeem", -30), ("a1", "expire", -20), ("a2", "redeem", -5)],
                                   "loyalty_account_id string, transaction_type string, points long")
    tiers = spark.createDataFrame([("t1", "Gold")], "tier_id string, tier_name string")
    got = {r.loyalty_account_id: (r.tier_name, r.points_earned, r.points_redeemed, r.points_expired, r.earn_count, r.redemption_count, r.points_balance)
           for r in service.fct_loyalty_account(accounts, ledger, tiers).collect()}
    assert got == {"a1": ("Gold", 150, 30, 20, 2, 1, 100), "a2": (None, 0, 5, 0, 0, 1, -5), "a3": (None, 0, 0, 0, 0, 0, 0)}


def test_reviews_take_the_last_moderation_and_the_first_response(spark):
    reviews = spark.createDataFrame(
        [("v1", "p1", "published", 5, T0), ("v2", "p1", "published", 2, T0), ("v3", "p1", "rejected", 1, T0), ("v4", "p2", "pending", None, T0)],
        "review_id string, product_id string, status string, rating long, created_at timestamp_ntz",
    ).selectExpr("*", "'c' AS customer_id")
    votes = spark.createDataFrame([("v1", "helpful"), ("v1", "helpful"), ("v1", "not_helpful"), ("v9", "helpful")], "review_id string, vote_type string")
    # Two actions at one instant: the larger id is the later one.
    moderation = spark.createDataFrame([("m1", "v3", "approved", T0), ("m3", "v3", "rejected", T0 + H), ("m2", "v3", "flagged", T0 + H)],
                                       "moderation_action_id string, review_id string, action string, moderated_at timestamp_ntz")
    responses = spark.createDataFrame([("v1", T0 + 9 * H), ("v1", T0 + 3 * H)], "review_id string, responded_at timestamp_ntz")
    facts = service.fct_review(reviews, votes, moderation, responses)
    got = {r.review_id: (r.helpful_votes, r.unhelpful_votes, r.moderation_action, r.response_count, r.hours_to_first_response) for r in facts.collect()}
    assert got == {"v1": (2, 1, None, 2, 3), "v2": (0, 0, None, 0, None), "v3": (0, 0, "rejected", 0, None), "v4": (0, 0, None, 0, None)}

    products = spark.createDataFrame([("p1", "old", T0), ("p1", "Tea", None)], "product_id string, product_name string, valid_to timestamp_ntz")
    per = {r.product_id: r for r in service.mart_reviews(facts, products).collect()}
    p1 = per["p1"]
    assert (p1.product_name, p1.reviews, p1.published_reviews, p1.avg_rating, p1.rating_5, p1.rating_1, p1.rejected_reviews) == ("Tea", 3, 2, 3.5, 1, 1, 1)
    assert (p1.negative_reviews, p1.unanswered_negative_reviews, p1.avg_hours_to_first_response) == (2, 2, 3.0)
    assert (per["p2"].product_name, per["p2"].reviews, per["p2"].avg_rating) == (None, 1, None) and len(per) == 2


def test_support_times_are_means_over_tickets_not_over_months(spark):
    april = dt.datetime(2024, 4, 2)
    tickets = spark.createDataFrame(
        [("t1", "a", "resolved", "low", T0, T0 + 10 * H), ("t2", "a", "open", "urgent", T0, None), ("t3", "a", "closed", "low", april, april + 40 * H), ("t4", None, "open", "low", T0, None)],
        "ticket_id string, agent_id string, status string, priority string, created_at timestamp_ntz, resolved_at timestamp_ntz",
    ).selectExpr("*", "'c' AS customer_id", "'order' AS category")
    minute = dt.timedelta(minutes=1)
    messages = spark.createDataFrame(
        [("t1", "customer", T0), ("t1", "agent", T0 + 30 * minute), ("t1", "agent", T0 + 10 * minute), ("t2", "agent", T0 + 20 * minute), ("t3", "agent", april + 60 * minute)],
        "ticket_id string, sender_type string, sent_at timestamp_ntz",
    )
    events = spark.createDataFrame([("t1", "reopened"), ("t1", "reopened"), ("t4", "assigned")], "ticket_id string, event_type string")
    facts = service.fct_support_ticket(tickets, messages, events)
    got = {r.ticket_id: (r.customer_messages, r.agent_messages, r.minutes_to_first_response, r.reopen_count, r.hours_to_resolve, r.is_assigned, r.is_resolved) for r in facts.collect()}
    assert got == {"t1": (1, 2, 10, 2, 10, True, True), "t2": (0, 1, 20, 0, None, True, False), "t3": (0, 1, 60, 0, 40, True, True), "t4": (0, 0, None, 0, None, True, False)}

    agents = spark.createDataFrame([("a", "Ann", "north")], "agent_id string, agent_name string, team string")
    months = service.mart_support(facts, agents)
    march = months.where("agent_id = 'a' AND month = DATE '2024-03-01'").first()
    assert (march.tickets, march.resolved_tickets, march.reopened_tickets, march.avg_minutes_to_first_response, march.open_backlog, march.open_urgent) == (2, 1, 1, 15.0, 1, 1)
    assert months.count() == 3
    (team,) = service.support_team_performance(months).collect()
    assert (team.team, team.tickets, team.resolved_rate, team.reopen_rate, team.avg_minutes_to_first_response, team.avg_hours_to_resolve) == ("north", 3, 0.6667, 0.3333, 30.0, 25.0)
