"""Payments: captures, processing fees, the signed ledger, revenue and payout reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions import round_half_up_long


def fee_setting(fee_config: DataFrame, provider: str) -> tuple:
    """(percentage_fee, fixed_fee_cents) of a provider: its row with the latest ``effective_from``.

    The configuration holds one row per provider and change, so only one row reaches
    the Spark driver.
    """
    row = (
        fee_config.filter(F.col("provider") == provider)
        .orderBy(F.col("effective_from").desc_nulls_last())
        .select("percentage_fee", "fixed_fee_cents")
        .first()
    )
    if row is None:
        raise ValueError(f"no fee configuration for provider {provider!r}")
    return row["percentage_fee"], row["fixed_fee_cents"]


def fct_transaction_fee(captures: DataFrame, fee_config: DataFrame, provider: str = "platform") -> DataFrame:
    """Fee and net amount per capture: amount x percentage (exact, rounded half away from zero) + fixed."""
    pct, fixed = fee_setting(fee_config, provider)
    amount = F.col("captured_amount_cents")
    fee = round_half_up_long(amount.cast("decimal(20,0)") * F.lit(pct).cast("decimal(9,6)")) + F.lit(fixed)
    return captures.select(
        "capture_id", "captured_amount_cents",
        fee.cast("bigint").alias("fee_cents"),
        (amount - fee).cast("bigint").alias("net_amount_cents"),
        "captured_at",
    )


def payment_attempt_details(attempts: DataFrame, authorizations: DataFrame, captures: DataFrame, refunds: DataFrame, disputes: DataFrame) -> DataFrame:
    """Per payment attempt: attempted, authorized, captured, refunded, disputed and net cents; disputes and chargeback.

    Captures and refunds reach attempts through authorizations; each child is summed per
    attempt before it is joined. The dispute status is the alphabetical maximum.
    """
    cap = captures.join(authorizations.select("authorization_id", "payment_attempt_id"), "authorization_id")
    aut_sum = authorizations.groupBy("payment_attempt_id").agg(F.sum("amount_cents").alias("authorized_cents"))
    cap_sum = cap.groupBy("payment_attempt_id").agg(F.sum("amount_cents").alias("captured_cents"))
    ref = refunds.filter(F.col("status") == "completed").join(cap.select("capture_id", "payment_attempt_id"), "capture_id")
    ref_sum = ref.groupBy("payment_attempt_id").agg(F.sum("amount_cents").alias("refunded_cents"))
    dis = disputes.groupBy("payment_attempt_id").agg(
        F.count(F.lit(1)).alias("dispute_count"), F.sum("amount_cents").alias("disputed_cents"), F.max("status").alias("dispute_status"),
        F.bool_or(F.col("status") == "chargeback").alias("has_chargeback"),
    )
    j = attempts.join(aut_sum, "payment_attempt_id", "left").join(cap_sum, "payment_attempt_id", "left").join(ref_sum, "payment_attempt_id", "left").join(dis, "payment_attempt_id", "left")
    captured = F.coalesce("captured_cents", F.lit(0))
    refunded = F.coalesce("refunded_cents", F.lit(0))
    return j.select(
        "payment_attempt_id", "checkout_id", "payment_method_id", "status", "decline_reason", "attempted_at",
        F.col("amount_cents").alias("attempted_cents"), F.coalesce("authorized_cents", F.lit(0)).alias("authorized_cents"),
        captured.alias("captured_cents"), refunded.alias("refunded_cents"), F.coalesce("disputed_cents", F.lit(0)).alias("disputed_cents"),
        (captured - refunded).alias("net_cents"),
        F.coalesce("dispute_count", F.lit(0)).alias("dispute_count"), "dispute_status",
        F.coalesce("has_chargeback", F.lit(False)).alias("is_chargeback"),
    )


def fct_payment(details: DataFrame) -> DataFrame:
    """One row per checkout with a payment: its attempts and the cents authorized, captured, refunded, disputed and net."""
    cents = ["authorized_cents", "captured_cents", "refunded_cents", "disputed_cents", "net_cents"]
    return details.groupBy("checkout_id").agg(
        F.count("*").alias("attempts"), F.count_if(F.col("status") == "captured").alias("successful_attempts"),
        F.min("attempted_at").alias("first_attempted_at"), F.max("attempted_at").alias("last_attempted_at"),
        *[F.sum(c).alias(c) for c in cents], F.bool_or("is_chargeback").alias("is_chargeback"),
    )


def fct_payment_transaction(authorizations: DataFrame, captures: DataFrame, refunds: DataFrame, attempts: DataFrame) -> DataFrame:
    """One signed ledger of authorizations, captures and completed refunds (negative)."""
    from tillroll.functions import surrogate_key

    auth_att = authorizations.select("authorization_id", "payment_attempt_id")
    a = authorizations.select(
        F.lit("authorization").alias("transaction_type"), F.col("authorization_id").alias("source_id"), "payment_attempt_id",
        F.col("amount_cents").alias("signed_amount_cents"), F.col("authorized_at").alias("transacted_at"),
    )
    c = captures.join(auth_att, "authorization_id", "left").select(
        F.lit("capture").alias("transaction_type"), F.col("capture_id").alias("source_id"), "payment_attempt_id",
        F.col("amount_cents").alias("signed_amount_cents"), F.col("captured_at").alias("transacted_at"),
    )
    cap_att = captures.join(auth_att, "authorization_id", "left").select("capture_id", "payment_attempt_id")
    r = refunds.filter(F.col("status") == "completed").join(cap_att, "capture_id", "left").select(
        F.lit("refund").alias("transaction_type"), F.col("refund_id").alias("source_id"), "payment_attempt_id",
        (-F.col("amount_cents")).alias("signed_amount_cents"), F.coalesce("refunded_at", "requested_at").alias("transacted_at"),
    )
    ledger = a.unionByName(c).unionByName(r)
    att = attempts.select("payment_attempt_id", "checkout_id")
    return ledger.join(att, "payment_attempt_id", "left").select(
        surrogate_key("transaction_type", "source_id").alias("transaction_id"), "transaction_type", "source_id",
        "payment_attempt_id", "checkout_id", "signed_amount_cents", "transacted_at",
    )


def fct_revenue(
    checkouts: DataFrame, checkout_facts: DataFrame, tax: DataFrame, payments: DataFrame, redemptions: DataFrame, fees: DataFrame,
    attempts: DataFrame, authorizations: DataFrame, captures: DataFrame,
) -> DataFrame:
    """Per completed checkout: items, shipping, discounts, refunds, tax, fees, gross and net revenue.

    Gross = items + shipping - discounts - refunds (tax excluded); net = gross - fees.
    Refunds and fees are summed per checkout before joining, so a retried payment never
    repeats the checkout row.
    """
    done = checkouts.filter(F.col("status") == "completed").select("checkout_id", "customer_id", "completed_at")
    f = checkout_facts.select("checkout_id", "subtotal_cents", "shipping_cost_cents")
    disc = redemptions.groupBy("checkout_id").agg(F.sum("discount_amount_cents").alias("discount_cents"))
    ref = payments.groupBy("checkout_id").agg(F.sum("refunded_cents").alias("refunded_cents"))
    cap_checkout = captures.join(authorizations.select("authorization_id", "payment_attempt_id"), "authorization_id").join(
        attempts.select("payment_attempt_id", "checkout_id"), "payment_attempt_id"
    ).select("capture_id", "checkout_id")
    fee = fees.join(cap_checkout, "capture_id").groupBy("checkout_id").agg(F.sum("fee_cents").alias("fee_cents"))
    tx = tax.select("checkout_id", "tax_cents")
    j = done.join(f, "checkout_id", "left").join(disc, "checkout_id", "left").join(ref, "checkout_id", "left").join(
        fee, "checkout_id", "left").join(tx, "checkout_id", "left")

    def z(c: str):
        return F.coalesce(F.col(c), F.lit(0))

    gross = z("subtotal_cents") + z("shipping_cost_cents") - z("discount_cents") - z("refunded_cents")
    return j.select(
        "checkout_id", "customer_id", "completed_at",
        z("subtotal_cents").alias("item_subtotal_cents"), z("shipping_cost_cents").alias("shipping_cents"),
        z("discount_cents").alias("discount_cents"), z("refunded_cents").alias("refunded_cents"),
        z("tax_cents").alias("tax_cents"), z("fee_cents").alias("fee_cents"),
        gross.alias("gross_revenue_cents"), (gross - z("fee_cents")).alias("net_revenue_cents"),
    )


def fct_payout_reconciliation(payouts: DataFrame, fees: DataFrame, tolerance_cents: int = 1) -> DataFrame:
    """Each payout against the net of captures in its half-open period [start, end).

    A range join without a key: each payout period is cut into day bins, captures join
    on their day, and the exact bounds are a residual filter. Periods are short, so bins
    per payout are few, and no pair outside a shared day is formed.
    """
    bins = payouts.select(
        "payout_id", "period_start", "period_end",
        F.explode(F.sequence(F.col("period_start").cast("date"), F.col("period_end").cast("date"), F.expr("interval 1 day"))).alias("_day"),
    )
    caps = fees.select("capture_id", "net_amount_cents", "captured_at", F.col("captured_at").cast("date").alias("_day"))
    matched = bins.join(caps, "_day").filter((F.col("captured_at") >= F.col("period_start")) & (F.col("captured_at") < F.col("period_end")))
    per = matched.groupBy("payout_id").agg(F.count(F.lit(1)).alias("capture_count"), F.sum("net_amount_cents").alias("expected_cents"))
    j = payouts.join(per, "payout_id", "left")
    expected = F.coalesce("expected_cents", F.lit(0))
    diff = F.col("amount_cents") - expected
    return j.select(
        "payout_id", "status", "period_start", "period_end", "payout_date", F.col("amount_cents").alias("payout_cents"),
        F.coalesce("capture_count", F.lit(0)).alias("capture_count"), expected.alias("expected_net_cents"),
        diff.alias("discrepancy_cents"), (F.abs(diff) <= tolerance_cents).alias("is_reconciled"),
    )


def mart_payments(payments: DataFrame, methods: DataFrame) -> DataFrame:
    """Per payment method type and month: attempts, success rate, captured, refunded and disputed dollars."""
    from tillroll.functions import cents_to_dollars, month_of, rate

    m = methods.select("payment_method_id", "method_type", "card_brand")
    j = payments.join(m, "payment_method_id", "left").withColumn("method_type", F.coalesce("method_type", F.lit("unknown")))
    g = j.groupBy("method_type", month_of("attempted_at").alias("month")).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(F.col("status") == "captured").alias("successful_attempts"),
        F.count_if(F.col("status") == "declined").alias("declined_attempts"),
        F.sum("captured_cents").alias("captured_cents"), F.sum("refunded_cents").alias("refunded_cents"),
        F.sum("disputed_cents").alias("disputed_cents"),
    )
    return g.select(
        "method_type", "month", "attempts", "successful_attempts", "declined_attempts",
        rate("successful_attempts", "attempts", 4).alias("success_rate"),
        cents_to_dollars("captured_cents").alias("captured_amount"), cents_to_dollars("refunded_cents").alias("refunded_amount"),
        cents_to_dollars("disputed_cents").alias("disputed_amount"),
    )


def mart_revenue_profitability(revenue: DataFrame) -> DataFrame:
    """Per completion month: subtotal, discounts, refunds, tax, fees, gross, net and net over gross."""
    from tillroll.functions import cents_to_dollars, month_of, rate

    g = revenue.groupBy(month_of("completed_at").alias("month")).agg(
        F.count(F.lit(1)).alias("checkouts"),
        *[F.sum(c).alias(c) for c in ["item_subtotal_cents", "discount_cents", "refunded_cents", "tax_cents", "fee_cents",
                                      "gross_revenue_cents", "net_revenue_cents"]],
    )
    return g.select(
        "month", "checkouts",
        cents_to_dollars("item_subtotal_cents").alias("item_subtotal"), cents_to_dollars("discount_cents").alias("discounts"),
        cents_to_dollars("refunded_cents").alias("refunds"), cents_to_dollars("tax_cents").alias("tax"),
        cents_to_dollars("fee_cents").alias("fees"), cents_to_dollars("gross_revenue_cents").alias("gross_revenue"),
        cents_to_dollars("net_revenue_cents").alias("net_revenue"),
        rate("net_revenue_cents", "gross_revenue_cents", 4).alias("net_margin_pct"),
    )


def mart_reconciliation(reconciliation: DataFrame) -> DataFrame:
    """Per payout: paid, expected and discrepancy in dollars, and whether it reconciles."""
    from tillroll.functions import cents_to_dollars

    return reconciliation.select(
        "payout_id", "status", "period_start", "period_end", "payout_date", "capture_count",
        cents_to_dollars("payout_cents").alias("payout_amount"), cents_to_dollars("expected_net_cents").alias("expected_net_amount"),
        cents_to_dollars("discrepancy_cents").alias("discrepancy_amount"), "is_reconciled",
    )
