"""Executive dashboard queries: KPIs, alerts, graded business health, insights, attention items.

Headline figures are kept in long form, one row per KPI (``kpi``, ``value``,
``prior_value``, ``change_pct``): each source contributes a one-row aggregate turned
into rows, and the parts are unioned. Nothing is cross-joined.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import rate
from tillroll.sources import checkpointed

KPI_COLUMNS = ["kpi", "value", "prior_value", "change_pct"]


def _rows(one_row: DataFrame, items: list[tuple[str, Column, Column | None]]) -> DataFrame:
    """Turn one aggregate row into KPI rows: (name, value, prior)."""
    structs = [
        F.struct(F.lit(n).alias("kpi"), v.cast("double").alias("value"),
                 (p.cast("double") if p is not None else F.lit(None).cast("double")).alias("prior_value"))
        for n, v, p in items
    ]
    e = one_row.select(F.explode(F.array(*structs)).alias("r")).select("r.*")
    return e.withColumn("change_pct", F.round((F.col("value") - F.col("prior_value")) * 100 / F.nullif(F.col("prior_value"), F.lit(0.0)), 2))


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def _two_months(sales: DataFrame, before: dt.date | None) -> DataFrame:
    """The latest two months with sales (before ``before`` when given), as one row of current and prior values."""
    s = sales if before is None else sales.filter(F.col("month") < F.lit(before))
    top2 = s.orderBy(F.col("month").desc()).limit(2)
    cols = ["revenue", "order_count", "customer_count", "avg_order_value", "gross_margin_pct"]
    return top2.agg(
        F.count(F.lit(1)).alias("n"), F.max("month").alias("month"),
        *[F.max_by(c, "month").alias(f"cur_{c}") for c in cols], *[F.min_by(c, "month").alias(f"pri_{c}") for c in cols],
    ).filter(F.col("n") == 2)


def sales_overview_kpis(sales: DataFrame) -> DataFrame:
    """The latest month's revenue, orders, customers, order value and margin against the month before it."""
    m = _two_months(sales, None)
    return _rows(m, [
        ("revenue", F.col("cur_revenue"), F.col("pri_revenue")),
        ("orders", F.col("cur_order_count"), F.col("pri_order_count")),
        ("customers", F.col("cur_customer_count"), F.col("pri_customer_count")),
        ("average_order_value", F.col("cur_avg_order_value"), F.col("pri_avg_order_value")),
        ("gross_margin_pct", F.col("cur_gross_margin_pct"), F.col("pri_gross_margin_pct")),
    ])


def mart_ecommerce_kpis(
    sales: DataFrame, checkouts: DataFrame, payments: DataFrame, shipments: DataFrame, positions: DataFrame, as_of: dt.date
) -> DataFrame:
    """Last two complete months of store sales with changes; all-time conversion, payment, refund and
    on-time rates; low-stock count. Months need not be adjacent; fewer than two give no sales rows."""
    m = _two_months(sales, as_of.replace(day=1))
    parts = [
        _rows(m, [
            ("revenue", F.col("cur_revenue"), F.col("pri_revenue")),
            ("orders", F.col("cur_order_count"), F.col("pri_order_count")),
            ("customers", F.col("cur_customer_count"), F.col("pri_customer_count")),
            ("average_order_value", F.col("cur_avg_order_value"), F.col("pri_avg_order_value")),
            ("gross_margin_pct", F.col("cur_gross_margin_pct"), None),
        ]),
        _rows(checkouts.agg(rate(F.count_if(F.col("status") == "completed"), F.count(F.lit(1)), 4).alias("v")),
              [("checkout_conversion_rate", F.col("v"), None)]),
        _rows(payments.agg(rate(F.count_if(F.col("status") == "captured"), F.count(F.lit(1)), 4).alias("s"),
                           rate(F.sum("refunded_cents"), F.sum("captured_cents"), 4).alias("r")),
              [("payment_success_rate", F.col("s"), None), ("refund_rate", F.col("r"), None)]),
        _rows(shipments.filter(F.col("status") == "delivered").agg(rate(F.count_if(~F.col("is_late")), F.count(F.lit(1)), 4).alias("v")),
              [("on_time_delivery_rate", F.col("v"), None)]),
        _rows(positions.agg(F.count_if(F.col("needs_reorder")).alias("v")), [("low_stock_positions", F.col("v"), None)]),
    ]
    return _union(parts)


def alert_summary(data_quality: DataFrame, inventory_health: DataFrame, reconciliation: DataFrame, tickets: DataFrame) -> DataFrame:
    """Open alerts: failing tests, low stock, unreconciled payouts and open high or urgent tickets."""
    parts = [
        data_quality.agg(F.count_if("is_failing").alias("n")).select(F.lit("failing_tests").alias("alert"), "n"),
        inventory_health.agg(F.count_if("needs_reorder").alias("n")).select(F.lit("low_stock").alias("alert"), "n"),
        reconciliation.agg(F.count_if(~F.col("is_reconciled")).alias("n")).select(F.lit("unreconciled_payouts").alias("alert"), "n"),
        tickets.agg(F.count_if(~F.col("is_resolved") & F.col("priority").isin("high", "urgent")).alias("n")).select(
            F.lit("urgent_open_tickets").alias("alert"), "n"),
    ]
    return _union(parts).withColumnRenamed("n", "open_count")


def _grade(value: Column, strong: float, watch: float, higher_is_better: bool = True) -> Column:
    if higher_is_better:
        return F.when(value.isNull(), F.lit(None)).when(value >= strong, "Strong").when(value >= watch, "Watch").otherwise("Attention")
    return F.when(value.isNull(), F.lit(None)).when(value <= strong, "Strong").when(value <= watch, "Watch").otherwise("Attention")


# Cut-offs of the health grades: (strong, watch) per area; refunds grade lower values better.
HEALTH_CUTOFFS = {
    "sales": (0.0, -5.0), "customers": (0.0, -5.0), "catalogue": (0.90, 0.75), "stock": (0, 3),
    "payments": (0.95, 0.90), "delivery": (0.90, 0.75), "campaigns": (1.0, 0.5), "refunds": (0.05, 0.10),
}


def business_health(kpis: DataFrame, catalogue: DataFrame, campaigns: DataFrame) -> DataFrame:
    """One graded row per business area: Strong, Watch or Attention.

    The KPI table (a few rows) is read by six branches, so it is checkpointed once.
    """
    k = checkpointed(kpis)

    def area(name: str, kpi: str, use_change: bool) -> DataFrame:
        v = F.col("change_pct") if use_change else F.col("value")
        return k.filter(F.col("kpi") == kpi).select(F.lit(name).alias("area"), F.lit(kpi).alias("measure"), v.alias("value"))

    parts = [
        area("sales", "revenue", True), area("customers", "customers", True), area("stock", "low_stock_positions", False),
        area("payments", "payment_success_rate", False), area("delivery", "on_time_delivery_rate", False),
        area("refunds", "refund_rate", False),
        catalogue.agg(rate(F.count_if("is_complete"), F.count(F.lit(1)), 4).alias("value")).select(
            F.lit("catalogue").alias("area"), F.lit("complete_share").alias("measure"), F.col("value").cast("double")),
        campaigns.filter(F.col("is_active")).agg(rate(F.sum("attributed_revenue"), F.sum("budget"), 4).alias("value")).select(
            F.lit("campaigns").alias("area"), F.lit("active_roas").alias("measure"), F.col("value").cast("double")),
    ]
    u = _union(parts)
    grade = F.lit(None).cast("string")
    for name, (strong, watch) in HEALTH_CUTOFFS.items():
        lower_better = name in ("stock", "refunds")
        grade = F.when(F.col("area") == name, _grade(F.col("value"), strong, watch, not lower_better)).otherwise(grade)
    return u.withColumn("grade", grade)


#: From which level on a figure is a finding: changes and refunds in percent, returns as multiples of the budget, open alerts.
INSIGHT_LEVELS = {"change": 5.0, "return": 1.5, "refunds": 5.0, "alerts": 1.0}


def insights(kpis: DataFrame, campaigns: DataFrame, alerts: DataFrame) -> DataFrame:
    """Opportunities, risks and trends from KPIs, active campaigns and alerts, ranked within each kind.

    Findings of different units are compared by ``score``: how many doublings they are above the
    level from which on they count, so that a count of alerts does not outweigh every percentage.
    """
    kpis = checkpointed(kpis)

    def finding(rows: DataFrame, kind: str, level: str, value: Column, *text: Column | str) -> DataFrame:
        parts = [F.lit(t) if isinstance(t, str) else t.cast("string") for t in text]
        score = F.round(F.log2(value / INSIGHT_LEVELS[level]), 4)
        return rows.where(value >= INSIGHT_LEVELS[level]).select(F.lit(kind).alias("kind"), F.concat(*parts).alias("finding"), score.alias("score"))

    change, refunds = F.col("change_pct"), F.round(F.col("value") * 100, 2)
    parts = [
        finding(kpis.where("kpi = 'revenue'"), "opportunity", "change", change, "Revenue up ", change, "% on the prior month"),
        finding(campaigns.where("is_active"), "opportunity", "return", F.col("roas").cast("double"), "Campaign ", F.col("campaign_id"), " returns ", F.col("roas"), "x its budget"),
        finding(kpis.where("kpi = 'refund_rate'"), "risk", "refunds", refunds, "Refund rate at ", refunds, "%"),
        finding(alerts, "risk", "alerts", F.col("open_count").cast("double"), F.col("open_count"), " open ", F.col("alert")),
        finding(kpis, "trend", "change", F.abs(change), F.col("kpi"), " changed ", change, "%"),
    ]
    # Findings are few: no more than there are KPIs, campaigns and kinds of alerts.
    order = Window.partitionBy("kind").orderBy(F.col("score").desc(), F.col("finding"))
    return _union(parts).withColumn("rank", F.row_number().over(order))


def attention_list(reviews: DataFrame, catalogue: DataFrame, inventory: DataFrame, reconciliation: DataFrame,
                   returns: DataFrame, data_quality: DataFrame) -> DataFrame:
    """One row per item needing action, by area, with an identifier and a short detail."""
    parts = [
        reviews.filter((F.col("rating") <= 2) & (F.col("response_count") == 0)).select(
            F.lit("unanswered_negative_review").alias("area"), F.col("review_id").alias("item_id"),
            F.concat(F.lit("rating "), F.col("rating").cast("string"), F.lit(" on "), F.coalesce("product_id", F.lit("?"))).alias("detail")),
        catalogue.filter(~F.col("is_complete")).select(
            F.lit("catalogue_gap").alias("area"), F.col("product_id").alias("item_id"), F.lit("incomplete listing").alias("detail")),
        inventory.filter(F.col("needs_reorder")).select(
            F.lit("reorder").alias("area"), F.concat_ws("/", "warehouse_id", "product_id").alias("item_id"),
            F.concat(F.lit("on hand "), F.col("quantity_on_hand").cast("string")).alias("detail")),
        reconciliation.filter(~F.col("is_reconciled")).select(
            F.lit("unreconciled_payout").alias("area"), F.col("payout_id").alias("item_id"),
            F.concat(F.lit("off by "), F.col("discrepancy_cents").cast("string"), F.lit(" cents")).alias("detail")),
        returns.filter(F.col("resellable_items") < F.col("inspected_items")).select(
            F.lit("unsellable_return").alias("area"), F.col("return_id").alias("item_id"), F.col("reason").alias("detail")),
        data_quality.filter(F.col("is_failing")).select(
            F.lit("failing_test").alias("area"), F.col("test_unique_id").alias("item_id"),
            F.concat(F.col("failures").cast("string"), F.lit(" failures")).alias("detail")),
    ]
    return _union(parts)


def mart_promotions(redemptions: DataFrame, revenue: DataFrame) -> DataFrame:
    """Per promotion and coupon: redemptions, customers, discount and the gross revenue of redeeming checkouts."""
    from tillroll.functions import cents_to_dollars

    r = revenue.select("checkout_id", "gross_revenue_cents")
    j = redemptions.join(r, "checkout_id", "left")
    g = j.groupBy("promotion_id", "promotion_name", "promotion_type", "coupon_id", "code").agg(
        F.count(F.lit(1)).alias("redemptions"), F.count_distinct("customer_id").alias("customers"),
        F.sum("discount_amount_cents").alias("discount_cents"), F.sum(F.coalesce("gross_revenue_cents", F.lit(0))).alias("revenue_cents"),
    )
    return g.select("promotion_id", "promotion_name", "promotion_type", "coupon_id", "code", "redemptions", "customers",
                    cents_to_dollars("discount_cents").alias("discount_given"), cents_to_dollars("revenue_cents").alias("gross_revenue"))
