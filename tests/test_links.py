"""Customers linked by shared devices and emails, against a plain union of groups."""

import random

from tillroll.customers.links import linked_customers


def groups(customers, shared):
    group = {c: c for c in customers}
    by_value = {}
    for customer, value in shared:
        if customer in group and value:
            by_value.setdefault(value, set()).add(customer)
    for members in by_value.values():
        joined = {group[m] for m in members}
        low = min(joined)
        group = {c: low if g in joined else g for c, g in group.items()}
    return group


def test_groups_of_any_length_and_a_device_shared_by_a_third(spark):
    rng = random.Random(1)
    customers = [f"c{k:04d}" for k in range(900)]
    rng.shuffle(customers)
    # A chain of 200 customers, each of whom shares a device only with the next one.
    sessions = [(c, f"chain{k + side}") for k, c in enumerate(customers[:200]) for side in (0, 1)]
    sessions += [(c, "kiosk") for c in customers[200:500]] * 2
    sessions += [(c, d) for c in customers[500:510] for d in ("", None)]
    sessions += [(None, "lost"), (customers[510], "lost"), ("unknown", "lost2"), (customers[511], "lost2"), ("unknown", "lost3"), (customers[512], "lost3")]
    accounts = [(rng.choice(customers[600:]), f"{'M' if k % 2 else 'm'}ail{k // 3}@x") for k in range(240)]
    accounts += [(customers[600], ""), (customers[601], ""), (customers[602], None), (customers[520], "chain7")]
    got = linked_customers(
        spark.createDataFrame([(c,) for c in customers], "customer_id string"),
        spark.createDataFrame(sessions, "customer_id string, device_id string"),
        spark.createDataFrame(accounts, "customer_id string, account_email string"),
    ).collect()
    emails = [(c, e and "@" + e.lower()) for c, e in accounts]
    want = groups(customers, sessions + emails)
    assert {r.customer_id: r.group_id for r in got} == want and len(got) == len(customers)
    sizes = {g: list(want.values()).count(g) for g in set(want.values())}
    assert all(r.group_size == sizes[r.group_id] for r in got)
    assert max(sizes.values()) >= 300 and want[customers[0]] == want[customers[199]]
