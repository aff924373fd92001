"""Accounts are linked through shared emails, along chains of any length."""

from martforge.plans.accounts import link_customer_accounts

SCHEMA = "customer_id string, email string"


def test_chains_repeats_and_unusable_emails(spark):
    # Made-up addresses: a chain of 40 accounts, in which each shares one address with the next.
    chain = [(f"C{i:02}", f"{tag}{i + k}@example.org ") for i in range(40) for k, tag in ((0, "p"), (1, "P"))]
    others = [("D1", "no address"), ("D2", "no address"), ("D3", None), ("d3", "own@example.org"), (None, "p1@example.org"), ("D3", None)]
    got = {r.customer_id: (r.person_id, r.accounts) for r in link_customer_accounts(spark.createDataFrame(chain + others, SCHEMA)).collect()}
    assert got == {f"C{i:02}": ("C00", 40) for i in range(40)} | {d: (d, 1) for d in ("D1", "D2", "D3", "d3")}


def test_no_customers(spark):
    assert link_customer_accounts(spark.createDataFrame([], SCHEMA)).count() == 0
