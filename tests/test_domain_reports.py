"""Reports built on the scans: lateness per account, colour moves and daily profile churn."""

import pytest

import brute
from keyflow.plans import balances, colours, purchases


@pytest.mark.parametrize("segments", [None, 4])
def test_late_transactions_summary(spark, odd_dir, segments):
    got = {r.key: (r.transactions, r.late, r.max_behind_ms) for r in
           balances.late_transactions_summary(spark, odd_dir, segments).collect()}
    assert got == brute.late_summary(brute.records(brute.load(odd_dir, "bank_txns")))


@pytest.mark.parametrize("segments", [None, 5])
def test_colour_moves(spark, odd_dir, segments):
    got = {(r.from_colour, r.to_colour): r.moves for r in colours.colour_moves(spark, odd_dir, segments).collect()}
    assert got == brute.colour_moves(brute.records(brute.load(odd_dir, "colour_inputs")))


@pytest.mark.parametrize("segments", [None, 3])
def test_profile_churn_by_day(spark, odd_dir, segments):
    got = {r.day: (r.created, r.updated, r.deleted) for r in purchases.profile_churn_by_day(spark, odd_dir, segments).collect()}
    assert got == brute.churn(brute.records(brute.load(odd_dir, "user_profiles")))


def test_balance_by_channel(spark, odd_dir):
    got = {(r.key, r.channel): (r["count"], r.balance) for r in balances.balance_by_channel(spark, odd_dir).collect()}
    assert got == brute.balance_by_channel(brute.records(brute.load(odd_dir, "bank_txns")))


def test_purchase_items_by_user(spark, odd_dir):
    got = {(r.key, r.item): (r.orders, r.quantity) for r in purchases.purchase_items_by_user(spark, odd_dir).collect()}
    assert got == brute.purchase_items(brute.records(brute.load(odd_dir, "user_purchases")))


@pytest.mark.parametrize("segments", [None, 3])
def test_purchases_by_profile_version(spark, odd_dir, segments):
    exp = {}
    for seq, v in brute.asof(brute.records(brute.load(odd_dir, "user_profiles")),
                             brute.records(brute.load(odd_dir, "user_purchases"))).items():
        if v[3] is not None:
            n, lo, hi = exp.get((v[0], v[3]), (0, seq, seq))
            exp[(v[0], v[3])] = (n + 1, min(lo, seq), max(hi, seq))
    got = {(r.key, r.profile_seq): (r.purchases, r.first_seq, r.last_seq) for r in
           purchases.purchases_by_profile_version(spark, odd_dir, segments).collect()}
    assert got == exp
