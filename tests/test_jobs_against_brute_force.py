"""Every batch job over the odd tables against the row-by-row version in ``brute``."""

import pytest

import brute
from keyflow.plans import balances, colours, purchases


def rows(df):
    return [r.asDict() for r in df.collect()]


@pytest.fixture(scope="module")
def logs(odd_dir):
    return {n: brute.records(brute.load(odd_dir, n)) for n in
            ["text_lines", "colour_inputs", "bank_txns", "unkeyed_txns", "user_profiles", "user_purchases"]}


def test_colour_jobs(spark, odd_dir, logs, work):
    ci = logs["colour_inputs"]
    assert {r["colour"]: r["count"] for r in rows(colours.favourite_colour_counts(spark, odd_dir, out=work))} == \
        brute.colour_counts(ci)
    assert {(r["seq"], r["step"]): (r["colour"], r["count"]) for r in
            rows(colours.favourite_colour_changelog(spark, odd_dir, segments=5))} == brute.colour_changelog(ci)
    assert {r["user"]: r["colour"] for r in rows(colours.latest_colour_by_user(spark, odd_dir))} == brute.latest_colour(ci)
    assert {r["seq"]: (r["user"], r["colour"], r["old_colour"]) for r in
            rows(colours.latest_colour_changelog(spark, odd_dir, segments=6))} == brute.latest_colour_changelog(ci)
    assert {r["seq"]: r["reason"] for r in rows(colours.colour_input_rejects(spark, odd_dir))} == brute.colour_rejects(ci)


def test_colour_as_of_and_through_log(spark, odd_dir, logs):
    ci = logs["colour_inputs"]
    cutoff = ci[0]["seq"] + (ci[-1]["seq"] - ci[0]["seq"]) // 2
    assert {r["colour"]: r["count"] for r in rows(colours.colour_counts_as_of(spark, odd_dir, cutoff))} == \
        brute.colour_counts([r for r in ci if r["seq"] <= cutoff])
    through = rows(colours.colour_choices_through_log(spark, odd_dir))
    last = {}
    for seq, user, colour in brute.valid_choices(ci):
        last[user] = (colour, seq)
    assert {r["user"]: (r["colour"], r["seq"]) for r in through} == last


def test_balance_jobs(spark, odd_dir, logs, work):
    bt = logs["bank_txns"]
    exp = brute.balances(bt)
    assert {r["key"]: (r["count"], r["balance"], r["time"]) for r in rows(balances.account_balance(spark, odd_dir, out=work))} == exp
    assert {r["key"]: (r["count"], r["balance"]) for r in rows(balances.account_balance_int32(spark, odd_dir))} == \
        {k: (brute.wrap32(c), brute.wrap32(b)) for k, (c, b, _) in exp.items()}
    import json
    got_json = {r["key"]: json.loads(r["value"]) for r in rows(balances.account_balance_json(spark, odd_dir))}
    assert got_json == {k: {"count": c, "balance": b, "time": t} for k, (c, b, t) in exp.items()}
    assert {r["seq"]: (r["key"], r["count"], r["balance"], r["time"]) for r in
            rows(balances.account_balance_changelog(spark, odd_dir, segments=9))} == brute.balance_changelog(bt)
    assert {r["seq"]: (r["key"], r["time_ms"], r["behind_ms"]) for r in
            rows(balances.late_transactions(spark, odd_dir, segments=4))} == brute.late(bt)


def test_transaction_parsing_and_rejects(spark, odd_dir, logs):
    bt = logs["bank_txns"]
    parsed = {r["seq"]: (r["name"], r["amount"], r["time_ms"], r["reason"]) for r in
              rows(balances.parsed_transactions(spark, odd_dir))}
    assert parsed == {r["seq"]: brute.parse_txn(r["key"], r["value"]) for r in bt}
    rejects = {r["seq"]: r["reason"] for r in rows(balances.transaction_rejects(spark, odd_dir))}
    assert rejects == {s: v[3] for s, v in parsed.items() if v[3] is not None}


def test_balance_as_of(spark, odd_dir, logs):
    bt = logs["bank_txns"]
    cutoff = bt[len(bt) // 3]["seq"]
    assert {r["key"]: (r["count"], r["balance"], r["time"]) for r in rows(balances.balance_as_of(spark, odd_dir, cutoff))} == \
        brute.balances([r for r in bt if r["seq"] <= cutoff])
    assert rows(balances.balance_as_of(spark, odd_dir, bt[0]["seq"] - 1)) == []


def test_redelivery_jobs(spark, odd_dir):
    raw = brute.load(odd_dir, "bank_txns")
    firsts = brute.first_sends(raw)
    got = rows(balances.drop_redelivered_transactions(spark, odd_dir))
    assert {(r["producer_id"], r["producer_seq"]): r["seq"] for r in got} == \
        {(r["producer_id"], r["producer_seq"]): r["seq"] for r in firsts}
    assert {r["producer_id"]: (r["sends"], r["records"], r["retried_sends"], r["extra_copies"]) for r in
            rows(balances.redelivery_summary_of_transactions(spark, odd_dir))} == brute.redelivery(raw)
    assert {r["key"]: (r["count"], r["balance"], r["time"]) for r in
            rows(balances.account_balance_deduplicated(spark, odd_dir))} == brute.balances(brute.records(firsts))


def test_transaction_count_by_name(spark, odd_dir, logs):
    assert {r["name"]: r["count"] for r in rows(balances.transaction_count_by_name(spark, odd_dir))} == \
        brute.names(logs["unkeyed_txns"])


def test_profile_jobs(spark, odd_dir, logs, work):
    pr = logs["user_profiles"]
    assert {r["key"]: (r["value"], r["seq"]) for r in rows(purchases.latest_profiles(spark, odd_dir, out=work))} == \
        brute.latest_profiles(pr)
    assert {r["seq"]: (r["key"], r["value"], r["old_value"], r["is_delete"]) for r in
            rows(purchases.profile_changelog(spark, odd_dir, segments=3))} == brute.profile_changelog(pr)
    cutoff = pr[len(pr) // 2]["seq"]
    assert {r["key"]: (r["value"], r["seq"]) for r in rows(purchases.profiles_as_of(spark, odd_dir, cutoff))} == \
        brute.latest_profiles([r for r in pr if r["seq"] <= cutoff])


@pytest.mark.parametrize("segments", [None, 5])
def test_purchase_joins(spark, odd_dir, logs, segments):
    pr, pu = logs["user_profiles"], logs["user_purchases"]
    exp = brute.asof(pr, pu)
    left = {r["seq"]: (r["key"], r["purchase"], r["profile"], r["profile_seq"]) for r in
            rows(purchases.asof_join_left(spark, odd_dir, segments))}
    assert left == {s: v[:4] for s, v in exp.items()}
    inner = {r["seq"]: (r["key"], r["purchase"], r["profile"], r["profile_seq"]) for r in
             rows(purchases.asof_join_inner(spark, odd_dir, segments))}
    assert inner == {s: v[:4] for s, v in exp.items() if v[3] is not None}

    def reason(v):
        return "deleted" if v[4] is not None else ("not_yet" if v[5] else "unknown")

    report = {r["seq"]: (r["key"], r["reason"]) for r in rows(purchases.purchase_match_report(spark, odd_dir, segments))}
    assert report == {s: (v[0], reason(v)) for s, v in exp.items() if v[3] is None}


def test_enrichment_text_and_lookup(spark, odd_dir, logs, work):
    pr, pu = logs["user_profiles"], logs["user_purchases"]
    exp = brute.asof(pr, pu)
    left = {r["seq"]: r["value"] for r in rows(purchases.enrich_purchases_left(spark, odd_dir, out=work + "/l"))}
    assert left == {s: (f"Purchase = {v[1]}, UserInfo=[ {v[2]}]" if v[3] is not None else
                        f"Purchase = {v[1]}, UserInfo=[NULL]") for s, v in exp.items()}
    inner = {r["seq"]: r["value"] for r in rows(purchases.enrich_purchases_inner(spark, odd_dir, out=work + "/i"))}
    assert inner == {s: f"Purchase = {v[1]}, UserInfo=[{v[2]}]" for s, v in exp.items() if v[3] is not None}
    final = brute.latest_profiles(pr)
    lk = {r["seq"]: (r["key"], r["purchase"], r["profile"]) for r in rows(purchases.lookup_join_left(spark, odd_dir))}
    assert lk == {s: (v[0], v[1], final.get(v[0], (None,))[0]) for s, v in exp.items()}
    lki = {r["seq"] for r in rows(purchases.lookup_join_inner(spark, odd_dir))}
    assert lki == {s for s, v in exp.items() if v[0] in final}
    counts = {r["key"]: r["count"] for r in rows(purchases.purchase_count_by_user(spark, odd_dir))}
    from collections import Counter
    assert counts == dict(Counter(v[0] for v in exp.values()))
