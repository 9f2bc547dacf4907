"""Plain-Python, row-by-row versions of the jobs, used as the expected results in tests.

They follow the rules literally over whole tables (loaded with pyarrow) and
share no code with the library.
"""

from __future__ import annotations

import datetime as dt
import json
import re
from collections import Counter, defaultdict
from decimal import Decimal, InvalidOperation

import pyarrow.parquet as pq


def load(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def records(rows: list[dict]) -> list[dict]:
    """One row per seq, in seq order."""
    seen = {}
    for r in rows:
        seen.setdefault(r["seq"], r)
    return [seen[s] for s in sorted(seen)]


# ---- text -------------------------------------------------------------------------------------

def split_space(s: str) -> list[str]:
    if s == "":
        return [""]
    parts = s.split(" ")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def tokens(recs: list[dict]) -> list[tuple[int, int, str]]:
    out = []
    for r in recs:
        if r["value"] is None:
            continue
        for i, w in enumerate(split_space(r["value"].lower())):
            out.append((r["seq"], i, w))
    return out


def word_count(recs):
    return dict(Counter(w for _, _, w in tokens(recs)))


def word_count_changelog(recs):
    seen = Counter()
    out = {}
    for seq, pos, w in sorted(tokens(recs)):
        seen[w] += 1
        out[(seq, pos)] = (w, seen[w])
    return out


# ---- colours ----------------------------------------------------------------------------------

def java_fields(s: str, sep: str = ":") -> list[str]:
    parts = s.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def valid_choices(recs):
    out = []
    for r in recs:
        v = r["value"]
        if v is None or ":" not in v:
            continue
        f = java_fields(v)
        if len(f) < 2:
            continue
        user, colour = f[0].lower(), f[1].lower()
        if colour in ("green", "blue", "red"):
            out.append((r["seq"], user, colour))
    return out


def colour_counts(recs):
    current = {}
    ever = set()
    for seq, user, colour in valid_choices(recs):
        current[user] = colour
        ever.add(colour)
    c = Counter(current.values())
    return {col: c.get(col, 0) for col in ever}


def colour_changelog(recs):
    current = {}
    counts = Counter()
    out = {}
    for seq, user, colour in valid_choices(recs):
        if user in current:
            counts[current[user]] -= 1
            out[(seq, 0)] = (current[user], counts[current[user]])
        current[user] = colour
        counts[colour] += 1
        out[(seq, 1)] = (colour, counts[colour])
    return out


def upper_choices(recs):
    out = []
    for r in recs:
        v = r["value"]
        if v is None or ":" not in v:
            continue
        f = java_fields(v.upper())
        if len(f) >= 2:
            out.append((r["seq"], f[0], f[1]))
    return out


def latest_colour(recs):
    return {u: c for _, u, c in upper_choices(recs)}


def latest_colour_changelog(recs):
    last = {}
    out = {}
    for seq, u, c in upper_choices(recs):
        out[seq] = (u, c, last.get(u))
        last[u] = c
    return out


def colour_rejects(recs):
    out = {}
    for r in recs:
        v = r["value"]
        if v is None:
            out[r["seq"]] = "null_value"
        elif ":" in v and len(java_fields(v)) < 2:
            out[r["seq"]] = "missing_colour"
    return out


# ---- transactions -----------------------------------------------------------------------------

TIME_RE = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?Z$")
NUM_RE = re.compile(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$")


def time_ms(t) -> int | None:
    if not isinstance(t, str) or not TIME_RE.match(t):
        return None
    try:
        base = dt.datetime.strptime(t[:19], "%Y-%m-%dT%H:%M:%S").replace(tzinfo=dt.timezone.utc)
    except ValueError:
        return None
    secs = int((base - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)).total_seconds())
    frac = t[20:-1] if "." in t else ""
    return secs * 1000 + (int(frac[:3].ljust(3, "0")) if frac else 0)


def lenient(a) -> int:
    if isinstance(a, bool):
        return 1 if a else 0
    if isinstance(a, int):
        return a
    if isinstance(a, float):
        return int(a)
    if isinstance(a, str):
        s = a.strip(" ")
        if NUM_RE.match(s):
            try:
                return int(Decimal(s))
            except (InvalidOperation, ValueError):
                return 0
    return 0


def parse_txn(key, value):
    """(name, amount, ms, reason)."""
    try:
        obj = json.loads(value) if value is not None else None
    except ValueError:
        obj = None
    name = obj.get("name") if isinstance(obj, dict) and isinstance(obj.get("name"), str) else None
    if key is None:
        return name, None, None, "null_key"
    if value is None:
        return None, None, None, "null_value"
    if not isinstance(obj, dict):
        return None, None, None, "bad_json"
    if "amount" not in obj:
        return name, None, None, "missing_amount"
    if "time" not in obj:
        return name, None, None, "missing_time"
    ms = time_ms(obj["time"])
    if ms is None:
        return name, None, None, "bad_time"
    return name, lenient(obj["amount"]), ms, None


def iso(ms: int) -> str:
    d = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(milliseconds=ms)
    s = d.strftime("%Y-%m-%dT%H:%M:%S")
    return s + (f".{ms % 1000:03d}" if ms % 1000 else "") + "Z"


def valid_txns(recs):
    out = []
    for r in recs:
        name, amount, ms, reason = parse_txn(r["key"], r["value"])
        if reason is None:
            out.append((r["seq"], r["key"], amount, ms))
    return out


def balances(recs):
    acc = {}
    for seq, key, amount, ms in valid_txns(recs):
        c, b, t = acc.get(key, (0, 0, 0))
        acc[key] = (c + 1, b + amount, max(t, ms))
    return {k: (c, b, iso(t)) for k, (c, b, t) in acc.items()}


def balance_changelog(recs):
    acc = {}
    out = {}
    for seq, key, amount, ms in valid_txns(recs):
        c, b, t = acc.get(key, (0, 0, 0))
        acc[key] = (c + 1, b + amount, max(t, ms))
        out[seq] = (key, c + 1, b + amount, iso(max(t, ms)))
    return out


def late(recs):
    best = {}
    out = {}
    for seq, key, amount, ms in valid_txns(recs):
        if key in best and ms < best[key]:
            out[seq] = (key, ms, best[key] - ms)
        best[key] = max(best.get(key, ms), ms)
    return out


def wrap32(x: int) -> int:
    return ((x + 2**31) % 2**32) - 2**31


def first_sends(rows):
    best = {}
    for r in rows:
        k = (r["producer_id"], r["producer_seq"])
        if k not in best or r["seq"] < best[k]["seq"]:
            best[k] = r
    return list(best.values())


def redelivery(rows):
    per = defaultdict(set)
    for r in rows:
        per[(r["producer_id"], r["producer_seq"])].add(r["seq"])
    out = {}
    for (p, _), seqs in per.items():
        s, n, rt = out.get(p, (0, 0, 0))
        out[p] = (s + 1, n + len(seqs), rt + (1 if len(seqs) >= 2 else 0))
    return {p: (s, n, rt, n - s) for p, (s, n, rt) in out.items()}


def names(recs):
    c = Counter()
    for r in recs:
        v = r["value"]
        if v is None:
            continue
        try:
            obj = json.loads(v)
        except ValueError:
            obj = None
        n = obj.get("Name") if isinstance(obj, dict) else None
        c[n if isinstance(n, str) else ""] += 1
    return dict(c)


# ---- profiles and purchases -------------------------------------------------------------------

def latest_profiles(profiles):
    last = {}
    for r in profiles:
        if r["key"] is not None:
            last[r["key"]] = r
    return {k: (r["value"], r["seq"]) for k, r in last.items() if r["value"] is not None}


def profile_changelog(profiles):
    prev = {}
    out = {}
    for r in profiles:
        k = r["key"]
        if k is None:
            continue
        out[r["seq"]] = (k, r["value"], prev.get(k), r["value"] is None)
        prev[k] = r["value"]
    return out


def asof(profiles, purchases):
    """seq -> (key, purchase, profile, profile_seq, live_seq, known)."""
    events = [(r["seq"], 0, r) for r in profiles if r["key"] is not None]
    events += [(r["seq"], 1, r) for r in purchases if r["key"] is not None and r["value"] is not None]
    live = {}
    known = {r["key"] for r in profiles if r["key"] is not None}
    out = {}
    for seq, kind, r in sorted(events, key=lambda e: (e[0], e[1])):
        if kind == 0:
            live[r["key"]] = (r["seq"], r["value"])
        else:
            v = live.get(r["key"])
            hit = v is not None and v[1] is not None
            out[seq] = (r["key"], r["value"], v[1] if hit else None, v[0] if hit else None,
                        v[0] if v else None, r["key"] in known)
    return out


def late_summary(recs):
    best = {}
    out = {}
    for seq, key, amount, ms in valid_txns(recs):
        n, late, worst = out.get(key, (0, 0, None))
        if key in best and ms < best[key]:
            late += 1
            worst = max(worst or 0, best[key] - ms)
        out[key] = (n + 1, late, worst)
        best[key] = max(best.get(key, ms), ms)
    return out


def colour_moves(recs):
    current = {}
    moves = Counter()
    for seq, user, colour in valid_choices(recs):
        if user in current:
            moves[(current[user], colour)] += 1
        current[user] = colour
    return dict(moves)


def churn(profiles):
    prev = {}
    out = defaultdict(lambda: [0, 0, 0])
    for r in profiles:
        k = r["key"]
        if k is None:
            continue
        day = r["ts"].astimezone(dt.timezone.utc).date()
        live = prev.get(k) is not None
        if r["value"] is None:
            if live:
                out[day][2] += 1
        elif live:
            out[day][1] += 1
        else:
            out[day][0] += 1
        prev[k] = r["value"]
    return {d: tuple(v) for d, v in out.items()}


def balance_by_channel(recs):
    out = {}
    for r in recs:
        name, amount, ms, reason = parse_txn(r["key"], r["value"])
        if reason is not None:
            continue
        obj = json.loads(r["value"])
        ch = obj.get("channel") if isinstance(obj.get("channel"), str) else None
        c, b = out.get((r["key"], ch), (0, 0))
        out[(r["key"], ch)] = (c + 1, b + amount)
    return out


PURCHASE_RE = re.compile(r"order \d+: (\d+) x (.+)", re.S)


def purchase_items(purchases):
    out = {}
    for r in purchases:
        if r["key"] is None or r["value"] is None:
            continue
        m = PURCHASE_RE.fullmatch(r["value"])
        if not m:
            continue
        n, q = out.get((r["key"], m.group(2)), (0, 0))
        out[(r["key"], m.group(2))] = (n + 1, q + int(m.group(1)))
    return out
