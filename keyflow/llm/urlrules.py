"""Allow or block web addresses, by given rules first and by learned token combinations for the rest.

Frequent-pattern growth finds combinations of address tokens that go with a
label clearly more often than addresses do in general.  These rules are filed
under one of their tokens; an address looks up its tokens there and checks the
rest of each rule.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Verdict, host, path: for a host and its subdomains, where the address's path starts so.
RULES = [("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "example.org", "/en/1"), ("allow", "com", "/fr/"), ("block", "com", "/de/")]
#: Rules are learned from about this many labelled addresses, chosen by hash, and need this many that hold their tokens.
SAMPLE, LEAST = 100_000, 20
#: How far a rule's share of its verdict must lie between that of all addresses (0) and certainty (1), and by how many standard errors above the former.
GAIN, ERRORS = 0.5, 4.0
#: What an address without any rule gets.
DEFAULT = "allow"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host, A-Z in lower case, and the path; both empty for null or without `://`."""
    rest = F.when(F.instr(url, "://") > 0, url.substr(F.instr(url, "://") + 3, F.length(url))).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.translate(host, UPPER, LOWER), path


def longest_rule(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """The longest fitting rule as struct(length, rule, verdict), or null."""
    fits = lambda h, p: ((host == h) | host.endswith("." + h)) & path.startswith(p)
    found = [F.when(fits(h, p), F.struct(F.lit(len(h + p)).alias("length"), F.lit(h + p).alias("rule"), F.lit(verdict).alias("verdict")))
             for verdict, h, p in rules]
    return F.array_max(F.array(*found)) if found else F.lit(None).cast("struct<length:int,rule:string,verdict:string>")


def tokens(url: Column, host: Column, path: Column) -> Column:
    """What an address is made of: its scheme, domains, path parts by place with digits as one sign, and query names."""
    parts = F.split(host, r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(parts)), lambda i: F.concat(F.lit("host="), F.array_join(F.slice(parts, i, F.size(parts)), ".")))
    places = F.split(F.regexp_replace(path, r"[0-9]+", "0"), "/")
    steps = F.transform(F.slice(places, 2, F.size(places)), lambda p, i: F.concat(F.lit("path"), i.cast("string"), F.lit("="), p))
    names = F.transform(F.split(F.regexp_extract(url, r"\?([^#]*)", 1), "&"), lambda q: F.concat(F.lit("query="), F.substring_index(q, "=", 1)))
    scheme = F.array(F.concat(F.lit("scheme="), F.substring_index(url, "://", 1)))
    return F.when(host != "", F.array_distinct(F.concat(scheme, domains, steps, names))).otherwise(F.array().cast("array<string>"))


def telling_tokens(labelled: DataFrame, total: int, least: int) -> DataFrame:
    """One column, `key`: tokens worth combining.

    Rare tokens and those of every address are left out.  Of tokens that stand
    on exactly the same addresses, such as the parts of a long common path, the
    shortest speaks for all: their combinations would double with each.
    """
    stands = labelled.select(F.explode("tokens").alias("key"), F.xxhash64("url").cast("decimal(38,0)").alias("id"))
    places = stands.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.sum("id").alias("where")).where((F.col("n") >= least) & (F.col("n") < total))
    return places.groupBy("n", "where").agg(F.min(F.struct(F.length("key").alias("length"), "key"))["key"].alias("key")).select("key")


def mine(labelled: DataFrame, *, sample: int = SAMPLE, least: int = LEAST, gain: float = GAIN, errors: float = ERRORS) -> DataFrame:
    """Rules from labelled(url, tokens, verdict), a row for each url: tokens, verdict, gain, and the token it is filed under.

    A rule is left out if it gives the same verdict with no less confidence
    without one of its tokens.
    """
    usable = labelled.where("verdict is not null and size(tokens) > 0")
    share = min(1.0, sample / max(1, usable.count()))
    chosen = usable.where(F.pmod(F.xxhash64(F.lit("sample"), "url"), F.lit(1_000_000)) < share * 1_000_000)
    total = chosen.count()
    told = chosen.select("url", "verdict", F.explode("tokens").alias("key")).join(telling_tokens(chosen, total, least), "key")
    items = told.groupBy("url", "verdict").agg(F.collect_set("key").alias("tokens"))
    # Addresses without any such token still count in the share that a verdict has of all.
    rows = chosen.select("url", "verdict").join(items.select("url", F.col("tokens").alias("told")), "url", "left").select(
        F.array_append(F.coalesce("told", F.array().cast("array<string>")), F.concat(F.lit("verdict="), "verdict")).alias("items"))
    model = FPGrowth(minSupport=min(1.0, least / max(1, total)), minConfidence=gain).fit(rows)
    counts = model.freqItemsets.where("size(items) = 1").select(F.col("items")[0].alias("key"), "freq")
    overall = F.col("confidence") / F.col("lift")
    better = (F.col("confidence") - overall) / (1 - overall)
    held = F.col("support") * total / F.col("confidence")
    found = model.associationRules.where("consequent[0] like 'verdict=%' and lift > 1 and not exists(antecedent, t -> t like 'verdict=%')")
    sure = found.where((better >= gain) & (F.col("confidence") - overall >= errors * F.sqrt(overall * (1 - overall) / held)))
    rules = sure.select(F.array_sort("antecedent").alias("rule_tokens"), F.substring(F.col("consequent")[0], 9, 1000).alias("verdict"), better.alias("gain"))
    without_one = rules.select("*", F.explode("rule_tokens").alias("left out")).withColumn("part", F.array_remove("rule_tokens", F.col("left out")))
    shorter = rules.select(F.col("rule_tokens").alias("part"), "verdict", F.col("gain").alias("of part"))
    needless = without_one.join(shorter, ["part", "verdict"]).where(F.col("of part") >= F.col("gain"))
    kept = rules.join(needless.select("rule_tokens", "verdict").distinct(), ["rule_tokens", "verdict"], "left_anti")
    rarest = kept.select("*", F.explode("rule_tokens").alias("key")).join(counts, "key")
    return rarest.groupBy("rule_tokens", "verdict", "gain").agg(F.min(F.struct("freq", "key"))["key"].alias("key"))


def judge(urls: DataFrame, labelled: DataFrame, rules: list[tuple[str, str, str]] = RULES, *, default: str = DEFAULT, **mining) -> DataFrame:
    """For each distinct url of urls(url): host, path, the given rule that decides (or null), verdict, and the learned tokens if they decide.

    labelled(url, verdict) is what to learn from; an address with several
    verdicts has the last in the alphabet.  Of the learned rules that an address
    fits, the one with the largest gain decides.  Null urls and urls without
    `://` have no tokens and get the default.
    """
    def parsed(rows: DataFrame, *more: str) -> DataFrame:
        host, path = host_and_path(F.col("url"))
        split = rows.select("url", host.alias("host"), path.alias("path"), *more)
        return split.withColumn("tokens", tokens(F.col("url"), F.col("host"), F.col("path")))

    learned = mine(parsed(labelled.groupBy("url").agg(F.max("verdict").alias("verdict")), "verdict"), **mining)
    addresses = parsed(urls.select("url").distinct())
    index = learned.select("key", "rule_tokens", F.struct("gain", (-F.size("rule_tokens")).alias("size"), "verdict", "rule_tokens").alias("found"))
    matched = addresses.select("url", "tokens", F.explode("tokens").alias("key")).join(index, "key").where(
        "size(array_except(rule_tokens, tokens)) = 0").groupBy("url").agg(F.max("found").alias("found"))
    given = longest_rule(F.col("host"), F.col("path"), rules)
    return addresses.join(matched, "url", "left").withColumn("given", given).select(
        "url", "host", "path", F.col("given.rule").alias("rule"), F.coalesce("given.verdict", "found.verdict", F.lit(default)).alias("verdict"),
        F.when(F.col("given").isNull(), F.col("found.rule_tokens")).alias("learned_rule"))


def url_report(pages: DataFrame, labels: DataFrame) -> DataFrame:
    """The verdict on each page's address.

    Rules are learned from labels(doc_id, quality, toxic) of the documents that
    pages show: toxic or poor ones are to be blocked.  The last number in an
    address's path is its document's.
    """
    bad = (F.coalesce("toxic", F.lit(0)) == 1) | (F.coalesce("quality", F.lit(1)) == 0)
    known = labels.select("doc_id", F.when(bad, "block").otherwise("allow").alias("verdict"))
    shown = F.regexp_extract(host_and_path(F.col("url"))[1], r"([0-9]+)[^0-9]*$", 1).try_cast("long")
    labelled = pages.select("url", shown.alias("doc_id")).join(known, "doc_id").select("url", "verdict")
    judged = judge(pages, labelled).withColumnRenamed("url", "judged url")
    return pages.select("page_id", "url").join(judged, F.col("url").eqNullSafe(F.col("judged url"))).select(
        "page_id", "host", "path", "rule", "verdict", "learned_rule")
