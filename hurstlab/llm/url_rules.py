"""Allow or block web addresses: by given host and path rules, else by association rules from labels.

FP-growth finds combinations of address tokens that often go with bad pages.  A mined rule is looked
up by its rarest token, so an address is only compared with rules that it may match.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hurstlab.llm.stored import stored
from hurstlab.sources.tables import read_table

# Host and path, and the verdict on all addresses under them.  The longest fitting rule wins.
SITE_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}

SUPPORT = 0.002
CONFIDENCE = 0.5
LIFT = 1.2
LEAST_ADDRESSES = 10
BAD = "label:bad"


def host_of(url: Column) -> Column:
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def site_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, or null.  A rule fits its host and subdomains, and paths that start with its own."""
    found = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        site, _, start = rule.partition("/")
        fits = ((host == site) | host.endswith("." + site)) & path.startswith("/" + start)
        found.append(F.when(fits, F.lit(rule)))
    return F.coalesce(*found, F.lit(None).cast("string"))


def tokens_of(url: Column) -> Column:
    """Different tokens of an address: host labels, the whole host, and words of the rest.  Plain numbers are left out."""
    host = host_of(url)
    rest = F.lower(F.regexp_replace(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*", ""))
    words = F.filter(F.split(rest, r"[^\p{L}\p{N}_]+"), lambda w: ~w.rlike(r"^\d*$"))
    labels = F.transform(F.filter(F.split(host, r"\."), lambda w: w != ""), lambda w: F.concat(F.lit("host:"), w))
    return F.array_distinct(F.concat(F.array(F.concat(F.lit("site:"), host)), labels, words))


def twins(addresses: DataFrame, least: float) -> list[str]:
    """(row, tokens) -> frequent tokens that stand in the same addresses as a token before them in the alphabet.

    A rule needs only one of them, and combinations double with each.  Only tokens of at least `least`
    addresses are frequent, so their number is bounded by the tokens of an address over the support.
    """
    held = addresses.select("row", F.explode("tokens").alias("token")).groupBy("token")
    held = held.agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("row")).alias("one"), F.bit_xor(F.xxhash64("row", F.lit(1))).alias("two")).where(F.col("n") >= least)
    groups = held.groupBy("n", "one", "two").agg(F.array_sort(F.collect_list("token")).alias("tokens")).where(F.size("tokens") > 1)
    return [t for r in groups.collect() for t in r["tokens"][1:]]


def mine_rules(labelled: DataFrame, support: float = SUPPORT, confidence: float = CONFIDENCE) -> DataFrame:
    """(url, bad) -> token combinations that go with bad addresses: tokens, confidence.

    A combination must hold for LEAST_ADDRESSES bad addresses, for `support` of all, and be bad at
    least as often as `confidence`, and LIFT times as often as addresses at large.  Addresses without a label take no part.
    """
    known = stored(labelled.where("bad is not null").select("bad", tokens_of(F.col("url")).alias("tokens"), F.monotonically_increasing_id().alias("row")), "labelled")
    n = known.count()
    least = min(1.0, max(support, LEAST_ADDRESSES / max(n, 1)))
    tokens = F.array_except("tokens", F.lit(twins(known, least * n)).cast("array<string>"))
    items = known.select(F.when(F.col("bad"), F.concat(tokens, F.array(F.lit(BAD)))).otherwise(tokens).alias("items"))
    model = FPGrowth(minSupport=least, minConfidence=confidence).fit(items)
    rules = model.associationRules.where((F.element_at("consequent", 1) == BAD) & (F.col("lift") >= LIFT))
    return rules.select(F.array_sort("antecedent").alias("tokens"), "confidence")


def matched(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """(id, tokens) -> ids that hold all tokens of a rule.  Rules are indexed by their rarest token among all rules."""
    uses = rules.select(F.explode("tokens").alias("token")).groupBy("token").count()
    numbered = rules.select("tokens", F.xxhash64("tokens").alias("rule"))
    index = numbered.select("rule", "tokens", F.explode("tokens").alias("token")).join(uses, "token")
    index = index.groupBy("rule").agg(F.min_by("token", "count").alias("token"), F.first("tokens").alias("needed"))
    found = urls.select("id", "tokens", F.explode("tokens").alias("token")).join(index, "token")
    return found.where(F.size(F.array_except("needed", "tokens")) == 0).select("id").distinct()


def judge(urls: DataFrame, labelled: DataFrame, id_col: str = "page_id", url_col: str = "url",
          site_rules: dict[str, str] = SITE_RULES) -> DataFrame:
    """Per row: id, host, path, rule and verdict (allow or block).

    An address that is null or has no '://' has an empty host and path and fits no site rule.  Without
    labels nothing is mined, and all other addresses are allowed.  Ids may repeat or be null: each row is
    judged by its own address.  Other columns are not read.
    """
    rows = stored(urls.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.monotonically_increasing_id().alias("row")), "addresses")
    rows = rows.select("id", "row", "url", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    rows = rows.withColumn("rule", site_rule(F.col("host"), F.col("path"), site_rules))
    others = rows.where("rule is null").select(F.col("row").alias("id"), tokens_of(F.col("url")).alias("tokens"))
    bad = matched(others, mine_rules(labelled)).select(F.col("id").alias("row"), F.lit("block").alias("mined"))
    given = F.coalesce(*[F.when(F.col("rule") == r, F.lit(v)) for r, v in site_rules.items()], F.col("mined"), F.lit("allow"))
    return rows.join(bad, "row", "left").select(F.col("id").alias(id_col), "host", "path", "rule", given.alias("verdict"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict on every page's address.

    The number that ends an address's path is its document, whose labels tell bad pages: poor or toxic text.
    """
    pages = read_table(spark, data_dir, "pages")
    document = F.regexp_extract(path_of(F.col("url")), r"/(\d{1,18})(?:\.\w+)?/?$", 1)
    labels = read_table(spark, data_dir, "labels").select("doc_id", ((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("bad"))
    labelled = pages.select("url", document.try_cast("long").alias("doc_id"))
    return judge(pages, labelled.join(labels, "doc_id").select("url", "bad"))
