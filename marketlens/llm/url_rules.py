"""Filtering of URLs by host lists and by mined association rules.

A stated rule for a host decides its URLs.  For all others, combinations of URL
parts that went along with bad pages among labelled ones decide: Spark's
FP-growth mines them, and those with enough support and confidence are matched
through an index from URL part to rule.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.sources.tables import read_table

BAD = "bad page"
LEAST_CONFIDENCE = 0.6
LEAST_PAGES = 20

HOST_RULES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))
"""Verdict and host with path of the stated rules."""

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, question mark or hash, A-Z lower-cased."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1), CAPITALS, SMALL)


def url_path(url: Column) -> Column:
    """What follows the host up to a question mark or hash."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def url_parts(url: Column) -> Column:
    """The at most eight parts of a URL that rules can combine, each with its kind.

    Eight parts make at most 255 combinations, which bounds the rules that reach
    a given support whatever the number of URLs."""
    host, path = url_host(url), url_path(url)
    labels = F.reverse(F.split(host, r"\."))
    parts = {
        "top": F.get(labels, F.lit(0)),
        "domain": F.concat_ws(".", F.get(labels, F.lit(1)), F.get(labels, F.lit(0))),
        "site": F.get(labels, F.lit(2)),
        "sub": F.get(labels, F.lit(3)),
        "folder": F.regexp_extract(path, r"^/([^/]+)/", 1),
        "ending": F.regexp_extract(path, r"\.([A-Za-z0-9]{1,8})$", 1),
        "parameter": F.regexp_extract(F.coalesce(url, F.lit("")), r"\?([^=&#]+)", 1),
        "scheme": F.regexp_extract(F.coalesce(url, F.lit("")), r"^([A-Za-z]+)://", 1),
    }
    named = [F.when(value != "", F.concat(F.lit(f"{kind}="), value)) for kind, value in parts.items()]
    return F.array_compact(F.array(*named))


def stated_rule(host: Column, path: Column, rules: tuple[tuple[str, str], ...]) -> Column:
    """The longest rule that fits, or null.  A rule fits its host and all subdomains
    if the path starts with the rule's path."""
    fits = []
    for _, rule in sorted(rules, key=lambda one: -len(one[1])):
        name, slash, rest = rule.partition("/")
        fits.append(F.when(((host == name) | host.endswith(f".{name}")) & path.startswith(slash + rest), F.lit(rule)))
    return F.coalesce(*fits) if fits else F.lit(None).cast("string")


def mine_rules(labelled: DataFrame, least_confidence: float = LEAST_CONFIDENCE, least_pages: int = LEAST_PAGES) -> DataFrame:
    """Combinations of URL parts that mark bad pages: ``parts``, ``confidence``, ``support``.

    ``labelled`` has ``url`` and a boolean ``bad``; rows without a label are left out.
    A rule needs ``least_pages`` bad pages, however many pages there are."""
    known = labelled.where("bad is not null")
    items = known.select(F.when(F.col("bad"), F.array_append(url_parts(F.col("url")), F.lit(BAD)))
                         .otherwise(url_parts(F.col("url"))).alias("items"))
    # Half a page less, as the share is multiplied by the pages again and rounded up.
    support = min(1.0, (least_pages - 0.5) / max(known.count(), 1))
    rules = FPGrowth(itemsCol="items", minSupport=support, minConfidence=least_confidence).fit(items).associationRules
    return rules.where(F.array_contains("consequent", BAD)).select(F.col("antecedent").alias("parts"), "confidence", "support")


def judge_urls(pages: DataFrame, labelled: DataFrame, rules: tuple[tuple[str, str], ...] = HOST_RULES,
               id_column: str = "page_id", url_column: str = "url") -> DataFrame:
    """Allow or block every URL: the id, ``host``, ``path``, ``rule`` and ``verdict``.

    Without a stated rule a URL is blocked if a mined one matches, else allowed.
    Host and path are empty for a null URL or one without ``://``.  Repeated rows
    and rows without an id are judged like any other."""
    rows = pages.select(F.col(id_column).alias("id"), F.col(url_column).alias("url"))
    judged = rows.select("id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"), url_parts(F.col("url")).alias("parts"))
    judged = judged.withColumn("rule", stated_rule(F.col("host"), F.col("path"), rules))

    # URLs share their combinations of parts, so each combination is matched once.
    index = mine_rules(labelled).select(F.array_sort("parts").alias("mined"), F.size("parts").alias("needed"), F.explode("parts").alias("part"))
    distinct = judged.where("rule is null").groupBy("parts").agg(F.count(F.lit(1)).alias("urls"))
    matched = (
        distinct.select("parts", F.explode("parts").alias("part")).join(index, "part")
        .groupBy("parts", "mined").agg(F.count(F.lit(1)).alias("found"), F.first("needed").alias("needed"))
        .where("found = needed").select("parts").distinct().withColumn("matched", F.lit(True)))
    verdicts = F.create_map(*[F.lit(text) for verdict, rule in rules for text in (rule, verdict)]) if rules else F.lit(None)
    stated = verdicts[F.col("rule")] if rules else F.lit(None).cast("string")
    return judged.join(matched, "parts", "left").select(
        F.col("id").alias(id_column), "host", "path", "rule",
        F.coalesce(stated, F.when(F.col("matched"), "block").otherwise("allow")).alias("verdict"))


def document_number(url: Column) -> Column:
    """The number in the last part of a URL's path, which names the document that the page holds."""
    return F.regexp_extract(url_path(url), r"/([0-9]{1,18})(?:\.[A-Za-z0-9]+)?/?$", 1).try_cast("long")


def judged_pages(spark, base_dir: str) -> DataFrame:
    """Verdicts on all URLs of ``pages``.  A page counts as bad where ``labels`` calls the
    document that its URL names low in quality or toxic."""
    pages = read_table(spark, base_dir, "pages")
    labels = read_table(spark, base_dir, "labels").select("doc_id", ((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("bad"))
    return judge_urls(pages, pages.select("url", document_number(F.col("url")).alias("doc_id")).join(labels, "doc_id").select("url", "bad"))
