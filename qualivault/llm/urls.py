"""Allow and block rules for pages, carried over to a page's other addresses.

A rule names a host and the beginning of a path, and the longest rule that fits
decides.  Pages without a rule may still be known under another address:
redirects, refresh headers in the page and canonical links say which addresses
are one page.  Their connected components share decisions: a block reaches every
address of a page unless one of them is explicitly allowed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from qualivault.llm.components import components
from qualivault.llm.frames import keep

#: Query parameters that say where a visitor came from, not which page is shown.
TRACKING = r"(?:utm_[a-z]+|gclid|fbclid|ref)=[^&#]*"
MAX_BROADCAST_RULES = 100_000


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z in lower case; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def address_of(url: Column) -> Column:
    """The url without scheme, fragment and tracking parameters; null if it has no host."""
    query = F.regexp_extract(url, r"(?s)^.*?://[^?#]*\?([^#]*)", 1)
    query = F.regexp_replace(F.regexp_replace(query, rf"(?:^|&){TRACKING}", ""), "^&", "")
    return F.when(host_of(url) != "", F.concat(host_of(url), path_of(url), F.when(query != "", F.concat(F.lit("?"), query)).otherwise("")))


def _resolved(link: Column, url: Column) -> Column:
    """A link found on a page as a whole url."""
    site = F.regexp_extract(url, r"(?s)^(.*?://[^/?#]*)", 1)
    folder = F.regexp_extract(url, r"(?s)^(.*?://[^/?#]*(?:/[^?#]*/|/)?)", 1)
    return (F.when(link == "", None).when(link.contains("://"), link).when(link.startswith("//"), F.concat(F.lit("http:"), link))
            .when(link.startswith("/"), F.concat(site, link)).otherwise(F.concat(folder, link)))


def page_links(pages: DataFrame) -> DataFrame:
    """``source`` and ``target`` urls of canonical links and refresh headers in ``html``."""
    tag = F.regexp_extract("html", r"""(?i)<link\b[^>]*\brel\s*=\s*["']?canonical\b[^>]*>""", 0)
    refresh = F.regexp_extract("html", r"""(?i)<meta\b[^>]*\bhttp-equiv\s*=\s*["']?refresh\b[^>]*>""", 0)
    links = F.array(F.regexp_extract(tag, r"""(?i)\bhref\s*=\s*["']?([^"'\s>]+)""", 1), F.regexp_extract(refresh, r"""(?i)\burl\s*=\s*([^"'\s>]+)""", 1))
    return (pages.select("url", F.explode(links).alias("link")).where("link <> ''")
            .select(F.col("url").alias("source"), _resolved(F.col("link"), F.col("url")).alias("target")))


def decide(places: DataFrame, rules: DataFrame) -> DataFrame:
    """``host``, ``path``, ``rule`` and ``verdict`` of every place for which there is a rule.

    ``rules`` has ``host``, ``path`` and ``verdict``.  The longest rule wins, and
    of equal ones an allowing one.
    """
    rules = rules.select(F.col("host").alias("suffix"), F.col("path").alias("prefix"), F.col("verdict").alias("said"))
    if len(rules.take(MAX_BROADCAST_RULES + 1)) <= MAX_BROADCAST_RULES:
        rules = F.broadcast(rules)
    labels = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    fitting = (places.select("host", "path").where("host <> ''").distinct().withColumn("suffix", F.explode(suffixes)).join(rules, "suffix")
               .where(F.col("path").startswith(F.col("prefix"))))
    rule = F.concat("suffix", "prefix")
    best = F.max(F.struct(F.length(rule).alias("n"), (F.col("said") == "allow").alias("allows"), rule.alias("rule"), F.col("said").alias("verdict"))).alias("best")
    return fitting.groupBy("host", "path").agg(best).select("host", "path", "best.rule", "best.verdict")


def judge_pages(pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``aliases_verdict`` of every page.

    ``pages`` has ``page_id``, ``url`` and ``html``; ``redirects`` has ``source`` and
    ``target`` urls.  A page without a rule takes the decision of its other
    addresses, and is allowed if there is none.

    A url that is null or has no ``://`` has an empty host and path, and is
    allowed.  Repeated pages are judged alike; null ids stay null.  Other columns
    are ignored.
    """
    url = F.col("url")
    links = page_links(pages)
    if redirects is not None:
        links = links.unionByName(redirects.select("source", "target"))
    links = keep(links.select(*(F.struct(host_of(F.col(c)).alias("host"), path_of(F.col(c)).alias("path"), F.xxhash64(address_of(F.col(c))).alias("node"), address_of(F.col(c)).alias("address")).alias(c) for c in ("source", "target")))
                 .where("source.address is not null and target.address is not null and source.address <> target.address"))
    known = links.select("source.*").union(links.select("target.*")).drop("address").distinct()
    groups = components(links.select(F.col("source.node").alias("a"), F.col("target.node").alias("b")))
    decisions = known.join(decide(known, rules), ["host", "path"]).join(groups, "node").groupBy("root").agg(F.min("verdict").alias("aliases_verdict"))  # allow comes first
    aliases = keep(groups.join(decisions, "root").select("node", "aliases_verdict"))
    judged = keep(pages.select("page_id", host_of(url).alias("host"), path_of(url).alias("path"), F.xxhash64(address_of(url)).alias("node")))
    ruled = keep(decide(judged, rules))
    return (judged.join(ruled, ["host", "path"], "left").join(aliases, "node", "left")
            .select("page_id", "host", "path", "rule", F.coalesce("verdict", "aliases_verdict", F.lit("allow")).alias("verdict"), "aliases_verdict"))
