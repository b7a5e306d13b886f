"""URL filtering: host and path rules, carried over to the other addresses of a page."""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.components import connected_components
from quarry.llm.tables import written

#: (verdict, host, path): hosts cover their subdomains, paths are prefixes.
RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)

HOST_AND_PATH = r"(?s)^.*?://([^/?#]*)([^?#]*)"
#: Attributes of the tags that name another address of a page.
CANONICAL = r"""(?is)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*\bhref\s*=\s*["']?([^"'\s>]+)"""
REFRESH = r"""(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*\burl\s*=\s*["']?([^"'\s>]+)"""


def host(url: Column) -> Column:
    """The lower-case host of a URL; empty without one."""
    return F.translate(F.coalesce(F.regexp_extract(url, HOST_AND_PATH, 1), F.lit("")), ascii_uppercase, ascii_lowercase)


def path(url: Column) -> Column:
    """The path of a URL, without query and fragment; empty without one."""
    return F.coalesce(F.regexp_extract(url, HOST_AND_PATH, 2), F.lit(""))


def address(url: Column) -> Column:
    """The address that servers by convention redirect the spellings of a URL to; null without a host.

    Scheme, fragment, the subdomains www and m, tracking parameters, a page's index name,
    the .html ending and closing slashes don't count.
    """
    query = F.regexp_extract(url, r"^[^?#]*\?([^#]*)", 1)
    query = F.regexp_replace(query, r"(^|&)(utm_\w+|ref|fbclid|gclid)=[^&]*", "")
    plain = F.regexp_replace(path(url), r"(/index)?(\.html?)?/*$", "")
    named = F.concat(F.regexp_replace(host(url), r"^(www|m)\.", ""), plain, F.when(query != "", F.concat(F.lit("?"), query)).otherwise(""))
    return F.when(host(url) != "", named)


def without_dots(path: Column) -> Column:
    """A path of which the segments . and .. are followed."""
    def follow(kept: Column, part: Column) -> Column:
        return F.when(part == "..", F.slice(kept, 1, F.greatest(F.size(kept) - 1, F.lit(1)))).when(part == ".", kept).otherwise(
            F.concat(kept, F.array(part)))

    parts = F.aggregate(F.split(path, "/"), F.array().cast("array<string>"), follow)
    return F.when(path.contains("/."), F.array_join(parts, "/")).otherwise(path)


def resolved(link: Column, url: Column) -> Column:
    """The URL that a link on the page at ``url`` leads to."""
    origin = F.regexp_extract(url, r"(?s)^(.*?://[^/?#]*)", 1)
    folder = F.concat(F.lit("/"), F.regexp_extract(path(url), r"(?s)^/(.*/)", 1))
    place, rest = (F.regexp_extract(link, r"(?s)^([^?#]*)(.*)", part) for part in (1, 2))
    target = F.when(place == "", path(url)).when(place.startswith("/"), place).otherwise(F.concat(folder, place))
    return (
        F.when(link.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), link)
        .when(link.startswith("//"), F.concat(F.lit("http:"), link))
        .when(link.startswith("#"), url)
        .otherwise(F.concat(origin, without_dots(target), rest))
    )


def rule_match(rules: Sequence[tuple[str, str, str]]) -> Column:
    """The longest rule that fits columns host and path, as (size, rule, verdict), or null."""
    fits = [
        F.when(((F.col("host") == name) | F.col("host").endswith(f".{name}")) & F.col("path").startswith(start),
               F.struct(F.lit(len(name + start)).alias("size"), F.lit(name + start).alias("rule"), F.lit(verdict).alias("verdict")))
        for verdict, name, start in rules
    ]
    return F.array_max(F.array(*fits))


def url_verdicts(pages: DataFrame, rules: Sequence[tuple[str, str, str]] = RULES) -> DataFrame:
    """(page_id, host, path, rule, verdict, alias_of) for every page.

    A page that a rule fits gets that rule's verdict; the longest rule wins.  Other pages
    take the verdict of their aliases: pages connected by redirects and canonical links, be
    they declared in the HTML or a server's usual redirects (see ``address``).  One allowed
    alias allows all; else one blocked alias blocks all; else the page is allowed.
    ``alias_of`` names the group of aliases.

    ``rules`` is a policy list that fits in a query plan.  A null URL or one without ``://``
    has an empty host and path, no aliases, and is allowed.  Repeated pages are repeated rows.
    """
    url, html = F.col("url"), F.col("html")
    judged = pages.select("page_id", "url", host(url).alias("host"), path(url).alias("path")).select(
        "page_id", "host", "path", address(url).alias("address"), rule_match(rules).alias("match"))

    declared = F.array(*[F.when(F.lower(html).contains(word), F.regexp_extract(html, pattern, 1))
                         for word, pattern in (("canonical", CANONICAL), ("refresh", REFRESH))])
    targets = pages.where("html is not null").select("url", F.explode(declared).alias("target")).where("target <> ''")
    links = targets.select("url", resolved(F.col("target"), url).alias("target")).select(
        address(url).alias("a"), address(F.col("target")).alias("b"))
    groups = connected_components(links).withColumnRenamed("node", "address")

    decided = judged.where("match is not null").groupBy("address").agg(
        F.min("match.verdict").alias("verdict"))  # "allow" sorts before "block"
    grouped = decided.join(groups, "address", "left").groupBy(F.coalesce("root", "address").alias("alias_of")).agg(
        F.min("verdict").alias("inherited"))
    named = judged.join(groups, "address", "left").withColumn("alias_of", F.coalesce("root", "address"))
    return named.join(written(grouped, "verdicts"), "alias_of", "left").select(
        "page_id", "host", "path", F.col("match.rule").alias("rule"),
        F.coalesce("match.verdict", "inherited", F.lit("allow")).alias("verdict"), "alias_of")
