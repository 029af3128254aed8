"""Allow and block rules for page addresses, carried over to the pages' other addresses.

A rule names a host and a start of the path. Pages that no rule fits take the decision of the pages
they are the same as: addresses are linked by redirects and by canonical links, and a group of linked
addresses is allowed if a rule allows one of them, else blocked if a rule blocks one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.components import connected_components
from tillroll.sources.scratch import Scratch

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# (verdict, host, path): fits the host and its subdomains where the address's path starts with `path`.
RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)


def host_of(url: Column) -> Column:
    """What stands between the first `://` and the next `/`, `?` or `#`, in lower case; else empty."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to `?` or `#`; empty without a `://`."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def _fitting(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> Column:
    """The longest fitting rule as (length, allow, rule), an allow rule first among equals; else NULL."""
    fits = [
        F.when(
            ((host == h) | F.endswith(host, F.lit(f".{h}"))) & F.startswith(path, F.lit(p)),
            F.struct(
                F.lit(len(h) + len(p)).alias("length"), F.lit(verdict == "allow").alias("allow"),
                F.lit(h + p).alias("rule"),
            ),
        )
        for verdict, h, p in rules
    ]
    return F.array_max(F.array(*fits))


def address_key(url: Column) -> Column:
    """Host and path by which two spellings of an address are known to lead to the same page.

    Sites answer both schemes, the `www.` and `m.` hosts and a missing final slash with a redirect to
    one address; a fragment is never sent. Queries select content, so they stay.
    """
    query = F.regexp_extract(url, r"(?s)^[^#]*?(\?[^#]*)", 1)
    host = F.regexp_replace(host_of(url), r"^(?:www|m)\.", "")
    return F.concat(host, F.regexp_replace(path_of(url), "/+$", ""), query)


def resolved(base: Column, target: Column) -> Column:
    """`target` as a browser on the page `base` reads it; NULL if it is relative and `base` has no host."""
    site = F.regexp_extract(base, r"(?s)^.*?://[^/?#]*", 0)
    scheme = F.regexp_extract(base, r"(?s)^(.*?:)//", 1)
    folder = F.concat(F.lit("/"), F.regexp_extract(path_of(base), r"(?s)^/(.*/)", 1))
    full = F.when(F.startswith(target, F.lit("/")), target).otherwise(F.concat(folder, target))
    steps = F.aggregate(
        F.split(F.regexp_extract(full, r"^[^?#]*", 0), "/"), F.array().cast("array<string>"),
        lambda done, step: F.when(step == ".", done).when(
            step == "..", F.slice(done, F.lit(1), F.greatest(F.size(done) - 1, F.lit(1)))
        ).otherwise(F.concat(done, F.array(step))),
    )
    relative = (
        F.when(F.startswith(target, F.lit("//")), F.concat(scheme, target))
        .when(F.startswith(target, F.lit("#")), base)
        .when(F.startswith(target, F.lit("?")), F.concat(site, path_of(base), target))
        .otherwise(F.concat(site, F.array_join(steps, "/"), F.regexp_extract(full, r"(?s)[?#].*", 0)))
    )
    return F.when(F.rlike(target, F.lit(r"^[A-Za-z][A-Za-z0-9+.-]*:")), target).when(site != "", relative)


def declared_links(pages: DataFrame) -> DataFrame:
    """(source, target) of the canonical links and refresh redirects in the pages' HTML.

    Relative targets are resolved against the page's own address; a page declares at most one canonical
    address and one redirect. A tag is read up to the next `<` or `>`, so a page of unclosed tags is read once.
    """
    link = r"""(?is)<link\b(?=[^<>]*\brel\s*=\s*["']?canonical\b)[^<>]*?\bhref\s*=\s*["']?([^"'\s<>]+)"""
    refresh = r"""(?is)<meta\b(?=[^<>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^<>]*?\burl\s*=\s*["']?([^"'\s<>]+)"""
    targets = F.array(F.regexp_extract("html", link, 1), F.regexp_extract("html", refresh, 1))
    found = pages.select(F.col("url").alias("source"), F.explode(targets).alias("target")).filter("target != ''")
    absolute = found.select("source", resolved(F.col("source"), F.col("target")).alias("target"))
    return absolute.filter(F.contains("target", F.lit("://")))


def judge_pages(
    pages: DataFrame, rules: Sequence[tuple[str, str, str]] = RULES, redirects: DataFrame | None = None
) -> DataFrame:
    """A verdict for every page: page_id, host, path, rule and verdict.

    Takes page_id, url and html; `redirects` adds observed (source, target) address pairs. The longest
    fitting rule decides a page, and allow wins between equally long ones. Without a rule, the page
    takes its group's decision, where an allowed address outweighs a blocked one, and is allowed if
    its group has none. A NULL address or one without `://` has an empty host and path, belongs to no
    group and is allowed. Rules are configuration, a list short enough to stand in the query.
    """
    scratch = Scratch(pages.sparkSession)
    url = F.col("url")
    fit = _fitting(F.col("host"), F.col("path"), rules)
    judged = scratch.store("judged", pages.select(
        "page_id", host_of(url).alias("host"), path_of(url).alias("path"),
        F.when(F.contains(url, F.lit("://")), F.xxhash64(address_key(url))).alias("address"),
    ).withColumn("fit", fit))
    links = declared_links(pages)
    if redirects is not None:
        links = links.unionByName(redirects.toDF("source", "target"))
    groups = scratch.store("groups", connected_components(
        links.select(F.xxhash64(address_key(F.col("source"))), F.xxhash64(address_key(F.col("target"))))
    ))
    grouped = judged.join(groups, F.col("address") == F.col("node"), "left").select(
        "page_id", "host", "path", "fit", F.coalesce("component", "address").alias("group")
    )
    decided = grouped.filter("fit is not null").groupBy("group").agg(F.bool_or("fit.allow").alias("group_allows"))
    allowed = F.coalesce("fit.allow", "group_allows", F.lit(True))
    return grouped.join(decided, "group", "left").select(
        "page_id", "host", "path", F.col("fit.rule").alias("rule"),
        F.when(allowed, "allow").otherwise("block").alias("verdict"),
    )


def pages_judged(spark: SparkSession, root: str) -> DataFrame:
    """Judge the stored `pages` table under the standard rules."""
    return judge_pages(spark.read.parquet(f"{root}/pages.parquet"))
