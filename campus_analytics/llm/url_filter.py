"""URL filters that see through redirects and canonical links.

Allow and block rules name a domain and the beginning of a path. A page without a rule of its own is judged by its
aliases: all addresses that redirects, canonical links and spellings of one address connect. If a rule allows one of
them the page is allowed; else, if a rule blocks one, it is blocked.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F

from campus_analytics.llm.components import connected_components

#: Rules as (domain, path, verdict).
RULES = (("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow"))


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?``, ``#`` or the end, with A-Z in lower case."""
    host = F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def plain_form(url: Column) -> Column:
    """One spelling for addresses that serve the same page.

    Leaves out the scheme, a leading ``www.`` or ``m.``, the fragment, tracking parameters, and an ending slash,
    ``.html`` or ``index.html``.
    """
    host = F.regexp_replace(host_of(url), r"^(www|m)\.(?=.*\.)", "")
    path = F.regexp_replace(path_of(url), r"(/index)?\.html?$|/+$", "")
    query = F.regexp_replace(F.regexp_extract(url, r"^[^?#]*(\?[^#]*)", 1), r"(?<=[?&])(utm_[^=&]*|ref|fbclid|gclid)=[^&]*(&|$)", "")
    return F.concat(F.lit("//"), host, path, F.regexp_replace(query, r"[?&]$", ""))


def without_dots(path: Column) -> Column:
    """A path that starts with a slash, with its ``.`` and ``..`` steps taken."""
    steps = F.slice(F.split(path, "/"), 2, F.greatest(F.size(F.split(path, "/")) - 1, F.lit(0)))
    kept = F.aggregate(steps, F.array().cast("array<string>"), lambda done, step: F.when(step == "..", F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))))
                       .when(step == ".", done).otherwise(F.concat(done, F.array(step))))
    folder = F.when(path.rlike(r"/\.\.?$") & (F.size(kept) > 0), "/").otherwise("")
    return F.when(path.rlike(r"/\.\.?(/|$)"), F.concat(F.lit("/"), F.array_join(kept, "/"), folder)).otherwise(path)


def resolve_link(link: Column, page: Column) -> Column:
    """The full address of a link on a page; null for an empty link and for one like ``mailto:`` that names no host."""
    origin = F.regexp_extract(page, r"^(?s:.*?)://[^/?#]*", 0)
    path, rest = F.regexp_extract(link, r"^[^?#]*", 0), F.regexp_extract(link, r"^[^?#]*((?s:.*))$", 1)
    folder = F.coalesce(F.nullif(F.regexp_extract(path_of(page), r"^(?s:.*)/", 0), F.lit("")), F.lit("/"))
    return (F.when(link == "", None)
            .when(link.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), F.when(link.contains("://"), link))
            .when(link.startswith("//"), F.concat(F.regexp_extract(page, r"^(?s:(.*?))://", 1), F.lit(":"), link))
            .when(link.startswith("/"), F.concat(origin, without_dots(path), rest))
            .when(link.startswith("?"), F.concat(F.regexp_extract(page, r"^[^?#]*", 0), link))
            .when(link.startswith("#"), F.concat(F.regexp_extract(page, r"^[^#]*", 0), link))
            .otherwise(F.concat(origin, without_dots(F.concat(folder, path)), rest)))


def page_aliases(pages: DataFrame) -> DataFrame:
    """Edges (``a``, ``b``) from each page's address to its plain form, its canonical link and its redirect.

    Relative links count from the page's ``<base>``, or else from its own address.
    """
    canonical = F.regexp_extract("html", r"""(?i)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*\bhref\s*=\s*["']?([^"'\s>]+)""", 1)
    redirect = F.regexp_extract("html", r"""(?i)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*\burl\s*=\s*["']?([^"'\s>]+)""", 1)
    base = F.regexp_extract("html", r"""(?i)<base\b[^>]*\bhref\s*=\s*["']?([^"'\s>]+)""", 1)
    links = pages.select("url", canonical.alias("canonical"), redirect.alias("redirect"), base.alias("base")).where("url LIKE '%://%'")
    links = links.withColumn("base", F.coalesce(resolve_link(F.col("base"), F.col("url")), "url"))
    full = [resolve_link(F.col(c), F.col("base")) for c in ("canonical", "redirect")]
    targets = links.select(F.col("url").alias("a"), F.explode(F.array(plain_form(F.col("url")), *full)).alias("b")).where("b <> ''")
    given = targets.where("b LIKE '%://%'").select("b").distinct()
    return targets.union(given.select("b", plain_form(F.col("b"))))


def match_rules(urls: DataFrame, rules: Sequence[tuple[str, str, str]] = RULES) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``rule_verdict`` to rows with ``url``; both last are null without a rule.

    A rule fits its domain and all subdomains where the path starts with the rule's. The longest rule wins.
    """
    rows = urls.withColumns({"host": host_of(F.col("url")), "path": path_of(F.col("url"))})
    labels = F.split("host", r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."))
    table = urls.sparkSession.createDataFrame([(d, p, d + p, v) for d, p, v in rules], "domain string, start string, rule string, verdict string")
    # Rules by host: few rows, however many pages a host has.
    hosts = (rows.select("host").distinct().select("host", F.explode(domains).alias("domain")).join(table, "domain")
             .groupBy("host").agg(F.collect_list(F.struct(F.length("rule").alias("n"), "rule", "start", "verdict")).alias("_rules")))
    best = F.array_max(F.filter("_rules", lambda r: F.startswith(F.col("path"), r["start"])))
    return rows.join(hosts, "host", "left").withColumn("_best", best).withColumns({"rule": F.col("_best.rule"), "rule_verdict": F.col("_best.verdict")}).drop("_rules", "_best")


def judge_urls(pages: DataFrame, aliases: DataFrame, rules: Sequence[tuple[str, str, str]] = RULES) -> DataFrame:
    """Judge every row of ``pages`` (``page_id``, ``url``), given edges between addresses that mean one page.

    Returns ``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` (``allow`` or ``block``). A url that is null
    or has no ``://`` has empty host and path, no rule and no aliases, and is allowed.
    """
    labels = connected_components(aliases)
    known = match_rules(labels.withColumnRenamed("node", "url"), rules)
    classes = known.groupBy("component").agg(F.max(F.expr("rule_verdict = 'allow'")).alias("allowed"), F.max(F.expr("rule_verdict = 'block'")).alias("blocked"))
    blocked = classes.where("coalesce(blocked, false) AND NOT coalesce(allowed, false)").select("component")
    urls = labels.join(blocked, "component", "left_semi").select(F.col("node").alias("url"), F.lit("block").alias("inherited"))
    return match_rules(pages.select("page_id", "url"), rules).join(urls, "url", "left").select(
        "page_id", "host", "path", "rule", F.coalesce("rule_verdict", "inherited", F.lit("allow")).alias("verdict"))
