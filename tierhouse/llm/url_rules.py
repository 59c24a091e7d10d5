"""Judging urls by allow and block rules that also reach a page's aliases."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierhouse.llm.components import connected_components
from tierhouse.llm.tables import lower_ascii, read_table, stored

#: Host and path prefix, and the verdict on what lies there. The longest rule that fits wins.
RULES = (
    ("org/", "allow"),
    ("example.org/es/", "block"),
    ("example.org/en/1", "block"),
    ("com/fr/", "allow"),
    ("com/de/", "block"),
)
_LINK_TAG = r"(?is)<(?:link|meta)\b[^>]*>"
_REDIRECTS = r"""(?is)(rel\s*=\s*["']?canonical|http-equiv\s*=\s*["']?refresh)"""
_TARGET = r"""(?is)(?:href\s*=\s*["']?|content\s*=\s*["']?\s*\d+\s*;\s*url\s*=\s*["']?)([^"'>\s]+)"""


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path as written; both empty for NULL or a url without ``://``."""
    part = lambda group: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))
    return lower_ascii(part(1)), part(2)


def fitting_rule(host: Column, path: Column, rules: tuple[tuple[str, str], ...]) -> tuple[Column, Column]:
    """The longest rule that fits and its verdict; NULL where none does."""
    found = verdict = F.lit(None).cast("string")
    for rule, says in sorted(rules, key=lambda r: len(r[0])):
        site, slash, start = rule.partition("/")
        fits = ((host == site) | host.endswith(f".{site}")) & path.startswith(slash + start)
        found, verdict = F.when(fits, rule).otherwise(found), F.when(fits, says).otherwise(verdict)
    return found, verdict


def page_key(url: Column) -> Column:
    """A url as its server sees it: scheme and host in lower case, no fragment. NULL where there is no host."""
    host, path = host_and_path(url)
    part = lambda pattern: F.regexp_extract(url, pattern, 1)
    scheme, query = lower_ascii(part(r"(?s)^(.*?)://")), part(r"(?s)^[^?#]*(\?[^#]*)")
    return F.when(host != "", F.concat(scheme, F.lit("://"), host, F.when(path == "", "/").otherwise(path), query))


def _without_dots(path: Column) -> Column:
    """A path with its ``.`` and ``..`` steps taken."""

    def step(kept: Column, name: Column) -> Column:
        up = F.slice(kept, F.lit(1), F.greatest(F.size(kept) - 1, F.lit(0)))
        return F.when(name == "..", up).when(name == ".", kept).otherwise(F.concat(kept, F.array(name)))

    names = F.split(F.substring(path, 2, 1 << 30), "/")
    folder = F.element_at(names, -1).isin(".", "..")
    kept = F.aggregate(names, F.array().cast("array<string>"), step)
    return F.concat(F.lit("/"), F.array_join(F.when(folder, F.concat(kept, F.array(F.lit("")))).otherwise(kept), "/"))


def absolute(target: Column, url: Column) -> Column:
    """The full url that a page at ``url`` means by ``target``."""
    part = lambda pattern, of: F.regexp_extract(of, pattern, 1)
    scheme, site = part(r"(?s)^(.*?:)//", url), part(r"(?s)^(.*?://[^/?#]*)", url)
    path = host_and_path(url)[1]
    folder = F.when(path == "", "/").otherwise(F.regexp_extract(path, r"(?s)^(.*/)", 1))
    step, rest = part(r"(?s)^([^?#]*)", target), part(r"(?s)^[^?#]*(.*)$", target)
    return (
        F.when(target.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), target)
        .when(target.startswith("//"), F.concat(scheme, target))
        .when(step == "", F.concat(site, F.when(path == "", "/").otherwise(path), rest))
        .otherwise(F.concat(site, _without_dots(F.when(step.startswith("/"), step).otherwise(F.concat(folder, step))), rest))
    )


def declared_targets(url: Column, html: Column) -> Column:
    """Full urls that a page names as its canonical address or redirects to."""
    tags = F.filter(F.regexp_extract_all(html, F.lit(_LINK_TAG), F.lit(0)), lambda t: t.rlike(_REDIRECTS))
    named = F.transform(tags, lambda tag: F.replace(F.regexp_extract(tag, _TARGET, 1), F.lit("&amp;"), F.lit("&")))
    named = F.filter(named, lambda target: target != "")
    return F.coalesce(F.transform(named, lambda target: absolute(target, url)), F.array().cast("array<string>"))


def judge_pages(pages: DataFrame, rules: tuple[tuple[str, str], ...] = RULES) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` for every row of ``pages`` (page_id, url, html).

    A page that a rule fits gets that rule's verdict. Any other page follows its aliases, which
    are all pages reachable over redirects and canonical links: allowed if a rule allows one of
    them, else blocked if a rule blocks one, else allowed. Only links that pages declare count; urls
    that merely look alike are pages of their own. ``aliases_judged`` tells
    whether an alias decided. Pages without a usable url have no aliases and are allowed.
    """
    host, path = host_and_path(F.col("url"))
    known = pages.select("page_id", host.alias("host"), path.alias("path"), page_key(F.col("url")).alias("key"), "url", "html")
    rule, verdict = fitting_rule(F.col("host"), F.col("path"), rules)
    known = stored(
        known.select(
            *("page_id", "host", "path", "key"),
            *(rule.alias("rule"), verdict.alias("ruled"), declared_targets(F.col("url"), F.col("html")).alias("targets")),
        ),
        "pages",
    )
    # A page may point anywhere, so what it points to is judged too, crawled or not.
    targets = stored(known.where(F.size("targets") > 0).select("key", F.explode("targets").alias("target")), "targets")
    host, path = host_and_path(F.col("target"))
    targets = targets.select("key", page_key(F.col("target")).alias("to"), fitting_rule(host, path, rules)[1].alias("ruled"))
    groups = connected_components(targets.select(F.col("key").alias("a"), F.col("to").alias("b")))
    says = known.select("key", "ruled").union(targets.select(F.col("to").alias("key"), "ruled")).where("key is not null")
    says = says.groupBy("key").agg(F.min("ruled").alias("ruled"))  # allow comes before block
    grouped = says.join(groups.withColumnRenamed("node", "key"), "key", "left")
    grouped = stored(grouped.select("key", "ruled", F.coalesce("component", "key").alias("component")), "aliases")
    decided = grouped.groupBy("component").agg(F.min("ruled").alias("alias")).where("alias is not null")
    by_key = grouped.join(decided, "component").select("key", "alias")
    return known.join(by_key, "key", "left").select(
        *("page_id", "host", "path", "rule"),
        F.coalesce("ruled", "alias", F.lit("allow")).alias("verdict"),
        (F.col("rule").isNull() & F.col("alias").isNotNull()).alias("aliases_judged"),
    )


def page_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whether each crawled page may enter the corpus, by url rules and the page's aliases."""
    return judge_pages(read_table(spark, sf_dir, "pages"))
