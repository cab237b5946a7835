"""URL filter: rules decide where they fit, link-graph evidence decides elsewhere.

A rule names a host and the start of a path, and fits the host and its subdomains; the longest fitting
rule wins. The other pages are judged by their host. Trust spreads from hosts with allowed pages along
links, as personalised PageRank; distrust spreads from hosts with blocked pages against the direction
of links, since a host that links to bad ones is suspect. A host is blocked if it has more distrust than
trust, and more than ``LEAST_DISTRUST`` of what it would have if every page were blocked; so a few
blocked pages don't condemn the rest of a large host. Links are absolute URLs in the pages; a host and
the host one label above it also count as linked both ways, so evidence reaches the other hosts of a
site. Names under which anyone can register, such as ``co.uk``, are no sites and link nothing.

Defined results: a null URL or one without ``://`` has an empty host and path, no rule fits it and it is
allowed; pages without HTML have no links; repeated rows are judged alike; very long pages are searched whole.
"""

from __future__ import annotations

from collections.abc import Sequence
from importlib.resources import files

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import checkpoint_root
from tessera.sources.tables import load_table

RULES = (("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"))
DAMPING = 0.85
TOLERANCE = 1e-4
LEAST_DISTRUST = 0.3
_BROADCAST_HOSTS = 100_000
_ROWS_PER_PARTITION = 200_000
_LINK = r"""(?i)(?:href|src)\s*+=\s*+["']?[a-z][a-z0-9+.-]*+://([^/?#"'\s>]+)"""
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; empty where there is none."""
    start = F.instr(url, "://")
    rest = F.when(start > 0, F.substring(url, start + 3, F.length(url)))
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), _UPPER, _LOWER)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.coalesce(host, F.lit("")), F.coalesce(path, F.lit(""))


def fitting_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``, or null."""
    fits = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule, verdict in sorted(rules, key=lambda r: len(r[0])):
        site, _, start = rule.partition("/")
        same = (host == site) | host.endswith(f".{site}")
        found = F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))
        fits = F.when(same & path.startswith(f"/{start}"), found).otherwise(fits)
    return fits


def public_suffixes() -> set[str]:
    """The rules of the Public Suffix List, in Unicode and as written in URLs: names, ``*.`` before a name for
    all names one label below it, and ``!`` before exceptions to those."""
    lines = files("tessera.llm").joinpath("public_suffix_list.dat").read_text("utf-8").splitlines()
    rules = {line.split()[0] for line in lines if line.strip() and not line.startswith("//")}
    return rules | {rule.encode("idna").decode() for rule in rules}


def site_links(hosts: DataFrame) -> DataFrame:
    """Links from each ``host`` to the host one label above it, where that belongs to the same site."""
    above = F.regexp_extract("host", r"^[^.]+\.(.+\..+)$", 1)
    links = hosts.select(F.col("host").alias("src"), above.alias("dst"), F.lit(1).cast("bigint").alias("n"))
    name = F.regexp_extract("dst", r"^(.*?)\.?(?::[0-9]*)?$", 1)
    rules = public_suffixes()
    wild, exceptions = [r[2:] for r in rules if r.startswith("*.")], [r[1:] for r in rules if r.startswith("!")]
    open_below = F.regexp_extract(name, r"\.(.*)$", 1).isin(wild) & ~name.isin(exceptions)
    # The parts of an IPv4 address are no names.
    links = links.withColumn("suffix", name).where((F.col("dst") != "") & ~open_below & ~name.rlike(r"(^|\.)[0-9]+$"))
    suffixes = hosts.sparkSession.createDataFrame(pa.table({"suffix": sorted(rules)}))
    return links.join(F.broadcast(suffixes), "suffix", "left_anti").select("src", "dst", "n")


def host_links(pages: DataFrame, html_col: str) -> DataFrame:
    """Links between different hosts with their number of pages ``n``."""
    found = F.explode(F.array_distinct(F.regexp_extract_all(html_col, F.lit(_LINK), F.lit(1))))
    links = pages.select(F.col("host").alias("src"), found.alias("dst"))
    links = links.groupBy("src", F.translate("dst", _UPPER, _LOWER).alias("dst")).agg(F.count(F.lit(1)).alias("n")).checkpoint()
    hosts = pages.select("host").union(links.select("dst")).distinct()
    sites = site_links(hosts)
    both = links.union(sites).union(sites.select("dst", "src", "n"))
    return both.where("src <> dst AND src <> ''").groupBy("src", "dst").agg(F.sum("n").alias("n"))


def _fitted(df: DataFrame) -> DataFrame:
    """A written table in as few partitions as its rows need. Hosts are few beside pages, and a round over
    them would otherwise write files for every partition of the pages."""
    return df.coalesce(-(-df.count() // _ROWS_PER_PARTITION) or 1)


def spread(links: DataFrame, seeds: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """Personalised PageRank of ``seeds`` (``kind``, ``host``, ``seed``): ``kind``, ``host`` and ``rank``.

    Kind ``trust`` follows the links, kinds ``distrust`` and ``most`` go against them.
    Rounds end when no rank grows by more than ``tolerance`` of itself, so every host that links lead to is reached.
    """
    ways = links.select(F.lit("trust").alias("kind"), "src", "dst", "n")
    for kind in ("distrust", "most"):
        ways = ways.union(links.select(F.lit(kind), F.col("dst"), F.col("src"), "n"))
    leaving = ways.groupBy("kind", "src").agg(F.sum("n").alias("all"))
    ways = ways.join(leaving, ["kind", "src"]).select("kind", "src", "dst", (F.col("n") / F.col("all")).alias("share")).checkpoint()
    ways, seeds = _fitted(ways), _fitted(seeds.checkpoint())
    # Ranks start at what each host has of its own and only grow from there.
    base = seeds.select("kind", "host", ((1 - DAMPING) * F.col("seed")).alias("rank"), F.lit(0.0).alias("before"))
    # Ranks reach every host that links lead to, so the ways bound their number.
    ranks, settled, parts = base, False, ways.rdd.getNumPartitions() + base.rdd.getNumPartitions()
    while not settled:
        moved = ways.join(ranks.withColumnRenamed("host", "src"), ["kind", "src"])
        moved = moved.select("kind", F.col("dst").alias("host"), (DAMPING * F.col("share") * F.col("rank")).alias("rank"), F.lit(0.0))
        last = ranks.select("kind", "host", F.lit(0.0), "rank")
        ranks = base.union(moved).union(last).groupBy("kind", "host").agg(F.sum("rank").alias("rank"), F.sum("before").alias("before"))
        ranks = ranks.coalesce(parts).checkpoint()
        settled = ranks.where(F.col("rank") > (1 + tolerance) * F.col("before")).isEmpty()
    return ranks.drop("before")


def judge(pages: DataFrame, rules: Sequence[tuple[str, str]] = RULES, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` (allow or block) of every page, with the
    ``trust`` and ``distrust`` of its host."""
    checkpoint_root(pages.sparkSession)
    host, path = host_and_path(F.col(url_col))
    rows = pages.select(F.col(id_col).alias("page_id"), host.alias("host"), path.alias("path"), F.col(html_col).alias("html"))
    rows = rows.withColumn("fits", fitting_rule(F.col("host"), F.col("path"), rules))
    count = F.count(F.lit(1)).alias("n")
    kind = F.when(F.col("fits.verdict") == "allow", "trust").otherwise("distrust")
    seeds = rows.where("fits IS NOT NULL").groupBy(kind.alias("kind"), "host").agg(count).checkpoint()
    totals = seeds.groupBy("kind").agg(F.sum("n").alias("all"))
    # The distrust that hosts would have if every page counted as a blocked one does now.
    most = rows.groupBy(F.lit("most").alias("kind"), "host").agg(count)
    totals = totals.union(totals.where("kind = 'distrust'").select(F.lit("most"), "all"))
    seeds = seeds.union(most).join(F.broadcast(totals), "kind").select("kind", "host", (F.col("n") / F.col("all")).alias("seed"))
    ranks = spread(host_links(rows, "html"), seeds).groupBy("host").agg(
        *[F.coalesce(F.sum(F.when(F.col("kind") == k, F.col("rank"))), F.lit(0.0)).alias(k) for k in ("trust", "distrust", "most")]
    ).where("trust > 0 OR distrust > 0").checkpoint()
    ranks = F.broadcast(ranks) if ranks.count() <= _BROADCAST_HOSTS else ranks
    # A little above the level, so that the order of summing doesn't decide there.
    enough = F.col("distrust") > LEAST_DISTRUST * (1 + 1e-9) * F.col("most")
    evidence = F.when((F.col("distrust") > F.col("trust")) & enough, "block").otherwise("allow")
    return rows.drop("html").join(ranks, "host", "left").select(
        "page_id", "host", "path", F.col("fits.rule").alias("rule"), F.coalesce("fits.verdict", evidence).alias("verdict"),
        *[F.coalesce(k, F.lit(0.0)).alias(k) for k in ("trust", "distrust")],
    )


def verdicts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict on every page under the standing rules."""
    return judge(load_table(spark, tables_dir, "pages"))
