"""Judge page addresses by pattern rules without trying every rule on every address.

Each rule is stored under the rarest literal token that an address must hold
to match it.  The tokens of an address fetch the rules stored under them, and
only those run their regular expression.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelrank.llm.frames import free_name

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class UrlRule:
    """A verdict for the addresses that match ``pattern``.

    With ``host`` set, the rule is for that host and its subdomains and
    ``pattern`` is the beginning of the path.  Otherwise ``pattern`` may stand
    anywhere in the address, and ``*`` stands for any characters.
    """

    verdict: str
    pattern: str
    host: str | None = None

    @property
    def name(self) -> str:
        return (self.host or "") + self.pattern

    @property
    def regex(self) -> str:
        if self.host is not None:
            return rf"^(?:[^/?#]*\.)?{re.escape(self.host)}{re.escape(self.pattern)}"
        return "(?s)" + ".*".join(map(re.escape, self.pattern.split("*")))

    @property
    def tokens(self) -> list[str]:
        """Literal runs that the pattern bounds on both sides, so they are whole tokens of any match."""
        text = (("." + self.host) if self.host is not None else "") + self.pattern
        return [t.translate(str.maketrans(UPPER, LOWER))
                for t in re.findall(r"(?<=[^a-zA-Z0-9*])[a-zA-Z0-9]+(?=[^a-zA-Z0-9*])", text)]


HOST_RULES = [
    UrlRule("allow", "/", "org"),
    UrlRule("block", "/es/", "example.org"),
    UrlRule("block", "/en/1", "example.org"),
    UrlRule("allow", "/fr/", "com"),
    UrlRule("block", "/de/", "com"),
]

# Addresses that hold forms, shops and machine output instead of prose.
PATTERN_RULES = [UrlRule("block", p) for p in (
    "/login/", "/signin/", "/cart/", "/checkout/", "/wp-admin/", "/cgi-bin/", "/calendar/*/day/",
    "?sessionid=", "&sessionid=", "/tag/*/page/", "/search?q=", "/feed/rss/")]


def url_parts(url: str | Column) -> tuple[Column, Column, Column]:
    """Lower-case host, path, and all that follows the host; empty without ``://``."""
    url = F.col(url) if isinstance(url, str) else url
    after = F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + 3, F.length(url)))
    after = F.coalesce(after, F.lit(""))
    host = F.translate(F.regexp_extract(after, r"^[^/?#]*", 0), UPPER, LOWER)
    rest = F.substring(after, F.length(host) + 1, F.length(after))
    return host, F.regexp_extract(rest, r"^[^?#]*", 0), rest


def url_tokens(address: str | Column) -> Column:
    """Distinct runs of letters and digits, and the empty token that every address has."""
    runs = F.split(F.translate(address, UPPER, LOWER), "[^a-z0-9]+")
    return F.array_distinct(F.concat(F.array(F.lit("")), runs))


def judge_urls(pages: DataFrame, rules: list[UrlRule] | None = None, column: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``pattern`` to every row.

    The longest matching host rule decides and is named in ``rule``.  Without
    one, ``rule`` is null and the address is blocked if any other pattern
    matches, which ``pattern`` then names, and allowed if none does.  A null
    or malformed address has empty parts and is allowed.  Rows are kept as
    they are, repeated ones too; new columns get an underscore where their
    name is taken.
    """
    rules = HOST_RULES + PATTERN_RULES if rules is None else rules
    spark = pages.sparkSession
    host, path, rest = url_parts(column)
    address = F.concat(host, rest)

    # Addresses are judged once each, however many pages share one.
    tokens = (pages.select(address.alias("_address")).distinct()
              .select("_address", F.explode(url_tokens("_address")).alias("_token")))
    listed = spark.createDataFrame(
        [(i, r.name, r.verdict, r.regex, r.host is not None, r.tokens or [""]) for i, r in enumerate(rules)],
        "_id int, _name string, _verdict string, _regex string, _by_host boolean, _tokens array<string>")
    literals = listed.select("_id", F.explode("_tokens").alias("_token"))
    common = (tokens.join(literals.select("_token").distinct(), "_token", "left_semi")
              .groupBy("_token").agg(F.count(F.lit(1)).alias("_n")))
    rarest = Window.partitionBy("_id").orderBy(F.coalesce("_n", F.lit(0)), "_token")
    index = (literals.join(common, "_token", "left")
             .withColumn("_rank", F.row_number().over(rarest)).where("_rank = 1")
             .join(listed.drop("_tokens"), "_id").drop("_rank", "_n"))

    best = F.struct(F.col("_by_host"), F.length("_name"), F.col("_verdict") == "block", "_name", "_verdict")
    found = (tokens.join(index, "_token").where("_address rlike _regex")
             .groupBy("_address").agg(F.max(best).alias("_best")))
    new = {name: free_name(pages, name) for name in ("host", "path", "rule", "verdict", "pattern")}
    by_host = F.col("_best._by_host")
    return (pages.withColumns({"_host_": host, "_path_": path, "_key_": address})
            .join(found, F.col("_key_") == F.col("_address"), "left")
            .select(*[F.col(f"`{c}`") for c in pages.columns], F.col("_host_").alias(new["host"]),
                    F.col("_path_").alias(new["path"]), F.when(by_host, F.col("_best._name")).alias(new["rule"]),
                    F.coalesce("_best._verdict", F.lit("allow")).alias(new["verdict"]),
                    F.when(~by_host, F.col("_best._name")).alias(new["pattern"])))
