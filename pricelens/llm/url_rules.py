"""Judging URLs by a list of host and path rules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _prefixes(parts: Column, longest: int, last: bool) -> Column:
    """Leading (or, for `last`, trailing) runs of a list, of every length up to `longest`."""
    sizes = F.sequence(F.lit(1), F.greatest(F.lit(1), F.least(F.size(parts), F.lit(longest))))
    return F.transform(sizes, lambda n: F.slice(parts, F.size(parts) - n + 1 if last else F.lit(1), n))


def judge_urls(pages: DataFrame, rules: DataFrame, url_col: str = "url", default: str = "allow") -> DataFrame:
    """Add `host`, `path`, `rule` and `verdict` to each page.

    `rules` has `host`, `path` and `verdict`.  A rule fits its host and all
    subdomains where the page's path starts with the rule's path; the longest
    fitting rule wins, among equals the one with the longer host, then the
    verdict that comes last in the alphabet (`block` over `allow`).  Without
    a fitting rule, `rule` is null and the verdict is `default`.

    Each URL is expanded into its host suffixes times its path folders.  The
    expressions meet the rules on the first four bytes of their SHA-256; the
    whole digest and the rest of the rule's path are then compared.  No rule
    has more labels or folders than the longest one, so longer expressions
    are not made.

    A null URL, or one without `://`, has an empty host and path.  Every input
    row gives one row, repeated ones too.  Columns of `pages` named like a
    result column are replaced.
    """
    longest = rules.agg(F.max(F.size(F.split("host", r"\."))), F.max(F.size(F.split("path", "/")))).first()
    labels, folders = (longest[0] or 1, longest[1] or 1)
    known = rules.select(
        F.col("host").alias("rule_host"), F.col("path").alias("rule_path"), F.col("verdict").alias("rule_verdict"),
        F.sha2(F.concat("host", F.regexp_extract("path", "(?s)^(.*/)?", 0)), 256).alias("rule_digest"),
    ).withColumn("short", F.substring("rule_digest", 1, 8))

    url = F.col(url_col)
    rest = F.when(F.locate("://", url) > 0, F.expr(f"substring(`{url_col}`, locate('://', `{url_col}`) + 3)")).otherwise("")
    kept = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict") or c == url_col]
    rows = pages.select(
        *kept, F.coalesce(rest, F.lit("")).alias("_rest"), F.monotonically_increasing_id().alias("_row")
    ).select(
        *kept, "_row",
        F.translate(F.regexp_extract("_rest", "^[^/?#]*", 0), UPPER, LOWER).alias("host"),
        F.regexp_extract("_rest", "^[^/?#]*([^?#]*)", 1).alias("path"),
    )
    suffixes = F.transform(_prefixes(F.split("host", r"\."), labels, last=True), lambda x: F.array_join(x, "."))
    steps = F.slice(F.split("path", "/"), F.lit(1), F.greatest(F.size(F.split("path", "/")) - 1, F.lit(0)))
    starts = F.concat(
        F.array(F.lit("")),
        F.when(F.size(steps) > 0, F.transform(_prefixes(steps, folders, last=False), lambda x: F.concat(F.array_join(x, "/"), F.lit("/"))))
        .otherwise(F.array().cast("array<string>")),
    )
    expressions = F.flatten(F.transform(suffixes, lambda host: F.transform(starts, lambda path: F.concat(host, path))))
    digests = rows.select("_row", "path", "host", *[c for c in kept if c not in ("host", "path")], F.explode(expressions).alias("_text")).withColumn(
        "_digest", F.sha2("_text", 256)
    )
    fits = (F.substring("_digest", 1, 8) == known.short) & (F.col("_digest") == known.rule_digest) & F.startswith(digests.path, known.rule_path)
    rule = F.when(
        known.rule_host.isNotNull(),
        F.struct(
            (F.length("rule_host") + F.length("rule_path")).alias("size"), F.length("rule_host").alias("host_size"),
            F.col("rule_verdict").alias("verdict"), F.concat("rule_host", "rule_path").alias("rule"),
        ),
    )
    others = [c for c in kept if c not in ("host", "path")]
    best = digests.join(known, fits, "left").groupBy("_row").agg(
        *[F.first(c).alias(c) for c in (*others, "host", "path")], F.max(rule).alias("_best")
    )
    return best.select(
        *others, "host", "path", F.col("_best.rule").alias("rule"), F.coalesce("_best.verdict", F.lit(default)).alias("verdict")
    )
