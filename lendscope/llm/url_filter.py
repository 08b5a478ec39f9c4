"""Allow and block rules for URLs, matched by hashed host-suffix and path-prefix expressions.

Each URL is expanded into the few expressions that could match a rule. These are equi-joined to the
rules on a SHA-256 prefix, and each match is verified against the full digest. The work per URL
therefore does not grow with the number of rules.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    left,
    length,
    lit,
    regexp_extract,
    replace,
    sha2,
    struct,
    substring,
    translate,
    unhex,
)

from lendscope.plans.sizing import is_broadcastable_count
from lendscope.plans.skew import salted_join

RULES_SCHEMA = "host string, path string, verdict string"
VERDICTS = ("allow", "block")

_HOST_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def classify_urls(
    pages: DataFrame, rules: DataFrame, default: str = "allow", prefix_bytes: int = 4
) -> DataFrame:
    """Return ``host``, ``path``, ``rule`` and ``verdict`` for each (``page_id``, ``url``) row.

    ``rules`` follows ``RULES_SCHEMA``. A rule matches URLs on its host or any subdomain whose path
    starts with the rule's path. The longest rule takes precedence; ties go to a block rule, then
    to the longer host. If no rule matches, ``rule`` is null and the verdict is ``default``.

    The host is everything between the first ``://`` and the path, with A-Z lower-cased. A null
    URL, or one without ``://``, has an empty host and path and matches no rule. URLs of any length,
    null ids and duplicate rows are classified normally. A null rule path is treated as empty; rules
    with no host, an unknown verdict or a non-empty path that does not start with ``/`` never match.
    Other columns are ignored, and either DataFrame may be empty.
    """
    if default not in VERDICTS:
        raise ValueError(f"default must be one of {VERDICTS}")
    rules = _clean_rules(rules)
    # Safe to collect: both sets hold small integers, and the longest rule bounds their size.
    rule_count, label_counts, path_lengths = rules.agg(
        count("*"),
        collect_set(_count_host_labels(col("host"))),
        collect_set(length("path")),
    ).first()
    rule_index = _build_rule_index(rules, prefix_bytes)

    url = coalesce(col("url").cast("string"), lit(""))
    host, path = (regexp_extract(url, _HOST_PATH_PATTERN, group) for group in (1, 2))
    page = struct("page_id", _ascii_lower(host).alias("host"), path.alias("path"))
    parsed = pages.select(page.alias("page"))
    probes = _with_hash_prefix(
        _expand_url_expressions(parsed, sorted(label_counts), sorted(path_lengths)),
        prefix_bytes,
    )
    if is_broadcastable_count(rule_count):
        prefix_matches = probes.join(broadcast(rule_index), "prefix")
    else:
        prefix_matches = salted_join(probes, rule_index, ["prefix"], spread_by="page")
    best_matches = (
        prefix_matches.where(col("digest") == col("rule_digest"))
        .groupBy("page")
        .agg(F.max("claim").alias("claim"))
    )
    verdict = coalesce("claim.verdict", lit(default)).alias("verdict")
    return parsed.join(best_matches, "page", "left").select(
        "page.*", "claim.rule", verdict
    )


def _clean_rules(rules: DataFrame) -> DataFrame:
    path = coalesce("path", lit(""))
    return rules.where(
        (col("host") != "")
        & ~col("host").contains("/")
        & ((path == "") | path.startswith("/"))
        & col("verdict").isin(*VERDICTS)
    ).select(_ascii_lower(col("host")).alias("host"), path.alias("path"), "verdict")


def _build_rule_index(rules: DataFrame, prefix_bytes: int) -> DataFrame:
    """Return one row per rule expression, with a ``claim`` struct that sorts by precedence."""
    expression = concat("host", "path")
    precedence = struct(
        length(expression).alias("length"),
        "verdict",
        length("host").alias("host_length"),
        expression.alias("rule"),
    )
    deduplicated = rules.groupBy(expression.alias("expression")).agg(
        F.max(precedence).alias("claim")
    )
    return _with_hash_prefix(deduplicated, prefix_bytes).withColumnRenamed(
        "digest", "rule_digest"
    )


def _expand_url_expressions(
    parsed: DataFrame, label_counts: list[int], path_lengths: list[int]
) -> DataFrame:
    """Generate every host-suffix and path-prefix combination at the lengths used by the rules."""
    host = col("page.host")
    path = col("page.path")

    def explode_sizes_up_to(sizes: list[int], limit: Column) -> Column:
        return explode(
            F.filter(lit(sizes).cast("array<int>"), lambda size: size <= limit)
        )

    suffix = call_function("substring_index", host, lit("."), -col("labels"))
    return (
        parsed.withColumn(
            "labels", explode_sizes_up_to(label_counts, _count_host_labels(host))
        )
        .withColumn("characters", explode_sizes_up_to(path_lengths, length(path)))
        .select("page", concat(suffix, left(path, "characters")).alias("expression"))
    )


def _with_hash_prefix(df: DataFrame, prefix_bytes: int) -> DataFrame:
    df = df.withColumn("digest", unhex(sha2("expression", 256))).drop("expression")
    return df.withColumn("prefix", substring("digest", 1, prefix_bytes))


def _count_host_labels(host: Column) -> Column:
    return length(host) - length(replace(host, lit("."))) + 1


def _ascii_lower(text: Column) -> Column:
    return translate(text, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())
