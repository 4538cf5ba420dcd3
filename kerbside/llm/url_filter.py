"""URL filtering by allow and block rules, using a sort-merge range join that scales to rule lists of any size.

A key is a host with its labels reversed, followed by a path: `com.example#/en/`. All keys prefixed by a rule's key
form one interval, and the intervals of any two rules are nested or disjoint. A URL has one probe key for its host
and one for each parent domain. Probe keys and interval boundaries are sorted together, and a sweep line tracks the
stack of open rules, whose top is the longest matching rule.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bool_or,
    coalesce,
    col,
    concat,
    desc,
    explode,
    inline,
    last,
    length,
    lit,
    regexp_extract,
    reverse,
    sequence,
    size,
    spark_partition_id,
    split,
    struct,
    transform,
    when,
)

from kerbside.llm.tables import ascii_lower, unique_column_name
from kerbside.operators.joins import lookup
from kerbside.workspace import materialize

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"

# This byte never occurs in UTF-8, so appending it to a key gives an upper bound for all keys with that prefix.
_UPPER_BOUND_SENTINEL = b"\xff"

_PUSH, _PROBE, _POP = 1, 0, -1


def create_rules_df(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a rules DataFrame from a small collection of (verdict, host, path) tuples."""
    rules_array = array(*[struct(*map(lit, rule)) for rule in rules])
    return spark.range(1).select(
        inline(
            rules_array.cast(
                "array<struct<verdict: string, host: string, path: string>>"
            )
        )
    )


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, *, default: str = ALLOW
) -> DataFrame:
    """Add the `host` and `path` of each row's `url`, the best matching `rule`, and its `verdict`.

    `rules` has the columns `verdict`, `host` and `path`. A rule matches its host and all subdomains if its path is
    a prefix of the URL's path. Precedence goes to the longest rule, then the longer host, then block over allow.
    If no rule matches, `rule` is null and the verdict is `default`.

    A URL that is null or lacks `://` has an empty host and path. A rule without a path matches every path; a rule
    without a host, or with a verdict other than allow or block, is ignored. All rows are preserved, including
    duplicates, and existing columns with any of the four output names are replaced.
    """
    host, path = (
        regexp_extract(coalesce("url", lit("")), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    parsed = pages.drop("host", "path", "rule", "verdict").withColumns(
        {"host": ascii_lower(host), "path": path}
    )
    rules = _deduplicate_rules(rules)
    max_depth = rules.agg(F.max(size(_reversed_labels()))).first()[0] or 0
    probes = _domain_probe_keys(parsed.select("host", "path").distinct(), max_depth)
    matches = _sweep_line_match(
        _range_partition_events(
            _rule_boundary_events(rules).unionByName(probes, allowMissingColumns=True)
        )
    )

    join_key = unique_column_name(pages, "place")
    best_rules = matches.groupBy("host", "path").agg(F.max("rule").alias("best"))
    best_rules = best_rules.select(
        struct("host", "path").alias(join_key),
        col("best.name").alias("rule"),
        "best.verdict",
    )
    joined = lookup(
        parsed.withColumn(join_key, struct("host", "path")),
        best_rules,
        join_key,
        "left",
    )
    return joined.withColumn("verdict", coalesce("verdict", lit(default))).drop(
        join_key
    )


def _deduplicate_rules(rules: DataFrame) -> DataFrame:
    """Return one row per `host` and `path`, with a `rule` struct that sorts by ascending precedence."""
    name = concat("host", "path")
    precedence = length(name).alias("length"), length("host").alias("host_length")
    return (
        rules.where((col("host") != "") & col("verdict").isin(ALLOW, BLOCK))
        .groupBy(
            ascii_lower(col("host")).alias("host"),
            coalesce("path", lit("")).alias("path"),
        )
        .agg(
            when(bool_or(col("verdict") == BLOCK), BLOCK)
            .otherwise(ALLOW)
            .alias("verdict")
        )
        .select(
            "host",
            "path",
            struct(*precedence, name.alias("name"), "verdict").alias("rule"),
        )
    )


def _reversed_labels() -> Column:
    return reverse(split("host", r"\."))


def _key(labels: Column) -> Column:
    return concat(array_join(labels, "."), lit("#"), "path").cast("binary")


def _rule_boundary_events(rules: DataFrame) -> DataFrame:
    start = _key(_reversed_labels())
    boundaries = (start, _PUSH), (concat(start, lit(_UPPER_BOUND_SENTINEL)), _POP)
    events = [
        struct(key.alias("key"), lit(step).alias("step")) for key, step in boundaries
    ]
    return rules.select("*", inline(array(*events)))


def _domain_probe_keys(urls: DataFrame, max_depth: int) -> DataFrame:
    """Generate a probe key for each domain suffix of the host, up to `max_depth` labels (the most in any rule)."""
    labels = col("labels")
    keys = transform(labels, lambda _, index: _key(F.slice(labels, 1, index + 1)))
    with_labels = urls.withColumn("labels", F.slice(_reversed_labels(), 1, max_depth))
    return with_labels.select(
        "host", "path", explode(keys).alias("key"), lit(_PROBE).alias("step")
    )


def _range_partition_events(events: DataFrame) -> DataFrame:
    """Range-partition the events, and repeat each rule's push event in every later partition its interval overlaps.

    Partitioning uses the full key, so a skewed host is spread over as many partitions as it needs.
    """
    partitioned = events.repartitionByRange("key", desc("step"), "host").withColumn(
        "range", spark_partition_id()
    )
    partitioned = materialize(partitioned, "url-keys")
    spanning_rules = (
        partitioned.where(col("step") != _PROBE)
        .groupBy("rule")
        .agg(
            F.min("key").alias("key"),
            F.min("range").alias("first"),
            F.max("range").alias("last"),
        )
        .where("first < last")
        .select(
            "rule", "key", explode(sequence(col("first") + 1, "last")).alias("range")
        )
    )
    return partitioned.unionByName(
        spanning_rules.withColumn("step", lit(_PUSH)), allowMissingColumns=True
    )


def _sweep_line_match(events: DataFrame) -> DataFrame:
    """Return the probes that fall inside an interval, each with the `rule` on top of the stack.

    The stack's height is the running sum of pushes and pops, and its top is the rule last pushed at that height.
    """
    running_window = Window.orderBy("key", desc("step")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    pushed_rule = when(col("step") == _PUSH, col("rule"))
    return (
        events.withColumn(
            "height", F.sum("step").over(running_window.partitionBy("range"))
        )
        .withColumn(
            "rule",
            last(pushed_rule, ignorenulls=True).over(
                running_window.partitionBy("range", "height")
            ),
        )
        .where((col("step") == _PROBE) & (col("height") > 0))
    )
