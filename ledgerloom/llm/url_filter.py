"""URL allowlists and blocklists, implemented as a sort-merge range join with the DataFrame API.

With its labels reversed (``com.example.``), a host is a prefix of all its subdomains, and the keys
that share a prefix form one interval in sort order. These intervals are either nested or disjoint,
so those containing a given key form a stack. Rules and URLs are sorted together and matched with a
sweep line.

A rule constrains both host and path, so there are two sweeps: the first matches each host to the
domains that have rules, and the second matches the path to those domains' rules. Neither side needs
to be small, and a skewed host or URL is spread across many tasks.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.operators.joins import lookup
from ledgerloom.operators.ordering import with_range_slices

ALLOW, BLOCK = "allow", "block"

_HOST_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_MAX_KEY_SUFFIX = b"\xff"  # This byte never occurs in valid UTF-8


def classify_urls(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW, id_column: str = "page_id"
) -> DataFrame:
    """Return each page's id with the ``host``, ``path``, ``rule`` and ``verdict`` for its URL.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with ASCII letters
    lowercased. The path follows it, up to ``?`` or ``#``. Both are empty if the URL is null or has
    no ``://``.

    ``rules`` has ``host``, ``path`` and ``verdict``. A rule matches its host and all subdomains if
    its path is a prefix of the URL's path. The longest match wins, with ties broken by the longer
    host and then in favour of ``block``. ``rule`` is that rule's host and path concatenated. If no
    rule matches, ``rule`` is null and the verdict is ``default``. Rules without a host or verdict
    are ignored, and a null rule path is treated as empty.

    Duplicate rows and null ids are preserved, and other columns are ignored. URLs are never
    truncated. Empty ``pages`` produces an empty result.
    """
    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    parsed_pages = pages.select(
        F.col(id_column).alias("id"),
        _ascii_lower(F.regexp_extract(url, _HOST_PATH_PATTERN, 1)).alias("host"),
        F.regexp_extract(url, _HOST_PATH_PATTERN, 2).alias("path"),
    )
    host = _ascii_lower(F.col("host"))
    path = F.coalesce("path", F.lit(""))
    ranked_rules = rules.filter((host != "") & F.col("verdict").isNotNull()).select(
        _reversed_host_key(host).alias("domain"),
        F.concat(_reversed_host_key(host), F.lit("/"), path).alias("prefix"),
        F.struct(
            F.length(host) + F.length(path),
            F.length(host),
            F.col("verdict") == BLOCK,
            "verdict",
            F.concat(host, path).alias("rule"),
        ).alias("value"),
    )
    domains = ranked_rules.select(
        F.col("domain").alias("prefix"), F.col("domain").alias("value")
    )

    distinct_urls = parsed_pages.select("host", "path").distinct()
    domain_matches = match_prefixes(
        distinct_urls, _reversed_host_key(F.col("host")), domains
    )
    domain_matches = domain_matches.withColumnRenamed("value", "domain")
    rule_matches = match_prefixes(
        domain_matches, F.concat("domain", F.lit("/"), "path"), ranked_rules
    )
    best_matches = rule_matches.groupBy("host", "path").agg(
        F.max("value").alias("winner")
    )
    return lookup(parsed_pages, best_matches, ["host", "path"]).select(
        F.col("id").alias(id_column),
        "host",
        "path",
        "winner.rule",
        F.coalesce("winner.verdict", F.lit(default)).alias("verdict"),
    )


def match_prefixes(points: DataFrame, key: Column, prefixes: DataFrame) -> DataFrame:
    """Join each row of ``points`` to the ``value`` of every ``prefix`` its ``key`` starts with.

    Duplicate prefixes are reduced to their maximum value.

    In sort order, each point takes the stack of the nearest preceding prefix and drops the
    intervals that have since ended. The rows are range-partitioned into evenly sized slices, each
    starting from the stack carried over from earlier slices. That state is one row per slice, so it
    is safe to broadcast.
    """
    probes = points.select(key.alias("key"), F.struct(*points.columns).alias("point"))
    events = _build_prefix_stacks(prefixes).unionByName(
        probes, allowMissingColumns=True
    )
    sort_keys = [
        "key",
        "point",
    ]  # Prefixes have a null point, so they sort first within a key
    sliced = with_range_slices(events, sort_keys)

    last_stack = F.max(F.when(F.col("stack").isNotNull(), F.struct("key", "stack")))[
        "stack"
    ]
    preceding_slices = Window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    carried_stacks = (
        sliced.groupBy("_slice")
        .agg(last_stack.alias("stack"))
        .select(
            "_slice",
            F.last("stack", ignorenulls=True).over(preceding_slices).alias("carried"),
        )
    )
    running_window = (
        Window.partitionBy("_slice")
        .orderBy(*sort_keys)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    open_intervals = F.filter(
        F.coalesce("stack", "carried"),
        lambda entry: F.col("key").cast("binary") < entry["end"],
    )
    return (
        sliced.withColumn(
            "stack", F.last("stack", ignorenulls=True).over(running_window)
        )
        .filter(F.col("point").isNotNull())
        .join(F.broadcast(carried_stacks), "_slice")
        .select("point.*", F.explode(open_intervals["value"]).alias("value"))
    )


def _build_prefix_stacks(prefixes: DataFrame) -> DataFrame:
    """Return each prefix as ``key``, with the ``stack`` of intervals that contain it.

    The stack includes the prefix's own interval, and its size is bounded by the prefix length.
    """
    intervals = prefixes.groupBy("prefix").agg(F.max("value").alias("value"))
    lengths = F.sequence(F.lit(0), F.length("prefix"))
    candidate_prefixes = intervals.select(
        F.col("prefix").alias("key"),
        F.explode(F.transform(lengths, lambda n: F.left("prefix", n))).alias("prefix"),
    )
    end = F.concat(F.col("prefix").cast("binary"), F.lit(_MAX_KEY_SUFFIX))
    return (
        lookup(candidate_prefixes, intervals, ["prefix"], "inner")
        .groupBy("key")
        .agg(F.collect_list(F.struct(end.alias("end"), "value")).alias("stack"))
    )


def _reversed_host_key(host: Column) -> Column:
    """Convert ``www.example.com`` to ``com.example.www.``.

    The trailing dot prevents ``com.example.`` from matching ``com.examples.``.
    """
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())
