"""Filter web captures against blocklists and allowlists as of each capture's fetch date.

The list entries table has the columns ``list_name``, ``pattern``, ``action``, ``listed_on`` and ``expires_on``.

- ``example.com`` matches that host and its subdomains; ``example.com/forum`` matches that path and its subpaths
  on that host; ``example.com/view?id=7`` matches that exact URL. Matching ignores the scheme, credentials, port,
  fragment, a leading ``www.``, redundant slashes and the case of the host.
- ``block`` and ``allow`` are valid from ``listed_on`` (inclusive) until ``expires_on`` or the list's next entry
  for the pattern (exclusive). ``remove`` only closes the previous entry's interval.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_remove,
    coalesce,
    col,
    concat,
    concat_ws,
    date_from_unix_date,
    element_at,
    expr,
    floor,
    lead,
    least,
    lit,
    lower,
    nullif,
    regexp_count,
    regexp_extract,
    regexp_replace,
    split,
    struct,
    trim,
    unix_date,
    unix_seconds,
    when,
)
from pyspark.sql.types import TimestampType

from countyweave.llm.bloom import bloom_filter_join
from countyweave.llm.records import nest_row, unnest_row
from countyweave.storage.scratch import materialize, tidies_up

# In ascending precedence, to break ties between entries with the same list, pattern and day.
ACTIONS = ("remove", "allow", "block")
# Capture groups: host, path and query.
URL_PATTERN = r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#]*@)?(\[[^\]/]*\]|[^\s/?#:]*)(?::[0-9]*)?([^?#]*)([^#]*)"
# Sentinel epoch days for open-ended intervals.
MIN_DAY = -(2**31)
MAX_DAY = 2**31 - 1


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Build non-overlapping validity intervals, each with its ``action``, per list and pattern.

    ``first_day`` is inclusive and ``end_day`` is exclusive, both in epoch days. Entries are first deduplicated
    to one per day, which bounds a pattern's row count however often the lists repeat it.
    A null ``listed_on`` means no lower bound. Entries with no host or an unknown action are ignored.
    """
    parsed = _with_url_parts(
        entries.select("list_name", "pattern", "action", "listed_on", "expires_on"),
        "pattern",
    )
    normalised = parsed.select(
        "list_name",
        concat(concat_ws("/", "host", "steps"), "query").alias("pattern"),
        array_position(lit(list(ACTIONS)), lower("action")).cast("int").alias("rank"),
        coalesce(_epoch_day(entries, "listed_on"), lit(MIN_DAY)).alias("first_day"),
        coalesce(_epoch_day(entries, "expires_on"), lit(MAX_DAY)).alias("expiry"),
    ).filter("host <> '' AND rank > 0")
    daily_entries = normalised.groupBy("list_name", "pattern", "first_day").agg(
        expr("max(struct(rank, expiry)) AS entry")
    )
    next_first_day = lead("first_day").over(
        Window.partitionBy("list_name", "pattern").orderBy("first_day")
    )
    intervals = daily_entries.select(
        "list_name",
        "pattern",
        element_at(lit(list(ACTIONS)), col("entry.rank")).alias("action"),
        "first_day",
        least(next_first_day, "entry.expiry").alias("end_day"),
    )
    return intervals.filter("action <> 'remove' AND first_day < end_day")


@tidies_up
def judge_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Add a ``blocked`` flag and the deciding ``rule`` to each capture, based on its ``url`` and ``fetched_at``.

    Each URL is exploded into its few candidate patterns, which are equi-joined to the lists; an as-of lookup then
    selects the interval containing the UTC fetch date. The longest pattern takes precedence, with ties broken by
    preferring ``block`` and then the greatest list name. Only captures that may match a list are shuffled, and
    hot hosts are salted. ``rule`` contains ``list_name``, ``pattern``, ``action`` and ``listed_on``.

    Unmatched captures, including those with a null or malformed URL, are not blocked and have a null rule.
    Captures with no fetch time are evaluated against entries with no end date. Duplicate rows get the same result.
    Empty ``entries`` blocks nothing, and empty ``captures`` returns no rows.
    """
    timeline = expr("collect_list(struct(first_day, end_day, action)) AS timeline")
    timelines = materialize(
        build_validity_intervals(entries).groupBy("pattern", "list_name").agg(timeline),
        "timelines",
    )
    max_depth = (
        timelines.agg(F.max(regexp_count("pattern", lit("[./]")))).first()[0] or 0
    )

    fetch_day = coalesce(_epoch_day(captures, "fetched_at"), lit(MAX_DAY - 1))
    keyed_captures = nest_row(captures, "url", fetch_day.alias("day"))
    candidates = _with_url_parts(keyed_captures.select("url", "day"), "url").select(
        "url", "day", _explode_url_patterns(max_depth).alias("pattern")
    )
    active_interval = expr(
        "inline(filter(timeline, span -> span.first_day <= day AND day < span.end_day))"
    )
    active_rules = bloom_filter_join(
        candidates, timelines, ["pattern"], "inner", hot_keys=True
    ).select("*", active_interval)
    best_match = expr(
        "max(struct(length(pattern) AS reach, action, list_name, pattern, first_day)) AS entry"
    )
    decisions = materialize(
        active_rules.groupBy("url", "day").agg(best_match), "verdicts"
    )

    entry = col("entry")
    listed_on = date_from_unix_date(nullif(entry.first_day, lit(MIN_DAY)))
    rule = struct(
        "entry.list_name", "entry.pattern", "entry.action", listed_on.alias("listed_on")
    )
    joined = bloom_filter_join(
        keyed_captures, decisions, ["url", "day"], "left", hot_keys=True
    )
    return unnest_row(
        joined,
        blocked=entry.action.eqNullSafe("block"),
        rule=when(entry.isNotNull(), rule),
    )


def drop_blocked(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Drop the captures that :func:`judge_captures` blocks, preserving the input schema."""
    return unnest_row(
        judge_captures(nest_row(captures, "url", "fetched_at"), entries).filter(
            "NOT blocked"
        )
    )


def _with_url_parts(df: DataFrame, url_col: str) -> DataFrame:
    """Parse a URL column, adding ``host``, ``steps`` (the path segments) and ``query``."""
    host, path, query = (
        regexp_extract(trim(url_col), URL_PATTERN, group) for group in (1, 2, 3)
    )
    return df.withColumns(
        {
            "host": regexp_replace(lower(host), r"^www\.(?=.+\.)|^\*?\.|\.$", ""),
            "steps": array_remove(split(path, "/"), ""),
            "query": regexp_replace(query, r"^\?$", ""),
        }
    )


def _explode_url_patterns(max_depth: int) -> Column:
    """Explode a URL into its candidate patterns. ``max_depth`` is the most dots and slashes in any list entry."""
    domain_suffixes = f"transform(sequence(1, {max_depth + 1}), labels -> substring_index(host, '.', -labels))"
    path_prefixes = f"transform(slice(steps, 1, {max_depth}), (step, place) -> concat_ws('/', host, slice(steps, 1, place + 1)))"
    full_url = "array(concat(concat_ws('/', host, steps), query))"
    return expr(
        f"explode(array_distinct(concat({domain_suffixes}, {path_prefixes}, {full_url})))"
    )


def _epoch_day(df: DataFrame, date_col: str) -> Column:
    """Convert a date or timestamp to epoch days in UTC, regardless of session time zone. Invalid values become null."""
    if isinstance(df.schema[date_col].dataType, TimestampType):
        return floor(unix_seconds(date_col) / 86400).cast("int")
    return unix_date(col(date_col).try_cast("date"))
