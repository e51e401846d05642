"""Filter captures against the blocklists and allowlists in effect at fetch time.

List history is stored as a changelog, which ``build_validity_intervals`` converts to validity intervals for each
pattern. A pattern is a domain with an optional path: ``example.com/forum`` matches that host and its subdomains,
and that path and its subpaths. Each URL has only a few candidate patterns, so captures are matched with an
equi-join instead of being tested against every pattern.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnspark.llm.columns import PassthroughColumns, bind_once
from churnspark.operators.lookups import join_lookup
from churnspark.workspace import materialize

BLOCK, ALLOW, REMOVE = "block", "allow", "remove"

# An optional scheme and user, then the host, an optional port, and the path up to any query or fragment.
_URL_PATTERN = (
    r"^(?:[A-Za-z][A-Za-z0-9+.-]*+:(?=//))?(?://)?(?:[^/?#]*@)?"
    r"(\[[^\]/]*+\]|[^/?#:\s]*+)(?::\d*+)?"
    r"(/[^?#]*+)?(?:[?#]|\z)"
)
_MICROS_PER_DAY = 86_400_000_000
_CAPTURE_COLUMNS = ("page_id", "url", "fetched_at")


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Convert changelog entries to ``list_name``, ``pattern``, ``action``, ``valid_from`` and ``valid_until``.

    Each entry has a ``list_name``, ``pattern``, ``action`` (block, allow or remove) and ``effective_at``. It is
    valid from ``effective_at`` (inclusive) until the next entry for the same list and pattern (exclusive). A null
    ``valid_until`` marks an open-ended interval. A remove only closes the previous interval.

    For equal timestamps, precedence is remove, then allow, then block, and duplicates count once. Entries missing
    a host, a known action or a timestamp are ignored. A null ``list_name`` is treated as its own list.
    """
    actions = F.lit([BLOCK, ALLOW, REMOVE])
    pattern = _format_pattern(
        _host_labels(F.col("pattern")), _path_segments(F.col("pattern"))
    )
    changes = materialize(
        entries.select(
            "list_name",
            F.regexp_replace(pattern, r"^\*\.", "").alias("pattern"),
            F.col("effective_at").cast("timestamp").alias("valid_from"),
            F.array_position(actions, F.lower("action")).cast("int").alias("strength"),
        )
        .filter("valid_from IS NOT NULL AND strength > 0 AND pattern RLIKE '^[^/]'")
        .groupBy("list_name", "pattern", "valid_from")
        .agg(F.element_at(actions, F.max("strength")).alias("action"))
        .withColumn("day", _epoch_day(F.col("valid_from")))
    )
    # Partition each pattern's history by day so that no single task has to sort all changes for a hot pattern.
    next_day_change = F.lead("first_change").over(
        Window.partitionBy("list_name", "pattern").orderBy("day")
    )
    day_boundaries = (
        changes.groupBy("list_name", "pattern", "day")
        .agg(F.min("valid_from").alias("first_change"))
        .select(
            F.struct("list_name", "pattern", "day").alias("history_day"),
            next_day_change.alias("on_a_later_day"),
        )
    )
    same_day_change = F.lead("valid_from").over(
        Window.partitionBy("history_day").orderBy("valid_from")
    )
    return (
        changes.withColumn("history_day", F.struct("list_name", "pattern", "day"))
        .join(day_boundaries, "history_day")
        .withColumn("valid_until", F.coalesce(same_day_change, "on_a_later_day"))
        .select("list_name", "pattern", "action", "valid_from", "valid_until")
        .filter(F.col("action") != REMOVE)
    )


def evaluate_captures(captures: DataFrame, intervals: DataFrame) -> DataFrame:
    """Evaluate each capture (``page_id``, ``url``, ``fetched_at``) against the entries valid at its fetch time.

    Returns those three columns, ``n_active`` (the number of matching entries), ``blocked``, and the ``list_name``,
    ``pattern``, ``action`` and ``valid_from`` of the highest-precedence entry. Precedence is by most host labels,
    most path segments, allow over block, latest ``valid_from``, and finally greatest list name.

    Hosts match case-insensitively and path segments exactly; scheme, port and query are ignored. A capture with an
    invalid URL or a null timestamp matches nothing and is not blocked. Captures are deduplicated on the three
    columns. Empty lists block nothing, empty input returns no rows, and extra columns in either table are ignored.
    """
    rules = materialize(
        intervals.select("list_name", "pattern", "action", "valid_from", "valid_until")
    )
    specificity = {
        "n_labels": F.size(_host_labels(F.col("pattern"))),
        "n_segments": F.size(_path_segments(F.col("pattern"))),
    }
    max_labels, max_segments = rules.agg(
        *[F.coalesce(F.max(size), F.lit(0)) for size in specificity.values()]
    ).first()

    # explode_outer keeps a capture with no candidate patterns as a single row with a null pattern.
    candidates = captures.select(
        "page_id", "url", F.col("fetched_at").cast("timestamp")
    ).select(
        "*",
        _epoch_day(F.col("fetched_at")).alias("day"),
        F.explode_outer(
            _candidate_patterns(F.col("url"), max_labels, max_segments)
        ).alias("pattern"),
    )
    # Join the intervals to the distinct (pattern, day) keys first, so that a hot host does not inflate the join.
    entry = F.struct(
        *[size.alias(name) for name, size in specificity.items()],
        (F.col("action") == ALLOW).alias("allows"),
        *("valid_from", "list_name", "pattern", "action", "valid_until"),
    )
    overlaps_day = F.col("day").between(
        _epoch_day(F.col("valid_from")),
        F.coalesce(_epoch_day(F.col("valid_until")), "day"),
    )
    entries_by_day = materialize(
        candidates.select("pattern", "day")
        .distinct()
        .join(rules.withColumn("entry", entry), "pattern")
        .filter(overlaps_day)
        .groupBy("pattern", "day")
        .agg(F.collect_list("entry").alias("entries"))
    )

    def is_valid_at_fetch(rule: Column) -> Column:
        fetched_at = F.col("fetched_at")
        return (rule["valid_from"] <= fetched_at) & (
            rule["valid_until"].isNull() | (fetched_at < rule["valid_until"])
        )

    return (
        join_lookup(candidates, entries_by_day, ["pattern", "day"], spread_by="page_id")
        .withColumn("active", F.filter("entries", is_valid_at_fetch))
        .groupBy(*_CAPTURE_COLUMNS)
        .agg(F.flatten(F.collect_set("active")).alias("active"))
        .withColumn("deciding", F.array_max("active"))
        .select(
            *_CAPTURE_COLUMNS,
            F.size("active").cast("long").alias("n_active"),
            F.col("deciding.action").eqNullSafe(BLOCK).alias("blocked"),
            *[
                f"deciding.{name}"
                for name in ("list_name", "pattern", "action", "valid_from")
            ],
        )
    )


def drop_blocked(captures: DataFrame, intervals: DataFrame) -> DataFrame:
    """Drop the rows blocked by ``evaluate_captures``, preserving duplicates and all input columns."""

    def build_join_key(page_id: Column, url: Column, fetched_at: Column) -> Column:
        parts = page_id, url, fetched_at.cast("timestamp")
        return F.struct(
            *[part.alias(name) for part, name in zip(parts, _CAPTURE_COLUMNS)]
        ).alias("capture")

    blocked = (
        evaluate_captures(captures, intervals)
        .filter("blocked")
        .select(build_join_key(*map(F.col, _CAPTURE_COLUMNS)))
    )
    passthrough = PassthroughColumns(captures)
    keyed = passthrough.rows.select(
        "*", build_join_key(*[passthrough[name] for name in _CAPTURE_COLUMNS])
    )
    return passthrough.restore(keyed.join(blocked, "capture", "left_anti"), [])


def _epoch_day(timestamp: Column) -> Column:
    return F.call_function("div", F.unix_micros(timestamp), F.lit(_MICROS_PER_DAY))


def _url_part(url: Column, group: int) -> Column:
    return F.regexp_extract(F.trim(url, F.lit(" \t\r\n")), _URL_PATTERN, group)


def _host_labels(url: Column) -> Column:
    return F.array_remove(F.split(F.lower(_url_part(url, 1)), r"\."), "")


def _path_segments(url: Column) -> Column:
    return F.array_remove(F.split(_url_part(url, 2), "/"), "")


def _format_pattern(labels: Column, segments: Column) -> Column:
    return F.concat_ws("/", F.concat_ws(".", labels), segments)


def _candidate_patterns(url: Column, max_labels: int, max_segments: int) -> Column:
    """Return every combination of the URL's host suffixes and path prefixes, up to the given maximum depths."""

    def build_patterns(parts: Column) -> Column:
        labels, segments = parts[0], parts[1]
        label_counts = F.slice(
            F.sequence(F.lit(0), F.least(F.size(labels), F.lit(max_labels))),
            2,
            max_labels,
        )
        segment_counts = F.sequence(
            F.lit(0), F.least(F.size(segments), F.lit(max_segments))
        )

        def build_domain_patterns(n_labels: Column) -> Column:
            domain = F.slice(labels, -n_labels, n_labels)
            return F.transform(
                segment_counts,
                lambda n_segments: _format_pattern(
                    domain, F.slice(segments, 1, n_segments)
                ),
            )

        return F.flatten(F.transform(label_counts, build_domain_patterns))

    return F.when(
        url.isNotNull(),
        bind_once(F.array(_host_labels(url), _path_segments(url)), build_patterns),
    )
