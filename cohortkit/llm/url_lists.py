"""Point-in-time matching of URL captures against blocklists and allowlists, as of fetch time.

Each list is a history of timestamped entries. An entry specifies a host, which also matches its
subdomains, and optionally a path, which also matches its subpaths. An entry with a query matches
only that exact path, and only if the URL has all of the entry's parameters. Scheme, userinfo, port
and fragment are ignored. The rest is normalized before comparison, so an equivalent form of a URL
cannot bypass an entry.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.llm.frames import store
from cohortkit.llm.url_forms import normalize_url
from cohortkit.operators.reshape import make_struct, stack_structs
from cohortkit.operators.skew import salted_join

# In ascending order of precedence, which breaks ties between entries with the same timestamp.
ACTIONS = ("remove", "allow", "block")
ENTRY_KEY = ["list_name", "entry"]
CAPTURE_KEY = ["page_id", "url", "fetched_at"]


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Convert ``list_name, entry, action, listed_at`` and optional ``expires_at`` to intervals.

    An entry is valid from ``valid_from`` (inclusive) to ``valid_to`` (exclusive, null if
    open-ended). It ends when it expires or when the same list next updates that entry. Rows without
    a host, timestamp or known action are ignored, duplicates are dropped, and a null ``list_name``
    is treated as a separate list.
    """
    expiry = F.col("expires_at") if "expires_at" in entries.columns else F.lit(None)
    action = F.lower(F.trim("action"))
    ranked_action = make_struct(
        strength=F.array_position(F.lit(list(ACTIONS)), action),
        is_open=expiry.isNull(),
        expires_at=expiry.cast("timestamp"),
        action=action,
    )
    base_columns = [
        "list_name",
        F.col("listed_at").cast("timestamp").alias("valid_from"),
    ]
    valid_entries = entries.filter(F.isnotnull("listed_at") & action.isin(*ACTIONS))
    query = F.nullif(F.concat_ws("&", "parameters"), F.lit(""))
    changes = (
        stack_structs(
            valid_entries,
            [*base_columns, ranked_action.alias("statement")],
            [normalize_url(F.col("entry"))],
        )
        .filter(F.size("labels") > 0)
        .withColumn("entry", _format_entry(F.col("labels"), F.col("segments"), query))
        .groupBy(*ENTRY_KEY, "valid_from")
        .agg(F.max("statement").alias("statement"))
    )
    valid_to = F.least("next_change", "statement.expires_at")
    return (
        _with_next_change(changes)
        .select(
            *ENTRY_KEY, "statement.action", "valid_from", valid_to.alias("valid_to")
        )
        .filter("action != 'remove' AND (valid_to IS NULL OR valid_to > valid_from)")
    )


def apply_blocklists(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Return ``blocked`` and the matching entry for each distinct ``page_id, url, fetched_at``.

    Among the entries active at fetch time, the most specific takes precedence: longest host, then
    longest path, then most parameters. Ties prefer ``block``, then the list whose name sorts last.
    ``list_name``, ``entry``, ``action``, ``valid_from`` and ``valid_to`` are null if no entry
    matches, for example when a capture has no timestamp or host. Long URLs are not truncated.
    Nothing is blocked if ``entries`` is empty, and the result is empty if ``captures`` is.
    """
    intervals = store(build_validity_intervals(entries))
    host = F.substring_index(F.substring_index("entry", "?", 1), "/", 1)
    depths = F.size(F.split(host, r"\.")), F.size(F.split("entry", "/")) - 1
    max_depths = intervals.agg(*map(F.max, depths)).first()
    fetched_at = F.col("fetched_at").cast("timestamp")
    probes = _explode_lookup_keys(
        captures.select("page_id", "url", fetched_at), *(n or 0 for n in max_depths)
    )

    # Add month to the join key so each capture only joins the few intervals overlapping its month.
    month = F.col("month")
    probe_counts = store(
        probes.groupBy("key", "month").agg(F.count("*").alias("n_probes"))
    )
    overlaps_month = (_truncate_to_month("valid_from") <= month) & (
        F.coalesce(_truncate_to_month("valid_to"), month) >= month
    )
    # The join key includes only an entry's first parameter; the rest are checked after the join.
    required_params = F.regexp_extract_all("entry", F.lit("[?&]([^&]*)"), 1)
    keyed_intervals = intervals.withColumns(
        {"key": F.substring_index("entry", "&", 1), "required": required_params}
    )
    active_intervals = store(
        probe_counts.join(keyed_intervals, "key").filter(overlaps_month)
    )
    joined = salted_join(probes, active_intervals, ["key", "month"], "left", "n_probes")

    is_match = F.expr(
        "valid_from <= fetched_at AND (valid_to IS NULL OR fetched_at < valid_to)"
    )
    is_match &= F.size(F.array_except("required", "parameters")) == 0
    entry_columns = ["action", "list_name", "entry", "valid_from", "valid_to"]
    ranked_entry = F.struct(
        "n_labels", "n_segments", F.size("required"), *entry_columns
    )
    best_match = F.max(F.when(is_match, ranked_entry)).alias("deciding")
    blocked = F.col("deciding.action").eqNullSafe("block").alias("blocked")
    decisions = joined.groupBy(CAPTURE_KEY).agg(best_match)
    return decisions.select(
        *CAPTURE_KEY, blocked, *(f"deciding.{name}" for name in entry_columns)
    )


def _format_entry(labels: Column, segments: Column, query: Column) -> Column:
    return F.concat_ws("?", F.concat_ws("/", F.concat_ws(".", labels), segments), query)


def _truncate_to_month(timestamp_col: str) -> Column:
    return F.date_trunc("month", timestamp_col)


def _with_next_change(changes: DataFrame) -> DataFrame:
    """Add ``next_change``, the timestamp of the following change to the same entry.

    To limit skew, no window partition holds more than one month of an entry's changes.
    """
    changes = store(changes.withColumn("month", _truncate_to_month("valid_from")))
    months = changes.groupBy(*ENTRY_KEY, "month").agg(
        F.min("valid_from").alias("first")
    )
    next_month_first = F.lead("first").over(
        Window.partitionBy(ENTRY_KEY).orderBy("month")
    )
    # End each month with a sentinel row holding the timestamp of the first change after it.
    sentinels = months.select(*ENTRY_KEY, "month", next_month_first.alias("valid_from"))
    month_window = Window.partitionBy(*ENTRY_KEY, "month").orderBy("valid_from")
    return (
        changes.unionByName(sentinels, allowMissingColumns=True)
        .filter(F.isnotnull("valid_from"))
        .withColumn("next_change", F.lead("valid_from").over(month_window))
        .filter(F.isnotnull("statement"))
    )


def _explode_lookup_keys(
    captures: DataFrame, max_labels: int, max_segments: int
) -> DataFrame:
    """Explode each capture into one row per join ``key`` it could match, and at least one row."""
    n_labels = F.sequence(
        F.lit(1), F.greatest(F.least(F.size("labels"), F.lit(max_labels)), F.lit(1))
    )
    n_segments = F.sequence(F.lit(0), F.least(F.size("segments"), F.lit(max_segments)))
    host_suffix = F.slice("labels", -F.col("n_labels"), F.col("n_labels"))
    key = _format_entry(
        host_suffix, F.slice("segments", 1, F.col("n_segments")), F.col("parameter")
    )
    null_param = F.array(F.lit(None).cast("string"))
    full_path_params = F.when(
        F.col("n_segments") == F.size("segments"), F.concat(null_param, "parameters")
    )
    return (
        stack_structs(
            captures, CAPTURE_KEY, [normalize_url(F.coalesce("url", F.lit("")))]
        )
        .withColumn("n_labels", F.explode(n_labels))
        .withColumn("n_segments", F.explode(n_segments))
        .withColumn("parameter", F.explode(full_path_params.otherwise(null_param)))
        .withColumns({"key": key, "month": _truncate_to_month("fetched_at")})
        .drop("labels", "segments", "parameter")
    )
