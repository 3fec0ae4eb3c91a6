"""Incremental jobs that update stored tables without a full rebuild.

The unit of change is a city-minute in silver and a city-day in gold. Each job derives these keys from its
input, never from a diff between tables, and recomputes them. Jobs are therefore idempotent, and a rerun
recovers from a failure between two table writes. Only changed data is written: in-order readings are
appended, and a late-arriving reading rewrites only its own partitions.
"""

from __future__ import annotations

from collections.abc import Callable, Collection
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger import schemas
from skyledger.operators import anomalies, bronze, changes, monitoring, rollups, silver
from skyledger.operators.joins import (
    KEYS_LIMIT_BYTES,
    fits_broadcast,
    approx_semi_join,
    semi_join,
    anti_join,
    union_all,
)
from skyledger.operators.minutes import build_minute_sets
from skyledger.plans.layers import GOLD_TABLES
from skyledger.session import side_by_side
from skyledger.sources.lake import Lake
from skyledger.sources.scratch import ScratchSpace, materialize
from skyledger.sources.tables import Dates, Scope, collect_distinct_dates


def merge_files(
    lake: Lake, landed: DataFrame, gold: Collection[str] = GOLD_TABLES
) -> Dates:
    """Merge new, late and corrected files into bronze, silver and the given gold tables; return the affected dates."""
    merge_bronze(lake, landed)
    return _apply_pending_changes(lake, gold)


def merge_readings(
    lake: Lake, bronze_rows: DataFrame, gold: Collection[str] = GOLD_TABLES
) -> Dates:
    """Like `merge_files`, but for already typed readings, one per ``source_file``."""
    with ScratchSpace(lake.spark) as scratch:
        _upsert_bronze(lake, scratch.pack(bronze_rows), scratch)
    return _apply_pending_changes(lake, gold)


def merge_bronze(lake: Lake, landed: DataFrame) -> None:
    """Upsert landed files into bronze by path.

    An unreadable file is quarantined and its existing bronze row is left unchanged. A file that has
    become readable is removed from quarantine.
    """
    with ScratchSpace(lake.spark) as scratch:
        parsed = scratch.pack(bronze.parse_files(landed))
        side_by_side(
            lake.spark,
            partial(_upsert_bronze, lake, bronze.select_valid_rows(parsed), scratch),
            partial(_upsert_quarantine, lake, parsed),
        )


def _upsert_quarantine(lake: Lake, parsed: DataFrame) -> None:
    rejected = bronze.rejected_files(parsed)
    lake.rejected_paths.announce(rejected)
    lake.rejected_files.replace_scope(lake.rejected_paths.scope_of(parsed), rejected)


def _upsert_bronze(lake: Lake, rows: DataFrame, scratch: ScratchSpace) -> None:
    """Upsert ``rows`` into bronze by path and record the affected city-minutes as pending.

    A rewritten file may move to another city or day, so every date that could contain its path is scanned.
    Its old and new city-minutes are recorded before the write, as the old ones cannot be recovered afterwards.
    Most paths are new; only the few already in bronze are matched against full bronze rows.
    """
    incoming_scope = lake.bronze_paths.scope_of(rows)
    existing_paths = scratch.store(
        approx_semi_join(incoming_scope.keys, lake.bronze.read(incoming_scope.dates))
    )
    files = incoming_scope.with_keys(
        existing_paths, fits_broadcast(existing_paths, KEYS_LIMIT_BYTES)
    )
    minutes = _build_minute_scope(
        rows.unionByName(lake.bronze.read_scope(files)), scratch
    )
    side_by_side(
        lake.spark,
        partial(lake.pending_days.append, minutes.keys),
        partial(lake.bronze_paths.announce, rows),
    )
    lake.bronze.replace_scope(minutes.with_keys(files.keys, files.is_small), rows)


def _build_minute_scope(readings: DataFrame, scratch: ScratchSpace) -> Scope:
    return Scope.of(scratch.store(build_minute_sets(readings)))


def _apply_pending_changes(lake: Lake, gold: Collection[str]) -> Dates:
    with ScratchSpace(lake.spark) as scratch:
        changed_dates = _recompute_minutes(
            lake, Scope.of(lake.pending_days.read()), gold, scratch
        )
    lake.pending_days.clear()
    return changed_dates


def append_files(lake: Lake, parsed: DataFrame) -> None:
    """Append parsed files, one per path, to bronze or quarantine, skipping paths already in bronze.

    A file that was read while partially written and has since become readable is removed from quarantine.
    """
    loaded_paths = lake.bronze.read(lake.bronze_paths.scope_of(parsed).dates).select(
        "source_file"
    )
    with ScratchSpace(lake.spark) as scratch:
        new = scratch.store(parsed.join(loaded_paths, "source_file", "left_anti"))
        # Write bronze last, because a replay skips paths that are already in bronze.
        valid = bronze.select_valid_rows(new)
        side_by_side(
            lake.spark,
            partial(_upsert_quarantine, lake, new),
            partial(lake.bronze_paths.announce, valid),
        )
        lake.bronze.append(valid)


def propagate_bronze_changes(
    lake: Lake, changed_rows: DataFrame, gold: Collection[str] = GOLD_TABLES
) -> Dates:
    """Recompute silver and gold from stored bronze for the city-minutes in ``changed_rows``; return their dates."""
    with ScratchSpace(lake.spark) as scratch:
        return _recompute_minutes(
            lake, _build_minute_scope(changed_rows, scratch), gold, scratch
        )


def _recompute_minutes(
    lake: Lake, minutes: Scope, gold: Collection[str], scratch: ScratchSpace
) -> Dates:
    if minutes.dates:
        days = _to_day_scope(minutes)
        gold_jobs = _build_gold_jobs(lake, days, gold, scratch)
        _replace_deduplicated(lake, minutes, lake.bronze.read_scope(minutes), scratch)
        _refresh_day_counts(lake, days, scratch)
        side_by_side(lake.spark, *gold_jobs)
    return minutes.dates


def add_readings(
    lake: Lake, bronze_rows: DataFrame, gold: Collection[str] = GOLD_TABLES
) -> Dates:
    """Add a micro-batch or a backfill of any age to silver and the given gold tables; return the affected dates.

    Silver and the dead letters together hold the current deduplicated record for each city-minute, and only
    that record can outrank a new reading, so bronze is neither read nor written. If the lake has a bronze
    table that lacks these readings, use `merge_readings`, or the next merge of their minutes will drop them.

    Most minutes have no existing record, so their deduplicated readings are simply appended. ``bronze_rows``
    is read several times, but never after the first stored file has been replaced.
    """
    with ScratchSpace(lake.spark) as scratch:
        minutes = _build_minute_scope(bronze_rows, scratch)
        if not minutes.dates:
            return minutes.dates
        days = _to_day_scope(minutes)
        gold_jobs = _build_gold_jobs(lake, days, gold, scratch)
        incoming = _select_bronze_columns(bronze_rows)
        stored_dfs = (
            lake.silver.read_scope(minutes),
            lake.dead_letters.read_scope(minutes),
        )
        existing = scratch.pack(
            union_all(map(_select_bronze_columns, stored_dfs)).hint("rebalance")
        )
        if existing.isEmpty():
            _append_deduplicated(lake, incoming, scratch)
        else:
            existing_minutes = _build_minute_scope(existing, scratch)
            _append_deduplicated(
                lake, anti_join(incoming, existing_minutes.join_keys), scratch
            )
            candidates = existing.union(semi_join(incoming, existing_minutes.join_keys))
            _replace_deduplicated(lake, existing_minutes, candidates, scratch)
        _refresh_day_counts(lake, days, scratch)
        side_by_side(lake.spark, *gold_jobs)
    return minutes.dates


def replay_dead_letters(
    lake: Lake, cities: DataFrame, gold: Collection[str] = GOLD_TABLES
) -> DataFrame:
    """Repair dead letters that lack only a city name from the catalogue, move them to silver, and return them.

    Bronze is updated with the names too; otherwise the next merge of those days would undo the repair.
    The rows are deleted from the dead letters last, so an interrupted replay picks them up again.
    """
    repaired = materialize(
        silver.repair_names(lake.dead_letters.read(), cities, lake.rules)
    )
    with ScratchSpace(lake.spark) as scratch:
        days = Scope.of_city_days(repaired, scratch)
        if not days.dates:
            return repaired
        files = days.with_keys(repaired.select("source_file"))
        if lake.bronze.exists():
            lake.bronze.replace_scope(files, repaired)
        if lake.day_totals.exists():
            lake.day_totals.clear()
        lake.silver.append_missing(repaired, "source_file")
        _refresh_day_counts(lake, days, scratch)
        side_by_side(lake.spark, *_build_gold_jobs(lake, days, gold, scratch))
        lake.dead_letters.remove_scope(files)
    return repaired


def track_outages(lake: Lake, bronze_rows: DataFrame) -> None:
    """Record the minutes in which each city reported, and recompute the gaps that may be affected."""
    with ScratchSpace(lake.spark) as scratch:
        days = Scope.of_city_days(
            bronze_rows.filter(F.isnotnull("event_timestamp")), scratch
        )
        if not days.dates:
            return
        merged = monitoring.reported_minutes(
            bronze_rows, lake.reported_minutes.read_scope(days)
        )
        lake.reported_minutes.replace_scope(days, scratch.store(merged))

        # A gap is assigned to the day on which it ends, so the next reporting day is also affected.
        previous_reports = scratch.store(
            monitoring.get_previous_reports(_read_surrounding_reports(lake, days))
        )
        next_days = semi_join(
            previous_reports,
            days.keys.withColumnRenamed("ingest_date", "previous_date"),
        )
        affected_days = Scope.of_city_days(union_all([days.keys, next_days]), scratch)
        gaps = monitoring.detect_outages(
            lake.reported_minutes.read_scope(affected_days), previous_reports
        )
        lake.gaps.replace_scope(affected_days, scratch.store(gaps))


def _read_surrounding_reports(lake: Lake, days: Scope) -> DataFrame:
    """Read each changed city's reporting days, starting from the last one before its first change.

    That is nearly always the previous day. Older partitions are scanned only for cities where it is not.
    """
    table = lake.reported_minutes
    columns = (*schemas.CITY_DAYS.names, "last_minute")
    start_date = days.keys.agg(F.date_sub(F.min("ingest_date"), 1)).scalar()
    partition_dates = [date for (date,) in table.partitions()]
    dates_df = lake.spark.range(1).select(
        F.explode(F.split(F.lit(" ".join(partition_dates)), " ")).alias("date")
    )
    recent_dates = collect_distinct_dates(
        dates_df.filter(F.col("date").cast("date") >= start_date), F.col("date")
    )
    first_changes = days.keys.groupBy("city_id").agg(
        F.min("ingest_date").alias("first_change")
    )
    recent_reports = (
        table.read(recent_dates).select(*columns).join(first_changes, "city_id")
    )
    lookback_cities = first_changes.join(
        recent_reports.filter("ingest_date < first_change"), "city_id", "left_anti"
    )
    older_dates = sorted(set(partition_dates) - set(recent_dates))
    if not older_dates or lookback_cities.isEmpty():
        return recent_reports
    older_by_city = (
        table.read(older_dates)
        .join(lookback_cities, "city_id", "left_semi")
        .groupBy("city_id")
    )
    return union_all(
        [
            recent_reports,
            older_by_city.agg(*(F.max(name).alias(name) for name in columns[1:])),
        ]
    )


def add_counted_readings(lake: Lake, history: DataFrame, batch_id: int) -> None:
    """Add a micro-batch of readings with ``landed_at`` via `add_readings`, and append a row of batch metrics.

    Empty batches and batches that already have a metrics row are skipped.
    """
    last_batch = lake.batch_metrics.read().orderBy(F.desc("batch_number")).first()
    new_rows, landed_through = history.agg(
        F.count("*"), F.max(F.unix_micros("landed_at"))
    ).first()
    if not new_rows or (last_batch and last_batch.stream_batch_id == batch_id):
        return
    valid, invalid = _refresh_validity_counts(
        lake, add_readings(lake, bronze.as_bronze(history), gold=[])
    )
    total = new_rows + (last_batch.bronze_rows if last_batch else 0)
    batch_number = last_batch.batch_number + 1 if last_batch else 1
    metrics = (
        batch_number,
        landed_through,
        new_rows,
        total,
        total - valid - invalid,
        valid,
        invalid,
        batch_id,
    )
    row = lake.spark.range(1).select(
        *(F.lit(metric).cast("long") for metric in metrics)
    )
    row = row.toDF(*schemas.BATCH_METRICS.names).withColumn(
        "landed_through", F.timestamp_micros("landed_through")
    )
    lake.batch_metrics.append(row)


def _refresh_validity_counts(lake: Lake, changed_dates: Dates) -> tuple[int, int]:
    """Recount valid and invalid readings for ``changed_dates``, and return the totals across all dates.

    Every date is counted if no totals are stored: on the first run, after a replay or after an interrupted rewrite.
    """
    dates = None if lake.day_totals.read().isEmpty() else changed_dates
    valid = lake.silver_days.read(dates).select(
        "ingest_date", F.col("reading_count").alias("valid_count")
    )
    invalid = lake.dead_letters.read(dates).select(
        "ingest_date", F.lit(1).alias("invalid_count")
    )
    sum_exprs = [
        F.coalesce(F.sum(name), F.lit(0)).alias(name)
        for name in ("valid_count", "invalid_count")
    ]
    daily_counts = union_all([valid, invalid]).groupBy("ingest_date").agg(*sum_exprs)
    lake.day_totals.replace_scope(
        Scope(daily_counts.select("ingest_date")), daily_counts
    )
    return tuple(lake.day_totals.read().agg(*sum_exprs).first())


def _select_bronze_columns(rows: DataFrame) -> DataFrame:
    return rows.selectExpr(*schemas.BRONZE.names)


def _to_day_scope(minutes: Scope) -> Scope:
    return minutes.with_keys(
        minutes.keys.select(schemas.CITY_DAYS.names), minutes.is_small
    )


def _append_deduplicated(
    lake: Lake, readings: DataFrame, scratch: ScratchSpace
) -> None:
    """Deduplicate, validate and append ``readings``, whose minutes must not be in silver or the dead letters yet."""
    validated = silver.deduplicate_and_validate(readings, lake.rules, scratch)
    side_by_side(
        lake.spark,
        partial(lake.silver.append, silver.filter_valid_rows(validated)),
        partial(lake.dead_letters.append, silver.dead_letters(validated)),
    )


def _replace_deduplicated(
    lake: Lake, minutes: Scope, readings: DataFrame, scratch: ScratchSpace
) -> None:
    """Deduplicate and validate ``readings``, then overwrite ``minutes`` in silver and the dead letters."""
    validated = scratch.pack(silver.deduplicate_and_validate(readings, lake.rules))
    side_by_side(
        lake.spark,
        partial(
            lake.silver.replace_scope, minutes, silver.filter_valid_rows(validated)
        ),
        partial(
            lake.dead_letters.replace_scope, minutes, silver.dead_letters(validated)
        ),
    )


def _refresh_day_counts(lake: Lake, days: Scope, scratch: ScratchSpace) -> None:
    lake.silver_days.replace_scope(
        days, scratch.store(silver.count_by_city_day(lake.silver.read_scope(days)))
    )


def _build_gold_jobs(
    lake: Lake, days: Scope, gold: Collection[str], scratch: ScratchSpace
) -> list[Callable[[], object]]:
    """Return the gold refresh jobs to run once silver is up to date for ``days``.

    Alerts depend on anomalies, so an existing alerts table is refreshed whenever the anomalies are.
    """
    jobs = {
        "hourly": lambda: _refresh_hourly(lake, days, scratch),
        "anomalies": lambda: _rescore(lake, days, scratch),
        "alerts": lambda: _refresh_alerts(lake, _rescore(lake, days, scratch), scratch),
        "snapshot": lambda: _upsert_snapshot(lake, days, scratch),
    }
    if unknown := set(gold) - jobs.keys():
        raise ValueError(f"Not gold tables: {sorted(unknown)}")
    selected = set(gold)
    if "alerts" in selected or ("anomalies" in selected and lake.alerts.exists()):
        selected = (selected - {"anomalies"}) | {"alerts"}
    return [jobs[name] for name in selected]


def _refresh_hourly(lake: Lake, days: Scope, scratch: ScratchSpace) -> None:
    """Refresh the hourly aggregates for ``days``, materializing them so each update pass does not recompute them."""
    lake.hourly.replace_scope(
        days,
        scratch.pack(rollups.aggregate_hourly_weather(lake.silver.read_scope(days))),
    )


def _rescore(lake: Lake, days: Scope, scratch: ScratchSpace) -> Scope:
    """Rescore every city-day whose window frames overlap ``days``, and return those city-days.

    Only city-days with existing scores are materialized for comparison. The rest are appended directly.
    """
    day_counts = lake.silver_days.read()
    window_days = scratch.store(
        changes.days_to_rescore(day_counts, days.keys, lake.rules.baseline_rows)
    )
    window_counts = semi_join(day_counts, window_days.drop("is_stale"))
    stale_days = Scope.of(window_days.filter("is_stale").drop("is_stale"))
    scored_days = Scope.of_city_days(lake.anomalies.read_scope(stale_days), scratch)
    new_days = stale_days
    if scored_days.dates:
        lake.anomalies.replace_scope(
            scored_days,
            scratch.pack(_score_days(lake, scored_days, window_counts, scratch)),
        )
        new_days = Scope.of_city_days(
            anti_join(stale_days.keys, scored_days.join_keys), scratch
        )
    if new_days.dates:
        lake.anomalies.append(
            _score_days(lake, new_days, window_counts, scratch), by_city=True
        )
    return stale_days


def _score_days(
    lake: Lake, days: Scope, day_counts: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Return the scored readings for ``days``. For baseline-only days, just keys and temperatures are shuffled."""
    baseline_days = Scope.of(
        scratch.store(
            changes.baseline_days(day_counts, days.keys, lake.rules.baseline_rows)
        )
    )
    baseline = lake.silver.read_scope(baseline_days).select(
        "city_id", "event_timestamp", "temperature_celsius"
    )
    readings = union_all(
        [lake.silver.read_scope(days).withColumn("is_wanted", F.lit(True)), baseline]
    )
    return (
        anomalies.score(readings, lake.rules, lake.anomalies.city_bucket)
        .filter("is_wanted")
        .drop("is_wanted")
    )


def _refresh_alerts(lake: Lake, rescored_days: Scope, scratch: ScratchSpace) -> None:
    """Refresh alerts for each rescored day and the day after it.

    An alert depends on the preceding hour, which may fall on the previous day.
    """

    def shift_days(*offsets: int) -> Scope:
        exploded = rescored_days.keys.withColumn(
            "offset", F.explode(F.lit(list(offsets)))
        )
        return Scope.of(
            exploded.select(
                "city_id", F.date_add("ingest_date", "offset").alias("ingest_date")
            )
        )

    affected_days = shift_days(0, 1)
    alerts = anomalies.alerts(lake.anomalies.read_scope(shift_days(-1, 0, 1)))
    lake.alerts.replace_scope(
        affected_days, scratch.store(lake.alerts.in_scope(alerts, affected_days))
    )


def _upsert_snapshot(lake: Lake, days: Scope, scratch: ScratchSpace) -> None:
    """Upsert each changed city's latest reading from its last day in silver, which may now be an earlier day.

    Cities missing from the snapshot are included too, which repairs it after an interrupted rewrite.
    """
    changed_cities = days.keys.select("city_id")
    unchanged_cities = (
        lake.snapshot.read()
        .select("city_id")
        .join(changed_cities, "city_id", "left_anti")
    )
    by_city = union_all([lake.silver_days.read(), changed_cities]).groupBy("city_id")
    last_days = by_city.agg(F.max("ingest_date").alias("ingest_date")).join(
        unchanged_cities, "city_id", "left_anti"
    )
    refresh_scope = Scope.of(scratch.store(last_days))
    latest = rollups.get_latest_per_city(lake.silver.read_scope(refresh_scope))
    lake.snapshot.replace_scope(Scope(refresh_scope.keys.select("city_id")), latest)
