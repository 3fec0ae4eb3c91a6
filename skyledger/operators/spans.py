"""Window operations on each city's time series that avoid processing a whole series in one task.

Each series is split into spans of one calendar month, and windows are partitioned by city and span.
Silver has at most one row per city and minute, so a span holds at most 44,640 rows regardless of skew.
Earlier rows that a window needs are copied into its span as overlap rows, with ``_span`` set to the
target span and ``_borrowed`` set to true.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from skyledger.functions.times import MICROS_PER_SECOND, micros_between, utc_month
from skyledger.session import repartition_for_parallelism


def span_window(order_by: Column | str, *extra_keys: str) -> WindowSpec:
    """Return a window partitioned by city, span and ``extra_keys``. It includes overlap rows."""
    return Window.partitionBy("city_id", "_span", *extra_keys).orderBy(order_by)


def drop_overlap_rows(df: DataFrame) -> DataFrame:
    """Drop the overlap rows and helper columns once the windows are computed."""
    return df.filter("NOT _borrowed").drop("_span", "_borrowed")


def with_preceding_seconds(df: DataFrame, time_column: str, seconds: int) -> DataFrame:
    """Split each series into spans, adding the rows from the ``seconds`` before each span as overlap."""
    own_span = utc_month(time_column)
    last_span = utc_month(F.timestamp_seconds(F.unix_seconds(time_column) + seconds))
    max_offset = F.when(own_span == last_span, 0).otherwise(
        F.months_between(last_span, own_span).cast("int")
    )
    exploded_df = df.withColumn("_ahead", F.explode(F.sequence(F.lit(0), max_offset)))
    spans_df = exploded_df.withColumns(
        {"_span": F.add_months(own_span, "_ahead"), "_borrowed": F.col("_ahead") > 0}
    )
    return spans_df.drop("_ahead")


def with_preceding_rows(
    df: DataFrame, time_column: str, num_rows: int, *overlap_columns: str
) -> DataFrame:
    """Split each series into spans, adding the ``num_rows`` rows before each span as overlap, regardless of age.

    Overlap rows contain only the city, the timestamp and ``overlap_columns``, so the full rows are shuffled
    once and never joined. The mapping from source to target spans is computed on one row per span.
    """
    spans_df = df.withColumn("_span", utc_month(time_column))
    projected_df = repartition_for_parallelism(
        spans_df.select("city_id", "_span", time_column, *overlap_columns),
        "city_id",
        "_span",
    )
    ranked_df = projected_df.withColumn(
        "from_end", F.row_number().over(span_window(F.desc(time_column)))
    )
    tails_df = ranked_df.filter(F.col("from_end") <= num_rows)

    city_window = Window.partitionBy("city_id").orderBy("_span")
    sizes_df = spans_df.groupBy("city_id", "_span").agg(F.count("*").alias("size"))
    offsets_df = sizes_df.withColumn("end", F.sum("size").over(city_window))
    span = F.struct(
        F.col("_span").alias("borrower"), (F.col("end") - F.col("size")).alias("start")
    )
    next_spans_df = offsets_df.withColumn(
        "later", F.collect_list(span).over(city_window.rowsBetween(1, num_rows))
    )
    target_spans = F.filter(
        "later", lambda later_span: later_span["start"] - F.col("end") < num_rows
    )
    span_mapping_df = next_spans_df.select(
        "city_id", "_span", "end", F.inline(target_spans)
    )

    within_lookback = F.col("start") - F.col("end") + F.col("from_end") <= num_rows
    overlap_df = (
        tails_df.join(span_mapping_df, ["city_id", "_span"])
        .filter(within_lookback)
        .selectExpr(
            "city_id",
            time_column,
            *overlap_columns,
            "borrower AS _span",
            "true AS _borrowed",
        )
    )
    original_df = spans_df.withColumn("_borrowed", F.lit(False))
    return original_df.unionByName(overlap_df, allowMissingColumns=True)


def collapse_runs(
    df: DataFrame,
    label: str,
    value: Column | None = None,
    max_gap_seconds: int | None = None,
) -> DataFrame:
    """Collapse each city's consecutive readings with the same ``label`` into runs (gaps and islands).

    A null label or a gap of more than ``max_gap_seconds`` ends a run. Returns ``city_id``, the
    label, ``started_at``, ``ended_at``, ``reading_count`` and ``peak``, the maximum ``value``.
    Runs are found within spans; only the first and last of each span are then merged across spans.
    """
    segments_df = df.select(
        "city_id",
        label,
        utc_month("event_timestamp").alias("_span"),
        F.col("event_timestamp").alias("started_at"),
        F.col("event_timestamp").alias("ended_at"),
        F.lit(1).alias("reading_count"),
        (F.lit(None).cast("double") if value is None else value).alias("peak"),
        F.lit(True).alias("is_first"),
    )
    span_runs_df = _merge_adjacent_runs(segments_df, label, max_gap_seconds)
    is_boundary = F.col("is_first") | F.col("is_last")
    # A city's runs at span boundaries share one window partition; every other run gets its own.
    regrouped_df = span_runs_df.filter(is_boundary | F.isnotnull(label)).withColumn(
        "_span", F.when(~is_boundary, F.col("started_at"))
    )
    merged_df = _merge_adjacent_runs(regrouped_df, label, max_gap_seconds)
    return merged_df.filter(F.isnotnull(label)).drop("_span", "is_first", "is_last")


def _merge_adjacent_runs(
    segments_df: DataFrame, label: str, max_gap_seconds: int | None
) -> DataFrame:
    """Merge each segment flagged ``is_first`` into the previous one in its span if it continues the same run."""
    window = span_window("started_at")
    previous_end = F.lag("ended_at").over(window)
    continues_run = F.col("is_first") & F.lag(label).over(window).eqNullSafe(
        F.col(label)
    )
    if max_gap_seconds is not None:
        gap_micros = micros_between(previous_end, "started_at")
        continues_run &= gap_micros <= max_gap_seconds * MICROS_PER_SECOND
    flagged_df = segments_df.withColumns(
        {
            "starts_run": F.when(continues_run, 0).otherwise(1),
            "opens_span": previous_end.isNull(),
            "closes_span": F.lead("started_at").over(window).isNull(),
        }
    )
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    numbered_df = flagged_df.withColumn(
        "run", F.sum("starts_run").over(cumulative_window)
    )
    merged_df = numbered_df.groupBy("city_id", "_span", "run", label).agg(
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum("reading_count").alias("reading_count"),
        F.max("peak").alias("peak"),
        F.max("opens_span").alias("is_first"),
        F.max("closes_span").alias("is_last"),
    )
    return merged_df.drop("run")
