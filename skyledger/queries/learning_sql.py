"""DuckDB reference SQL for the sigma-clipped temperature baseline, the only model expressible in SQL."""

from __future__ import annotations

from skyledger.queries.inputs_sql import SILVER

_NUM_CLIPPING_PASSES = 10
_CLIPPING_CTES = ", ".join(
    f"""left_{pass_num} AS MATERIALIZED (
            SELECT * FROM left_{pass_num - 1} WINDOW city AS (PARTITION BY city_id)
            QUALIFY min(value) OVER city = max(value) OVER city
                 OR abs(value - avg(value) OVER city) <= 2.5 * stddev_samp(value) OVER city)"""
    for pass_num in range(1, _NUM_CLIPPING_PASSES + 1)
)
_ROW_COUNTS_PER_PASS = " UNION ".join(
    f"SELECT city_id, count(*) AS size FROM left_{pass_num} GROUP BY 1"
    for pass_num in range(_NUM_CLIPPING_PASSES + 1)
)

CLIPPED_BASELINE = f"""
    WITH left_0 AS MATERIALIZED (SELECT city_id, temperature_celsius AS value FROM ({SILVER})),
         {_CLIPPING_CTES}
    SELECT city_id, reading_count, kept_count, baseline_temp, baseline_std, rounds
    FROM (SELECT city_id, max(size) AS reading_count, (count(*) - 1)::INT AS rounds FROM ({_ROW_COUNTS_PER_PASS}) GROUP BY 1)
    JOIN (SELECT city_id, count(*) AS kept_count, avg(value) AS baseline_temp, stddev_samp(value) AS baseline_std
          FROM left_{_NUM_CLIPPING_PASSES} GROUP BY 1)
    USING (city_id)"""
