"""DuckDB reference queries for the clock reports. Times and offsets are in microseconds unless named otherwise."""

from tradelake.plans.common_sql import from_epoch_seconds, positive_or_null

POLLS = """(
    SELECT DISTINCT *, epoch_us(host_time) AS host,
        CASE WHEN time_msc > 0 THEN time_msc * 1000 WHEN time > 0 THEN time * 1000000 END AS stamp
    FROM clock_polls
)"""


def fresh_polls(condition: str = "true") -> str:
    """Build a subquery of the polls that match ``condition`` and have a new tick, with their calibration status."""
    return f"""(
        SELECT *, round_even(raw / 1800e6, 0)::BIGINT * 1800 AS bucket, raw - bucket * 1000000 AS rest,
            CASE WHEN rest > 5e6 OR rest < -(5e6 + least(elapsed, 900e6)) THEN 'unstable_offset'
                WHEN abs(bucket) > 50400 THEN 'implausible_offset' ELSE 'calibrated' END AS reason,
            if(reason = 'calibrated', bucket, NULL) AS offset_seconds
        FROM (
            SELECT *, stamp - host AS raw, host - lag(host) OVER walk AS elapsed,
                lag(stamp) OVER walk AS previous_stamp, lag(stamp - host) OVER walk AS previous_raw
            FROM {POLLS} WHERE stamp IS NOT NULL AND {condition}
            WINDOW walk AS (PARTITION BY server, attempt_id, symbol ORDER BY host_time, poll_seq)
        )
        WHERE stamp <> previous_stamp AND coalesce({positive_or_null("bid")}, {positive_or_null("ask")}, {positive_or_null("last")}) > 0
    )"""


CLOCK_OFFSET_SAMPLES = f"""
SELECT poll_seq, server, attempt_id, symbol, raw / 1e6 AS raw_offset_seconds,
    elapsed / 1e6 AS elapsed_seconds, reason, offset_seconds
FROM {fresh_polls()}
"""

CALIBRATE_SERVER_CLOCK = f"""
WITH attempts AS (
    SELECT server, attempt_id, count(stamp) AS stamped FROM {POLLS} WHERE phase = 'calibrate' GROUP BY ALL
), evidence AS (
    SELECT server, attempt_id, count(DISTINCT offset_seconds) AS offsets, min(offset_seconds) AS agreed,
        count(DISTINCT (symbol, stamp)) FILTER (reason = 'calibrated') AS samples,
        string_agg(DISTINCT symbol, ',' ORDER BY symbol) FILTER (reason = 'calibrated') AS witnesses,
        list(reason) AS reasons
    FROM {fresh_polls("phase = 'calibrate'")} GROUP BY ALL
)
SELECT server, attempt_id,
    CASE WHEN offsets > 1 THEN 'offset_disagreement' WHEN samples >= 2 THEN 'calibrated'
        WHEN samples = 1 THEN 'insufficient_agreement'
        WHEN 'implausible_offset' IN reasons THEN 'implausible_offset'
        WHEN 'unstable_offset' IN reasons THEN 'unstable_offset'
        WHEN stamped > 0 THEN 'not_advancing' ELSE 'no_live_tick' END AS status,
    if(status = 'calibrated', agreed, NULL) AS offset_seconds,
    coalesce(samples, 0) AS sample_count, coalesce(witnesses, '') AS evidence_symbols
FROM attempts LEFT JOIN evidence USING (server, attempt_id)
"""

CLOCK_OFFSET_CHANGES = f"""
WITH finished AS (
    SELECT server, attempt_id, max(host_time) AS noticed_at FROM {fresh_polls("phase = 'calibrate'")} GROUP BY ALL
)
SELECT server, attempt_id, noticed_at,
    lag(offset_seconds) OVER (PARTITION BY server ORDER BY noticed_at, attempt_id) AS previous_offset, offset_seconds
FROM ({CALIBRATE_SERVER_CLOCK}) JOIN finished USING (server, attempt_id)
WHERE status = 'calibrated' QUALIFY offset_seconds <> previous_offset
"""

NORMALIZE_TICK_CLOCK = f"""
SELECT poll_seq, p.server, symbol, time AS raw_time, {from_epoch_seconds("time - offset_seconds")} AS time_utc,
    offset_seconds, if(offset_seconds IS NULL, 'uncalibrated', 'calibrated') AS clock_status
FROM {POLLS} p LEFT JOIN ({CALIBRATE_SERVER_CLOCK}) c
    ON p.server = c.server AND p.attempt_id = c.attempt_id AND (time - offset_seconds - 120) * 1000000 <= host
WHERE phase = 'live'
"""
