-- The scaling rule, one pair of a read minute and a write minute at a time.
WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT *, row_number() OVER series - 1 AS step,
        greatest(((unit / 60) / utilization) * 100, minimum) AS initial,
        (min(unit / 60) OVER (series ROWS BETWEEN 2 PRECEDING AND 1 PRECEDING) / utilization) * 100 AS low,
        (max(unit / 60) OVER (series ROWS BETWEEN 2 PRECEDING AND 1 PRECEDING) / utilization) * 100 AS high,
        (max(unit / 60) OVER (series ROWS BETWEEN 15 PRECEDING AND 1 PRECEDING) / utilization) * 100 AS peak,
        dense_rank() OVER (ORDER BY run, name) AS lane
    FROM $run_minutes
    WINDOW series AS (PARTITION BY run, name, side ORDER BY ts)
),
pairs AS MATERIALIZED (
    SELECT lane, step, r.ts = date_trunc('day', r.ts) AS midnight,
        r.initial AS r_initial, r.low AS r_low, r.high AS r_high, r.peak AS r_peak, r.minimum AS r_minimum,
        w.initial AS w_initial, w.low AS w_low, w.high AS w_high, w.peak AS w_peak, w.minimum AS w_minimum
    FROM numbered AS r JOIN numbered AS w USING (lane, step)
    WHERE r.side = 'read' AND w.side = 'write'
),
states(lane, step, r_held, w_held, r_fell_at, w_fell_at, decreases, write_next) AS (
    SELECT lane, step, r_initial, w_initial, -99::BIGINT, -99::BIGINT, 0, true FROM pairs WHERE step = 0
    UNION ALL
    SELECT lane, step, r_new, w_new, if(r_new < r_held, step, r_fell_at), if(w_new < w_held, step, w_fell_at),
        used + if(used < 4, (r_new < r_held)::INT + (w_new < w_held)::INT, 0), write_next <> contested
    FROM (
        SELECT *, slow AND r_lower < r_held AND w_lower < w_held AS contested,
            if(r_fast OR slow AND NOT (contested AND write_next), r_lower, r_kept) AS r_new,
            if(w_fast OR slow AND NOT (contested AND NOT write_next), w_lower, w_kept) AS w_new
        FROM (
            SELECT pairs.*, states.* EXCLUDE (lane, step), if(midnight, 0, decreases) AS used,
                if(pairs.step > 2 AND r_low >= r_held, r_high, r_held) AS r_kept,
                if(pairs.step > 2 AND w_low >= w_held, w_high, w_held) AS w_kept,
                greatest(least(r_peak, r_kept), r_minimum) AS r_lower,
                greatest(least(w_peak, w_kept), w_minimum) AS w_lower,
                pairs.step >= 15 AND used < 4 AND pairs.step - r_fell_at > 14 AS r_fast,
                pairs.step >= 15 AND used < 4 AND pairs.step - w_fell_at > 14 AS w_fast,
                pairs.step >= 60 AND used >= 4 AND pairs.step - greatest(r_fell_at, w_fell_at) > 59 AS slow
            FROM states JOIN pairs ON pairs.lane = states.lane AND pairs.step = states.step + 1
        )
    )
)
SELECT run, name, side, ts, unit, unit / 60 AS unitps, if(side = 'read', r_held, w_held) AS estunit
FROM numbered JOIN states USING (lane, step)
