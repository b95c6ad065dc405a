-- The minutes to backtest, each with the policy of its side.
SELECT run, name, side, ts, unit,
    CASE side WHEN 'read' THEN read_utilization ELSE write_utilization END::DOUBLE AS utilization,
    CASE side WHEN 'read' THEN read_min ELSE write_min END::DOUBLE AS minimum
FROM $run_usage JOIN $sides ON metric_name = consumed JOIN $runs USING (run)
