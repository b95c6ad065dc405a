SELECT name, series_position, side, ts, units FROM $minute_positions SEMI JOIN $run_estimates USING (name, side, ts)
