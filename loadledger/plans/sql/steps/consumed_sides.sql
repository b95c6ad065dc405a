SELECT name, ts, side, unit AS units FROM $run_minutes
