SELECT consumed AS metric_name, ts, name, unit, unitps, estunit FROM $run_estimates JOIN $sides USING (side)
