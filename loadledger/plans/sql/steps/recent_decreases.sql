SELECT name, metric_name, ts, recent_fall_15, recent_fall_60 FROM $capacity_decrease_audit
