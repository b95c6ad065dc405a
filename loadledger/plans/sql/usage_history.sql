SELECT metric_name, ts, name, unit FROM $run_usage
