SELECT * FROM $utc_samples
WHERE name IS NOT NULL AND metric_name IS NOT NULL AND ts IS NOT NULL AND isfinite(unit) AND unit >= 0
