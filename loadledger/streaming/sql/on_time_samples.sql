SELECT * FROM $usable_samples WHERE received_at <= ts + INTERVAL 1 HOUR
