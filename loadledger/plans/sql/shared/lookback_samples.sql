SELECT * FROM $usable_samples WHERE ts >= TIMESTAMP '2024-03-01' AND ts < TIMESTAMP '2024-03-15'
