-- All samples, with plain UTC timestamps that no session time zone can shift.
SELECT metric_name, make_timestamp(epoch_us(ts)) AS ts, name, unit, make_timestamp(epoch_us(received_at)) AS received_at
FROM metric_samples
