SELECT name, series_position, r.ts AS read_ts, r.units AS read_units, w.ts AS write_ts, w.units AS write_units
FROM $minute_positions AS r JOIN $minute_positions AS w USING (name, series_position)
WHERE r.side = 'read' AND w.side = 'write'
