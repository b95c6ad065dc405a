SELECT *, row_number() OVER (PARTITION BY name, side ORDER BY ts) - 1 AS series_position FROM $consumed_sides
