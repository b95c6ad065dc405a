SELECT * FROM $consumed_sides ORDER BY name, side, ts
