SELECT 0 AS run, name, side, ts, units AS unit, 70::DOUBLE AS utilization, 1::DOUBLE AS minimum FROM $minute_loads
