WITH centred AS (
    SELECT *, median(units) OVER peers AS usual_units FROM $hour_loads
    WINDOW peers AS (PARTITION BY name, metric_name, hour(hour_start))
    QUALIFY count(*) OVER peers >= 7
)
SELECT name, metric_name, hour_start, units, usual_units,
    median(abs(units - usual_units)) OVER (PARTITION BY name, metric_name, hour(hour_start)) AS spread,
    (units - usual_units) / spread AS score
FROM centred
QUALIFY spread > 0 AND abs(units - usual_units) > 5 * spread
