WITH fleet AS (SELECT metric_name, ts, sum(units) AS fleet_units FROM $minute_loads GROUP BY ALL),
peaks AS (
    SELECT * FROM fleet QUALIFY row_number() OVER (PARTITION BY metric_name, ts::DATE ORDER BY fleet_units DESC, ts) = 1
)
SELECT metric_name, ts::DATE AS peak_date,
    row_number() OVER (PARTITION BY metric_name, ts ORDER BY units DESC, name) AS contributor_rank,
    ts AS peak_ts, fleet_units, name, units, units / fleet_units AS peak_share
FROM peaks JOIN $minute_loads USING (metric_name, ts)
WHERE units > 0
QUALIFY contributor_rank <= 5
