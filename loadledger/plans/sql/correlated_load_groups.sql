-- let counted_samples = lookback_samples
WITH RECURSIVE hourly AS (SELECT base_table_name, hour_start, sum(units) AS units FROM $hour_loads GROUP BY ALL),
calendar AS (
    SELECT base_table_name, unnest(range(TIMESTAMP '2024-03-01', TIMESTAMP '2024-03-15', INTERVAL 1 HOUR)) AS hour_start
    FROM hourly GROUP BY base_table_name
    HAVING count(*) FILTER (units > 0) >= 168 AND (count(*) < 336 OR min(units) < max(units))
),
curves AS (SELECT *, coalesce(units, 0) AS y FROM calendar LEFT JOIN hourly USING (base_table_name, hour_start)),
links AS MATERIALIZED (
    SELECT a.base_table_name AS member, b.base_table_name AS partner
    FROM curves AS a JOIN curves AS b USING (hour_start) GROUP BY ALL HAVING corr(a.y, b.y) >= 0.8
),
reached(member, partner) AS (
    SELECT * FROM links
    UNION
    SELECT reached.member, links.partner FROM reached JOIN links ON links.member = reached.partner
),
degrees AS (SELECT member, count(*) - 1 AS link_count FROM links GROUP BY member)
SELECT member AS base_table_name, min(partner) AS group_name, count(*) AS group_size, link_count
FROM reached JOIN degrees USING (member) GROUP BY member, link_count
