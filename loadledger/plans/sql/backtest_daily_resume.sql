WITH numbered AS (SELECT *, row_number() OVER (PARTITION BY name, side ORDER BY ts) AS step FROM $run_estimates)
SELECT name, greatest(r.ts, w.ts)::DATE AS run_date, count(*) AS pair_count,
    sum(r.estunit) AS read_estunit_sum, sum(w.estunit) AS write_estunit_sum,
    arg_max(r.estunit, step) AS last_read_estunit, arg_max(w.estunit, step) AS last_write_estunit
FROM numbered AS r JOIN numbered AS w USING (name, step)
WHERE r.side = 'read' AND w.side = 'write'
GROUP BY ALL
