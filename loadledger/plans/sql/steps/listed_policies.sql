WITH listed AS (
    SELECT resource_id, scalable_dimension, generate_subscripts(target_values, 1) - 1 AS place,
        unnest(target_values) AS target_value
    FROM $stored_policies
)
SELECT * FROM $stored_targets LEFT JOIN listed USING (resource_id, scalable_dimension)
