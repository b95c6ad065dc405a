SELECT DISTINCT resource_id, scalable_dimension, [one.target_tracking.target_value FOR one IN policies] AS target_values
FROM scaling_policies
