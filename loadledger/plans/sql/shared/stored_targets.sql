SELECT DISTINCT resource_id, scalable_dimension, min_capacity, max_capacity FROM scaling_targets
