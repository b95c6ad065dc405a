-- let stored_targets = exported_targets
-- let stored_policies = exported_policies
SELECT * FROM $targets_with_policies
