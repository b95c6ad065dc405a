-- let stored_tables = exported_tables
-- let stored_targets = exported_targets
-- let stored_policies = exported_policies
-- let stored_listings = exported_listings
-- let all_points = load_metric_exports
SELECT * FROM $recommendation_summary
