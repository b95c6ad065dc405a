"""Schema definitions for the input tables."""

_DIMENSIONS_DDL = "dimensions array<struct<dim_name: string, dim_value: string>>"
_TABLE_DESCRIPTION_DDL = (
    "table_name string, billing_mode_summary struct<billing_mode: string>, "
    "global_secondary_indexes array<struct<index_name: string>>"
)
_TARGET_KEY_DDL = "resource_id string, scalable_dimension string"

TABLE_SCHEMAS = {
    "metric_samples": "metric_name string, ts timestamp, name string, unit double, received_at timestamp",
    "usage_archive": "metric_name string, ts timestamp, name string, unit double",
    "metric_responses": (
        f"response_id bigint, fetched_at timestamp, {_DIMENSIONS_DDL}, "
        "metric_data_results array<struct<label: string, timestamps: array<timestamp>, units: array<double>>>"
    ),
    "metric_catalog": f"metric_namespace string, metric_name string, {_DIMENSIONS_DDL}",
    "table_catalog": _TABLE_DESCRIPTION_DDL,
    "scaling_targets": f"{_TARGET_KEY_DDL}, min_capacity bigint, max_capacity bigint",
    "scaling_policies": (
        f"{_TARGET_KEY_DDL}, policies array<struct<policy_name: string, target_tracking: struct<target_value: double>>>"
    ),
    "catalog_changes": f"change_id bigint, changed_at timestamp, change_type string, {_TABLE_DESCRIPTION_DDL}",
    "export_lines": "line_id bigint, export_kind string, json_text string",
    "policy_scenarios": (
        "scenario_id bigint, read_utilization bigint, write_utilization bigint, "
        "read_min bigint, write_min bigint, lookback_days bigint"
    ),
    "price_plans": (
        "plan_name string, read_unit_hour double, write_unit_hour double, "
        "read_per_million double, write_per_million double, reserved_discount_pct bigint"
    ),
}
