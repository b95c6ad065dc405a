SELECT DISTINCT change_id, make_timestamp(epoch_us(changed_at)) AS changed_at, table_name,
    CASE WHEN change_type = 'DELETE' THEN 'Deleted'
        WHEN billing_mode_summary.billing_mode = 'PAY_PER_REQUEST' THEN 'Ondemand' ELSE 'Provisioned' END AS state,
    [listed.index_name FOR listed IN global_secondary_indexes] AS index_names
FROM catalog_changes
