-- let runs = checkout_run
SELECT * FROM $recommendation_summary WHERE base_table_name = 'prod-checkout-sessions'
