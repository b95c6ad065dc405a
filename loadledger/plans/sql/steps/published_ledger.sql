SELECT * FROM $hourly_cost_ledger
