SELECT DISTINCT name FROM $usage_history
