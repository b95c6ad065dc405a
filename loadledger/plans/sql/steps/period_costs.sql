SELECT * EXCLUDE (recommended_mode) FROM $mode_recommendation
