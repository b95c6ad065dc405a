SELECT * FROM $recommendation_summary
