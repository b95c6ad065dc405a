"""Models trained on the fleet's usage. Like the operators, they take and return DataFrames."""
