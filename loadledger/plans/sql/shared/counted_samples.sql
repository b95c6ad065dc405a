-- The samples that a job counts: all usable ones, unless its statement narrows them.
SELECT * FROM $usable_samples
