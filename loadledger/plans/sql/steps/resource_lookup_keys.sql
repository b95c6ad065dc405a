SELECT DISTINCT name, 'table/' || regexp_replace(name, ':', '/index/') AS resource_id FROM $discover_series
