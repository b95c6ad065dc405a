SELECT metric_namespace, metric_name, dimensions FROM metric_catalog
