"""DataFrame operators: filters, joins, rates, labels, sampling, features and reports."""
