"""DataFrame operators: cleaning, joins, reports, history, features,
profiling, evaluation and models."""
