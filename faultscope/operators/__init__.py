"""DataFrame -> DataFrame building blocks of the jobs (selection, windows, features, labels, models, reports)."""
