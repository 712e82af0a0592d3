"""DataFrame -> DataFrame operators: cleaning, features, the dimensional
model, incremental loads, reports, quality checks, identity stitching and the
churn model."""
