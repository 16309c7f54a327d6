"""DataFrame-to-DataFrame building blocks: series, profiling, features, models,
evaluation and attribution."""
