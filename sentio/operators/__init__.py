"""DataFrame -> DataFrame building blocks: cleaning, profiling, sampling, features, models, metrics."""
