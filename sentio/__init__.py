"""sentio: Spark jobs that prepare, profile and classify labelled short texts."""
