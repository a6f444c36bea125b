"""DataFrame-in / DataFrame-out operators: cleaning, derivation, profiling,
aggregation, sampling, vectorizing, training, evaluation and versioning."""
