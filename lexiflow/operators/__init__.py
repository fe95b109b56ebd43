"""DataFrame-to-DataFrame operators: cleaning, profiling, splitting, evaluation, batches, tokens, models."""
