"""DataFrame operators: checks and their fused validation, diagnostics, profiling and
suite generation, quantiles, stored suites, checkpoints and history, star-schema
queries, layer loads and weather payload flattening."""
