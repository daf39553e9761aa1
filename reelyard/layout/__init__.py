"""Physical table layouts that reduce scans and shuffles, and benchmarks to evaluate them."""
