"""DataFrame operators: joins, Bloom filters, sorting, sampling, prefix sums and cell tables."""
