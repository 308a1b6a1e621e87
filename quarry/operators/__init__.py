"""DataFrame-to-DataFrame operators: joins, reports, Bloom filters, features, regression."""
