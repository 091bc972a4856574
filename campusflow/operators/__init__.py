"""DataFrame operators over the school tables, one module per domain."""
