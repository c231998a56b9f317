"""DataFrame operators: strict parsing, classification, routing, the prime
filter, delivery bookkeeping, reports and idempotent sinks."""
