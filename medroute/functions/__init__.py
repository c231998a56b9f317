"""Column expressions: text tests, strict JSON binding, facility codes, times,
envelopes and UTF-8 decoding.  All are built-in Spark expressions except
:func:`medroute.functions.utf8.first_bad_byte`, a vectorized helper for the
rare invalid records."""
