"""Fast approximate queries using sketches whose size is independent of the input row count."""
