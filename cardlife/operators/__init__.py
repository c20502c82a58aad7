"""Table operators: lazy ``DataFrame -> DataFrame`` functions."""
