"""Reports and profile operators: DataFrame in, DataFrame out, no I/O."""
