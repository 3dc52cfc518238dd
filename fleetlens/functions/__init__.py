"""Column-level helpers: JSON leaves, script truthiness, epoch times, versions, picks."""
