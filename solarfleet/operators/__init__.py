"""DataFrame -> DataFrame operators. They never read the clock or collect rows; times
such as ``as_of`` are parameters."""
