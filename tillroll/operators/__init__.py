"""DataFrame operators: cleaning, modelling, profiling, reports, approximations, graphs."""
