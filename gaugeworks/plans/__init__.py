"""Jobs that combine operators, sources and models to process specific tables."""
