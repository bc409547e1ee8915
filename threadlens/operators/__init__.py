"""DataFrame -> DataFrame operators: cleaning, extraction, graph, text, relational."""
