"""Domain-agnostic DataFrame operators: joins, search, sorting and graph algorithms."""
