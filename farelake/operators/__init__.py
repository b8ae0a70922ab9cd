"""Domain-agnostic DataFrame operators: schema handling, lookups, ranks, running totals and shares."""
