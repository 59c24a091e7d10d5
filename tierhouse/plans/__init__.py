"""Jobs composed from the operators: cleaning, checks, gold model, reports and loads."""
