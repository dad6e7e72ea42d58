"""Jobs composed from the operators: preparation, lists, reports and refresh runs."""
