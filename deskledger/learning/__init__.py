"""Machine learning models that complement the rule-based heuristics."""
