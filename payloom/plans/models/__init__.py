"""Models for pay reviews and budgets. Predictive models are evaluated against a simple baseline."""
