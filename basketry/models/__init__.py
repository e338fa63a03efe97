"""Feature tables, propensity models, evaluation and score reports."""
