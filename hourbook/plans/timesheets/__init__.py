"""Hours per person, project and activity, plus pre-billing quality checks."""
