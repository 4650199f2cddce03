"""A/B experiments: assigning visitors to arms and analysing the results."""
