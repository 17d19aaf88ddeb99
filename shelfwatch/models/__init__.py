"""Models fitted to the stored history. Predictive models report metrics on holdout data."""
