"""Models trained on historical data, either on analysts' verdicts or on the unlabelled log."""
