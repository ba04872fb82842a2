"""Risk models on Spark ML: splitting, encoding, fitting, evaluating and explaining."""
