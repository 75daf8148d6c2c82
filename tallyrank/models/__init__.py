"""Models for population imputation and error detection, trained and applied with Spark."""
