"""Class-weighted learners, cross-validation and stacking on Spark ML."""
