"""Models that impute missing values so that incomplete records need not be dropped."""
