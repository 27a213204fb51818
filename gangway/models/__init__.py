"""Binary classifiers over an array column of features."""
