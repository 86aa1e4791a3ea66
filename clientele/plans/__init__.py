"""Jobs: the cleaning job, the feature job and both in one application."""
