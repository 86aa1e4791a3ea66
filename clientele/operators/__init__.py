"""DataFrame -> DataFrame operators of the cleaning, reporting and feature jobs."""
