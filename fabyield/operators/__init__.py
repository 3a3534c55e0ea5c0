"""DataFrame -> DataFrame operators of the cleaning job, the model and the reports."""
