"""Run records: the JSON result files uploaded by the tasks of a model run."""
