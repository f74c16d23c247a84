"""Jobs that monitor deployed models using logged predictions and delayed ground-truth outcomes."""
