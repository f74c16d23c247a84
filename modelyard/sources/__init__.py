"""Input table readers, output tables, the model store and the run log."""
