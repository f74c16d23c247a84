"""Jobs for the housing price model, a linear regression whose data is updated by a change feed."""
