"""Jobs for the wine model, a three-class random forest that serves JSON requests."""
