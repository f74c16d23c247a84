"""Jobs for experiment tracking and the model registry: training runs and model publications."""
