"""Jobs for the tumor model, a boosted-tree binary classifier tuned in tracked experiments."""
