"""The delay model: training set, chronological split, random forest, registry and prediction."""
