"""Prediction jobs. Each trains on data before a cutoff and scores data from the cutoff onward."""
