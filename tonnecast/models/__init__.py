"""Per-series numerical kernels.

These functions work on one series held as NumPy arrays and are called
inside grouped Spark tasks (``applyInPandas``); they never see more than one
series at a time and never touch Spark themselves.
"""
