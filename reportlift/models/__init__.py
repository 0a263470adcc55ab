"""Models fitted to report data: baselines, forecasts, segmentation and data repair."""
