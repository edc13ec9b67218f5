"""Models for risk scoring, forecasting, segmentation and effect estimation."""
