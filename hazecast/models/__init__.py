"""Recurrent forecasting models: validation of saved networks, scoring and training."""
