"""Feature engineering, models and evaluation. All models train on Spark without collecting rows to the driver."""
