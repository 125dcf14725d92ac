"""Training, registry and scoring for three MLlib models: late deliveries, negative reviews and weekly demand."""
