"""Jobs that estimate and predict demand."""
