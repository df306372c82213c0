"""Decision-support models for staff, trained with Spark ML on their full training period."""
