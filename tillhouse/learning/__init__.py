"""Machine learning on historical sales. Predictive models train only on orders placed before a cutoff date."""

from datetime import date

# Default training cutoff. Data from this date onward is excluded to prevent leakage.
TRAINING_CUTOFF = date(2008, 1, 1)
