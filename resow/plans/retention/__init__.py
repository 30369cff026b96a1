"""Customer retention, churn and reactivation."""
