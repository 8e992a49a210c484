"""Features, chronological splits, models and error metrics for monthly demand by country."""
