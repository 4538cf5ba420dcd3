"""Predictive models. Each job trains on the orders before `holdout_start` and evaluates on those from then on."""
