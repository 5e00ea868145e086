"""Models trained on historical orders: cancellation risk, amount imputation and revenue forecasting."""
