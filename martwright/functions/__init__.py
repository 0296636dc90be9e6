"""Column expressions shared by the models and reports. All are independent of the session time zone."""
