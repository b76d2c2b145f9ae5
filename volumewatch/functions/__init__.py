"""Column functions shared by the reports."""
