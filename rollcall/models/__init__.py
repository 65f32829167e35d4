"""Spark ML models trained on the loaded tables. Each model is saved, and scoring uses the saved copy."""
