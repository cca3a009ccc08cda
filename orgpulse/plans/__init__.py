"""Runnable plans: each function takes a session and the folder of stored tables
(``<folder>/<table>.parquet``) and returns the DataFrame of one report or job."""
